"""Feature, demand, pricing and backtest jobs, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import backtest, clean, demand, enrich, features, policy, series
from shelfwise.operators.features import MODEL_FEATURES, TRAIN_LAST_WEEK
from shelfwise.plans.panel import cleaned, dated, enriched
from shelfwise.plans.reports import first_products
from shelfwise.session import new_table_path, write_table
from shelfwise.sources.tables import read_table
from shelfwise.sources.text_files import write_csv_table

IMPUTED_COLUMNS = ["cpi_bev", "price_real", "cost_real", "temp_mean", "temp_max", "precip_sum",
                   "ref_price", "margin_pct", "unit_price"]

SELECT_START_WEEK = 100


def _key(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("store", "upc", "week", *cols)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units one to four rows earlier in each store-product series."""
    df = features.lag_features(cleaned(spark, data_dir))
    return _key(df, "units_sold", *[f"lag_units_{k}w" for k in features.LAGS])


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and std of units over the previous 4, 8 and 12 rows of each series."""
    df = features.rolling_features(cleaned(spark, data_dir))
    cols = [f"rolling_{s}_{n}w" for n in features.ROLLING_SIZES for s in ("mean", "std")]
    return _key(df, "units_sold", *cols)


def price_change_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional unit-price change from the previous row of each series."""
    return _key(features.price_change(cleaned(spark, data_dir)), "unit_price", "price_change")


def product_week_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and week, from the lowest-numbered store."""
    return series.product_week_series(cleaned(spark, data_dir))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's most recent panel row."""
    return series.latest_state(cleaned(spark, data_dir))


def relative_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real price relative to the cross-store reference, and the discount depth."""
    df = features.relative_price_features(enriched(spark, data_dir))
    return _key(df, "price_real", "ref_price", "price_vs_ref_ratio", "discount_depth")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, quarter, weekday and ISO week of each dated panel row."""
    df = features.calendar_features(dated(spark, data_dir))
    return _key(df, "timestamp", "year", "month", "quarter", "day_of_week", "week_of_year")


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-start, month-end and special-event flags of each calendar week."""
    return features.calendar_flags(read_table(spark, data_dir, "calendar"))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and promotion codes learned on training weeks, unseen values sharing one code."""
    panel = cleaned(spark, data_dir)
    train = panel.filter(F.col("week") <= TRAIN_LAST_WEEK)
    df = features.encode_categories(panel, train, ["brand", "promo_code"])
    return _key(df, "brand", "promo_code", "brand_encoded", "promo_code_encoded")


def impute_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched-panel inputs with nulls filled by training means (or 0)."""
    panel = enriched(spark, data_dir)
    train = panel.filter(F.col("week") <= TRAIN_LAST_WEEK)
    return _key(features.impute_means(panel, train, IMPUTED_COLUMNS), *IMPUTED_COLUMNS)


def feature_rows(spark: SparkSession, data_dir: str, promo_only: bool = True, complete_only: bool = True) -> DataFrame:
    """All 31 model features on each enriched panel row, computed before incomplete rows drop.

    With ``promo_only`` off, sales without a deal count too; with ``complete_only`` off, incomplete rows stay.
    """
    responses = read_table(spark, data_dir, "cpi_responses")
    # Left joins keep every panel row, so the training labels are those of the cleaned panel.
    train = cleaned(spark, data_dir, promo_only).filter(F.col("week") <= TRAIN_LAST_WEEK)
    panel = features.encode_categories(dated(spark, data_dir, promo_only), train, ["brand", "promo_code"]).withColumn(
        "has_special_event", F.when(F.col("special_events").isNotNull() & (F.col("special_events") != ""), 1).otherwise(0))
    # Rows are dealt out twice, by product and date and by series, both times before features widen them:
    # what follows from a row's own columns and small tables is worked out again afterwards.
    df = enrich.reference_price_column(enrich.real_prices(panel, responses))
    df = df.select(*[c for c in panel.columns if c not in ("unit_cost", "margin_pct")], "ref_price").repartition("store", "upc")
    df = enrich.real_prices(clean.cost_and_margin(df), responses)
    df = enrich.join_weather(df, enrich.weekly_weather(read_table(spark, data_dir, "weather_daily")))
    df = features.lag_features(df)
    df = features.rolling_features(df)
    df = features.price_change(df)
    df = enrich.fill_weather(df)
    df = features.relative_price_features(df)
    df = df.withColumns({
        "month": F.month("timestamp"), "quarter": F.quarter("timestamp"), "weekofyr": F.weekofyear("timestamp"),
        "is_month_start": (F.dayofmonth("timestamp") == 1).cast("int"),
        "is_month_end": (F.col("timestamp") == F.last_day("timestamp")).cast("int"),
    })
    complete = F.col("price_real").isNotNull() & F.col("lag_units_1w").isNotNull()
    return df.filter(complete) if complete_only else df.withColumn("complete", complete)


def model_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 ordered demand-model features per panel row, with keys and targets."""
    df = feature_rows(spark, data_dir)
    keys = ["upc", "week", "units_sold", "profit", "cost_real", "unit_cost"]
    return df.select(*keys, *[F.col(c) for c in MODEL_FEATURES if c not in keys])


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's model input as a 31-wide ``array<double>`` in feature order, non-finite as 0."""
    df = features.feature_vector(feature_rows(spark, data_dir), MODEL_FEATURES)
    return df.select("store", "upc", "week", "features")


def conform_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a backtest upload for required columns, then fill absent features and nulls with the training panel's means.

    The upload here is the product-week series with its recorded units and
    margin, as a user exports it from the panel.
    """
    upload = series.product_week_series(cleaned(spark, data_dir)).withColumnRenamed("week", "week_x")
    conformed = features.conform_features(upload)
    train = feature_rows(spark, data_dir).filter(F.col("week") <= TRAIN_LAST_WEEK)
    return features.impute_means(conformed, train, MODEL_FEATURES)


def active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.active_demand_models(read_table(spark, data_dir, "demand_models"))


def active_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's current demand model (highest version)."""
    return active_models(spark, data_dir)


def backtest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.product_week_series(cleaned(spark, data_dir))


def refit_demand_models(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refit every product's linear model on its recorded weeks, and write the new versions beside the old ones."""
    models = read_table(spark, data_dir, "demand_models")
    fits = write_table(demand.refit_models(backtest_series(spark, data_dir), models), new_table_path(spark, "demand_fits", output_dir))
    write_table(demand.as_saved_models(fits, models), new_table_path(spark, "demand_models", output_dir))
    return fits


def demand_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far off every saved demand model was in the weeks in which it was in force."""
    return demand.model_accuracy(backtest_series(spark, data_dir), read_table(spark, data_dir, "demand_models"))


def score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted units of every product-week under the product's active model."""
    return demand.score_demand(backtest_series(spark, data_dir), active_models(spark, data_dir))


def price_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and profit of each product's latest state under each grid change."""
    return demand.price_what_if(series.latest_state(cleaned(spark, data_dir)), active_models(spark, data_dir))


def best_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's most profitable candidate price."""
    return demand.best_price(price_what_if(spark, data_dir))


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product price guard band from observed unit prices."""
    return demand.price_bounds(cleaned(spark, data_dir))


def historical_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded dollar profit and units per product over the backtest series."""
    return backtest.historical_profit(backtest_series(spark, data_dir))


def backtest_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-by-week threshold-rule backtest per product."""
    return backtest.backtest_rule(backtest_series(spark, data_dir), active_models(spark, data_dir))


def backtest_random(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Week-by-week random grid-change backtest per product."""
    return backtest.backtest_random(backtest_series(spark, data_dir), active_models(spark, data_dir), seed)


def demand_scenarios(spark: SparkSession, data_dir: str, runs: int = 100, noise_std: float = 0.02,
                     seed: int = 42) -> DataFrame:
    """Rule-backtest profit per product under many runs of demand noise."""
    bt = backtest.backtest_rule(backtest_series(spark, data_dir), active_models(spark, data_dir), keep_cost=True)
    return backtest.demand_scenarios(bt, runs, noise_std, seed)


def select_series(spark: SparkSession, data_dir: str, start_week: int = SELECT_START_WEEK) -> DataFrame:
    """Backtest series of the first products in panel order, from the start week on."""
    return series.select_series(backtest_series(spark, data_dir), first_products(spark, data_dir), start_week)


def _uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    s = backtest_series(spark, data_dir)
    bt = backtest.backtest_rule(s, active_models(spark, data_dir))
    return backtest.uplift_by_product(backtest.historical_profit(s), bt)


def uplift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded and rule-backtest profit per product, and their difference."""
    return _uplift(spark, data_dir)


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign totals of the rule backtest over all products."""
    return backtest.campaign_summary(_uplift(spark, data_dir))


def top_uplift(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Products with the largest rule-backtest uplift."""
    return backtest.top_uplift(_uplift(spark, data_dir), k)


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded history and the rule policy side by side."""
    s = backtest_series(spark, data_dir)
    bt = backtest.backtest_rule(s, active_models(spark, data_dir))
    return backtest.compare_policies(backtest.historical_profit(s), bt, "rule")


def reward_shaping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reward scales of each rule-backtest week."""
    return backtest.reward_shaping(backtest_rule(spark, data_dir))


def learned_policy(spark: SparkSession, data_dir: str) -> policy.PricePolicy:
    """The price policy learned from the logged decisions."""
    return policy.fit_price_policy(read_table(spark, data_dir, "price_decisions"))


def policy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest series with the units each product's walk starts from: its mean recorded weekly units."""
    s = backtest_series(spark, data_dir)
    return s.join(s.groupBy("upc").agg(F.avg(F.col("units_sold").cast("double")).alias("start_units")), "upc")


def recommend_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price decision of the learned policy per product from its latest state, with predicted outcome and uplift.

    The recorded baseline is the latest week's own dollar profit; products without it get a null uplift.
    """
    latest = series.latest_state(backtest_series(spark, data_dir), extra=()).withColumn("start_units", F.col("units_sold"))
    decision = backtest.backtest_policy(latest, active_models(spark, data_dir), learned_policy(spark, data_dir))
    return decision.join(backtest.historical_profit(latest).select("upc", "historical_profit"), "upc").select(
        "upc", "week", F.col("original_price").alias("unit_price"), "change", F.col("price").alias("new_price"),
        "pred_units", "pred_revenue", "pred_profit", "historical_profit",
        (F.col("pred_profit") - F.col("historical_profit")).alias("uplift"))


def bulk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-week rows of the learned policy's walk over every product."""
    return _export_columns(backtest.backtest_policy(
        policy_series(spark, data_dir), active_models(spark, data_dir), learned_policy(spark, data_dir)))


def _export_columns(weeks: DataFrame) -> DataFrame:
    return weeks.select("upc", "week", "original_price", F.col("price").alias("policy_price"),
                        F.col("change").alias("price_change_pct"), "pred_units", "pred_revenue", "pred_profit")


def uplift_report_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the policy walk's weekly rows (Parquet), per-product uplift and campaign totals (CSV).

    The walk is written once; the uplift and the totals are read from it.
    Returns the uplift table read back from its CSV export.
    """
    s = policy_series(spark, data_dir)
    weeks = write_table(backtest.backtest_policy(s, active_models(spark, data_dir), learned_policy(spark, data_dir)),
                        new_table_path(spark, "policy_weeks", output_dir))
    uplift = backtest.uplift_by_product(backtest.historical_profit(s), weeks)
    uplift = write_table(uplift, new_table_path(spark, "policy_uplift", output_dir))
    ordered = uplift.orderBy(F.desc_nulls_last("uplift"), "upc")
    up_path = new_table_path(spark, "uplift_report", output_dir)
    write_csv_table(ordered, up_path)
    # The campaign summary is one row: one file.
    write_csv_table(backtest.campaign_summary(uplift).coalesce(1), new_table_path(spark, "campaign_summary", output_dir))
    return spark.read.schema(ordered.schema).option("header", True).csv(up_path)
