"""Jobs over logged decisions, learned models, approximate profiles and the sales stream,
each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import smallest_first
from shelfwise.operators import action_values, clean, decisions, demand, features, learned_demand, policy
from shelfwise.plans.panel import cleaned
from shelfwise.plans.pricing import feature_rows
from shelfwise.session import PART_ROWS, new_table_path, read_in_parts, write_table
from shelfwise.sources.tables import read_table, read_table_stream
from shelfwise.streaming import store_week_sales as sws

# Rank accuracy of the approximate price bounds: 1/accuracy of the row count.
APPROX_TRIM_ACCURACY = 20000

# Relative standard deviation of the distinct-count sketch.
APPROX_DISTINCT_RSD = 0.01

# Weeks in a seasonal cycle of the running week number.
SEASON_WEEKS = 52


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_decisions")


def decision_consistency(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every logged decision; write the inconsistent ones to a quarantine table."""
    checked = write_table(decisions.decision_consistency(_decisions(spark, data_dir)),
                          new_table_path(spark, "checked_decisions", output_dir))
    write_table(checked.filter(~F.col("consistent")), new_table_path(spark, "quarantine_decisions", output_dir))
    return checked.select("decision_id", "change", "expected_price", "consistent")


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max total reward of logged runs per policy."""
    return decisions.evaluate_runs(_decisions(spark, data_dir))


def moving_average_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-run mean of run reward per policy."""
    return decisions.moving_average_profit(_decisions(spark, data_dir))


def compare_logged_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and action mix of logged decisions per policy."""
    return decisions.compare_logged_policies(_decisions(spark, data_dir))


def build_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged runs as transitions for offline policy learning."""
    return policy.build_transitions(_decisions(spark, data_dir))


def double_q_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-Q targets of logged steps under action values fitted on two halves of the runs."""
    d = _decisions(spark, data_dir)
    online, target = (write_table(q, new_table_path(spark, "q_values")) for q in policy.fit_q_halves(d))
    return policy.double_q_targets(d, online, target)


def fit_policy(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn action values from logged decisions, save the policy table and return it."""
    return write_table(policy.fit_policy(_decisions(spark, data_dir)), new_table_path(spark, "policy", output_dir))


def demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with their series lags, price change and seasonal week."""
    df = features.price_change(features.lag_features(cleaned(spark, data_dir)))
    df = df.withColumn("week_of_year", (F.pmod(F.col("week") - 1, F.lit(SEASON_WEEKS)) + 1).cast("double"))
    return demand.demand_training_rows(df)


def fit_demand_model(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     last_train_week: int = features.TRAIN_LAST_WEEK) -> DataFrame:
    """Fit boosted-tree demand on early weeks, save the model, predict the later weeks."""
    path = new_table_path(spark, "demand_rows", output_dir)
    rows = write_table(demand_panel(spark, data_dir), path, file_rows=PART_ROWS // 4)
    train = read_in_parts(spark, path, PART_ROWS).filter((F.col("week") <= last_train_week) & F.col("units_sold").isNotNull())
    model = demand.fit_demand(train)
    model.write().save(new_table_path(spark, "demand_model", output_dir))
    held = rows.filter(F.col("week") > last_train_week)
    out = demand.predict_demand(model, held)
    return out.select("store", "upc", "week", "units_sold", "pred_units")


def approx_price_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-trim bounds from a quantile sketch and the number of rows they keep."""
    pre = clean.pre_trim_panel(read_table(spark, data_dir, "movement"), read_table(spark, data_dir, "products"))
    bounds = clean.quantile_bounds(pre, "unit_price", *clean.PRICE_TRIM, approx_accuracy=APPROX_TRIM_ACCURACY)
    kept = pre.crossJoin(F.broadcast(bounds)).filter(
        F.col("unit_price").between(F.col("lower_bound"), F.col("upper_bound")))
    counted = kept.agg(F.count(F.lit(1)).alias("kept_rows"))
    return bounds.crossJoin(counted)


def approx_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products per store from mergeable sketches."""
    return read_table(spark, data_dir, "movement").groupBy("store").agg(
        F.approx_count_distinct("upc", APPROX_DISTINCT_RSD).alias("products"))


def stream_store_week_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the store-week sales stream over the movement files and return the current totals."""
    root = new_table_path(spark, "store_week_sales", output_dir)
    stream = read_table_stream(spark, data_dir, "movement")
    query = sws.start_store_week_sales(stream, f"{root}/log", f"{root}/checkpoint")
    query.awaitTermination()
    return sws.current_totals(spark, f"{root}/log")


FEATURE_ROW = ["store", "upc", "week", "promo_flag", "units_sold", "unit_price", "unit_cost", "margin_pct"]


def reprice_with_learned_demand(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                last_train_week: int = features.TRAIN_LAST_WEEK) -> DataFrame:
    """Learn demand from all sales of the early weeks, save the model, and find the best candidate price of every later sale."""
    rows = features.feature_vector(feature_rows(spark, data_dir, promo_only=False)).select(*FEATURE_ROW, "features")
    path = new_table_path(spark, "feature_rows", output_dir)
    rows = write_table(rows, path, file_rows=PART_ROWS // 4)
    model = learned_demand.fit_feature_demand(read_in_parts(spark, path, PART_ROWS).where(F.col("week") <= last_train_week))
    model.write().save(new_table_path(spark, "feature_demand", output_dir))
    return learned_demand.best_candidate_prices(rows.where(F.col("week") > last_train_week), model)


def backtest_learned_demand(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            last_train_week: int = features.TRAIN_LAST_WEEK) -> DataFrame:
    """Walk the later weeks of every product at recorded prices, by the threshold rule and by the saved policy.

    Demand is learned from the early weeks. A product's week is its row in the lowest-numbered store.
    """
    rows = features.feature_vector(feature_rows(spark, data_dir, complete_only=False)).select(*FEATURE_ROW, "complete", "features")
    rows_path, path = (new_table_path(spark, name, output_dir) for name in ("feature_rows", "feature_demand"))
    rows = write_table(rows, rows_path, file_rows=PART_ROWS // 4)
    train = read_in_parts(spark, rows_path, PART_ROWS).where((F.col("week") <= last_train_week) & F.col("complete"))
    learned_demand.fit_feature_demand(train).write().save(path)
    first = F.struct(*smallest_first("store", "units_sold", "unit_price", "unit_cost", "margin_pct"))
    walked = rows.where(F.col("week") > last_train_week).groupBy("upc", "week").agg(
        F.min_by(F.struct("unit_price", "unit_cost", "units_sold", "features"), first).alias("r")).select("upc", "week", "r.*")
    return learned_demand.compare_walks(walked, learned_demand.flat_trees(spark, path),
                                        learned_demand.latest_policy(read_table(spark, data_dir, "price_policies")))


def saved_policy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next price of every product by the saved policy, from its latest week in the lowest-numbered store."""
    rows = features.feature_vector(feature_rows(spark, data_dir, complete_only=False))
    first = F.struct(-F.col("week"), *smallest_first("store", "units_sold", "unit_price", "unit_cost", "margin_pct"))
    latest = rows.groupBy("upc").agg(F.min_by(F.struct("week", "store", "unit_price", "units_sold", "features"), first).alias("r")).select("upc", "r.*")
    network = learned_demand.latest_policy(read_table(spark, data_dir, "price_policies"))
    return learned_demand.next_prices(latest, network).select("upc", "week", "store", "unit_price", "change", "new_price")


def fit_action_values(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      last_train_week: int = features.TRAIN_LAST_WEEK) -> DataFrame:
    """Learn action values from runs that end early, save the model, and rate every action of the later runs."""
    states = write_table(action_values.decision_states(_decisions(spark, data_dir)), new_table_path(spark, "decision_states", output_dir))
    early = F.col("last_week") <= last_train_week
    log = write_table(action_values.prepare_log(states.where(early)), new_table_path(spark, "decision_log", output_dir))
    model = action_values.fit_action_values(log)
    if model is None:
        raise ValueError(f"no run with a reward ends by week {last_train_week}")
    model.write().save(new_table_path(spark, "action_values", output_dir))
    return action_values.rate_actions(states.where(~early), model)
