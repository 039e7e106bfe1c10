"""Enriching the cleaned panel: calendar dates, price index, weather and series features.

Dimensions (calendar weeks, index months, weather weeks) are bounded by the
calendar, not by sales volume; Spark broadcasts them when their measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans at run
time, so no join here forces a broadcast on a side of unknown size.

Series windows are partitioned by ``(store, upc)`` and the reference price by
``(upc, timestamp)``. Neither partitions by product alone, so a product that
holds a large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import series_window
from shelfwise.functions.dates import period_start

# Year whose mean index level is the base of real prices.
BASE_YEAR = 1997

# Index series of non-alcoholic beverages in the saved responses.
BEVERAGE_SERIES = "CPIBEV_NSA"

DATED_COLUMNS = ["start_date", "end_date", "timestamp", "special_events"]

ENRICHED_COLUMNS = [
    "store", "week", "upc", "brand", "pack", "unit_price", "unit_cost", "margin_pct",
    "units_sold", "revenue", "promo_flag", "promo_code", "profit", "timestamp",
    "panel_week", "month", "weekofyr", "cpi_bev", "price_real", "cost_real",
    "temp_mean", "temp_max", "precip_sum", "weather_missing_flag", "lag_units_1w", "ref_price",
]


def join_calendar(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join on ``week``: adds start and end dates, ``timestamp`` and the event text."""
    cal = calendar.select(
        "week",
        F.col("start").alias("start_date"),
        F.col("end").alias("end_date"),
        F.col("start").alias("timestamp"),
        "special_events",
    )
    cols = panel.columns + [c for c in DATED_COLUMNS if c not in panel.columns]
    return panel.join(cal, "week", "left").select(*cols)


def flatten_index(responses: DataFrame, series_id: str = BEVERAGE_SERIES,
                  value_name: str = "cpi_bev") -> DataFrame:
    """One row per observation of a saved index response: ``(date, value)``.

    Dates are ``yyyy-MM-dd`` text and values text; anything that does not
    parse (such as the ``.`` of a missing month) becomes null.
    """
    obs = (responses.filter(F.col("series_id") == series_id)
           .select(F.explode("observations").alias("o")))
    return obs.select(
        F.try_to_date(F.col("o.date"), "yyyy-MM-dd").alias("date"),
        F.nullif(F.col("o.value").try_cast("double"), F.lit(float("nan"))).alias(value_name),
    )


def weekly_weather(daily: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks: mean ``tavg``, max ``tmax`` and summed ``prcp`` (0 if none)."""
    return daily.groupBy(period_start("time", "week").alias("week")).agg(
        F.avg("tavg").alias("temp_mean"),
        F.max("tmax").alias("temp_max"),
        F.coalesce(F.sum("prcp"), F.lit(0.0)).alias("precip_sum"),
    )


def index_base(index: DataFrame, base_year: int = BASE_YEAR, value: str = "cpi_bev") -> DataFrame:
    """One row ``base``: the mean non-null index level of ``base_year``."""
    return index.filter(F.year("date") == base_year).agg(F.avg(value).alias("base"))


def join_price_index(panel: DataFrame, index: DataFrame, date_col: str = "timestamp",
                     value: str = "cpi_bev") -> DataFrame:
    """Left join of the index level of the month holding ``date_col``."""
    monthly = index.groupBy(F.col("date").alias("_month")).agg(F.avg(value).alias(value))
    out = panel.withColumn("_month", period_start(date_col, "month")).join(monthly, "_month", "left")
    return out.drop("_month")


def deflate(panel: DataFrame, index: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Real prices in ``base_year`` money: ``x * base / cpi_bev``."""
    base = index_base(index, base_year)
    out = panel.crossJoin(F.broadcast(base))
    return out.withColumns({
        "price_real": F.try_divide(F.col("unit_price") * F.col("base"), F.col("cpi_bev")),
        "cost_real": F.try_divide(F.col("unit_cost") * F.col("base"), F.col("cpi_bev")),
    }).drop("base")


def join_weather(panel: DataFrame, weekly: DataFrame, date_col: str = "timestamp") -> DataFrame:
    """Left join of the weather week (Monday) holding ``date_col``; adds ``panel_week``."""
    w = weekly.select(F.col("week").alias("panel_week"), "temp_mean", "temp_max", "precip_sum")
    return panel.withColumn("panel_week", period_start(date_col, "week")).join(w, "panel_week", "left")


def fill_weather(df: DataFrame, flag_after_fill: bool = False) -> DataFrame:
    """Flag missing temperature, then fill it along each series; then the other measures.

    A null ``temp_mean`` takes the nearest earlier value of its series, else the
    nearest later one; a series without readings stays null. ``temp_max`` then
    falls back to ``temp_mean`` and ``precip_sum`` to 0.
    """
    w = series_window(df)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A row without an earlier value takes the first of its whole series, which Spark works out once per series.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if not flag_after_fill:
        df = df.withColumn("weather_missing_flag", F.col("temp_mean").isNull().cast("int"))
    df = df.withColumn("temp_mean", F.coalesce(
        F.last("temp_mean", ignorenulls=True).over(before),
        F.first("temp_mean", ignorenulls=True).over(whole)))
    if flag_after_fill:
        df = df.withColumn("weather_missing_flag", F.col("temp_mean").isNull().cast("int"))
    return df.withColumns({
        "temp_max": F.coalesce(F.col("temp_max"), F.col("temp_mean")),
        "precip_sum": F.coalesce(F.col("precip_sum"), F.lit(0.0)),
    })


def reference_price_column(df: DataFrame, price: str = "price_real") -> DataFrame:
    """``ref_price``: interpolated median of ``price`` over the product's rows on the same date."""
    w = Window.partitionBy("upc", "timestamp")
    return df.withColumn("ref_price", F.median(price).over(w))


def reference_price(df: DataFrame, price: str = "price_real") -> DataFrame:
    """One row per product and date: median ``price`` across stores and the number of stores."""
    return (df.filter(F.col("timestamp").isNotNull())
            .groupBy("upc", "timestamp")
            .agg(F.median(price).alias("ref_price"), F.count_distinct(F.when(F.col(price).isNotNull(), F.col("store"))).alias("stores")))


def real_prices(dated: DataFrame, responses: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Dated panel with ``cpi_bev``, ``price_real`` and ``cost_real``."""
    index = flatten_index(responses)
    return deflate(join_price_index(dated, index), index, base_year)


def enriched_panel(dated: DataFrame, responses: DataFrame, daily_weather: DataFrame,
                   base_year: int = BASE_YEAR, flag_after_fill: bool = False) -> DataFrame:
    """Real prices, weather, calendar fields, previous-row units and reference price.

    Every feature is computed on all rows; only then are rows without a real
    price or a previous row dropped, so each series loses its first row.
    """
    df = real_prices(dated, responses, base_year)
    df = join_weather(df, weekly_weather(daily_weather))
    df = df.withColumns({
        "month": F.month("timestamp"),
        "weekofyr": F.weekofyear("timestamp"),
        "lag_units_1w": F.lag("units_sold", 1).over(series_window(df)),
    })
    df = fill_weather(df, flag_after_fill)
    df = reference_price_column(df)
    df = df.filter(F.col("price_real").isNotNull() & F.col("lag_units_1w").isNotNull())
    return df.select(*ENRICHED_COLUMNS)
