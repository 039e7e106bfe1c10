"""Sales reports on the panel: brands, dates, seasonality, top lists.

Every report is a grouped aggregation (map-side partial aggregation, one
shuffle of partial results) followed, for top-k reports, by Spark's
``TakeOrderedAndProject``, which keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import profit_amount, sum_or_zero
from shelfwise.functions.dates import day_of_week


# Exact decimal type for sums that are rounded to cents, so the result does not depend on row order.
EXACT = "decimal(38,10)"


def rounded(agg_of_exact, digits: int = 2):
    """Round an exact decimal aggregate half to even, then return it as a double."""
    return F.bround(agg_of_exact, digits).cast("double")


def with_profit_amount(df: DataFrame) -> DataFrame:
    """Add dollar profit per row: ``profit`` in the raw data is a margin percent."""
    return df.withColumn("profit_amount", profit_amount())


def profit_sign_summary(df: DataFrame) -> DataFrame:
    """Rows with positive and negative margin, their share of all rows, and total dollar profit."""
    out = with_profit_amount(df).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("profit") > 0).alias("positive_rows"),
        F.count_if(F.col("profit") < 0).alias("negative_rows"),
        sum_or_zero("profit_amount").cast("double").alias("total_profit"),
    )
    return out.select(
        "positive_rows", F.try_divide(100.0 * F.col("positive_rows"), F.col("_all")).alias("positive_pct"),
        "negative_rows", F.try_divide(100.0 * F.col("negative_rows"), F.col("_all")).alias("negative_pct"),
        "total_profit")


def brand_performance(df: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` brands by revenue with dollar profit, units, mean margin and row count."""
    per = with_profit_amount(df).groupBy("brand").agg(
        sum_or_zero(F.col("revenue").cast(EXACT)).alias("_rev"),
        sum_or_zero(F.col("profit_amount").cast(EXACT)).alias("_profit"),
        sum_or_zero("units_sold").cast("long").alias("total_units"),
        F.avg(F.col("margin_pct").cast(EXACT)).alias("_margin"),
        F.count("upc").alias("transactions"),
    )
    top = per.orderBy(F.desc("_rev"), F.asc("brand")).limit(k)
    return top.select(
        "brand",
        rounded(F.col("_rev")).alias("total_revenue"),
        rounded(F.col("_profit")).alias("total_profit"),
        "total_units",
        rounded(F.col("_margin")).alias("avg_margin"),
        "transactions")


def daily_totals(df: DataFrame) -> DataFrame:
    """Revenue, units and dollar profit per non-null date."""
    return (with_profit_amount(df).filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("date"))
            .agg(sum_or_zero("revenue").cast("double").alias("revenue"),
                 sum_or_zero("units_sold").cast("long").alias("units"),
                 sum_or_zero("profit_amount").cast("double").alias("profit")))


def date_coverage(df: DataFrame) -> DataFrame:
    """First and last date and the number of distinct dates."""
    return df.agg(F.min("timestamp").alias("first_date"), F.max("timestamp").alias("last_date"),
                  F.count_distinct("timestamp").alias("dates"))


def monthly_seasonality(df: DataFrame) -> DataFrame:
    """Sums and per-row means of revenue, units and dollar profit per month 1-12, years pooled."""
    g = (with_profit_amount(df).filter(F.col("timestamp").isNotNull())
         .groupBy(F.month("timestamp").alias("month")))
    out = g.agg(
        sum_or_zero(F.col("revenue").cast(EXACT)).alias("revenue_sum"),
        F.avg(F.col("revenue").cast(EXACT)).alias("revenue_mean"),
        sum_or_zero(F.col("units_sold").cast(EXACT)).alias("units_sum"),
        F.avg(F.col("units_sold").cast(EXACT)).alias("units_mean"),
        sum_or_zero(F.col("profit_amount").cast(EXACT)).alias("profit_sum"),
        F.avg(F.col("profit_amount").cast(EXACT)).alias("profit_mean"),
    )
    return out.select("month", *[rounded(F.col(c)).alias(c) for c in out.columns if c != "month"])


def weekday_revenue(df: DataFrame) -> DataFrame:
    """Mean row revenue per weekday (Monday = 0) of the panel dates."""
    return (df.filter(F.col("timestamp").isNotNull())
            .groupBy(day_of_week("timestamp").alias("weekday"))
            .agg(F.avg("revenue").alias("mean_revenue")))


def weekly_revenue(df: DataFrame) -> DataFrame:
    """Total revenue per running week number."""
    return df.groupBy("week").agg(sum_or_zero("revenue").cast("double").alias("revenue"))


def top_groups(df: DataFrame, key: str, k: int = 20, name: str = "rows") -> DataFrame:
    """The ``k`` keys with the most rows, ties by key ascending."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), F.asc(key)).limit(k)


def common_values(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col`` (ties by smaller value), listed by value."""
    top = top_groups(df.filter(F.col(col).isNotNull()), col, k, "n")
    return top.orderBy(col)


def first_distinct(df: DataFrame, key: str, order: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct keys by ``(smallest order value, key)``, ranked from 1."""
    top = df.groupBy(key).agg(F.min(order).alias("_pos")).orderBy("_pos", key).limit(n)
    rank = F.row_number().over(Window.orderBy("_pos", key)).cast("int")
    return top.select(key, rank.alias("rank"))
