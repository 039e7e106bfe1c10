"""What deals bring: promotions as runs of deal weeks, against the usual sales of the same product and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import profit_amount
from shelfwise.operators.clean import has_deal

BASELINE_ROWS = 8


def one_row_per_week(panel: DataFrame) -> DataFrame:
    """Of rows that share store, product and week, the one with the smallest units, price, deal code and margin, nulls first."""
    smallest = F.min(F.struct("units_sold", "unit_price", "sale", "profit", "margin_pct")).alias("r")
    return panel.groupBy("store", "upc", "week").agg(smallest).select("store", "upc", "week", "r.*")


def promotion_lift(panel: DataFrame, baseline_rows: int = BASELINE_ROWS) -> DataFrame:
    """One row per promotion: its units and dollar profit, and how much of both goes beyond the baseline.

    A promotion is a longest run of rows on deal in a store-product series; missing weeks and new
    deal codes don't end it. Its baseline are the nearest ``baseline_rows`` earlier rows without a
    deal. Those end right before the promotion, so each such row carries the means up to itself
    and the promotion takes them from the row before it.
    """
    rows = one_row_per_week(panel.where(F.col("units_sold").isNotNull())).withColumns(
        {"deal": F.coalesce(has_deal(), F.lit(False)), "amount": profit_amount()})
    kind = Window.partitionBy("store", "upc", "deal").orderBy("week")
    series = Window.partitionBy("store", "upc").orderBy("week")
    recent = kind.rowsBetween(1 - baseline_rows, 0)
    rows = rows.withColumns({"usual_units": F.avg(F.col("units_sold").cast("double")).over(recent), "usual_amount": F.avg("amount").over(recent),
                             "in_kind": F.row_number().over(kind)})
    rows = rows.withColumns({"before_units": F.lag("usual_units").over(series), "before_amount": F.lag("usual_amount").over(series),
                             # Constant along a run of rows of one kind, and another number in each run.
                             "run": F.row_number().over(series) - F.col("in_kind")})
    first = lambda name: F.min_by(name, "week")
    deals = rows.where("deal").groupBy("store", "upc", "run").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count(F.lit(1)).alias("weeks"),
        F.sum("units_sold").alias("units"), F.sum("amount").alias("profit_amount"), F.nullif(F.count("amount"), F.lit(0)).alias("known"),
        first("before_units").alias("usual_units"), first("before_amount").alias("usual_amount"))
    return deals.select("store", "upc", "first_week", "last_week", "weeks", "units", "profit_amount",
                        (F.col("units") - F.col("weeks") * F.col("usual_units")).alias("extra_units"),
                        (F.col("profit_amount") - F.col("known") * F.col("usual_amount")).alias("extra_profit"))
