"""Picking rows of the panel as the pricing jobs walk it: one row per product and week,
each product's latest state, and chosen products from a start week.

Row choices are grouped ``min_by`` aggregates instead of ``row_number``
windows: partial aggregation keeps one candidate per group and task before
the shuffle, so a heavily sold product or store never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import smallest_first

SERIES_COLUMNS = ["upc", "week", "store", "unit_price", "unit_cost", "margin_pct", "units_sold"]


def product_week_series(panel: DataFrame) -> DataFrame:
    """One row per ``(upc, week)``: the lowest store's row, then the smallest units and unit price."""
    rest = ["store", "unit_price", "unit_cost", "margin_pct", "units_sold"]
    key = F.struct(*smallest_first("store", "units_sold", "unit_price", "unit_cost", "margin_pct"))
    picked = panel.groupBy("upc", "week").agg(F.min_by(F.struct(*rest), key).alias("r"))
    return picked.select("upc", "week", *[F.col(f"r.{c}").alias(c) for c in rest])


def latest_state(panel: DataFrame, extra: tuple[str, ...] = ("promo_code",)) -> DataFrame:
    """Each product's most recent row: latest week, then lowest store, smallest units and price."""
    rest = ["week", "store", "unit_price", "unit_cost", "margin_pct", "units_sold", *extra]
    key = F.struct(-F.col("week"), *smallest_first("store", "units_sold", "unit_price", "unit_cost", "margin_pct"))
    picked = panel.groupBy("upc").agg(F.min_by(F.struct(*rest), key).alias("r"))
    return picked.select("upc", *[F.col(f"r.{c}").alias(c) for c in rest])


def select_series(series: DataFrame, products: DataFrame, start_week: int | None = None) -> DataFrame:
    """Rows of the chosen products from ``start_week`` on; a product lacking it keeps all rows."""
    chosen = series.join(products.select("upc").distinct(), "upc", "left_semi")
    if start_week is None:
        return chosen
    has_start = F.max((F.col("week") == start_week).cast("int")).over(Window.partitionBy("upc"))
    chosen = chosen.withColumn("_has_start", has_start == 1)
    return chosen.filter(~F.col("_has_start") | (F.col("week") >= start_week)).drop("_has_start")
