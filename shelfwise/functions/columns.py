"""Small null-aware column helpers shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: Column | str, lo: float | Column, hi: float | Column) -> Column:
    """Clip ``c`` into ``[lo, hi]``; a null stays null.

    ``least``/``greatest`` skip nulls, so the null check comes first.
    """
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def profit_amount(unit_price: str = "unit_price", margin_pct: str = "margin_pct",
                  units: str = "units_sold") -> Column:
    """Dollar profit of a panel row: ``profit`` in the raw data is a margin percent."""
    return F.col(unit_price) * F.col(margin_pct) / F.lit(100.0) * F.col(units)


def sum_or_zero(c: Column | str) -> Column:
    """Sum of non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0))


def smallest_first(*cols: str) -> list[Column]:
    """Struct fields that order rows by ``cols`` ascending with nulls after every value.

    For ``min_by``/``max_by`` keys: a null is not the smallest value of a column.
    """
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


# Columns that order rows repeating a week within a store-product series, nulls last.
REPEAT_ORDER = ("units_sold", "unit_price", "unit_cost", "margin_pct", "profit")


def series_window(df: DataFrame) -> Window:
    """One store-product series in week order.

    Rows repeating a week are ordered by the ``REPEAT_ORDER`` columns that
    ``df`` carries, so every series operator sees the same deterministic order.
    """
    ties = [F.col(c).asc_nulls_last() for c in REPEAT_ORDER if c in df.columns]
    return Window.partitionBy("store", "upc").orderBy("week", *ties)
