"""Calendar expressions on panel dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import col_of


def period_start(date: Column | str, unit: str) -> Column:
    """First day of the period holding ``date``: ``week`` gives the Monday, ``month`` the 1st."""
    return F.trunc(col_of(date), unit)


def day_of_week(date: Column | str) -> Column:
    """Weekday with Monday = 0 to Sunday = 6."""
    return F.weekday(col_of(date))


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Year, month, quarter, weekday (Monday = 0) and ISO week of ``date``."""
    d = col_of(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": day_of_week(d),
        "week_of_year": F.weekofyear(d),
    }


def is_month_start(date: Column | str) -> Column:
    return (F.dayofmonth(col_of(date)) == 1).cast("int")


def is_month_end(date: Column | str) -> Column:
    d = col_of(date)
    return (d == F.last_day(d)).cast("int")


def has_text(c: Column | str) -> Column:
    """1 when the text is neither null nor empty, else 0."""
    c = col_of(c)
    return F.when(c.isNotNull() & (c != F.lit("")), 1).otherwise(0)
