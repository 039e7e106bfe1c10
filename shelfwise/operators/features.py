"""Demand-model features of panel rows: series lags and rolling stats, relative prices,
calendar fields and flags, category codes, imputation and the fixed-width feature vector.

Series features share one window specification (``series_window``: ``(store,
upc)`` in week order, repeated weeks broken by units, price, cost and margin),
so Spark sorts each series once for all of them. "One week earlier" means one *row* earlier: gaps of missing weeks are
skipped over, as the series are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import series_window
from shelfwise.functions.dates import calendar_columns, has_text, is_month_end, is_month_start

# The demand model's 31 inputs, in the order models take them by position.
MODEL_FEATURES = [
    "lag_units_1w", "lag_units_2w", "lag_units_3w", "lag_units_4w",
    "rolling_mean_4w", "rolling_std_4w", "rolling_mean_8w", "rolling_std_8w",
    "rolling_mean_12w", "rolling_std_12w", "unit_price", "discount_depth",
    "price_change", "price_vs_ref_ratio", "ref_price", "promo_flag",
    "promo_code_encoded", "month", "quarter", "weekofyr", "is_month_start",
    "is_month_end", "has_special_event", "temp_mean", "temp_max", "precip_sum",
    "weather_missing_flag", "cpi_bev", "brand_encoded", "margin_pct", "store",
]

# Columns an uploaded backtest table must carry.
REQUIRED_UPLOAD_COLUMNS = ["upc", "week_x", "unit_price"]

# Week up to which rows count as training data for learned encodings and means.
TRAIN_LAST_WEEK = 300

LAGS = (1, 2, 3, 4)
ROLLING_SIZES = (4, 8, 12)


def lag_features(df: DataFrame, lags=LAGS, col: str = "units_sold") -> DataFrame:
    """``lag_units_kw``: ``col`` k rows earlier in the series, null when there is none."""
    w = series_window(df)
    return df.withColumns({f"lag_units_{k}w": F.lag(col, k).over(w) for k in lags})


def rolling_features(df: DataFrame, sizes=ROLLING_SIZES, col: str = "units_sold") -> DataFrame:
    """Mean and sample std of ``col`` over up to n rows before each row (the row itself excluded)."""
    w = series_window(df)
    out = {}
    for n in sizes:
        frame = w.rowsBetween(-n, -1)
        out[f"rolling_mean_{n}w"] = F.avg(F.col(col).cast("double")).over(frame)
        out[f"rolling_std_{n}w"] = F.stddev_samp(F.col(col).cast("double")).over(frame)
    return df.withColumns(out)


def price_change(df: DataFrame, price: str = "unit_price", window: Window | None = None) -> DataFrame:
    """Fractional change of ``price`` from the previous row of the series; 0 on the first row."""
    w = window or series_window(df)
    prev = F.lag(price, 1).over(w)
    return df.withColumn("price_change", F.when(prev.isNull(), F.lit(0.0))
                         .otherwise(F.try_divide(F.col(price), prev) - F.lit(1.0)))


def relative_price_features(df: DataFrame) -> DataFrame:
    """Real price over the cross-store reference, and the implied discount depth."""
    ratio = F.when(F.col("ref_price") != 0, F.try_divide(F.col("price_real"), F.col("ref_price")))
    return df.withColumn("price_vs_ref_ratio", ratio).withColumn(
        "discount_depth", F.when(F.col("price_vs_ref_ratio").isNotNull(),
                                 F.greatest(F.lit(0.0), F.lit(1.0) - F.col("price_vs_ref_ratio"))))


def calendar_features(df: DataFrame, date_col: str = "timestamp") -> DataFrame:
    return df.withColumns({k: v for k, v in calendar_columns(date_col).items()})


def calendar_flags(calendar: DataFrame) -> DataFrame:
    """Per calendar week: month-start and month-end flags of its first day, and an event flag."""
    return calendar.select(
        "week", "start",
        is_month_start("start").alias("is_month_start"),
        is_month_end("start").alias("is_month_end"),
        has_text("special_events").alias("has_special_event"))


def category_vocabularies(train: DataFrame, cols: list[str]) -> DataFrame:
    """One row: per column, its distinct non-null training values sorted in ascending binary order.

    One aggregation pass for all columns; each partition pre-aggregates its
    value set, so only the vocabularies (brand names from a fixed list, deal
    codes) travel, never the rows.
    """
    return train.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(f"_vocab_{c}") for c in cols])


def encode_categories(df: DataFrame, train: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``<col>_encoded`` integer codes learned on ``train`` for each text column.

    A value's code is its 0-based position in the sorted training vocabulary;
    unseen values and nulls share the next code. The one-row vocabulary table
    is broadcast, so rows are never shuffled by category (a hot category would
    otherwise land in one task) and no job runs ahead of the query.
    """
    vocab = category_vocabularies(train, cols)
    out = df.crossJoin(F.broadcast(vocab))
    codes = {}
    for c in cols:
        v = F.col(f"_vocab_{c}")
        pos = F.array_position(v, F.col(c))
        codes[f"{c}_encoded"] = F.when(pos > 0, pos - 1).otherwise(F.size(v)).cast("int")
    return out.withColumns(codes).drop(*[f"_vocab_{c}" for c in cols])


def training_means(train: DataFrame, cols: list[str], available: list[str] | None = None) -> DataFrame:
    """One row of training means; 0 for a column with no training value or absent from training."""
    present = set(available if available is not None else train.columns)
    aggs = [F.coalesce(F.avg(F.col(c).cast("double")), F.lit(0.0)).alias(f"_mean_{c}") if c in present
            else F.lit(0.0).alias(f"_mean_{c}") for c in cols]
    return train.agg(*aggs)


def impute_means(df: DataFrame, train: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls in ``cols`` with their training means (or 0); other values are unchanged."""
    means = training_means(train, cols)
    # One row of means: a proven size bound, so it is broadcast.
    out = df.crossJoin(F.broadcast(means))
    return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}")) for c in cols}) \
              .drop(*[f"_mean_{c}" for c in cols])


def conform_features(df: DataFrame, required=REQUIRED_UPLOAD_COLUMNS, features=MODEL_FEATURES,
                     aliases: dict[str, str] | None = None) -> DataFrame:
    """Check an uploaded table for required columns; add absent features as null doubles.

    ``aliases`` maps accepted alternative names onto required ones (``week`` for ``week_x``).
    """
    aliases = aliases if aliases is not None else {"week": "week_x"}
    for alt, name in aliases.items():
        if name not in df.columns and alt in df.columns:
            df = df.withColumnRenamed(alt, name)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"upload lacks required columns: {missing}")
    absent = {c: F.lit(None).cast("double") for c in features if c not in df.columns}
    return df.withColumns(absent) if absent else df


def finite_or_zero(c: Column) -> Column:
    """Null, NaN and infinite values become 0: only a finite number less itself is 0."""
    d = c.cast("double")
    return F.when(d - d == 0, d).otherwise(F.lit(0.0))


def feature_vector(df: DataFrame, features=MODEL_FEATURES, width: int | None = None,
                   name: str = "features") -> DataFrame:
    """Add ``name``: the features as ``array<double>`` in order, non-finite as 0.

    ``width`` zero-pads or cuts the array to a model's input size.
    """
    arr = F.array(*[finite_or_zero(F.col(c)) for c in features])
    if width is not None:
        n = len(features)
        if width > n:
            arr = F.concat(arr, F.array_repeat(F.lit(0.0), width - n))
        elif width < n:
            arr = F.slice(arr, 1, width)
    return df.withColumn(name, arr)
