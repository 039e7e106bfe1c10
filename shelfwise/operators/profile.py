"""Profiles of a panel: summaries, frequencies, nulls, duplicates, histograms, box plots, correlation.

Each profile is a single aggregation pass (two where a second statistic
depends on the first, as with histogram edges or box-plot whiskers). Wide
statistics are computed in one ``agg`` and turned into one row per column with
``inline`` instead of one job per column.

Quantiles are exact and linearly interpolated, computed by a distributed rank
(``exact_quantiles``) so that no task holds all distinct values of a measure;
``approx_accuracy`` switches to Spark's bounded quantile sketch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import col_of
from shelfwise.session import ensure_checkpoint_dir


QUARTILES = [0.25, 0.5, 0.75]


def _quantiles(c: Column | str, probs: list[float], approx_accuracy: int | None) -> Column:
    arr = F.array(*[F.lit(p) for p in probs])
    if approx_accuracy is None:
        return F.percentile(col_of(c).cast("double"), arr)
    return F.percentile_approx(col_of(c).cast("double"), arr, approx_accuracy)


def exact_quantiles(long: DataFrame, group: str, value: str, probs: list[float], name: str = "q") -> DataFrame:
    """``(group, name)``: exact, linearly interpolated quantiles of ``value`` per group, as an array.

    Same values as Spark's ``percentile`` (rank ``p * (n - 1)`` between its two
    neighbouring sorted values), without holding all distinct values of a
    group in one task:

    1. rows collapse to ``(group, value, weight)``; the partial aggregation
       before the shuffle absorbs any hot value; this table is checkpointed,
       so the range sampling and the ranking read it instead of the input;
    2. the distinct values are range-partitioned on ``(group, value)`` and
       weights are summed in order within each partition; the result is
       checkpointed so every later use sees the same partitions;
    3. the partition totals (one row per partition and group) give each
       partition's offset, hence each value's span of sorted ranks;
    4. the few target ranks (groups x probabilities x 2) are broadcast and
       matched to the value whose span holds them.
    """
    spark = long.sparkSession
    ensure_checkpoint_dir(spark)
    counts = (long.filter(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))).checkpoint()
    ranged = counts.repartitionByRange(group, value).withColumn("_pid", F.spark_partition_id())
    running = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("_w").over(running)).checkpoint()
    sizes = local.groupBy("_pid", group).agg(F.sum("_w").alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumns({"_offset": F.coalesce(F.sum("_n").over(before), F.lit(0)),
                                 "_total": F.sum("_n").over(Window.partitionBy(group))})
    # One row per partition and group: bounded by the partition count, not by the data.
    spans = local.join(F.broadcast(offsets), ["_pid", group]).select(
        group, value, "_total",
        (F.col("_offset") + F.col("_cum") - F.col("_w")).alias("_start"),
        (F.col("_offset") + F.col("_cum")).alias("_end"))
    totals = offsets.select(group, "_total").distinct()
    prob = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "_k int, _p double")
    pos = F.col("_p") * (F.col("_total") - F.lit(1))
    targets = totals.crossJoin(prob).select(
        group, "_k", (pos - F.floor(pos)).alias("_frac"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("_side"), F.floor(pos).cast("long").alias("_rank")),
            F.struct(F.lit(1).alias("_side"), F.ceil(pos).cast("long").alias("_rank")))).alias("_t"))
    targets = targets.select(group, "_k", "_frac", "_t._side", "_t._rank")
    # At most groups x probabilities x 2 target rows.
    hits = spans.join(F.broadcast(targets),
                      (spans[group] == targets[group]) & (F.col("_rank") >= F.col("_start"))
                      & (F.col("_rank") < F.col("_end"))).drop(targets[group])
    picked = hits.groupBy(group, "_k").agg(
        F.first("_frac").alias("_frac"),
        F.max(F.when(F.col("_side") == 0, F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col(value))).alias("_hi"))
    q = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    return (picked.groupBy(group)
            .agg(F.sort_array(F.collect_list(F.struct("_k", q.alias("_q")))).alias("_qs"))
            .select(group, F.col("_qs._q").alias(name)))


def _rows(stats: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one wide row of statistics into one row per struct."""
    return stats.select(F.inline(F.array(*structs)))


def describe_numeric(df: DataFrame, cols: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
        if approx_accuracy is not None:
            aggs.append(_quantiles(v, QUARTILES, approx_accuracy).alias(f"q{i}"))
    stats = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        quartiles = F.col(f"q{i}") if approx_accuracy is not None else F.lit(None).cast("array<double>")
        structs.append(F.struct(
            F.lit(i).alias("_order"), F.lit(c).alias("column"), n.cast("long").alias("count"),
            F.col(f"mean{i}").alias("mean"), F.when(n >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"), quartiles.alias("q"), F.col(f"max{i}").alias("max")))
    out = _rows(stats, structs)
    if approx_accuracy is None:
        quart = exact_quantiles(unpivot_measures(df, {c: F.col(c) for c in cols}), "measure", "v", QUARTILES)
        # One row per described column.
        out = out.drop("q").join(F.broadcast(quart.withColumnRenamed("measure", "column")), "column", "left")
    return out.orderBy("_order").select(
        "column", "count", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def unpivot_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long form ``(column, value)`` of the text columns, nulls dropped."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("cv")).select("cv.column", "cv.value")
    return long.filter(F.col("value").isNotNull())


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per distinct non-null value of each text column: ``(column, value, n)``."""
    return unpivot_text(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (smallest on ties) and its count."""
    spark = df.sparkSession
    counts = value_counts(df, cols)
    per_col = counts.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct(F.col("value"), F.col("n")), F.struct(-F.col("n"), F.col("value"))).alias("top_row"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _order int")
    out = names.join(per_col, "column", "left")
    return out.orderBy("_order").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.col("top_row.value").alias("top"),
        F.col("top_row.n").cast("long").alias("freq"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and null percent (an empty string is not null)."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    structs = [F.struct(
        F.lit(c).alias("column"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
        F.try_divide(F.lit(100.0) * F.col(f"_n{i}"), F.col("_rows")).alias("null_pct"))
        for i, c in enumerate(cols)]
    return _rows(stats, structs)


def missing_map(df: DataFrame, by: str = "week") -> DataFrame:
    """Share of nulls of every other column within each ``by`` group."""
    cols = [c for c in df.columns if c != by]
    per = df.groupBy(by).agg(*[F.avg(F.col(c).isNull().cast("double")).alias(f"_s{i}")
                               for i, c in enumerate(cols)])
    return per.select(by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_s{i}").alias("null_share")) for i, c in enumerate(cols)
    ])))


def duplicate_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows repeating an earlier row in every column, and rows repeating a key (nulls equal).

    Rows are dealt out once, by key: equal rows have equal keys, so both counts come from the same tasks.
    """
    different = df.repartition(*keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    keyed = different.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_different"))
    return keyed.agg(F.coalesce(F.sum(F.col("_rows") - F.col("_different")), F.lit(0)).cast("long").alias("duplicates"),
                     F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("key_repeats"))


def unpivot_measures(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Long form ``(measure, v)`` of numeric expressions, nulls dropped."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("v")) for name, expr in measures.items()
    ])).alias("mv")).select("mv.measure", "mv.v")
    return long.filter(F.col("v").isNotNull())


def histogram(df: DataFrame, measures: dict[str, Column], bins: int = 100) -> DataFrame:
    """Equal-width bins from min to max per measure, the maximum in the last bin; empty bins kept.

    A constant measure is widened by 0.5 on each side.
    """
    long = unpivot_measures(df, measures)
    edges = (long.groupBy("measure").agg(F.min("v").alias("_min"), F.max("v").alias("_max"))
             .select("measure",
                     F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                     F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
             .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins)))
    # One row per measure: small enough to broadcast whatever the data size.
    binned = long.join(F.broadcast(edges), "measure").select(
        "measure",
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = edges.select("measure", "lo", "width",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, measures: dict[str, Column], whisker: float = 1.5,
              approx_accuracy: int | None = None) -> DataFrame:
    """Quartiles, whiskers at ``whisker`` IQRs and the outlier count of each measure."""
    spark = df.sparkSession
    long = unpivot_measures(df, measures)
    if approx_accuracy is None:
        quart = exact_quantiles(long, "measure", "v", QUARTILES)
    else:
        quart = long.groupBy("measure").agg(_quantiles("v", QUARTILES, approx_accuracy).alias("q"))
    quart = quart.select("measure", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    quart = quart.withColumns({
        "_lo": F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1")),
    })
    # One row per measure: broadcast back onto the values.
    stats = long.join(F.broadcast(quart), "measure").groupBy("measure").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers"))
    names = spark.createDataFrame([(m, i) for i, m in enumerate(measures)], "measure string, _order int")
    out = names.join(quart, "measure", "left").join(stats, "measure", "left").orderBy("_order")
    return out.select("measure", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null with fewer than two complete rows or a constant column; computed once
    per unordered pair, so the matrix is exactly symmetric.

    Each row is unfolded into one ``(pair, a, b)`` row per unordered pair with
    both values present, and one grouped aggregation keeps count and centred
    co-moments per pair with Spark's ``regr_*`` aggregates. Whether
    a column is constant is told by its smallest and largest value, as merged
    sums of squares may round to just above zero. The pre-shuffle partial aggregation leaves one row per pair
    per partition, so the shuffle is tiny whatever the input size.
    """
    spark = df.sparkSession
    k = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    unfolded = df.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("pair"), x[i].alias("a"), x[j].alias("b"))
        for p, (i, j) in enumerate(pairs)])))
    stats = (unfolded.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
             .groupBy("pair")
             .agg(F.count(F.lit(1)).alias("n"), F.regr_sxx("b", "a").alias("sxx"),
                  F.regr_syy("b", "a").alias("syy"), F.regr_sxy("b", "a").alias("sxy"),
                  ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varies")))
    slot = {p: s for s, p in enumerate(pairs)}
    cells = spark.createDataFrame(
        [(a * k + b, cols[a], cols[b], slot[(min(a, b), max(a, b))], a == b) for a in range(k) for b in range(k)],
        "_order int, x string, y string, pair int, diagonal boolean")
    valid = (F.col("n") >= 2) & F.col("varies") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(F.col("diagonal"), F.lit(1.0)).otherwise(F.least(
        F.greatest(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))), F.lit(-1.0)), F.lit(1.0)))
    # At most k * (k + 1) / 2 statistic rows, whatever the data size.
    out = cells.join(F.broadcast(stats), "pair", "left")
    return out.orderBy("_order").select("x", "y", F.when(valid, r).alias("corr"))
