"""Checks and summaries of logged pricing decisions (one row per run and step)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import clamp
from shelfwise.functions.pricing import PRICE_BOUNDS, decode_action
from shelfwise.session import ensure_checkpoint_dir

# Relative tolerance when a logged price is compared with the recomputed one.
PRICE_TOLERANCE = 1e-6


def decision_consistency(decisions: DataFrame, price_bounds=PRICE_BOUNDS, tol: float = PRICE_TOLERANCE) -> DataFrame:
    """Decode each action and check the logged new price against the guarded price."""
    change = decode_action("action")
    df = decisions.withColumn("change", change)
    df = df.withColumn("expected_price", clamp(F.col("price") * (F.lit(1.0) + F.col("change")), *price_bounds))
    ok = F.abs(F.col("new_price") - F.col("expected_price")) <= F.lit(tol) * F.greatest(
        F.lit(1.0), F.abs(F.col("expected_price")))
    return df.withColumn("consistent", F.coalesce(ok, F.lit(False)))


def run_totals(decisions: DataFrame) -> DataFrame:
    """Per run: its policy and total reward (0 when no reward was logged)."""
    return decisions.groupBy("run_id").agg(
        F.min("policy").alias("policy"),
        F.coalesce(F.sum("reward"), F.lit(0.0)).alias("total_reward"))


def evaluate_runs(decisions: DataFrame) -> DataFrame:
    """Per policy: number of runs and the mean, min and max of their total rewards."""
    return run_totals(decisions).groupBy("policy").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("total_reward").alias("mean_total_reward"),
        F.min("total_reward").alias("min_total_reward"),
        F.max("total_reward").alias("max_total_reward"))


def rank_within(df: DataFrame, group: str, order: str, name: str = "seq") -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group`` by unique ``order``.

    Computed without a window over a whole group: rows are range-partitioned on
    ``(group, order)``, numbered inside each partition, and shifted by the row
    counts of earlier partitions of the same group. The numbered rows are
    checkpointed first so both uses see the same partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(group, order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(order)))
    local = local.checkpoint()
    sizes = local.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = local.join(offsets, ["_pid", group])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_pid", "_local", "_offset")


def trailing_mean(df: DataFrame, group: str, seq: str, value: str, n: int, name: str) -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` before it in ``group``; null before n exist.

    Each row contributes to the n windows that end at it or after it (a fan-out
    of exactly n), which are then summed per window end.
    """
    spread = df.select(group, value, F.explode(F.sequence(F.col(seq), F.col(seq) + F.lit(n - 1))).alias("_end"))
    windows = spread.groupBy(group, "_end").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    out = df.join(windows, (df[group] == windows[group]) & (df[seq] == windows["_end"]), "left").drop(windows[group])
    return out.withColumn(name, F.when(F.col("_cnt") == n, F.col("_sum") / F.lit(n))).drop("_end", "_sum", "_cnt")


def moving_average_profit(decisions: DataFrame, n: int = 20) -> DataFrame:
    """Trailing ``n``-run mean of run reward per policy, runs ordered by id."""
    runs = rank_within(run_totals(decisions), "policy", "run_id")
    out = trailing_mean(runs, "policy", "seq", "total_reward", n, "ma20")
    return out.select("policy", "run_id", "total_reward", "ma20")


def compare_logged_policies(decisions: DataFrame) -> DataFrame:
    """Per policy: steps, logged steps, units, reward, share of up and down moves, mean change."""
    return decisions.groupBy("policy").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count("reward").alias("logged"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum("reward"), F.lit(0.0)).alias("reward"),
        F.avg(F.col("action").isin(3, 4).cast("double")).alias("share_up"),
        F.avg(F.col("action").isin(0, 1).cast("double")).alias("share_down"),
        F.avg(F.try_divide(F.col("new_price"), F.col("price")) - F.lit(1.0)).alias("mean_price_change"))
