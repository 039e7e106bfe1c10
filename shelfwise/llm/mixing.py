"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Among all rates that
give every group its target number of words, entropy balancing takes those closest to one
(least relative entropy, weighted by words). They are exponentials of one multiplier per
group, and the multipliers maximise a smooth concave dual, found by Newton's method over
per-cell sums. Rates then become whole copies. The few longest documents of a group are rounded
first, each so that the others can still make up for it. Any other document is rounded up if
its hash falls below a per-group cut that meets what is left of the target. Then single documents
are switched until no switch brings a group closer to its target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_table_path, write_table

CELLS = 1 << 14  # hash cells per group when the cut is sought
NEWTON_STEPS = 12  # between two looks at the remaining error
LONG = 1 / 256  # share of its group's words from which a document is long; at most 256 a group can be
SWITCHES = 16  # documents switched per group between two looks at what is missing


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: DataFrame, group: str, weights: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """Targets for groups that share ``share`` of all words by weight, none above ``cap`` times its own size.

    ``sizes`` has one row per group with ``size``. Groups are weighted in order of their name, null last, by
    ``weights``, repeated as needed. What a capped group cannot take goes to the others by weight: with groups
    ordered by the level at which each is full, the common level follows from running sums.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(everything.orderBy(F.col(group).asc_nulls_last())) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double")
    by_level = everything.orderBy(F.col("size") / F.col("weight"), F.col(group).asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(F.col("size") * cap).over(before), F.lit(0.0))
    level = (F.sum("size").over(everything) * share - full) / F.sum("weight").over(
        by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("target", F.least(F.col("size") * cap, F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "level"))


def balanced_rates(cells: DataFrame, targets: dict[str, Column], tolerance: float = 1e-9, most_looks: int = 20) -> DataFrame:
    """``cells`` with ``rate``: the factor for the ``size`` words of each cell that meets all targets.

    ``cells`` has one row per combination of the grouping columns; ``targets`` maps each of these columns to the
    column that holds its group's target. For one grouping the Hessian of the dual is diagonal, so a Newton step
    adds ``(target - reached) / reached`` to the group's multiplier; several groupings take turns. Groups without
    words keep rate 1, groups with target 0 get rate 0.
    """
    log_rate = F.col("log_rate")
    cells = cells.withColumn("log_rate", F.lit(0.0))
    for _ in range(most_looks):
        errors = []
        for _ in range(NEWTON_STEPS):
            for group, target in targets.items():
                reached = F.sum(F.col("size") * F.exp(log_rate)).over(Window.partitionBy(group))
                step = F.when((reached > 0) & (target > 0), (target - reached) / F.nullif(reached, F.lit(0.0)))
                cells = cells.withColumn("log_rate", log_rate + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.coalesce(step, F.lit(0.0)))))
        for group, target in targets.items():
            reached = F.sum(F.col("size") * F.exp(log_rate)).over(Window.partitionBy(group))
            errors.append(F.when((target > 0) & (F.col("size") > 0), F.abs(reached / F.nullif(target, F.lit(0.0)) - 1)).otherwise(0.0))
        cells = cells.withColumn("error", F.greatest(F.lit(0.0), *errors))
        cells = write_table(cells, new_table_path(cells.sparkSession, "balance"))
        if (cells.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
            break
        cells = cells.drop("error")
    else:
        raise RuntimeError("no rates were found that meet all targets")
    empty = reduce(lambda a, b: a | b, [t <= 0 for t in targets.values()])
    rate = F.when((F.col("size") > 0) & empty, 0.0).otherwise(F.round(F.exp("log_rate"), 9))
    return cells.withColumn("rate", rate).drop("log_rate", "error")


def spot() -> Column:
    """A document's hash, from its id alone; a null id has one too."""
    return F.xxhash64(F.lit("mix"), "doc_id")


def cell_of(spot: Column) -> Column:
    return F.floor(F.shiftrightunsigned(spot, 11) / float(1 << 53) * CELLS)


def copies(plan: str = "plan") -> Column:
    """Whole copies of a document under its group's plan."""
    rate, fraction = F.col(f"{plan}.rate"), F.col(f"{plan}.rate") - F.floor(f"{plan}.rate")
    up = (fraction > 0) & (cell_of(spot()) < F.col(f"{plan}.cut"))
    switched = F.array_contains(f"{plan}.switched", spot())
    return (F.floor(rate) + F.when(up != switched, 1).otherwise(0)).cast("int")


def round_longest(longest: Column, needed: Column, size: Column, fraction: Column) -> Column:
    """Which of the ``longest`` documents (``words, spot``, in this order) are rounded up, and their words: ``up, taken``.

    Of its ``size`` words the group needs ``needed`` once more. Each choice leaves a rest that the documents after it can still fill;
    where both do, the words taken so far stay close to ``fraction`` of the words seen so far.
    """
    start = F.struct(F.array().cast("array<bigint>").alias("up"), F.lit(0).cast("bigint").alias("taken"), F.lit(0).cast("bigint").alias("seen"))

    def decide(so_far: Column, document: Column) -> Column:
        words, rest = document["words"], needed - so_far["taken"]
        seen = so_far["seen"] + words
        too_much, too_little = F.greatest(words - rest, F.lit(0.0)), F.greatest(rest - (size - seen), F.lit(0.0))
        take = F.when(too_much == too_little, fraction * seen - so_far["taken"] > words / 2).otherwise(too_much < too_little)
        return F.struct(F.when(take, F.array_append(so_far["up"], document["spot"])).otherwise(so_far["up"]).alias("up"),
                        (so_far["taken"] + F.when(take, words).otherwise(0)).alias("taken"), seen.alias("seen"))

    return F.aggregate(longest, start, decide)


def switch_closer(candidates: Column, missing: Column) -> Column:
    """Up to ``SWITCHES`` of the ``candidates`` (``change, spot``), each the one that then brings ``missing`` closest to 0."""
    start = F.struct(F.array().cast("array<bigint>").alias("spots"), missing.cast("double").alias("missing"))

    def decide(so_far: Column, _: Column) -> Column:
        fresh = F.filter(candidates, lambda d: ~F.array_contains(so_far["spots"], d["spot"]))
        best = F.array_min(F.transform(fresh, lambda d: F.struct(
            F.abs(so_far["missing"] - d["change"]).alias("error"), d["spot"].alias("spot"), d["change"].alias("change"))))
        after = F.transform(F.array(best), lambda x: F.when(x["error"] < F.abs(so_far["missing"]), F.struct(
            F.array_append(so_far["spots"], x["spot"]).alias("spots"), (so_far["missing"] - x["change"]).alias("missing"))).otherwise(so_far))
        return after[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWITCHES)), start, decide)["spots"]


def mixing_plan(sized: DataFrame, group: str, plan: DataFrame) -> DataFrame:
    """``plan`` (a row per group: ``size``, ``target``, ``rate``) with ``cut`` and ``switched``, which fix every rounding.

    ``sized`` has one row with ``doc_id``, ``group`` and ``words`` for each document.
    """
    spark = sized.sparkSession
    same_group = F.col(group).eqNullSafe(F.col("_group"))
    fraction, needed = F.col("rate") - F.floor("rate"), F.col("target") - F.floor("rate") * F.col("size")
    document = F.struct("words", spot().alias("spot"))
    cells = with_plan(sized, group, plan).groupBy(F.col(group).alias("_group"), cell_of(spot()).alias("cell")).agg(
        F.sum(F.when(F.col("words") < F.col("plan.size") * LONG, F.col("words")).otherwise(0)).alias("words"),
        F.collect_list(F.when((F.col("words") > 0) & (F.col("words") >= F.col("plan.size") * LONG), document)).alias("longest"))
    cells = write_table(cells, new_table_path(spark, "mixing_cells"))
    longest = cells.groupBy("_group").agg(F.sort_array(F.flatten(F.collect_list("longest")), asc=False).alias("longest"))
    plan = plan.join(longest, same_group, "left").drop("_group").withColumn("rounded", round_longest(F.col("longest"), needed, F.col("size"), fraction))
    plan = write_table(plan, new_table_path(spark, "mixing_plan"))

    so_far = F.sum("words").over(Window.partitionBy("_group").orderBy("cell"))
    cuts = (cells.select("_group", "cell", so_far.alias("so_far"))
            .join(F.broadcast(plan.select(F.col(group).alias("_key"), (needed - F.col("rounded.taken")).alias("needed"))), F.col("_group").eqNullSafe(F.col("_key")))
            .groupBy("_group").agg(F.coalesce(F.max(F.when(F.col("so_far") <= F.col("needed"), F.col("cell") + 1)), F.lit(0)).alias("cut")))
    plan = plan.join(cuts, same_group, "left").drop("_group")
    # A long document is switched where its hash would round it the other way.
    below = F.filter("longest", lambda d: cell_of(d["spot"]) < F.col("cut"))
    below = F.when(fraction > 0, F.transform(below, lambda d: d["spot"])).otherwise(F.array().cast("array<bigint>"))
    plan = plan.withColumn("switched", either(below, F.col("rounded.up"))).drop("longest", "rounded")
    plan = write_table(plan, new_table_path(spark, "mixing_plan"))

    while True:
        # One more copy of a document rounded down, or one less of one rounded up; one document of each length is looked at.
        change = F.when(copies() > F.floor("plan.rate"), -F.col("words")).otherwise(F.col("words"))
        may = (F.col("plan.rate") > F.floor("plan.rate")) & (F.col("words") > 0)
        lengths = with_plan(sized, group, plan).groupBy(F.col(group).alias("_group"), "words", change.alias("change")).agg(
            F.sum(copies() * F.col("words")).alias("taken"), F.min(F.when(may, spot())).alias("spot"))
        candidates = lengths.groupBy("_group").agg(F.sum("taken").alias("taken"), F.collect_list(
            F.when(F.col("spot").isNotNull(), F.struct("change", "spot"))).alias("candidates"))
        plan = plan.join(candidates, same_group, "left").withColumn("changed", switch_closer(F.col("candidates"), F.col("target") - F.col("taken")))
        plan = write_table(plan.withColumn("switched", either(F.col("switched"), F.col("changed"))).drop("_group", "taken", "candidates"),
                           new_table_path(spark, "mixing_plan"))
        settled = plan.where(F.size("changed") > 0).isEmpty()
        plan = plan.drop("changed")
        if settled:
            return plan


def either(a: Column, b: Column) -> Column:
    """What is in one of two arrays but not in both."""
    return F.array_union(F.array_except(a, b), F.array_except(b, a))


def with_plan(documents: DataFrame, group: str, plan: DataFrame) -> DataFrame:
    """Documents with their group's plan as struct ``plan``; a null group is a group of its own."""
    table = plan.select(F.col(group).alias("_key"), F.struct(*plan.columns).alias("plan"))
    return documents.join(table, F.col(group).eqNullSafe(F.col("_key"))).drop("_key")


def mix_documents(documents: DataFrame, group: str = "source", weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                  cap: float = 2.0) -> DataFrame:
    """``documents`` with ``words``, the struct ``plan`` of their group and ``copies``, how often the mix takes them.

    Groups share ``share`` of all words by ``weights``, none above ``cap`` times its own words. No document is
    taken more than ``cap`` times, rounded up. Null and empty texts have no words: they are taken like the others of
    their group but count for nothing. Rows that repeat a ``doc_id`` are taken alike. Reruns agree.
    """
    documents = documents.withColumn("words", word_count(F.col("text")))
    sized = write_table(documents.groupBy("doc_id", group).agg(F.sum("words").alias("words")), new_table_path(documents.sparkSession, "document_sizes"))
    sizes = sized.groupBy(group).agg(F.sum("words").cast("double").alias("size"))
    plan = mixing_plan(sized, group, balanced_rates(capped_targets(sizes, group, weights, share, cap), {group: F.col("target")}))
    return with_plan(documents, group, plan).withColumn("copies", copies())
