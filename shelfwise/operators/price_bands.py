"""Price bands of each brand over trailing weeks, from one mergeable quantile sketch per brand and week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_WEEKS = 52
SHARES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Sketch size: its rank error stays far below a thousandth of the rows, also after merging.
SKETCH_SIZE = 16_384


def weekly_summaries(panel: DataFrame) -> DataFrame:
    """``brand, week, rows, prices``: the number of rows and a sketch of their unit prices."""
    return panel.groupBy("brand", "week").agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double("unit_price", SKETCH_SIZE).alias("prices"))


def trailing_bands(summaries: DataFrame, span: int = SPAN_WEEKS) -> DataFrame:
    """Number of rows and price quantiles of each brand over each week that it has and the ``span - 1`` weeks before.

    Every summary is sent to the weeks it counts for, at most ``span``, so later weeks don't change a row.
    """
    sent = summaries.select("brand", "rows", "prices", F.explode(F.sequence(F.col("week"), F.col("week") + span - 1)).alias("week"))
    merged = (sent.join(summaries.select("brand", "week"), ["brand", "week"], "left_semi").groupBy("brand", "week")
              .agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices")))
    found = F.kll_sketch_get_quantile_double("prices", F.array(*[F.lit(share) for share in SHARES.values()]))
    return merged.select("brand", "week", "rows", found.alias("q")).select("brand", "week", "rows", *[F.col("q")[i].alias(name) for i, name in enumerate(SHARES)])
