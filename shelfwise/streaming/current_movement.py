"""One current record per store, product and week, kept from export files in whatever order they arrive.

The record in the file with the highest ``file_id`` counts, and within a file the one furthest
down. It counts as a whole: its nulls do not fall back to earlier values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.tables import MOVEMENT
from shelfwise.sources.text_files import exported_rows
from shelfwise.streaming.part_table import PartTable

KEY = ["store", "upc", "week"]
VALUES = ["move", "qty", "price", "sale", "profit", "ok"]
PLACE = ["file_id", "line_number"]
COLUMNS = ("store bigint, upc bigint, week bigint, move bigint, qty bigint, price double, sale string, profit double, ok int, "
           "file_id bigint, line_number int, records bigint")


def current_table(spark: SparkSession, root: str) -> PartTable:
    return PartTable(spark, f"{root}/current", COLUMNS, "week")


def latest_records(records: DataFrame) -> DataFrame:
    """The latest of the ``records`` of each key, and how many there were."""
    latest = F.max_by(F.struct(*VALUES, *PLACE), F.struct(*PLACE)).alias("r")
    return records.groupBy(*KEY).agg(latest, F.sum("records").alias("records")).select(*KEY, "r.*", "records")


def arrived_records(exports: DataFrame) -> DataFrame:
    """Movement records of export files; those without a full key are left out."""
    return exported_rows(exports, "movement", MOVEMENT).dropna(subset=KEY).withColumn("records", F.lit(1).cast("bigint"))


def update_current(current: PartTable, exports: DataFrame, batch: int) -> None:
    """Bring the current records up to date with one batch of export files; only their weeks are read and rewritten."""
    if current.applied(batch):
        return
    arrived = latest_records(arrived_records(exports)).persist()
    # At most one row per calendar week.
    weeks = arrived.select("week").distinct()
    earlier = current.read().join(F.broadcast(weeks), "week", "left_semi")
    current.replace(latest_records(earlier.unionByName(arrived)), weeks.withColumnRenamed("week", "part"), batch)
    arrived.unpersist()


def start_current_movement(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table in ``root`` current with a stream of exports; a restart goes on where the last run stopped."""
    current = current_table(stream.sparkSession, root)
    return (stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
            .foreachBatch(lambda exports, batch: update_current(current, exports, batch))
            .trigger(**(trigger or {"availableNow": True})).start())
