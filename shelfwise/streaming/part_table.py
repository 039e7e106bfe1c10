"""Tables kept up to date batch by batch, of which each batch rewrites only the parts it changes.

A part is all rows with the same value of one whole-number column, such as the week. A batch
writes its parts under a new version and then adds one file to the log, which says for each part
which version holds its rows. Until that file is there nothing has changed for readers, and a
batch that is repeated after it is known and skipped, so no batch counts twice. Older versions
stay on disk; those that the log no longer names can be deleted when no reader is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import path_exists

LOG = "batch bigint, part bigint, version string"


class PartTable:
    def __init__(self, spark: SparkSession, root: str, columns: str, key: str):
        """The table in folder ``root`` with ``columns`` (a DDL text), in parts by column ``key``."""
        self.spark, self.data, self.log, self.key = spark, f"{root}/rows", f"{root}/log", key
        self.schema = spark.createDataFrame([], columns).schema

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(self.log) if path_exists(self.spark, self.log) else self.spark.createDataFrame([], LOG)

    def applied(self, batch: int) -> bool:
        """Whether the log already has this batch."""
        return not self._entries().where(F.col("batch") == batch).isEmpty()

    def read(self) -> DataFrame:
        """The current rows."""
        if not path_exists(self.spark, self.data):
            return self.spark.createDataFrame([], self.schema)
        current = self._entries().where("part is not null").groupBy("part").agg(F.max_by("version", "batch").alias("version"))
        # As many rows as there are parts: this tells the scan which folders to read.
        stored = self.spark.read.schema(T.StructType([*self.schema, T.StructField("version", T.StringType())])).parquet(self.data)
        return (stored.join(F.broadcast(current.withColumnRenamed("part", self.key)), [self.key, "version"], "left_semi")
                .select(*self.schema.names))

    def replace(self, rows: DataFrame, parts: DataFrame, batch: int) -> None:
        """Let ``rows`` take the place of all rows of ``parts`` (one column ``part``); a part without rows becomes empty."""
        version = f"v{uuid.uuid4().hex}"
        rows.select(*self.schema.names).hint("rebalance", self.key).write.partitionBy(self.key).parquet(f"{self.data}/version={version}")
        entries = parts.select(F.lit(batch).cast("bigint").alias("batch"), F.col("part").cast("bigint"), F.lit(version).alias("version"))
        done = self.spark.range(1).select(F.lit(batch).cast("bigint").alias("batch"), F.lit(None).cast("bigint").alias("part"), F.lit(version).alias("version"))
        # One file, so that it appears as a whole; it has a row per changed part.
        entries.union(done).coalesce(1).write.mode("append").parquet(self.log)
