"""Intermediate tables of a job: written to shared storage, removed once nothing reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_table_path, write_table


class Scratch:
    """Writes intermediate tables and removes only those it wrote itself."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """The table as written, replacing an earlier one of that name, which is removed after the write."""
        path = new_table_path(self.spark, name)
        table = write_table(df, path)
        self.remove(name)
        self.paths[name] = path
        return table

    def remove(self, *names: str) -> None:
        for name in names:
            if path := self.paths.pop(name, None):
                place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
