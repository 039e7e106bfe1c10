"""The enriched panel kept up to date as export files arrive.

All that a product's panel rows depend on are its own current records, its product lines, the
calendar, index and weather, and the price bounds of the cleaning. So a batch recomputes the
products that it has records or lines of, and those with prices that moved in or out of the
bounds, and rewrites only the weeks whose rows then differ from the stored ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import clean, enrich
from shelfwise.sources.tables import PRODUCTS
from shelfwise.sources.text_files import exported_rows
from shelfwise.streaming.current_movement import arrived_records, current_table, update_current
from shelfwise.streaming.part_table import PartTable

PANEL = ("store bigint, week bigint, upc bigint, brand string, pack string, unit_price double, unit_cost double, margin_pct double, "
         "units_sold bigint, revenue double, promo_flag int, promo_code string, profit double, timestamp date, panel_week date, month int, "
         "weekofyr int, cpi_bev double, price_real double, cost_real double, temp_mean double, temp_max double, precip_sum double, "
         "weather_missing_flag int, lag_units_1w bigint, ref_price double")


@dataclass
class SideTables:
    """What the panel is enriched with."""

    calendar: DataFrame
    index_responses: DataFrame
    daily_weather: DataFrame


class StoredPanel:
    """The panel in folder ``root``, with the records, product lines and price bounds it was made from."""

    def __init__(self, spark: SparkSession, root: str, sides: SideTables):
        self.sides = sides
        self.current = current_table(spark, root)
        self.products = PartTable(spark, f"{root}/products", "upc bigint, com_code bigint, descrip string, size string, case_pack bigint, batch bigint", "batch")
        self.bounds = PartTable(spark, f"{root}/bounds", "lower_bound double, upper_bound double, batch bigint", "batch")
        self.panel = PartTable(spark, f"{root}/panel", PANEL, "week")

    def read(self) -> DataFrame:
        return self.panel.read()

    def update(self, exports: DataFrame, batch: int) -> None:
        """Bring the panel up to date with a batch of export files. A batch can be repeated after a failure at any point."""
        if self.panel.applied(batch):
            return
        spark = exports.sparkSession
        part = spark.range(1).select(F.lit(batch).cast("bigint").alias("part"))
        lines = exported_rows(exports, "products", PRODUCTS)
        update_current(self.current, exports, batch)
        if not self.products.applied(batch):
            self.products.replace(lines.withColumn("batch", F.lit(batch).cast("bigint")), part, batch)
        priced = clean.pre_trim_panel(self.current.read(), self.products.read())
        if not self.bounds.applied(batch):
            self.bounds.replace(clean.quantile_bounds(priced).withColumn("batch", F.lit(batch).cast("bigint")), part, batch)

        bounds = self.bounds.read()
        now = bounds.where(F.col("batch") == batch).select("lower_bound", "upper_bound")
        before = bounds.where(F.col("batch") < batch).orderBy(F.desc("batch")).limit(1).select(
            F.col("lower_bound").alias("old_lower"), F.col("upper_bound").alias("old_upper"))
        price, inside = F.col("unit_price"), lambda low, high: F.coalesce(F.col("unit_price").between(F.col(low), F.col(high)), F.lit(False))
        crossed = priced.join(F.broadcast(now)).join(F.broadcast(before)).where(
            price.isNotNull() & (inside("lower_bound", "upper_bound") != inside("old_lower", "old_upper")))
        touched = (arrived_records(exports).select("upc").union(lines.select("upc")).union(crossed.select("upc"))
                   .where("upc is not null").distinct().persist())

        rows = priced.join(touched, "upc", "left_semi").join(F.broadcast(now)).where(inside("lower_bound", "upper_bound"))
        fresh = enrich.enriched_panel(enrich.join_calendar(rows.select(*clean.PANEL_COLUMNS), self.sides.calendar),
                                      self.sides.index_responses, self.sides.daily_weather).persist()
        stored = self.panel.read()
        old = stored.join(touched, "upc", "left_semi")
        weeks = differing_weeks(old, fresh).persist()
        kept = stored.join(touched, "upc", "left_anti").unionByName(fresh).join(F.broadcast(weeks), "week", "left_semi")
        self.panel.replace(kept, weeks.withColumnRenamed("week", "part"), batch)
        for held in (touched, fresh, weeks):
            held.unpersist()


def differing_weeks(old: DataFrame, new: DataFrame) -> DataFrame:
    """The weeks in which two tables don't have the same rows equally often."""
    def digests(rows: DataFrame, sign: int) -> DataFrame:
        names = [name for name in old.columns if name != "week"]
        return rows.select("week", F.xxhash64(*names).alias("digest"), F.lit(sign).alias("times"))

    balance = digests(old, -1).union(digests(new, 1)).groupBy("week", "digest").agg(F.sum("times").alias("times"))
    return balance.where("times != 0").select("week").distinct()
