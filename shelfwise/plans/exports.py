"""Jobs over the store system's CSV exports, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import clean
from shelfwise.session import new_table_path, write_table
from shelfwise.sources.tables import MOVEMENT, PRODUCTS, read_table, read_table_stream
from shelfwise.sources.text_files import exported_rows
from shelfwise.streaming.current_movement import current_table, start_current_movement
from shelfwise.streaming.panel_refresh import SideTables, StoredPanel


def ingest_movement_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the movement and product files as delivered into the soft-drink panel, and write it."""
    exports = read_table(spark, data_dir, "csv_exports")
    movement, products = (exported_rows(exports, source, schema).select(*schema.names)
                          for source, schema in (("movement", MOVEMENT), ("products", PRODUCTS)))
    return write_table(clean.clean_panel(movement, products), new_table_path(spark, "ingested_panel", output_dir))


def stream_current_movement(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the current-record table over all export files and return it."""
    root = new_table_path(spark, "current_movement", output_dir)
    start_current_movement(read_table_stream(spark, data_dir, "csv_exports"), root).awaitTermination()
    return current_table(spark, root).read().drop("line_number")


def refresh_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None, late_share: float = 0.1) -> DataFrame:
    """Build the enriched panel from the older export files, bring it up to date with the newest ones, and return it."""
    exports = read_table(spark, data_dir, "csv_exports")
    sides = SideTables(*(read_table(spark, data_dir, name) for name in ("calendar", "cpi_responses", "weather_daily")))
    panel = StoredPanel(spark, new_table_path(spark, "refreshed_panel", output_dir), sides)
    last = exports.agg(F.percentile_approx("file_id", 1 - late_share)).first()[0]
    for batch, files in enumerate((exports.where(F.col("file_id") <= last), exports.where(F.col("file_id") > last))):
        panel.update(files, batch)
    return panel.read()
