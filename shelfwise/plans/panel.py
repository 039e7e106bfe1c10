"""Jobs that build, write and inspect the panel, each a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet dataset per table (``movement.parquet`` ...).
Jobs that write a table put it in a fresh folder under ``output_dir`` or, when
that is not given, under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import clean, enrich
from shelfwise.session import new_table_path, write_table
from shelfwise.sources.tables import read_table


def cleaned(spark: SparkSession, data_dir: str, promo_only: bool = True) -> DataFrame:
    """The cleaned panel as a lazy plan over the raw tables; with ``promo_only`` off, sales without a deal stay too."""
    return clean.clean_panel(read_table(spark, data_dir, "movement"), read_table(spark, data_dir, "products"), promo_only=promo_only)


def dated(spark: SparkSession, data_dir: str, promo_only: bool = True) -> DataFrame:
    return enrich.join_calendar(cleaned(spark, data_dir, promo_only), read_table(spark, data_dir, "calendar"))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enriched_panel(
        dated(spark, data_dir),
        read_table(spark, data_dir, "cpi_responses"),
        read_table(spark, data_dir, "weather_daily"),
    )


def clean_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean raw movement into the soft-drink panel, write it, and return the written table."""
    path = new_table_path(spark, "clean_panel", output_dir)
    return write_table(cleaned(spark, data_dir), path)


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw movement rows each cleaning rule removes, and how many survive."""
    return clean.cleaning_rejects(read_table(spark, data_dir, "movement"), read_table(spark, data_dir, "products"))


def quarantine_movement(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write rejected raw rows with their reason for review, and accepted rows as the panel.

    Each write runs the classification over the raw rows itself instead of
    first writing a full classified copy of the movement table: the exact
    trim bounds are deterministic, so both writes split the rows the same way,
    and only the rejects and the panel are ever written. Returns the written
    quarantine table.
    """
    movement = read_table(spark, data_dir, "movement")
    products = read_table(spark, data_dir, "products")
    classified = clean.classify_movement(movement, products)
    rejected = write_table(classified.filter(F.col("reason") != "kept"),
                           new_table_path(spark, "quarantine_movement", output_dir))
    accepted = classified.filter(F.col("reason") == "kept").drop("reason")
    panel = clean.derive_panel_columns(clean.join_products(accepted, clean.product_attributes(products)))
    write_table(panel.select(*clean.PANEL_COLUMNS), new_table_path(spark, "clean_panel", output_dir))
    return rejected


def dated_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleaned panel with the calendar dates and holiday text of each week, written."""
    return write_table(dated(spark, data_dir), new_table_path(spark, "dated_panel", output_dir))


def cpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved beverage price-index response as one numeric value per month."""
    return enrich.flatten_index(read_table(spark, data_dir, "cpi_responses"))


def weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather aggregated into Monday-to-Sunday weeks."""
    return enrich.weekly_weather(read_table(spark, data_dir, "weather_daily"))


def enriched_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The enriched model panel, written as Parquet."""
    return write_table(enriched(spark, data_dir), new_table_path(spark, "enriched_panel", output_dir))


def panel_preview(spark: SparkSession, data_dir: str, n: int | None = 5) -> DataFrame:
    """The cleaned panel sorted by store, product and week (then every other column)."""
    df = cleaned(spark, data_dir)
    rest = [c for c in df.columns if c not in ("store", "upc", "week")]
    ordered = df.orderBy("store", "upc", "week", *[F.col(c).asc_nulls_first() for c in rest])
    return ordered.limit(n) if n is not None else ordered


def weather_week_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct panel Mondays that also have a weekly weather record."""
    panel_weeks = (dated(spark, data_dir)
                   .select(F.trunc("timestamp", "week").alias("week"))
                   .filter(F.col("week").isNotNull()))
    weather_weeks = weekly_weather(spark, data_dir).select("week")
    return panel_weeks.intersect(weather_weeks)


def earliest_weeks(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest weather weeks with their measures, ranked from 1."""
    weeks = weekly_weather(spark, data_dir).orderBy("week").limit(n)
    rank = F.row_number().over(Window.orderBy("week")).cast("int")
    return weeks.select("week", rank.alias("rank"), "temp_mean", "temp_max", "precip_sum")


def reference_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median real unit price per product and date across stores."""
    return enrich.reference_price(enrich.real_prices(dated(spark, data_dir),
                                                     read_table(spark, data_dir, "cpi_responses")))


def weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly weather on each panel row, gaps filled along the store-product series."""
    df = enrich.join_weather(dated(spark, data_dir), weekly_weather(spark, data_dir))
    df = enrich.fill_weather(df)
    return df.select("store", "upc", "week", "temp_mean", "temp_max", "precip_sum", "weather_missing_flag")
