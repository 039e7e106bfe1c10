"""Profile and report jobs over the dated or cleaned panel, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import clean, price_bands, profile, promotions, reports
from shelfwise.plans.panel import cleaned, dated
from shelfwise.session import new_table_path, write_table
from shelfwise.sources.tables import read_table

NUMERIC_COLUMNS = ["store", "week", "upc", "unit_price", "unit_cost", "margin_pct",
                   "units_sold", "revenue", "promo_flag", "profit"]
TEXT_COLUMNS = ["descrip", "brand", "pack", "size", "promo_code", "sale", "special_events"]
CORRELATION_COLUMNS = ["store", "week", "unit_price", "unit_cost", "margin_pct",
                       "units_sold", "revenue", "promo_flag", "profit"]
HISTOGRAM_MEASURES = ["unit_price", "units_sold", "revenue", "margin_pct", "unit_cost", "profit"]
BOX_MEASURES = ["revenue", "units_sold", "unit_price", "profit", "margin_pct", "unit_cost"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric panel column."""
    return profile.describe_numeric(dated(spark, data_dir), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, top value and its frequency of each text panel column."""
    return profile.describe_categorical(dated(spark, data_dir), TEXT_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every non-null value of each text panel column."""
    return profile.value_counts(dated(spark, data_dir), TEXT_COLUMNS)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and null percent of every dated-panel column."""
    return profile.missing_profile(dated(spark, data_dir))


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every dated-panel column in each week."""
    return profile.missing_map(dated(spark, data_dir), "week")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw movement rows repeating an earlier row, and rows repeating a (store, upc, week) key."""
    return profile.duplicate_count(read_table(spark, data_dir, "movement"), ["store", "upc", "week"])


def histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """100-bin histograms of the main measures and of log revenue."""
    measures = {m: F.col(m) for m in HISTOGRAM_MEASURES}
    measures["log_revenue"] = F.log1p(F.col("revenue"))
    return profile.histogram(dated(spark, data_dir), measures, bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the main measures."""
    return profile.box_stats(dated(spark, data_dir), {m: F.col(m) for m in BOX_MEASURES})


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of nine panel columns, pairwise complete."""
    return profile.correlation_matrix(dated(spark, data_dir), CORRELATION_COLUMNS)


def profit_sign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profit_sign_summary(dated(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.brand_performance(dated(spark, data_dir), k)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_totals(dated(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.date_coverage(dated(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_seasonality(dated(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_revenue(dated(spark, data_dir))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_revenue(cleaned(spark, data_dir))


def top_brands_by_rows(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.top_groups(cleaned(spark, data_dir), "brand", k, "rows")


def common_quantities(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.common_values(cleaned(spark, data_dir), "units_sold", k)


def first_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` products in panel order (store, product, week)."""
    return reports.first_distinct(cleaned(spark, data_dir), "upc", "store", n)


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and dollar profit of every promotion in a store, and what goes beyond the product's usual sales there."""
    panel = clean.pre_trim_panel(read_table(spark, data_dir, "movement"), read_table(spark, data_dir, "products"), promo_only=False)
    return promotions.promotion_lift(panel)


def trailing_price_bands(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Price bands of each brand over the trailing 52 weeks, from stored weekly summaries that new weeks only add to."""
    panel = clean.pre_trim_panel(read_table(spark, data_dir, "movement"), read_table(spark, data_dir, "products"))
    summaries = write_table(price_bands.weekly_summaries(panel), new_table_path(spark, "price_summaries", output_dir))
    return price_bands.trailing_bands(summaries)
