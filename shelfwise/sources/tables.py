"""Explicit schemas of the scanner tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so a table whose
files drift from the expected layout fails at read time instead of being
silently re-typed by schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVEMENT = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("upc", T.LongType()),
    T.StructField("week", T.LongType()),
    T.StructField("move", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sale", T.StringType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("ok", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("upc", T.LongType()),
    T.StructField("com_code", T.LongType()),
    T.StructField("descrip", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("case_pack", T.LongType()),
])

CALENDAR = T.StructType([
    T.StructField("week", T.LongType()),
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
    T.StructField("special_events", T.StringType()),
])

OBSERVATION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
])

CPI_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("observations", T.ArrayType(OBSERVATION)),
])

WEATHER_DAILY = T.StructType([
    T.StructField("time", T.DateType()),
    T.StructField("tavg", T.DoubleType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("prcp", T.DoubleType()),
])

DEMAND_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("upc", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("trained_through_week", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("price_coef", T.DoubleType()),
    T.StructField("change_coef", T.DoubleType()),
])

PRICE_DECISIONS = T.StructType([
    T.StructField("decision_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("policy", T.StringType()),
    T.StructField("upc", T.LongType()),
    T.StructField("store", T.LongType()),
    T.StructField("week", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("action", T.IntegerType()),
    T.StructField("new_price", T.DoubleType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("done", T.BooleanType()),
])

CSV_EXPORTS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

PRICE_POLICIES = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "movement": MOVEMENT,
    "products": PRODUCTS,
    "calendar": CALENDAR,
    "cpi_responses": CPI_RESPONSES,
    "weather_daily": WEATHER_DAILY,
    "demand_models": DEMAND_MODELS,
    "price_decisions": PRICE_DECISIONS,
    "csv_exports": CSV_EXPORTS,
    "price_policies": PRICE_POLICIES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one scanner table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of arriving Parquet files.

    A table stored as a folder is watched as a folder; a table stored as a
    single file is watched through its parent folder, filtered to that name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(parent)
