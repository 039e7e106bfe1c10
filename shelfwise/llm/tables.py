"""Reading corpus tables and drawing bounded, repeatable samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``pages``, ``benchmark``)."""
    return spark.read.parquet(table_path(data_dir, name))


def id_checksum(doc_id="doc_id"):
    """CRC-32 of an id written as decimal text (a null id counts as empty text): fixes evaluation folds."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, the same ones on every run; all rows where there are fewer.

    A row is in the sample if the hash of its key falls below a limit, so no task gathers
    the sample and a larger table only lowers the limit.
    """
    total = rows.count()
    if total <= most:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(steps)) < int(steps * most / total))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, in_training, most: int) -> DataFrame:
    """``text, label`` of at most about ``most`` labelled documents for which ``in_training`` holds.

    The sampled labels are a few bytes a row and at most about ``most`` rows, so they are
    broadcast and the texts stay where they are. Rows without a label or a text are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & in_training)
    known = bounded_sample(known.select("doc_id", F.col(label).cast("int").alias("label")), "doc_id", most)
    return (documents.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(known), "doc_id").select("text", "label"))
