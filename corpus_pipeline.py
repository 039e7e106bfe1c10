"""From raw documents to training shards, in stages that each read what the one before kept.

Every stage takes ``(spark, docs, data_dir)``: the documents so far, and the folder of the side
tables it needs. Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontaminate import drop_leaking
from shelfwise.llm.mixing import mix_documents
from shelfwise.llm.near_duplicates import keep_one_each
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.tables import read_corpus
from shelfwise.llm.toxicity import fit_toxicity
from shelfwise.session import new_table_path, write_table

TOXIC = 0.5
SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model learned from the labelled ones.

    All documents stay if nothing could be learned, that is, without labelled texts of both kinds.
    """
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels"), F.lit(True))
    return docs.where(model.score(F.col("text")) < TOXIC) if model.learned else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: a row per copy, with all columns as they were."""
    used = ["doc_id", "source", "text"]
    # Other columns travel in one, so that their names can't clash with those of the mix.
    others = F.struct(F.lit(None).alias("_"), *[c for c in docs.columns if c not in used]).alias("others")
    mixed = mix_documents(docs.select(*used, others)).where("copies > 0").select(*used, "others", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.select(*[c if c in used else F.col("others")[c].alias(c) for c in docs.columns])


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), new_table_path(spark, name.replace(" ", "_")))
    return docs
