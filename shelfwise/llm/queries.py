"""The corpus jobs as queries over the tables in a folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_pairs import encode_and_decode, tokenizer_of_ranks
from shelfwise.llm.decontaminate import find_leaks
from shelfwise.llm.fingerprints import version_fingerprints
from shelfwise.llm.mixing import mix_documents
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.quality import fit_quality
from shelfwise.llm.repeated_lines import drop_repeated_lines
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.tables import id_checksum, read_corpus
from shelfwise.llm.toxicity import fit_toxicity
from shelfwise.llm.vector_codes import encode_vectors, with_group_total
from shelfwise.llm.web_archive import read_archives, write_archives

SCORE_CUT = 0.3


def scored(documents: DataFrame, held_out, score) -> DataFrame:
    out = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return out.withColumn("predicted", (F.col("score") >= SCORE_CUT).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    documents, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    held_out = F.pmod(id_checksum(), F.lit(5)) == 0
    return scored(documents, held_out, fit_quality(documents, labels, ~held_out).score(F.col("text")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    documents, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    held_out = F.pmod(id_checksum(), F.lit(4)) == 2
    return scored(documents, held_out, fit_toxicity(documents, labels, ~held_out).score(F.col("text")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item, its BM25 score and the overlaps found."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources weights 3, 1, 2 and half as many words again."""
    mixed = mix_documents(read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", F.col("words").alias("size"), F.col("plan.size").cast("long").alias("source_size"),
                        F.col("plan.target").alias("target"), (F.col("copies") * F.col("words")).alias("taken"),
                        "source", "copies", F.col("plan.rate").alias("rate"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once lines that an earlier document holds are gone."""
    kept = drop_repeated_lines(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def training_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document; shards differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(documents, shards).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by the smallest ``doc_id`` in it, and its size."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    named = groups.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return groups.join(named, "group").select("doc_id", "group_id", "group_size")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, and how alike it is to that and to the next document."""
    return version_fingerprints(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in freshly written web archives tells it."""
    return read_archives(write_archives(read_corpus(spark, data_dir, "pages"), date="1970-01-01T00:00:00Z"))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Length and digest of every document's tokens, and the digest of the bytes they decode to.

    ``vocabulary`` is a file of token ranks, by default the multilingual one in the folder ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as ranks:
        tokenizer = tokenizer_of_ranks(ranks.read())
    tokens = read_corpus(spark, data_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), tokenizer).alias("t"))
    return tokens.select("doc_id", (F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
                         F.sha2("t.decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, how far it lies from its codebook entries, and that error summed over its label."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("label").alias("group"), F.col("embedding").alias("vector"))
    codes, books = encode_vectors(vectors)
    written = ",".join(str(number) for book in books for number in book.ravel())
    return with_group_total(codes, "group", "error", "label_error").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"))
