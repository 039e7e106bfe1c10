"""Removing lines that other documents hold too.

Lines are compared by a 64-bit hash of their normalised form. All distinct hashes are spread
over shards; each shard gets a minimal perfect hash function, which numbers its lines without
storing them, and compact arrays in that order: a fingerprint, a document count and the
document that keeps the line. The arrays are files in shared storage. Documents look their
lines up there; no line text is ever joined or shuffled.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared_files import read_whole, write_whole
from shelfwise.session import new_table_path, write_table

SPACE = b" \t\n\v\f\r"
LINES_PER_SHARD = 2_000_000
SALTS = 64  # tasks that a shard's lookups may spread over, however common one line is
LAST_ID = (1 << 63) - 1


def line_hash(line: bytes, least_chars: int) -> int | None:
    """Signed 64-bit hash of a line without outer white space, A-Z lower-cased; None if it is too short to count."""
    key = line.strip(SPACE).lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode("utf-8", "replace")) < least_chars):
        return None
    return xxhash.xxh64_intdigest(key) - (1 << 63)


def lines_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split(b"\n")


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit values of ``keys`` for a seed."""
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift in (30, 27):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash: keys alone in their cell of a level take it, the rest go to the next level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        taken = [int(x.sum()) for x in levels]
        self.ranks = [np.cumsum(x, dtype=np.int32) + np.int32(sum(taken[:k]) - 1) for k, x in enumerate(levels)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct ``keys``."""
        levels = []
        while len(keys):
            size = max(8, int(1.6 * len(keys)))
            cells = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(cells, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[cells]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """0 to n-1 for the n keys it was built for; -1 or any slot for others."""
        found, open_ = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (alone, ranks) in enumerate(zip(self.levels, self.ranks)):
            cells = (mixed(keys[open_], level) % np.uint64(len(alone))).astype(np.int64)
            hit = alone[cells]
            found[open_[hit]] = ranks[cells[hit]]
            open_ = open_[~hit]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 999) >> np.uint64(48)).astype(np.uint16)


def pack_shard(keys: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> bytes:
    """One shard's function and arrays as a file; counts stop at 255."""
    function = PerfectHash.of(keys)
    order = np.argsort(function.slots(keys))
    arrays = {"fingerprint": fingerprints(keys)[order], "count": np.minimum(counts, 255).astype(np.uint8)[order],
              "keeper": keepers[order], "sizes": np.array([len(x) for x in function.levels])}
    arrays |= {f"level{k}": np.packbits(x) for k, x in enumerate(function.levels)}
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


class Shard:
    """A packed shard, ready for lookups."""

    def __init__(self, data: bytes):
        self.arrays = dict(np.load(io.BytesIO(data)))
        self.function = PerfectHash([np.unpackbits(self.arrays[f"level{k}"], count=n).astype(bool)
                                     for k, n in enumerate(self.arrays["sizes"])])

    def kept_elsewhere(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether each line stands in several documents and another document keeps it."""
        slots = self.function.slots(keys)
        known = (slots >= 0) & (self.arrays["fingerprint"][slots] == fingerprints(keys))
        return known & (self.arrays["count"][slots] > 1) & (self.arrays["keeper"][slots] != docs)


def drop_repeated_lines(documents: DataFrame, least_chars: int = 10) -> DataFrame:
    """``documents`` with ``n_lines``, ``n_dropped`` and ``kept_text`` added (replacing columns of these names).

    A line that stands in at least two documents stays, with all its repeats, only in the one with the smallest
    ``doc_id``. Lines are compared without outer ASCII white space and with A-Z lower-cased; those shorter than
    ``least_chars`` always stay. A null or empty text is one empty line. Rows that share a ``doc_id`` count as one
    document; rows without one count as one document that comes last.
    """
    spark = documents.sparkSession

    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([list({h for x in lines_of(t) if (h := line_hash(x, least_chars)) is not None}) for t in texts],
                         dtype="object")

    owner = F.coalesce(F.col("doc_id"), F.lit(LAST_ID))
    lines = write_table(documents.select(owner.alias("doc"), F.explode(hashes("text")).alias("line")),
                        new_table_path(spark, "lines"))
    first, last = F.min("doc"), F.max("doc")
    distinct = write_table(lines.groupBy("line").agg(F.when(first < last, F.count("*")).otherwise(1).alias("documents"),
                                                     first.alias("keeper")), new_table_path(spark, "distinct_lines"))
    shards = max(1, math.ceil(distinct.count() / LINES_PER_SHARD))
    folder = new_table_path(spark, "line_index")
    shard = F.pmod(F.shiftright("line", 8), F.lit(shards)).cast("int").alias("shard")

    def store(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["shard"].iloc[0])
        write_whole(f"{folder}/{number}.npz", pack_shard(group["line"].to_numpy(), group["documents"].to_numpy(),
                                                         group["keeper"].to_numpy()))
        return pd.DataFrame({"lines": [len(group)]})

    distinct.select("*", shard).groupBy("shard").applyInPandas(store, "lines bigint").agg(F.sum("lines")).collect()

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = arrays = None
        for batch in batches:
            for wanted, rows in batch.groupby("shard"):
                if wanted != number:
                    number, arrays = wanted, Shard(read_whole(f"{folder}/{wanted}.npz"))
                yield rows.loc[arrays.kept_elsewhere(rows["line"].to_numpy(), rows["doc"].to_numpy()), ["doc", "line"]]

    salt = F.pmod(F.xxhash64("doc"), F.lit(SALTS))
    dropped = (lines.select("*", shard, salt.alias("salt")).repartition("shard", "salt").sortWithinPartitions("shard")
               .drop("salt").mapInPandas(look_up, "doc bigint, line bigint")
               .groupBy("doc").agg(F.collect_list("line").alias("_gone")))

    @F.pandas_udf("n_lines bigint, n_dropped bigint, kept_text string")
    def rest(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            lines, gone = lines_of(text), set(drop if drop is not None else ())
            kept = [x for x in lines if line_hash(x, least_chars) not in gone] if gone else lines
            out.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept_text"])

    added = {"n_lines", "n_dropped", "kept_text"}
    return (documents.withColumn("_doc", owner).join(dropped.withColumnRenamed("doc", "_doc"), "_doc", "left")
            .withColumn("_rest", rest("text", "_gone"))
            .select(*[c for c in documents.columns if c not in added], "_rest.*"))
