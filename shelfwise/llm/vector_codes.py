"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components become whole numbers, so every sum and distance is exact and results do not depend on
how rows are dealt out. Vectors are stored once as blocks in which each dimension has a
dictionary of its distinct values. To compare a block with a codebook, the squared difference of
every distinct value to every entry is tabulated; the distances of all rows are then looked up by
dictionary code and added. Rounds pass over these blocks and send back only sums per entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.scratch import Scratch

BLOCK = 8192  # rows; their dictionary codes fit in 16 bits
LARGEST = 1 << 27  # whole numbers beyond would overflow 64-bit distances
HEAVY = 100  # a group is heavy if it holds more than one row in so many


def finite(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def block_writer(scale: int):
    """Turns batches of ``id, group, vector`` into blocks; ``values`` are the dictionaries, ``sizes`` their lengths."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                some = batch.slice(start, BLOCK)
                numbers = np.floor(scale * some["vector"].flatten().to_numpy().astype(np.float64)).reshape(some.num_rows, -1)
                if np.abs(numbers).max(initial=0) > LARGEST:
                    raise ValueError(f"vector components must lie within {LARGEST // scale} of 0")
                found = [np.unique(column, return_inverse=True) for column in numbers.astype(np.int64).T]
                values = np.concatenate([v for v, _ in found]) if found else np.empty(0, dtype=np.int64)
                codes = np.array([c for _, c in found], dtype=np.uint16)
                lists = [pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some[name]) for name in ("id", "group")]
                yield pa.RecordBatch.from_arrays(
                    [*lists, pa.array([values.tobytes()]), pa.array([np.array([len(v) for v, _ in found], dtype=np.int64).tobytes()]),
                     pa.array([codes.tobytes()])], names=["id", "group", "values", "sizes", "codes"])

    return blocks


def nearest(batch: pa.RecordBatch, row: int, books: list[np.ndarray]):
    """Number and squared distance of the nearest entry for each part and row of a block, with its dictionaries and codes.

    ``books`` has per part an array of entries by components. Of entries equally near, the first counts.
    """
    sizes = np.frombuffer(batch["sizes"][row].as_py(), dtype=np.int64)
    values = np.split(np.frombuffer(batch["values"][row].as_py(), dtype=np.int64), np.cumsum(sizes)[:-1]) if len(sizes) else []
    rows = len(batch["id"][row])
    codes = np.frombuffer(batch["codes"][row].as_py(), dtype=np.uint16).reshape(len(sizes), rows)
    entries, distances, dimension = [], [], 0
    for book in books:
        total = np.zeros((rows, len(book)), dtype=np.int64)
        for column in book.T:
            total += ((values[dimension][:, None] - column) ** 2)[codes[dimension]]
            dimension += 1
        entries.append(total.argmin(axis=1))
        distances.append(total.min(axis=1))
    return np.array(entries), np.array(distances), values, codes


def entry_sums(books: list[np.ndarray]):
    """Sums over all rows of a task, per part, entry and component; component -1 counts the rows."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in books]
        for batch in batches:
            for row in range(batch.num_rows):
                entries, _, values, codes = nearest(batch, row, books)
                dimension = 0
                for entry, total in zip(entries, sums):
                    total[:, -1] += np.bincount(entry, minlength=len(total))
                    for component in range(total.shape[1] - 1):
                        # A block's sums stay below 2**53, so floating-point weights add up exactly.
                        total[:, component] += np.bincount(entry, values[dimension][codes[dimension]], len(total)).astype(np.int64)
                        dimension += 1
        parts, entries, components, amounts = [], [], [], []
        for part, total in enumerate(sums):
            entry, component = np.indices(total.shape)
            parts.append(np.full(total.size, part))
            entries.append(entry.ravel())
            components.append(np.where(component == total.shape[1] - 1, -1, component).ravel())
            amounts.append(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (parts, entries, components, amounts)],
                                         names=["part", "entry", "component", "amount"])

    return summed


def row_codes(books: list[np.ndarray]):
    """The code and the total squared distance of every row of the blocks."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                entries, distances, _, _ = nearest(batch, row, books)
                codes = [code.tobytes().hex() for code in np.ascontiguousarray(entries.T.astype(np.uint8))]
                yield pa.RecordBatch.from_arrays([batch["id"][row].values, batch["group"][row].values, pa.array(codes, pa.string()),
                                                  pa.array(distances.sum(axis=0))], names=["id", "group", "code", "error"])

    return coded


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (``id, group, vector``) as ``id, group, code, error``, and the codebook of each part.

    A component x counts as floor(scale * x). Codebooks start as the vectors with the smallest ids
    and move to the rounded-down mean of their rows in each round; an entry without rows stays.
    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance to the entries.

    Left out are null vectors, those with null or non-finite components, and those of another
    length than the vector with the smallest id. Repeated rows count as often as they occur. If
    the length is no multiple of ``parts``, the first parts are one longer. With fewer vectors
    than ``entries`` the codebooks are shorter; without any, the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    scratch = Scratch(vectors.sparkSession)
    usable = vectors.select("id", "group", "vector").where(finite(F.col("vector")))
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    width = len(smallest["vector"]) if (smallest := usable.orderBy(*order).first()) else 0
    usable = usable.where(F.size("vector") == width)
    first = usable.orderBy(*order).limit(entries).collect()
    start = np.array([row["vector"] for row in first], dtype=np.float64).reshape(len(first), width)
    books = np.array_split(np.floor(scale * start).astype(np.int64), parts, axis=1)
    types = {name: vectors.schema[name].dataType for name in ("id", "group")}
    stored = T.StructType([T.StructField(name, T.ArrayType(types[name])) for name in types]
                          + [T.StructField(name, T.BinaryType()) for name in ("values", "sizes", "codes")])
    blocks = scratch.write(usable.mapInArrow(block_writer(scale), stored), "vector_blocks")
    for _ in range(rounds if first else 0):
        sums = (blocks.mapInArrow(entry_sums(books), "part bigint, entry bigint, component bigint, amount bigint")
                .groupBy("part", "entry", "component").agg(F.sum(F.col("amount").cast("decimal(20,0)")).alias("amount")).collect())
        amounts = {(row["part"], row["entry"], row["component"]): int(row["amount"]) for row in sums}
        books = [np.array([[amounts[part, entry, c] // rows for c in range(book.shape[1])]
                           if (rows := amounts.get((part, entry, -1), 0)) else book[entry]
                           for entry in range(len(book))], dtype=np.int64).reshape(book.shape) for part, book in enumerate(books)]
    coded = T.StructType([T.StructField(name, types[name]) for name in types]
                         + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    result = scratch.write(blocks.mapInArrow(row_codes(books), coded), "vector_codes")
    scratch.remove("vector_blocks")
    return result, books


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group``; null groups count as one.

    Totals of groups that hold a hundredth of all rows or more, of which there are a hundred at
    most, go to where their rows are; only rows of smaller groups are dealt out by group.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name), F.count("*").alias("_rows"))
    heavy = F.col("_rows") * HEAVY > rows.count()
    same = F.col(group).eqNullSafe(F.col("_group"))
    marked = rows.join(F.broadcast(totals.where(heavy)), same, "left")
    large = marked.where(F.col("_rows").isNotNull())
    small = marked.where(F.col("_rows").isNull()).select(*rows.columns).join(totals.where(~heavy), same)
    return large.union(small).drop("_group", "_rows")
