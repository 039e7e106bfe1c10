"""Assigning documents to shards on a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring, every document hashes to a point on it and goes
to the next shard clockwise. A shard that is full passes its further documents on clockwise,
so that shards differ by one document at most and few documents leave their nearest shard.

Only the number of documents per arc of the ring is needed to fill the shards, so the filling
itself is a walk over a table of fixed size; documents then find their shard from their arc
and their rank in it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARCS = 1 << 13
PLACES = 64  # per shard
PIECE = "arc int, first bigint, last bigint, shard int, slot bigint"


def arc_of_document() -> Column:
    """The arc of a document's ``doc_id``; all without one share an arc."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("ring"), "doc_id"), 51).cast("int")


def ring(shards: int) -> list[int]:
    """The shards in clockwise order of their places, each place with its arc: ``[(arc, shard), ...]``."""
    return sorted((zlib.crc32(f"{shard}/{place}".encode()) * 2654435761 % (1 << 32) * ARCS >> 32, shard)
                  for shard in range(shards) for place in range(PLACES))


def fill_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Spread the documents of each arc: ``(arc, first rank, last rank, shard, slot of the first)``."""
    total, places = sum(counts.values()), ring(shards)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, pieces, start = [0] * shards, [], 0
    for arc in sorted(counts):
        while start < len(places) and places[start][0] < arc:
            start += 1
        rank, place = 0, start
        while rank < counts[arc]:
            shard = places[place % len(places)][1]
            if take := min(room[shard] - filled[shard], counts[arc] - rank):
                pieces.append((arc, rank, rank + take - 1, shard, filled[shard]))
                rank, filled[shard] = rank + take, filled[shard] + take
            else:
                place += 1
                if place % len(places) == start % len(places):
                    raise AssertionError("shards have room for all documents")
    return pieces


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``documents`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard (replacing columns so named).

    Shards differ by one document at most. Documents of an arc are ranked by id and text, so reruns agree; equal
    rows may trade places. An empty table gives an empty result.
    """
    arcs = {r["arc"]: r["n"] for r in documents.groupBy(arc_of_document().alias("arc")).agg(F.count("*").alias("n")).collect()}
    spark = documents.sparkSession
    pieces = (spark.createDataFrame(fill_shards(arcs, shards), PIECE).groupBy("arc")
              .agg(F.collect_list(F.struct("first", "last", "shard", "slot")).alias("_pieces"))
              .withColumnRenamed("arc", "_arc"))
    order = Window.partitionBy("_arc").orderBy(F.xxhash64("doc_id"), "doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    piece = F.filter("_pieces", lambda p: (p["first"] <= F.col("_rank")) & (F.col("_rank") <= p["last"]))[0]
    return (documents.drop("shard", "slot").withColumn("_arc", arc_of_document())
            .withColumn("_rank", F.row_number().over(order).cast("long") - 1)
            .join(F.broadcast(pieces), "_arc").withColumn("_piece", piece)
            .withColumn("shard", F.col("_piece.shard"))
            .withColumn("slot", F.col("_piece.slot") + F.col("_rank") - F.col("_piece.first"))
            .drop("_arc", "_rank", "_pieces", "_piece"))
