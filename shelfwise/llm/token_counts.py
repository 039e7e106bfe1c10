"""Document lengths in flat token files that have no index.

A file is a run of token numbers; an end-of-document number closes each document. Files are
cut into blocks of fixed size, blocks are searched for that number at once, and documents that
cross blocks are stitched by a running maximum over the blocks' last separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared_files import located
from shelfwise.session import new_table_path, write_table

BLOCK = 4 << 20  # tokens


def count_tokens(files: DataFrame, separator: int, dtype: str = "uint16", block: int = BLOCK) -> DataFrame:
    """``path, document, start, tokens, closed`` for every document of ``files`` (``path, tokens``).

    ``document`` counts from 0 in each file and ``tokens`` leaves out the separator. Tokens after a file's last
    separator are a document that is not ``closed``. Two separators in a row enclose an empty document; an empty
    file has none.
    """
    spark, width = files.sparkSession, np.dtype(dtype).itemsize
    blocks = (files.where("tokens > 0").select("path", F.col("tokens").alias("size"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.expr(f"(tokens - 1) div {block}"))).alias("block")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, number in zip(batch["path"], batch["size"], batch["block"]):
                store, place = located(path)
                first = number * block
                with store.open_input_file(place) as source:
                    data = source.read_at(min(block, size - first) * width, first * width)
                ends = np.flatnonzero(np.frombuffer(data, dtype=dtype) == separator) + first
                yield pd.DataFrame({"path": [path], "size": [size], "block": [number], "ends": [ends]})

    found = write_table(blocks.repartition("path", "block").mapInPandas(search, "path string, size bigint, block bigint, ends array<bigint>"),
                        new_table_path(spark, "separators"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"))
    stitched = found.join(carried, ["path", "block"])
    starts = F.concat(F.array("open"), F.transform("ends", lambda x: x + 1))
    final = F.col("block") == F.expr(f"(size - 1) div {block}")
    ends = F.when(final & (F.element_at(starts, -1) < F.col("size")), F.concat("ends", F.array("size"))).otherwise(F.col("ends"))
    return (stitched.select("path", "size", "earlier", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size(ends)).alias("start"), ends.alias("end"))))
            .select("path", (F.col("earlier") + F.col("pos")).alias("document"), F.col("col.start").alias("start"),
                    (F.col("col.end") - F.col("col.start")).alias("tokens"), (F.col("col.end") < F.col("size")).alias("closed")))
