"""Fingerprints of documents that tell how two versions differ: invertible Bloom lookup sketches.

A text is cut after lines, sentences and certain words, and each piece becomes a digest whose
last 16 bits check the others. The words themselves fix the cuts, so an edit changes only the
pieces around it, also in a text without sentences. A sketch is three rows of cells; a digest falls into one cell per row,
and a cell holds the exclusive or of its digests and their number. Subtracting the sketches of
two texts leaves only the digests in which they differ. A cell left with a single digest gives
it away; taking that digest out of its other cells frees more. If cells remain, the sketch was
too small, and the pair is compared again with a larger one.

All of it is DataFrame expressions. Cells are rows, grouped by document, so that a comparison
of any length costs memory in proportion to its pieces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.scratch import Scratch

SIDES = ("edited", "next")
ROWS = 3
PEELS = 15  # each takes the lone digests of one row
CHECKED = -1 << 16
CUT_WORDS = 8  # a text is cut after one word in so many
TASK_CHARS = 1 << 24  # of text per task, so that the cells of its pieces fit in memory
RUN_CHARS = TASK_CHARS // 4  # of text per run of neighbouring documents
# A word with the white space after it; in an unbroken run of more than 32 characters, each character counts as a word.
WORD = r"\S{1,32}(?!\S)\s*|\S|\s+"
REPEATED = r"(?<!\S)(\S++\s++)(?=\1)"


def check_bits(digest: Column) -> Column:
    return F.xxhash64(digest.bitwiseAND(F.lit(CHECKED))).bitwiseAND(F.lit(0xFFFF))


def pieces(text: Column) -> Column:
    """The pieces of a text: cut at line and sentence ends, between equal words, and after words whose hash with the word before is in one class."""
    words = F.regexp_extract_all(F.regexp_replace(text, REPEATED, "$1\n"), F.lit(WORD), F.lit(0))
    mark = lambda before, w: F.when(F.pmod(F.xxhash64(before, w), F.lit(CUT_WORDS)) == 0, F.concat(w, F.lit("\n"))).otherwise(w)
    # The words are bound to a name, as they would be extracted twice otherwise.
    marked = F.transform(F.array(words), lambda found: F.zip_with(F.concat(F.array(F.lit("")), found), found, mark))
    return F.filter(F.split(F.array_join(marked[0], ""), r"\n|(?<=[.!?])\s+"), lambda x: x != "")


def digests(text: Column) -> Column:
    """Distinct self-checking digests of a text's pieces; none for a null or empty text."""
    marked = F.transform(pieces(F.coalesce(text, F.lit(""))), lambda x: F.xxhash64(x).bitwiseAND(F.lit(CHECKED)))
    return F.array_distinct(F.transform(marked, lambda d: d.bitwiseOR(check_bits(d))))


def fingerprint(found: Column, cells: int = 4) -> Column:
    """A small sketch as text: the cells of all rows in hexadecimal."""
    def cell(number: int) -> Column:
        row, place = divmod(number, cells)
        return F.aggregate(found, F.lit(0).cast("bigint"), lambda x, d: F.when(
            F.shiftrightunsigned(d, 16 + 8 * row).bitwiseAND(F.lit(cells - 1)) == place, x.bitwiseXOR(d)).otherwise(x))

    return F.lower(F.concat(*[F.lpad(F.hex(cell(n)), 16, "0") for n in range(ROWS * cells)]))


def place_in(row: int, digest: Column, width: Column) -> Column:
    """The cell of a digest in a row of ``width`` cells; cells of all rows are numbered through."""
    return width * row + F.pmod(F.xxhash64(F.lit(row), digest), width)


def cell_rows(digest: Column, count: Column, width: Column, rows) -> list[Column]:
    return [F.struct(place_in(row, digest, width).alias("cell"), count.cast("bigint").alias("n"), digest.alias("x")) for row in rows]


def compared(versions: DataFrame, growth: int) -> DataFrame:
    """``versions`` with ``apart``, the digests in which a text differs from each side, and ``left``, the cells not resolved.

    ``versions`` has a ``run`` and a ``key``, unique together and what the rows are partitioned by, so that no step needs
    a shuffle, and the digest sets ``own`` and those of each side. Other columns pass through on a row of their own.
    """
    keys = ["run", "key", "side", "width"]
    about = F.struct(*[c for c in versions.columns if c not in ("run", "key")])
    signed = lambda found, sign: F.transform(found, lambda d: F.struct(d.alias("d"), F.lit(sign).alias("sign")))
    part = lambda side, entries, row: F.struct(F.lit(side).alias("side"), entries.alias("all"), row.alias("about"))
    parts = [part(n, F.concat(signed(F.col("own"), 1), signed(F.col(side), -1)), F.lit(None)) for n, side in enumerate(SIDES)]
    parts.append(part(len(SIDES), signed(F.array(F.lit(0).cast("bigint")), 0), about))
    entries = (versions.select("run", "key", F.explode(F.array(*parts)).alias("s")).select("run", "key", "s.*")
               .withColumn("width", ((F.size("all") + 1) / 2 * growth + 3).cast("bigint"))
               .select(*keys, "about", F.explode("all").alias("e")))
    passed = F.array(F.struct(F.lit(-1).cast("bigint").alias("cell"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("x")))
    placed = F.array(*cell_rows(F.col("e.d"), F.col("e.sign"), F.col("width"), range(ROWS)))
    cells = entries.select(*keys, "about", F.explode(F.when(F.col("side") == len(SIDES), passed).otherwise(placed)).alias("c"))

    def summed(cells: DataFrame) -> DataFrame:
        return (cells.groupBy(*keys, "about", F.col("c.cell").alias("cell")).agg(F.sum("c.n").alias("n"), F.bit_xor("c.x").alias("x"))
                .where("cell < 0 or n != 0 or x != 0"))

    cells = summed(cells)
    for turn in range(PEELS):
        row = turn % ROWS
        lone = ((F.abs("n") == 1) & (F.col("x").bitwiseAND(F.lit(0xFFFF)) == check_bits(F.col("x")))
                & (F.col("cell") == place_in(row, F.col("x"), F.col("width"))))
        # The recovered digest leaves its other cells and is counted in cell -1.
        taken = F.array(*cell_rows(F.col("x"), -F.col("n"), F.col("width"), [r for r in range(ROWS) if r != row]),
                        F.struct(F.lit(-1).cast("bigint").alias("cell"), F.lit(1).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("x")))
        cells = summed(cells.select(*keys, "about", F.explode(F.when(lone, taken).otherwise(F.array(F.struct("cell", "n", "x")))).alias("c")))
    apart = [F.coalesce(F.sum(F.when((F.col("side") == n) & (F.col("cell") < 0), F.col("n"))), F.lit(0)).alias(side) for n, side in enumerate(SIDES)]
    return (cells.groupBy("run", "key").agg(F.first("about", ignorenulls=True).alias("about"), F.struct(*apart).alias("apart"),
                                     F.count(F.when(F.col("cell") >= 0, 1)).alias("left"))
            .select("run", "key", "about.*", "apart", "left"))


def place() -> Column:
    """A document's place among all: by id, nulls last, then by a digest of id and text; equal rows are one document."""
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit("")))
    return F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", key.alias("key"))


def run_starts(documents: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """One row with ``starts``, the first places of runs of neighbouring documents, in blocks, and the characters of all texts.

    A run holds about ``RUN_CHARS`` of text. Only ids and digests are sorted, never texts.
    """
    ids = scratch.write(documents.select(place().alias("place"), F.char_length(F.coalesce("text", F.lit(""))).alias("chars")), "document_ids")
    chars = ids.agg(F.sum("chars")).first()[0] or 0
    runs = chars // RUN_CHARS + 1
    ranged = ids.select("place.*").repartitionByRange(runs, "none", "doc_id", "key").groupBy(F.spark_partition_id().alias("part"))
    firsts = ranged.agg(F.min(F.struct("none", "doc_id", "key")).alias("first")).agg(F.sort_array(F.collect_list("first")).alias("firsts"))
    block = F.lit(math.isqrt(runs) + 1)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("firsts") - 1) / block).cast("int")), lambda i: F.slice("firsts", i * block + 1, block))
    starts = firsts.where(F.size("firsts") > 0).select(blocks.alias("starts"), F.size("firsts").alias("runs"), block.alias("block"))
    return scratch.write(starts, "run_starts"), chars


def edited_versions(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Each document with its edited text and the digests of the next one: the last quarter gives way to the next one's start.

    The next document is that after it by ``doc_id`` (nulls last); after the last comes the first. Texts are dealt out
    once, by runs of neighbours, and the first document of a run goes along with the run before as well. Rows are
    partitioned by ``run``.
    """
    starts, total = run_starts(documents, scratch)
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, total // TASK_CHARS + 1)
    placed = documents.select(F.coalesce("text", F.lit("")).alias("text"), place().alias("place")).join(F.broadcast(starts))
    # The block is found by its first start, then the run within the block.
    placed = placed.withColumn("at", F.size(F.filter("starts", lambda block: block[0] <= F.col("place"))) - 1)
    placed = placed.withColumn("within", F.filter(F.col("starts")[F.col("at")], lambda start: start <= F.col("place")))
    run = F.col("at") * F.col("block") + F.size("within") - 1
    home = F.struct(run.alias("run"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(run - 1, F.col("runs")).alias("run"), F.lit(True).alias("guest"))
    starting = F.element_at("within", -1) == F.col("place")
    placed = (placed.select("text", "place.*", F.explode(F.when(starting, F.array(home, before)).otherwise(F.array(home))).alias("to"))
              .select("to.*", "none", "doc_id", "key", "text").repartition(tasks, "run"))
    order = ["guest", "none", "doc_id", "key"]
    own = placed.groupBy("run", *order).agg(F.first("text").alias("text"), F.count("*").alias("copies")).withColumn("own", digests(F.col("text")))
    neighbours = Window.partitionBy("run").orderBy(*order)
    both = own.withColumns({"next_id": F.lead("doc_id").over(neighbours), "next_text": F.lead("text").over(neighbours),
                            "next": F.lead("own").over(neighbours)}).where(~F.col("guest"))
    chars = F.char_length("text")
    quarter = F.floor(chars / 4).cast("int")
    return both.select("run", "key", "doc_id", "next_id", "copies", chars.cast("bigint").alias("n_chars"), "own", "next",
                       F.concat(F.substring("text", F.lit(1), chars - quarter), F.substring("next_text", F.lit(1), quarter)).alias("edited_text"))


def version_fingerprints(documents: DataFrame) -> DataFrame:
    """Per document its fingerprint, that of its edited text, and its likeness to the edited and to the next text.

    Likeness is the share of common pieces among all pieces of both texts, 1 for two texts without pieces. Null
    texts count as empty. Rows equal in ``doc_id`` and text are one document when neighbours are sought, and each gets a row.
    """
    scratch = Scratch(documents.sparkSession)
    versions = edited_versions(documents, scratch).withColumn("edited", digests(F.col("edited_text")))
    open_ = versions.select(
        "run", "key", "doc_id", "next_id", "copies", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"), "own", *SIDES)
    sets, growth, solved = ["own", *SIDES], 1, None
    while True:
        found = compared(open_, growth)
        # Digest sets are kept only where they are compared again.
        sizes = [F.size(name).alias(f"{name}_size") for name in sets]
        found = scratch.write(found.select(*[c for c in found.columns if c not in sets], *sizes,
                                           *[F.when(F.col("left") > 0, F.col(name)).alias(name) for name in sets]), f"compared_{growth}")
        done = found.where("left = 0").drop(*sets)
        solved = done if solved is None else solved.union(done)
        failed = found.where("left > 0")
        if failed.isEmpty():
            break
        growth *= 2
        open_ = failed.drop("apart", "left", *[f"{name}_size" for name in sets]).repartition("run", "key")
    scratch.remove("document_ids", "run_starts")

    def likeness(side: str) -> Column:
        total, apart = F.col("own_size") + F.col(f"{side}_size"), F.col("apart")[side]
        return F.when(total == 0, 1.0).otherwise((total - apart) / F.nullif(total + apart, F.lit(0)))
    return solved.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness("edited").alias("near_edited"), likeness("next").alias("near_next"), "next_id",
                         F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
