"""Near-duplicate documents by BagMinHash over bags of five-word shingles.

A text is a bag: its shingles with their counts. BagMinHash draws, per shingle, Poisson points
over its weight: one process for the first occurrence and one for each further doubling, whose
points count only if they fall below the shingle's weight. The earliest point per component is
the signature; two signatures agree in a component with the probability of their weighted
Jaccard similarity. Signatures are cut into bands, and texts that share a band are candidates.
Only then are the bags of candidates made from their texts. Two texts whose signatures are
clearly too unlike need no further look; all others are verified on their whole bags.

Groups are never expanded into pairs. Equal texts collapse first. Within a band's bucket each
text is compared with one centre, for a few bands first and then for all: buckets whose texts
are in one component by then need nothing more. Texts of buckets that still span components
are compared all with all, in blocks of bounded size that give back one link per two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import connected_components
from shelfwise.llm.scratch import Scratch
from shelfwise.llm.words import words_of

SHINGLE = 5
BANDS, ROWS = 24, 5
COMPONENTS = BANDS * ROWS
BLOCK, COLUMNS = 500, 4096  # texts per block and shingles counted at a time when families are compared
FEW_BANDS = 4  # looked at first; they settle most large groups
BASE = 0x9E3779B97F4A7C15
ERRORS = 5  # signatures are too unlike if they differ by more standard errors than this from the threshold
FEW_TEXTS = 1_000_000  # as many keys of wanted texts, a few dozen megabytes, go to where the texts are; beyond that the texts are dealt out
SIGNED = "row bigint, doc_id bigint, key bigint, digest binary, size int, bands array<bigint>, sketch binary"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(size, base, dtype=np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one run of all its words."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    up, down = powers(1 << len(data).bit_length())
    sums = np.cumsum(data * up[:len(data)], dtype=np.uint64)
    breaks = np.flatnonzero(data == 32)
    hashed = mix((sums[breaks[1:]] - sums[breaks[:-1]]) * down[breaks[:-1]])
    size = min(SHINGLE, len(hashed))
    run = np.zeros(len(hashed) - size + 1, dtype=np.uint64)
    for k in range(size):
        run = run * np.uint64(BASE) + hashed[k:len(hashed) - size + 1 + k]
    return mix(run)


def bag_minhash(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Signature of a non-empty bag: the time of the earliest point in each component."""
    # Process 0 covers weight [0, 1), process k covers [2**(k-1), 2**k).
    keys, lows, widths, weights = [mix(items)], [np.zeros(len(items))], [np.ones(len(items))], [counts]
    level = 0
    while len(more := np.flatnonzero(counts > (low := 1 << level))):
        level += 1
        keys.append(mix(items[more] + np.uint64(level)))
        lows.append(np.full(len(more), float(low)))
        widths.append(np.full(len(more), float(low)))
        weights.append(counts[more])
    key, low, width, weight = map(np.concatenate, (keys, lows, widths, weights))
    times, signature, draw = np.zeros(len(key)), np.full(COMPONENTS, np.inf), 0
    while len(key):
        # As many points at once as fill the signature of a small bag.
        batch = max(1, min(64, 2 * COMPONENTS // len(key)))
        steps = np.arange(draw + 1, draw + batch + 1, dtype=np.uint64) * np.uint64(BASE)
        random = mix(key[:, None] + steps)
        gaps = -np.log(((random >> np.uint64(32)).astype(np.float64) + 0.5) / 2.0 ** 32) / width[:, None]
        points = times[:, None] + np.cumsum(gaps, axis=1)
        component = (random & np.uint64(0xFFFFFFFF)) % np.uint64(COMPONENTS)
        counted = True if level == 0 else (
            low[:, None] + np.floor((mix(random) >> np.uint64(11)).astype(np.float64) / 2.0 ** 53 * width[:, None]) < weight[:, None])
        np.minimum.at(signature, component.ravel().astype(np.int64), np.where(counted, points, np.inf).ravel())
        times, draw = points[:, -1], draw + batch
        going = times < signature.max()
        key, low, width, weight, times = key[going], low[going], width[going], weight[going], times[going]
    return signature


def band_hashes(signature: np.ndarray) -> np.ndarray:
    rows = signature.view(np.uint64).reshape(BANDS, ROWS)
    hashed = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        hashed = mix(hashed + rows[:, k])
    return hashed.view(np.int64)


def digest_of(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def sign(text: str | None) -> tuple[bytes, int, np.ndarray, bytes]:
    """Digest of the words, size of the bag, band hashes, and 16 bits of each component of the signature."""
    words = words_of(text)
    if not words:
        return digest_of(words), 0, np.empty(0, dtype=np.int64), b""
    items, counts = np.unique(shingle_hashes(words), return_counts=True)
    signature = bag_minhash(items, counts)
    return digest_of(words), int(counts.sum()), band_hashes(signature), (mix(signature.view(np.uint64)) >> np.uint64(48)).astype(np.uint16).tobytes()


def sign_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``row, doc_id, key, text`` to the columns ``SIGNED``; copies in a batch are signed once."""
    for batch in batches:
        texts = batch.pop("text").tolist()
        known = {t: sign(t) for t in dict.fromkeys(texts)}
        batch["digest"], batch["size"], batch["bands"], batch["sketch"] = zip(*(known[t] for t in texts))
        yield batch


def bag_of(text: str | None) -> np.ndarray:
    """The bag of a text as sorted 32-bit hashes in which repeats are numbered, so that the overlap of two bags is that of two sets."""
    items, counts = np.unique(shingle_hashes(words_of(text)), return_counts=True)
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    units = mix(np.repeat(items, counts) + repeat.astype(np.uint64))
    return np.unique((units >> np.uint64(32)).astype(np.uint32).view(np.int32))


def bags_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, sketch, bag`` of the texts whose ``key`` is among ``wanted`` (``key, node, sketch``)."""
    def bagged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["bag"] = [bag_of(text) for text in batch.pop("text")]
            yield batch

    keys = wanted.select("key", "node")
    found = documents.select("text", row_key().alias("key")).join(F.broadcast(keys) if keys.count() <= FEW_TEXTS else keys, "key")
    bags = found.select("node", "text").mapInPandas(bagged, "node bigint, bag array<int>").groupBy("node").agg(F.first("bag").alias("bag"))
    return bags.join(wanted.select("node", "sketch"), "node")


def least_agreement(threshold: float) -> float:
    """The share of equal components below which two texts are taken to be less similar than ``threshold``."""
    return threshold - ERRORS * (threshold * (1 - threshold) / COMPONENTS) ** 0.5


@F.pandas_udf(T.DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of components in which two sketches agree."""
    if a.empty:
        return pd.Series(dtype="float64")
    x, y = (np.frombuffer(b"".join(side), dtype=np.uint16).reshape(len(side), -1) for side in (a, b))
    return pd.Series((x == y).mean(axis=1))


def similar(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose whole bags have a weighted Jaccard similarity of at least ``threshold``."""
    def both(pairs: DataFrame, column: str) -> DataFrame:
        side = lambda name: bags.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b")

    likely = both(pairs, "sketch").where(agreement("sketch_a", "sketch_b") >= least_agreement(threshold)).select("a", "b")
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return both(likely, "bag").where(shared >= threshold * (F.size("bag_a") + F.size("bag_b") - shared) - 1e-9).select("a", "b")


def likely_members(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The rows ``band, node, root`` of a block whose sketch is like that of a text of another component."""
    sketches = np.frombuffer(b"".join(block["sketch"]), dtype=np.uint16).reshape(len(block), -1)
    equal = np.zeros((len(block), len(block)), dtype=np.int16)
    for component in sketches.T:
        equal += component[:, None] == component
    roots = block["root"].to_numpy()
    return block.loc[((equal >= least_agreement(threshold) * COMPONENTS) & (roots[:, None] != roots)).any(axis=1), ["band", "node", "root"]]


def block_links(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """One link ``a, b`` for any two components (``root``) with similar texts among the block's rows (``root, bag``)."""
    sizes = np.array([len(bag) for bag in block["bag"]])
    owners = np.repeat(np.arange(len(block)), sizes)
    _, units, counts = np.unique(np.concatenate(block["bag"].to_list()), return_inverse=True, return_counts=True)
    places = np.cumsum(counts > 1) - 1
    owners, units = owners[counts[units] > 1], places[units[counts[units] > 1]]
    order = np.argsort(units, kind="stable")
    owners, units = owners[order], units[order]
    shared = np.zeros((len(block), len(block)), dtype=np.float32)
    for first in range(0, int(units.max(initial=-1)) + 1, COLUMNS):
        some = slice(*np.searchsorted(units, (first, first + COLUMNS)))
        held = np.zeros((len(block), COLUMNS), dtype=np.float32)
        held[owners[some], units[some] - first] = 1
        shared += held @ held.T
    a, b = np.nonzero(shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3)
    roots = block["root"].to_numpy()
    pairs = np.unique(np.stack([roots[a], roots[b]], axis=1)[roots[a] > roots[b]], axis=0)
    return pd.DataFrame(pairs, columns=["a", "b"])


def unsettled(buckets: DataFrame, roots: DataFrame | None, least: int = 2) -> DataFrame:
    """``buckets`` with the ``root`` of each text's component, without those of one component or of fewer than ``least`` texts."""
    if roots is None:
        labelled = buckets.withColumn("root", F.col("node"))
    else:
        labelled = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_buckets = (labelled.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("texts"))
                    .where((F.col("x") < F.col("y")) & (F.col("texts") >= least)).select("band"))
    return labelled.join(open_buckets, "band")


def links_to_centres(buckets: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` between the texts of each bucket (``band, node, root, n``) and one of them."""
    centre = F.min(F.struct(F.xxhash64("node"), "node", "root", "n"))
    centres = buckets.groupBy("band").agg(centre.alias("c")).select(
        "band", F.col("c.node").alias("centre"), F.col("c.root").alias("centre_root"), F.col("c.n").alias("m"))
    near = F.least("n", "m") >= threshold * F.greatest("n", "m") - 1e-9  # others cannot be similar enough
    pairs = buckets.join(centres, "band").where((F.col("root") != F.col("centre_root")) & near)
    return similar(pairs.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct(), bags, threshold)


def dealt_in_blocks(buckets: DataFrame, bags: DataFrame, column: str) -> DataFrame:
    """``buckets`` (``band, node, root``) with a ``column`` of ``bags``, grouped so that any two texts of a bucket meet in one group of bounded size."""
    sizes = buckets.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (buckets.join(sizes, "band").join(bags.select("node", column), "node")
               .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return members.groupBy("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def links_within(buckets: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` between components from comparing all texts of each bucket (``band, node, root``).

    Buckets of the same texts are looked at once. Sketches are compared first; only the bags of
    texts that are like one of another component are sent.
    """
    texts = buckets.groupBy("band").agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("node")).alias("members"))
    once = texts.groupBy("texts", "members").agg(F.min("band").alias("band")).select("band")
    likely = dealt_in_blocks(buckets.select("band", "node", "root").join(once, "band"), bags, "sketch").applyInPandas(
        lambda block: likely_members(block, threshold), "band bigint, node bigint, root bigint").distinct()
    return dealt_in_blocks(likely, bags, "bag").applyInPandas(lambda block: block_links(block, threshold), "a bigint, b bigint")


def row_key():
    """Finds a row again in its table, by id and text."""
    return F.xxhash64("doc_id", F.lit("/"), "text")


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``row, doc_id, key, group`` per document; documents of a group are linked by similarities of ``threshold`` or more.

    ``group`` is the smallest ``row`` of its documents, and ``row`` numbers the rows of ``documents`` in reading
    order; ``key`` is its :func:`row_key`. Texts with the same words are copies; null and empty texts, which have none, are copies of each other.
    """
    scratch = Scratch(documents.sparkSession)
    signatures = scratch.write(
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", row_key().alias("key"))
        .mapInPandas(sign_all, SIGNED), "signatures")
    rows = scratch.write(signatures.select("row", "doc_id", "key", "digest"), "rows")
    copies = scratch.write(signatures.groupBy("digest").agg(F.min(F.struct(F.col("row").alias("node"), "key", "size", "bands", "sketch")).alias("first"))
                           .select("digest", "first.*"), "copies")
    scratch.remove("signatures")
    buckets = copies.select("node", F.col("size").alias("n"), F.posexplode("bands").alias("number", "band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1").select("band")
    buckets = scratch.write(buckets.join(shared, "band"), "buckets")
    wanted = copies.select("key", "node", "sketch").join(buckets.select("node").distinct(), "node", "left_semi")
    bags = scratch.write(bags_of(documents, wanted), "bags")

    def merged(found: DataFrame, roots: DataFrame | None) -> DataFrame:
        """Components after more links; earlier links only matter through their roots."""
        if roots is not None:
            found = found.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        return scratch.write(connected_components(found), "roots")

    roots = None
    for bands in (FEW_BANDS, BANDS):
        rest = scratch.write(unsettled(buckets.where(F.col("number") < bands), roots), "unsettled")
        roots = merged(links_to_centres(rest, bags, threshold), roots)
    # Both texts of a bucket of two have met by now.
    rest = scratch.write(unsettled(rest.drop("root"), roots, least=3), "unsettled")
    roots = merged(links_within(rest, bags, threshold), roots)

    classes = copies.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("group"))
    scratch.remove("buckets", "unsettled", "bags")
    return rows.select("row", "doc_id", "key", "digest").join(classes, "digest").select("row", "doc_id", "key", "group")


def keep_one_each(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one document of each near-duplicate group: the one with the smallest ``doc_id`` (null last)."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "key"))
    kept = near_duplicate_groups(documents, threshold).groupBy("group").agg(first.alias("first")).select(F.col("first.key").alias("_key"))
    repeat = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))  # rows equal in id and text
    return (documents.withColumn("_key", row_key()).join(kept, "_key", "left_semi").withColumn("_repeat", repeat)
            .where("_repeat = 1").drop("_key", "_repeat"))
