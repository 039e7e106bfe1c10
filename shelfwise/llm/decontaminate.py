"""Finding benchmark items inside training documents.

The test items are indexed, not the corpus: an inverted index with BM25 impacts, items ordered
by length and cut into blocks, each term with its largest impact per block. Every passage of
every document is a query. Blocks whose summed maxima stay below the threshold are skipped,
the others are searched with WAND, and each item retrieved is verified word for word.

An impact is divided by the item's score against itself, so that a passage holding the whole
item scores 1 and one threshold serves items of all lengths.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import words_of

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
SHINGLE = 5
COMMON_SHARE = 0.35  # of an item's score, from frequent terms
LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def shingles(words: list[bytes], size: int = SHINGLE) -> set[tuple[bytes, ...]]:
    """Runs of ``size`` words; a shorter text is one run of all its words."""
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The item's last sentence is its answer, the text before it the question (all of it if it has one sentence)."""
    parts = [w for w in map(words_of, SENTENCE_END.split(text)) if w]
    if len(parts) < 2:
        return (parts[0] if parts else []), []
    return [w for p in parts[:-1] for w in p], parts[-1]


def share(wanted: set, present: set) -> float:
    return len(wanted & present) / len(wanted) if wanted else 1.0


class ItemIndex:
    """Block-max inverted index over test items; ``leaks`` searches one document."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75, block: int = 8):
        kept = [(i, t, words_of(t)) for i, t in items if t]
        kept = sorted((x for x in kept if x[2]), key=lambda x: (len(x[2]), x[0] if x[0] is not None else -1, x[1]))
        self.ids = [x[0] for x in kept]
        self.parts = [question_and_answer(x[1]) for x in kept]
        self.whole = [shingles(x[2]) for x in kept]
        self.longest = max((len(x[2]) for x in kept), default=1)
        frequency = Counter(w for x in kept for w in set(x[2]))
        mean = sum(len(x[2]) for x in kept) / max(1, len(kept))
        self.terms = {w: n for n, w in enumerate(sorted(frequency, key=lambda w: (-frequency[w], w)))}
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        for item, (_, _, words) in enumerate(kept):
            norm = k1 * (1 - b + b * len(words) / mean)
            impacts = {w: math.log(1 + (len(kept) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (k1 + 1) / (n + norm)
                       for w, n in Counter(words).items()}
            total = sum(impacts.values())
            for w, impact in impacts.items():
                self.postings[self.terms[w], item // block].append((item, impact / total))
        self.best = {key: max(x for _, x in rows) for key, rows in self.postings.items()}
        # Frequent terms that together make up at most a fixed part of any item are bounded by that part, not one by
        # one: an item is then only reached through its rare terms.
        common, self.common = np.zeros(len(kept)), 0
        by_term: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for term, at in self.postings:
            by_term[term].append((term, at))
        while self.common < len(self.terms):
            rows = [row for key in by_term[self.common] for row in self.postings[key]]
            if any(common[item] + x > COMMON_SHARE for item, x in rows):
                break
            for item, x in rows:
                common[item] += x
            self.common += 1
        self.common_bound = np.array([common[i:i + block].max() for i in range(0, len(kept), block)])
        self.rare = frozenset(w for w, n in self.terms.items() if n >= self.common)
        self.best_rare = max((x for (n, _), x in self.best.items() if n >= self.common), default=1.0)
        self.block_ids = [np.array([at for _, at in by_term[n]], dtype=int) for n in range(len(self.terms))]
        self.block_best = [np.array([self.best[key] for key in by_term[n]]) for n in range(len(self.terms))]
        # Floats are summed in another order than the bounds were: allow for rounding.
        self.slack = 1e-9

    def fewest_rare(self, threshold: float) -> int:
        """How many rare terms a passage needs at least to bring any item to the threshold."""
        return max(0, math.ceil((threshold - self.common_bound.max(initial=0) - self.slack) / self.best_rare))

    def promising_passages(self, words: list[bytes], threshold: float) -> list[tuple[int, np.ndarray]]:
        """Passages (by number) with the blocks in which some item could reach the threshold.

        Passage ``p`` holds the words from ``p`` to ``p + 2`` times the longest item. A block's bound is the part
        that common terms can give plus the block maxima of the rare terms in the passage.
        """
        hits = [(at, self.terms[w]) for at, w in enumerate(words) if w in self.rare]
        passages, blocks = max(1, len(words) // self.longest), len(self.common_bound)
        bounds = np.zeros((passages + 1) * blocks)
        if hits:
            sizes = [len(self.block_ids[t]) for _, t in hits]
            half = np.repeat([at // self.longest for at, _ in hits], sizes)
            cells = half * blocks + np.concatenate([self.block_ids[t] for _, t in hits])
            bounds = np.bincount(cells, np.concatenate([self.block_best[t] for _, t in hits]), len(bounds))
        halves = bounds.reshape(passages + 1, blocks)
        near = halves[:-1] + halves[1:] + self.common_bound >= threshold - self.slack
        return [(int(p), np.flatnonzero(near[p])) for p in np.flatnonzero(near.any(axis=1))]

    def search_block(self, terms: set[int], at: int, threshold: float) -> list[tuple[int, float]]:
        """WAND: lists in order of their next item; the first item that the summed maxima allow is the pivot."""
        lists = [[rows, 0, self.best[t, at]] for t in terms if (rows := self.postings.get((t, at)))]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0][x[1]][0])
            bound, pivot = 0.0, None
            for rows, place, best in lists:
                bound += best
                if bound >= threshold - self.slack:
                    pivot = rows[place][0]
                    break
            if pivot is None:
                break
            if lists[0][0][lists[0][1]][0] == pivot:
                score = sum(rows[place][1] for rows, place, _ in lists if rows[place][0] == pivot)
                if score >= threshold - self.slack:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for entry in lists:
                if entry[0][entry[1]][0] < target:
                    entry[1] = bisect_left(entry[0], (target,), entry[1])
            lists = [x for x in lists if x[1] < len(x[0])]
        return found

    def leaks(self, text: str | None, threshold: float, overlap: float) -> list[tuple]:
        """Items that the document holds: ``item_id, score, question_overlap, answer_overlap`` of the best passage."""
        words = words_of(text)
        if len(self.rare.intersection(words)) < self.fewest_rare(threshold):
            return []
        best: dict[int, tuple] = {}
        # Passages overlap by the longest item, so that each item lies whole in one of them.
        for passage, blocks in self.promising_passages(words, threshold):
            start = passage * self.longest
            end = start + 2 * self.longest
            terms = {self.terms[w] for w in self.terms.keys() & set(words[start:end])}
            present = None
            for at in blocks:
                for item, score in self.search_block(terms, int(at), threshold):
                    present = shingles(words[start:end]) if present is None else present
                    question, answer = self.parts[item]
                    near = set(words[start:end])
                    said = share(set(answer), near)
                    if share_of(self.whole[item], words[start:end], present) >= overlap and said >= 0.5:
                        row = (self.ids[item], score, share_of(shingles(question), words[start:end], present), said)
                        best[item] = max(best.get(item, row), row, key=lambda r: r[1])
        return list(best.values())


def share_of(wanted: set[tuple[bytes, ...]], words: list[bytes], present: set[tuple[bytes, ...]]) -> float:
    """Share of the wanted runs found among ``words``, whose full-length runs are ``present``."""
    size = len(next(iter(wanted))) if wanted else SHINGLE
    return share(wanted, present if size == SHINGLE else shingles(words, size))


def item_shards(benchmark: DataFrame, most_bytes: int) -> list[list[tuple[int, str]]]:
    """The items in shards of about ``most_bytes`` of text, so that each index fits a worker at any benchmark size."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    count = max(1, math.ceil(total / most_bytes))
    shard = F.pmod(F.xxhash64("text"), F.lit(count))
    return [[(r["item_id"], r["text"]) for r in items.where(shard == k).toLocalIterator()] for k in range(count)]


def leak_searches(benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, most_bytes: int = 8 << 20) -> list:
    """Per shard of items, a function from a text column to the items that the text holds (type ``LEAKS``).

    An item counts as leaked if one passage holds at least ``overlap`` of its five-word runs and half of its
    answer's words. Null and empty texts hold nothing; items without words are never found.
    """
    def search_for(items):
        index = benchmark.sparkSession.sparkContext.broadcast(ItemIndex(items))

        @F.pandas_udf(LEAKS)
        def search(texts: pd.Series) -> pd.Series:
            names = ("item_id", "score", "question_overlap", "answer_overlap")
            return pd.Series([[dict(zip(names, row)) for row in index.value.leaks(t, threshold, overlap)] for t in texts],
                             dtype="object")

        return search

    return [search_for(items) for items in item_shards(benchmark, most_bytes) if items]


def find_leaks(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """One row per document and benchmark item that it holds, from a pass over all documents per shard of items."""
    found = [documents.select("doc_id", F.inline(search(F.col("text"))))
             for search in leak_searches(benchmark, **settings)]
    if not found:
        return documents.sparkSession.createDataFrame(
            [], "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_leaking(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for search in leak_searches(benchmark, **settings):
        documents = documents.where(F.size(search(F.col("text"))) == 0)
    return documents
