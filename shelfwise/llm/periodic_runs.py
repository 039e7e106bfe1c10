"""Stretches of a text that repeat themselves at a fixed distance: ``a b c a b c a b c``.

A run is a longest stretch of words that equals itself ``period`` words on, at least twice as
long as its smallest period. For every distance, pairs of words that far apart are looked at on
a grid so dense that no run of that period slips through, and each pair of equal words is
extended both ways. How far two places of a text agree is answered by an index over a
difference cover: of every 31 positions six are sampled, such that any two positions reach two
sampled ones after the same few words. Only the sampled suffixes are sorted, and the agreement
of two of them is the least agreement of neighbours between them in sorted order.

A text is one row and is searched in one task; memory and time grow with n log n of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST = 12  # words in the shortest run
COVER, EVERY = np.array([0, 1, 3, 8, 12, 18]), 31  # every distance modulo 31 lies between two members
PAIRS = 1 << 20  # looked at together
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def first_common_shifts() -> np.ndarray:
    """``shifts[a, b]``: the fewest words after which positions ``a`` and ``b`` (modulo 31) are both sampled."""
    sampled = np.isin(np.arange(2 * EVERY) % EVERY, COVER)
    after = np.stack([sampled[a:a + EVERY] for a in range(EVERY)])
    return (after[:, None] & after[None]).argmax(axis=2)


SHIFTS = first_common_shifts()
PLACE = np.searchsorted(COVER, np.arange(EVERY))


def equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, counting up to ``most``."""
    equal, going = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0)
    while len(going):
        going = going[words[a[going] + equal[going]] == words[b[going] + equal[going]]]
        equal[going] += 1
        going = going[equal[going] < most[going]]
    return equal


class Agreement:
    """Tells how many words two places of a text have in common from there on.

    ``words`` are numbers that end with one that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.concatenate([words, np.zeros(EVERY, dtype=words.dtype)])
        self.rank = None

    def sort_samples(self) -> None:
        blocks = -(-self.size // EVERY)
        at = (np.arange(blocks)[:, None] * EVERY + COVER).ravel()
        at = at[at < self.size]
        windows = np.lib.stride_tricks.sliding_window_view(self.words, EVERY)[at].astype(">u4")
        rank = np.unique(windows.view(f"V{4 * EVERY}").ravel(), return_inverse=True)[1].ravel()
        ranks, reach = [rank], len(COVER)  # ranks by 31, 62, 124 ... words; the sample 31 words on comes six later
        while rank.max() + 1 < len(at):
            later = np.zeros(len(at), dtype=np.int64)
            later[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (len(at) + 1) + later, return_inverse=True)[1].ravel()
            ranks.append(rank)
            reach *= 2
        self.rank, order = rank, np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(ranks))):
            same = np.flatnonzero(ranks[level][a] == ranks[level][b])
            for x, step in ((a, len(COVER) << level), (b, len(COVER) << level), (shared, EVERY << level)):
                x[same] += step
        shared += equal_words(self.words, at[a], at[b], np.full(len(a), EVERY))
        self.least = [shared]  # least[k][i]: the least of 2**k neighbours from i on
        while (half := 1 << (len(self.least) - 1)) * 2 <= len(shared):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from each ``a`` and ``b`` on, where ``a < b``."""
        shift = SHIFTS[a % EVERY, b % EVERY]
        equal = equal_words(self.words, a, b, np.minimum(shift, self.size - b))
        far = np.flatnonzero((equal == shift) & (b + shift < self.size))
        if len(far):
            if self.rank is None:
                self.sort_samples()
            x, y = (self.rank[p // EVERY * len(COVER) + PLACE[p % EVERY]] for p in (a[far] + shift[far], b[far] + shift[far]))
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                some = level == k
                equal[far[some]] += np.minimum(self.least[k][low[some]], self.least[k][high[some] - (1 << k)])
        return equal


def find_runs(words: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least ``least`` words, by start, then period.

    ``words`` are numbers from 0, equal for equal words.
    """
    n = len(words)
    if n < least:
        return np.empty((0, 3), dtype=np.int64)
    end = np.array([words.max() + 1])
    ahead, back = Agreement(np.concatenate([words, end])), Agreement(np.concatenate([words[::-1], end]))
    periods = np.arange(1, n // 2 + 1)
    stride = np.maximum(periods, least - periods)  # words of a run that recur one period later: at least so many
    counts = -(-(n - periods) // stride)
    found, group = [], (np.cumsum(counts) - 1) // PAIRS
    for some in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(group)) + 1):
        ends = np.cumsum(counts[some])
        number = np.arange(ends[-1]) - np.repeat(ends - counts[some], counts[some])
        a, period = number * np.repeat(stride[some], counts[some]), np.repeat(periods[some], counts[some])
        equal = words[a] == words[a + period]
        a, period = a[equal], period[equal]
        after, before = ahead(a, a + period), back(n - a - period, n - a)
        whole = after + before >= np.maximum(period, least - period)
        found.append(np.stack([a - before, after + before + period, period], axis=1)[whole])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also recurs at multiples of its smallest period.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay if every run is cut down to its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def periodic_runs(text: Column, least: int = LEAST) -> Column:
    """``runs`` of a text and the text ``collapsed`` to the first period of each, its words joined by single spaces.

    Words are separated by ASCII white space and numbered from 0. A null or empty text has no
    words: no runs, and an empty collapsed text.
    """
    @F.pandas_udf(FOUND)
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                words = (text or "").encode().split()
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words)), least)
                if len(runs):
                    words = [word for word, kept in zip(words, kept_words(len(words), runs)) if kept]
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()], b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return searched(text)
