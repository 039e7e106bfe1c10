"""Document quality by supervised subword embeddings.

Every byte n-gram, word and pair of neighbouring words of a text hashes to a learned vector; the mean of these
vectors goes through a softmax over "poor" and "good". The vectors are trained by stochastic
gradient descent in numpy on a bounded sample of labelled texts. For scoring, the two output
weights are folded into the vectors, so that a text's score needs one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.tables import labelled_texts

BITS = 17  # 2**BITS vectors
GRAMS = (2, 3, 4)
PIECE = 1 << 20  # bytes hashed at a time, so that a huge text needs little memory
MIX = np.uint32(2654435761)


def pieces(text: str | None) -> Iterator[np.ndarray]:
    """The text's bytes between spaces, in pieces that overlap by what the longest n-gram needs."""
    data = np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, max(1, len(data) - max(GRAMS) + 1), PIECE):
        yield data[start:start + PIECE + max(GRAMS) - 1]


def hashed_units(data: np.ndarray) -> np.ndarray:
    """Vector numbers of all byte n-grams, words and pairs of neighbouring words in ``data``."""
    found, rolled = [], data.astype(np.uint32)
    for size in range(2, max(GRAMS) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) ^ data[size - 1:]
        mixed = (rolled + np.uint32(size)) * MIX
        if size in GRAMS:
            found.append(mixed >> np.uint32(32 - BITS))
        if size == 2:  # a word's hash is the sum of those of its byte pairs
            sums = np.concatenate([np.zeros(1, np.uint32), np.cumsum(mixed, dtype=np.uint32)])
    breaks = np.flatnonzero(data <= 32)
    words = (sums[breaks[1:]] - sums[breaks[:-1]])[np.diff(breaks) > 1]
    found.append((words ^ np.uint32(1)) * MIX >> np.uint32(32 - BITS))
    # Neighbours hash to their exclusive or, so that all immediate repeats share one vector.
    found.append(((words[1:] ^ words[:-1]) + np.uint32(2)) * MIX >> np.uint32(32 - BITS))
    return np.concatenate(found)


@dataclass
class QualityModel:
    """``evidence[u]``: how far unit ``u`` moves the log odds of "good"; ``prior``: the log odds without text."""

    evidence: np.ndarray
    prior: float

    def log_odds(self, text: str | None) -> float:
        total = units = 0
        for data in pieces(text):
            hashed = hashed_units(data)
            total += float(self.evidence[hashed].sum(dtype=np.float64))
            units += len(hashed)
        return self.prior + total / max(units, 1)

    def score(self, text: Column) -> Column:
        """Probability that a text is good, over the whole text; null counts as empty."""
        model = self

        @F.pandas_udf(T.DoubleType())
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                odds = np.array([model.log_odds(t) for t in texts], dtype="float64")
                yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return probability(text)


def train(texts: list[str], good: np.ndarray, size: int = 8, epochs: int = 8, rate: float = 20.0,
          seed: int = 7) -> QualityModel:
    """Gradient descent on the softmax loss, one document a step, at a falling rate."""
    if len(texts) == 0:
        return QualityModel(np.zeros(1 << BITS, dtype=np.float32), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    bags = []
    for text in texts:
        units, counts = np.unique(np.concatenate([hashed_units(p) for p in pieces(text)]), return_counts=True)
        bags.append((units.astype(np.int32), (counts / counts.sum()).astype(np.float32)))
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            units, shares = bags[i]
            rows = vectors[units]
            mean = shares @ rows
            z = mean @ output + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[int(good[i])] -= 1
            now = np.float32(rate * (1 - step / steps))
            back = output @ error
            output -= now * 0.05 * np.outer(mean, error)
            bias -= now * 0.005 * error
            vectors[units] = rows - now * shares[:, None] * back
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, in_training, most: int = 4_000) -> QualityModel:
    """Train on about ``most`` labelled documents that ``in_training`` admits; whole texts are used."""
    rows = labelled_texts(documents, labels, "quality", in_training, most).toPandas()
    return train(rows["text"].tolist(), rows["label"].to_numpy())
