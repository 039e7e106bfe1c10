"""Byte-level byte-pair encoding of whole texts, and decoding back to their bytes.

A text is split by a pattern, and each distinct part is encoded once by the ``tokenizers``
library, which writes bytes as characters, merges them, and tells which characters of the part
each token covers. Tokens and places of a text are then put together from those of its parts.

Decoding turns the characters of each token back into bytes and joins the bytes before they are
read as text, so a character that is spread over several tokens comes back whole.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

# Contractions, letters, digits and other signs with a space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PARTS = 300_000  # parts remembered by a task; beyond that it starts anew
CHARACTERS = 1_000_000  # texts are split together up to about this length
ENCODED = "ids binary, starts binary"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def tokenizer_of_ranks(ranks: bytes) -> Tokenizer:
    """A tokenizer from the lines ``base64 token, rank`` of a rank file.

    Any two neighbours that make up a token may merge, the lowest rank first, so every way to cut
    a token in two tokens is a merge. A part that is a token itself is not cut at all.
    """
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sign = byte_characters()
    written = {token: "".join(sign[b] for b in token) for token in tokens}
    merges = [(written[token[:cut]], written[token[cut:]]) for token in sorted(tokens, key=tokens.get)
              for cut in range(1, len(token)) if token[:cut] in tokens and token[cut:] in tokens]
    tokenizer = Tokenizer(models.BPE(vocab={written[t]: rank for t, rank in tokens.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def grouped(texts: Iterator[str]) -> Iterator[list[str]]:
    """The texts in lists of bounded length; a longer text is alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def places(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first[k], first[k] + 1, ...``, ``sizes[k]`` of them for each k, in one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)


class Encoder:
    """Encodes texts part by part and remembers the parts."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.split = tokenizer, regex.compile(SPLIT)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.first = self.sizes = self.chars = np.empty(0, dtype=np.int64)
        self.ids = self.starts = np.empty(0, dtype=np.uint32)

    def learn(self, parts: list[str]) -> None:
        """Encode parts that are not known yet."""
        found = self.tokenizer.encode_batch(parts, add_special_tokens=False)
        self.numbers.update(zip(parts, range(len(self.numbers), len(self.numbers) + len(parts))))
        sizes = np.array([len(e) for e in found])
        ids = np.fromiter((i for e in found for i in e.ids), dtype=np.uint32)
        starts = np.fromiter((start for e in found for start, _ in e.offsets), dtype=np.uint32)
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.chars = np.concatenate([self.chars, [len(part) for part in parts]])
        self.ids, self.starts = np.concatenate([self.ids, ids]), np.concatenate([self.starts, starts])

    def encode_all(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each text, and the character at which each token starts."""
        parts = [self.split.findall(text) for text in texts]
        if len(self.numbers) > KNOWN_PARTS:
            self.forget()
        if new := list(dict.fromkeys(part for found in parts for part in found if part not in self.numbers)):
            self.learn(new)
        out = []
        for found in parts:
            number = np.fromiter(map(self.numbers.__getitem__, found), dtype=np.int64, count=len(found))
            sizes, chars = self.sizes[number], self.chars[number]
            at = places(self.first[number], sizes)
            out.append((self.ids[at], self.starts[at] + np.repeat(np.cumsum(chars) - chars, sizes).astype(np.uint32)))
        return out


def encoded_batches(batches: Iterator[pd.Series], tokenizer: Tokenizer) -> Iterator[pd.DataFrame]:
    """``ids`` and ``starts`` of the texts, in frames of bounded size."""
    # Spark's tasks already use all cores; further threads would only hold on to memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Encoder(tokenizer)
    for batch in batches:
        for texts in grouped(text or "" for text in batch):
            found = encoder.encode_all(texts)
            yield pd.DataFrame({"ids": [ids.astype("<u4").tobytes() for ids, _ in found], "starts": [starts.astype("<u4").tobytes() for _, starts in found]})


def decoded_batches(batches: Iterator[pd.Series], tokenizer: Tokenizer) -> Iterator[pd.Series]:
    """The bytes that encoded ids stand for."""
    value = {sign: b for b, sign in enumerate(byte_characters())}
    tokens = [bytes(value[sign] for sign in tokenizer.id_to_token(i) or "") for i in range(max(tokenizer.get_vocab().values()) + 1)]
    data, sizes = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.array([len(token) for token in tokens])
    first = np.cumsum(sizes) - sizes
    for batch in batches:
        numbers = (np.frombuffer(x or b"", dtype="<u4") for x in batch)
        yield pd.Series([data[places(first[n], sizes[n])].tobytes() for n in numbers], dtype=object)


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """``ids`` and ``starts`` of a text as binary columns of little-endian unsigned 32-bit numbers.

    ``starts`` are characters of the text; tokens that share a character start at it. A null or
    empty text has no tokens.
    """
    @F.pandas_udf(ENCODED)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from encoded_batches(batches, tokenizer)

    return encoded(text)


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """The bytes that encoded ``ids`` stand for; cast them to string for the text. Null ids give no bytes."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from decoded_batches(batches, tokenizer)

    return decoded(ids)


def encode_and_decode(text: Column, tokenizer: Tokenizer) -> Column:
    """``ids`` and ``starts`` of a text, and the bytes that the ids decode to, in one pass: tells whether a vocabulary keeps a corpus whole."""
    @F.pandas_udf(f"{ENCODED}, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        frames, ids = itertools.tee(encoded_batches(batches, tokenizer))
        for frame, decoded in zip(frames, decoded_batches((frame["ids"] for frame in ids), tokenizer)):
            yield frame.assign(decoded=decoded)

    return both(text)
