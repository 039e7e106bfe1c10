"""Token encoding, periodic runs and vector codes against plain versions, on small made-up rows."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfwise.llm.byte_pairs import SPLIT, decode, encode, encode_and_decode, tokenizer_of_ranks
from shelfwise.llm.periodic_runs import COVER, EVERY, find_runs, periodic_runs
from shelfwise.llm.vector_codes import encode_vectors, with_group_total


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return lines.read()


def test_tokens_match_another_library(spark, ranks):
    pick = random.Random(5)
    bits = ["a", "aa", "the", " ", "  ", "\n", "'s", "é", "日本", "\U0001f600", "12", "==", "\t", "ß", "\u0000", "!"]
    texts = [None, "", " ", "a" * 50_000, "=" * 999 + "-", "don't  stop", *("".join(pick.choices(bits, k=30)) for _ in range(300))]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    tokenizer = tokenizer_of_ranks(ranks)
    found = rows.select("n", encode(F.col("text"), tokenizer).alias("t")).select("*", decode(F.col("t.ids"), tokenizer).alias("back")).collect()
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    other = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.n] or ""
        ids, starts = (np.frombuffer(x, dtype="<u4").tolist() for x in (row.t.ids, row.t.starts))
        assert ids == other.encode_ordinary(text)
        assert starts == other.decode_with_offsets(ids)[1]
        assert bytes(row.back) == text.encode()
    both = rows.select("n", encode_and_decode(F.col("text"), tokenizer).alias("t")).collect()
    assert [(r.n, r.t.ids, r.t.starts, r.t.decoded) for r in both] == [(r.n, r.t.ids, r.t.starts, r.back) for r in found]
    assert rows.limit(0).select(encode(F.col("text"), tokenizer)).count() == 0


def runs_by_comparing(words: list, least: int = 12) -> list[list[int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(([*place, period] for place, period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_comparing_all_words():
    assert {(a - b) % EVERY for a in COVER for b in COVER} == set(range(EVERY))
    pick = random.Random(7)
    for _ in range(400):
        words = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.randrange(240))]
        if len(words) > 30:
            start, period = pick.randrange(len(words) - 20), pick.randint(1, 60)
            words[start:] = [words[start + i % min(period, len(words) - start)] for i in range(len(words) - start)]
        assert find_runs(np.array(words, dtype=np.int64)).tolist() == runs_by_comparing(words)


def test_runs_are_cut_to_one_period(spark):
    song = "la le lu " * 5
    rows = [(1, f"first {song}last"), (2, None), (3, ""), (4, "x y " * 12), (5, "one two three"), (6, "w " * 30_000), (6, "w " * 30_000)]
    found = spark.createDataFrame(rows, "id int, text string").select("id", periodic_runs(F.col("text")).alias("f")).collect()
    got = [(row.id, [tuple(run) for run in row.f.runs], row.f.collapsed) for row in found]
    assert got == [(1, [(1, 15, 3)], "first la le lu last"), (2, [], ""), (3, [], ""), (4, [(0, 12, 1)], "x y"), (5, [], "one two three"),
                   (6, [(0, 30_000, 1)], "w"), (6, [(0, 30_000, 1)], "w")]


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    """Codes and errors of vectors in id order, by comparing all parts with all entries."""
    whole = [[[int(np.floor(4096 * x)) for x in part] for part in np.array_split(np.array(v), parts)] for v in vectors]
    books = [[list(v[part]) for v in whole[:entries]] for part in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda part, v: min(range(len(books[part])), key=lambda entry: (distance(v[part], books[part][entry]), entry))
    for _ in range(rounds):
        for part in range(parts):
            chosen = [choose(part, v) for v in whole]
            for entry in set(chosen):
                held = [v[part] for v, e in zip(whole, chosen) if e == entry]
                books[part][entry] = [sum(column) // len(held) for column in zip(*held)]
    codes = [[choose(part, v) for part in range(parts)] for v in whole]
    errors = [sum(distance(v[part], books[part][code[part]]) for part in range(parts)) for v, code in zip(whole, codes)]
    return ["".join(f"{entry:02x}" for entry in code) for code in codes], errors, books


def test_vector_codes_match_plain_version(spark):
    pick = random.Random(9)
    vectors = [[pick.gauss(0, 1) for _ in range(10)] for _ in range(60)] + [[0.5] * 10] * 20
    odd = [(900, "a", None), (901, None, [1.0, None] * 5), (902, "a", [float("nan")] * 10), (903, "b", [float("inf")] * 10), (904, "b", [1.0])]
    rows = [(i, pick.choice(["a", "b", None]), v) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "id bigint, `group` string, vector array<double>").withColumn("code", F.lit("x")).repartition(5)
    codes, books = encode_vectors(df, parts=4, entries=6, rounds=3)
    got = sorted(codes.collect())
    expected_codes, errors, expected_books = plain_codes(vectors, 4, 6, 3)
    assert [(r.id, r.code, r.error) for r in got] == list(zip(range(80), expected_codes, errors))
    assert [book.tolist() for book in books] == expected_books
    totals = {}
    for r in got:
        totals[r.group] = totals.get(r.group, 0) + r.error
    summed = with_group_total(codes, "group", "error", "total").collect()
    assert len(summed) == 80 and all(r.total == totals[r.group] for r in summed)
    assert encode_vectors(df.limit(0))[0].count() == 0
    with pytest.raises(Exception, match="within"):
        encode_vectors(df.select("id", "group", F.transform("vector", lambda x: x * 1e9).alias("vector")))


def test_totals_of_many_small_groups(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 500).alias("g"), F.lit(2).cast("bigint").alias("v"))
    assert {tuple(r) for r in with_group_total(rows, "g", "v", "t").groupBy("t").count().collect()} == {(12, 3000)}
