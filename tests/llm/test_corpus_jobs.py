"""Corpus jobs on small made-up documents, with nulls, empty texts, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_toxic, mix_sources
from shelfwise.llm import fingerprints, near_duplicates, repeated_lines, token_counts, web_archive
from shelfwise.llm.components import connected_components
from shelfwise.llm.decontaminate import drop_leaking, find_leaks
from shelfwise.llm.mixing import mix_documents
from shelfwise.llm.quality import fit_quality
from shelfwise.llm.scratch import Scratch
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.shared_files import write_whole
from shelfwise.llm.toxicity import Grammar, fit_toxicity
from shelfwise.llm.words import words_of

DOCUMENTS = "doc_id bigint, text string, source string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=5)) for _ in range(words)]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_near_duplicates_match_all_pairs(spark, empty):
    base = prose(1, 300)
    near = [[*base[:k], "edit", *base[k + 1:]] for k in range(40, 80)]
    texts = [" ".join(x) for x in [base, *near, base[:200] + prose(2, 100), prose(3, 300), prose(3, 300)[:295]]]
    texts += [None, "", "one", "One!", "was " * 400, "was " * 390]
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)] + [(None, texts[0], "a")], DOCUMENTS).withColumn("group", F.lit(1))
    got = {r.doc_id: r.group for r in near_duplicates.near_duplicate_groups(df).collect()}
    bags = []
    for t in texts:
        w = words_of(t)
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter({(): 1}))
    for a in range(len(texts)):
        for b in range(a):
            shared = sum((bags[a] & bags[b]).values())
            if shared >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - shared):
                assert got[a] == got[b], (a, b)
    assert got[None] == got[0] and len(set(got.values())) == 6
    kept = near_duplicates.keep_one_each(df.union(df))
    assert kept.count() == 6 and kept.columns == df.columns
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    base = prose(1, 300)
    texts = [" ".join([*base[:k], "edit", *base[k + 1:]]) for k in range(40, 70)] + [" ".join(prose(2, 300))]
    bags = spark.createDataFrame([(i, near_duplicates.sign(t)[3], near_duplicates.bag_of(t).tolist()) for i, t in enumerate(texts)],
                                 "node bigint, sketch binary, bag array<int>")
    buckets = bags.select(F.explode(F.array(F.lit(7), F.lit(8))).alias("band"), "node", F.col("node").alias("root"))
    links = near_duplicates.links_within(buckets, bags, 0.8).collect()
    assert {(r.a, r.b) for r in links} == {(a, b) for a in range(30) for b in range(a)}


def test_components_of_a_path_and_a_loop(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(40, 40), (31, 30)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {30: 30, 31: 30}


def test_repeated_lines_match_a_plain_count(spark, empty):
    texts = ["Shared line of text\nown one here\n", "  shared LINE of text\t\nShared line of text\nsecond text", None, "", "short\nx",
             "short\nsecond text"]
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)] + [(None, "Second Text", "a")], DOCUMENTS)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in repeated_lines.drop_repeated_lines(df.withColumn("n_lines", F.lit("x"))).collect()}
    assert got == {0: (3, 0, texts[0]), 1: (3, 2, "second text"), 2: (1, 0, ""), 3: (1, 0, ""), 4: (2, 0, texts[4]), 5: (2, 1, "short"),
                   None: (1, 1, "")}
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 5000))
    assert sorted(repeated_lines.PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_leaks_are_found_whole_and_clean_texts_left(spark, empty):
    items = [" ".join(prose(i, 20)) + ". " + " ".join(prose(100 + i, 6)) + "." for i in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id bigint, text string")
    filler = " ".join(prose(500, 400))
    texts = [f"{filler} {items[3].upper()} {filler}", filler, None, "", items[7], items[8].partition(".")[0]]
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, benchmark).collect()} == {(0, 3), (4, 7)}
    assert {r.doc_id for r in find_leaks(df, benchmark, most_bytes=500).collect()} == {0, 4}
    assert {r.doc_id for r in drop_leaking(df, benchmark).collect()} == {1, 2, 3, 5}
    assert find_leaks(df, benchmark.where("false")).count() == 0 and find_leaks(empty, benchmark).count() == 0


def test_mix_meets_targets(spark, empty):
    rows = [(i, " ".join(prose(i, 1 + i % 50)), [None, "a", "b", "c"][i % 4]) for i in range(400)] + [(900, None, "a"), (901, "", "d")]
    got = mix_documents(spark.createDataFrame(rows, DOCUMENTS)).select("source", "words", "copies", "plan.target").toPandas()
    assert got["copies"].between(0, 2).all()
    taken = (got["copies"] * got["words"]).groupby(got["source"], dropna=False).sum()
    target = got.groupby("source", dropna=False)["target"].first()
    assert abs(target.sum() - 1.5 * got["words"].sum()) < 1e-6 and (abs(taken - target) <= 5).all()
    assert mix_documents(empty).count() == 0


@pytest.mark.parametrize("part", [0.1, 0.3])
def test_mix_meets_targets_beside_a_very_long_document(spark, part):
    # Made-up texts; each source has one document with a large part of its words, and one row that repeats an id.
    short = [(1000 * s + i, "w " * (20 + i % 30), f"s{s:02}") for s in range(20) for i in range(300)]
    whole = sum(20 + i % 30 for i in range(300))
    rows = short + [(1000 * s + 999, "w " * int(whole * part / (1 - part)), f"s{s:02}") for s in range(20)] + short[:1]
    got = mix_documents(spark.createDataFrame(rows, DOCUMENTS)).select("source", "words", "copies", "plan.target").toPandas()
    taken = (got["copies"] * got["words"]).groupby(got["source"]).sum()
    assert (abs(taken - got.groupby("source")["target"].first()) <= 10).all()  # half the shortest document


def test_shards_differ_by_one_document(spark, empty):
    df = spark.createDataFrame([(i, None if i % 9 == 0 else "x", "a") for i in range(101)] + [(None, "y", "a")] * 3, DOCUMENTS)
    got = assign_shards(df.withColumn("shard", F.lit("old")), 8).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["size", "max", "nunique"])
    assert len(got) == 104 and set(sizes["size"]) == {13} and (sizes["max"] == 12).all() and (sizes["nunique"] == 13).all()
    assert assign_shards(empty, 8).count() == 0


def test_archives_give_back_every_page(spark):
    page = "<p>" + " ".join(prose(1, 300)) + "</p>"
    rows = [(1, "http://a/ü b", page), (2, None, page), (3, "http://c", "small"), (4, "http://d", "small"), (5, "x\r\ny", None), (6, "u", page + "é\r\n\r\n")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in web_archive.read_archives(web_archive.write_archives(df, "2020-01-01T00:00:00Z")).collect()}
    for number, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 2) if number == 1 else ("response", None)
        assert got[number] == (len(data), hashlib.sha1(data).hexdigest(), *kind)
    assert web_archive.read_archives(web_archive.write_archives(df.where("false"), "2020-01-01T00:00:00Z")).count() == 0


def test_archives_tell_what_is_stored(spark, scratch):
    # Made up for the test: a record whose payload was cut after its headers were written.
    whole = web_archive.record(1, "u", b"a whole page", "0" * 40, None, "t")
    (data, _), = web_archive.archives(iter([whole.replace(b"a whole page", b"a whole")]))
    write_whole(f"{scratch}/cut.warc.zst", data)
    row = web_archive.read_archives(spark.createDataFrame([(f"{scratch}/cut.warc.zst",)], "path string")).first()
    assert (row.payload_bytes, row.payload_digest) == (7, hashlib.sha1(b"a whole").hexdigest())


def test_archive_keeps_payloads():
    records = [web_archive.record(i, "u", str(i).encode() * 500, "d", None, "t") for i in range(200)]
    (data, count), = web_archive.archives(iter(records))
    assert count == 200 and [b.partition(b"\r\n\r\n")[2] for _, b in web_archive.read_records(data)] == [str(i).encode() * 500 for i in range(200)]


def test_fingerprints_tell_versions_apart(spark, empty):
    text = "\n".join(" ".join(prose(i, 6)) + "." for i in range(40))
    df = spark.createDataFrame([(1, text, "a"), (2, text, "a"), (3, None, "a"), (4, "x", "a"), (4, "x", "a"), (None, "", "a")], DOCUMENTS)
    got = fingerprints.version_fingerprints(df).toPandas().sort_values("doc_id")
    assert len(got) == 6 and got["fingerprint"].iloc[0] == got["fingerprint"].iloc[1] != got["fingerprint"].iloc[3]
    first = got.iloc[0]
    assert first["near_next"] == 1.0 and 0.5 < first["near_edited"] < 1 and first["n_chars"] == len(text)
    cut = len(text) - len(text) // 4
    assert first["edited_sha256"] == hashlib.sha256((text[:cut] + text[:len(text) // 4]).encode()).hexdigest()
    assert fingerprints.version_fingerprints(empty).count() == 0


def test_fingerprints_know_edited_texts_without_sentences(spark):
    texts = [" ".join(prose(1, 200)), " ".join(prose(3, 200)), "".join(prose(2, 200)), "was " * 200]
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)
    got = fingerprints.version_fingerprints(df).toPandas().set_index("doc_id")["near_edited"]
    assert got[0] > 0.4 and (got > 0).all()


def test_next_documents_are_found_across_runs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_CHARS", 100)
    texts = {i * 7 - 50: " ".join(prose(i, 4 + i % 5)) for i in range(40)}
    df = spark.createDataFrame([(i, t, "a") for i, t in texts.items()], DOCUMENTS).repartition(5)
    versions = fingerprints.edited_versions(df, Scratch(spark))
    # Texts are dealt out once, by run.
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r.doc_id: r for r in versions.collect()}
    ids = sorted(texts)
    assert len(got) == 40 and len({r.run for r in got.values()}) > 5
    for i, after in zip(ids, ids[1:] + ids[:1]):
        quarter = len(texts[i]) // 4
        assert (got[i].next_id, got[i].edited_text) == (after, texts[i][:len(texts[i]) - quarter] + texts[after][:quarter])


@pytest.mark.parametrize("block", [1, 3, 100])
def test_token_counts_across_blocks(spark, scratch, block):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 0], "b": [0, 1, 2], "c": [3, 4, 5, 6], "d": []}
    for name, data in files.items():
        write_whole(f"{scratch}/tokens/{block}/{name}", np.array(data, dtype=np.uint16).tobytes())
    df = spark.createDataFrame([(f"{scratch}/tokens/{block}/{n}", len(x)) for n, x in files.items()], "path string, tokens bigint")
    got = sorted((r.path[-1], r.document, r.start, r.tokens, r.closed) for r in token_counts.count_tokens(df, 0, block=block).collect())
    assert got == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 3, True), ("b", 0, 0, 0, True), ("b", 1, 1, 2, False),
                   ("c", 0, 0, 4, False)]


def test_grammar_weighs_how_an_insult_is_meant():
    grammar = Grammar({"fool": 1.0})  # made-up lexicon
    kinds = [np.flatnonzero(grammar.features(t)).tolist() for t in ("a fool", "you fool", "not a fool", "they said fool", "I kill you", "you: I kill", None, "")]
    assert kinds == [[0], [1], [2], [3], [4], [], [], []]
    assert np.flatnonzero(grammar.features("you, I will hurt")).tolist() == [4]


def test_grammar_waits_for_whoever_is_addressed():
    grammar = Grammar({"fool": 1.0})  # made-up lexicon and sentences
    kinds = [np.flatnonzero(grammar.features(t)).tolist() for t in (
        "I will kill you", "I will kill. You", "what a fool you are", "a fool. You", "I will not kill you", "kill and hurt time")]
    assert kinds == [[4], [], [1], [0], [2], []]


def test_mix_keeps_columns_with_names_of_its_own(spark):
    df = spark.createDataFrame([(i, f"{i} a b c", "xyz"[i % 3], i, -i, "p", 7) for i in range(60)],
                               f"{DOCUMENTS}, copies int, words int, plan string, `copy` int")
    got = mix_sources(spark, df, "")
    assert got.columns == df.columns and got.schema.simpleString() == df.schema.simpleString()
    assert got.count() > 60 and got.exceptAll(got.join(df, "doc_id", "left_semi")).isEmpty() and got.distinct().exceptAll(df).isEmpty()


def test_grammar_knows_reported_speech_and_negation():
    grammar = Grammar({"fool": 1.0})  # made-up lexicon and sentences
    quoted = ["they said: you fool", 'he wrote: "you fool"', '"you fool", he said', "“You fool! Get out!” she shouted.", '"I will kill you", he said']
    negated = ["he isn't a fool", "he is not such a big fool", "you can't be a fool", "she doesn't hurt you", "er ist nicht fool"]
    aimed = ["not today, you fool", "you fool said nothing", 'you are a "fool"', "he was not tired but a fool", 'they left. "you fool"']
    kinds = [{np.flatnonzero(grammar.features(t)).item() for t in texts} for texts in (quoted, negated, aimed)]
    assert kinds == [{3}, {2}, {1}]


@pytest.mark.parametrize("fit, label", [(fit_quality, "quality"), (fit_toxicity, "toxic")])
def test_classifiers_learn_marks(spark, empty, fit, label):
    marked = lambda i: i % 3 == 0
    rows = [(i, " ".join(prose(i, 60) + (["grumble", "grumble"] if marked(i) else [])), "a") for i in range(300)]
    df = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "a")], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(marked(i))) for i in range(200)] + [(900, 0), (5000, 1), (7, None)], f"doc_id bigint, {label} int")
    scores = df.select("doc_id", fit(df, labels, F.lit(True)).score(F.col("text")).alias("score")).toPandas().set_index("doc_id")["score"]
    assert scores.between(0, 1).all()
    fresh = pd.Series({i: scores[i] for i in range(200, 300)})
    assert fresh[[i for i in fresh.index if marked(i)]].mean() > fresh[[i for i in fresh.index if not marked(i)]].mean() + 0.1
    assert fit(empty, labels, F.lit(True)).score(F.col("text")) is not None


@pytest.mark.parametrize("labels", [[], [(77, 1)], [(1, 1)], [(1, None)]])
def test_all_documents_stay_if_no_toxicity_could_be_learned(spark, scratch, labels):
    folder = f"{scratch}/labels-{len(labels)}-{labels}".translate({ord(c): "_" for c in "[](), "})
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    df = spark.createDataFrame([(1, "some text", "a"), (2, None, "a")], DOCUMENTS)
    assert drop_toxic(spark, df, folder).count() == 2
