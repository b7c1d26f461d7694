"""Benchmark passages: the index search agrees with comparing every window with every text."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from brewlens.llm import contamination as c

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(x.lower() if "A" <= x <= "Z" else x for x in text or ""))


def brute(texts, items, size):
    """(n_words, n_hit, item ids) of each text, by trying every window at every place."""
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            for k in range(max(1, len(w) - size + 1) if w else 0):
                window = w[k : k + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        out.append((len(own), len(hit), sorted(found - {None})))
    return out


def made_up_rows():
    """Texts over few words, so that windows recur, with odd rows among them."""
    rng = random.Random(5)
    pool = ["a", "B", "c1", "é", "Ü", "dd"]
    items = [(str(i), " ".join(rng.choices(pool, k=rng.choice([1, 3, 4, 6, 9])))) for i in range(8, 12)]
    items += [("8", "rare-word once"), (None, "no id here today"), ("13", ""), ("14", None), items[0]]
    texts = [rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(pool, k=rng.choice([0, 1, 5, 30]))) for _ in range(60)]
    texts += [None, "", " .. ", "x RARE word, once!", "well no id here TODAY then", "z" * 5000, texts[3], items[1][1]]
    return texts, items


def test_matches_brute_force(spark):
    texts, items = made_up_rows()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for size in (3, 10):
        expected = brute(texts, items, size)
        for limit in (c.PASS_BYTES, 40):
            got = c.mark_contamination(docs, benchmark, window_words=size, pass_bytes=limit).orderBy("doc_id").collect()
            assert [(r.n_words, r.n_hit, r.item_ids) for r in got] == expected
            for r in got:
                assert sum(s.past_word - s.first_word for s in r.removal_spans) == r.n_hit


def test_cut_texts_keep_the_rest(spark):
    docs = spark.createDataFrame([(1, "Été: one, TWO three! fin", 3), (2, "one two", 4), (3, None, 5)], "doc_id long, text string, x int")
    benchmark = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    cut = c.cut_contamination(c.mark_contamination(docs, benchmark)).orderBy("doc_id")
    assert [tuple(r) for r in cut.collect()] == [(1, "Été: ! fin", 3), (2, "one two", 4), (3, None, 5)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert c.mark_contamination(docs.limit(0), benchmark).count() == 0
    assert [r.n_hit for r in c.mark_contamination(docs, benchmark.limit(0)).collect()] == [0]


def test_index_finds_every_position():
    rng = np.random.default_rng(3)
    sequence = np.append(rng.integers(0, 4, 400), 0).astype(np.int32)
    index = c.ShardIndex(sequence, 3)
    assert sorted(index.locate(np.arange(401)).tolist()) == list(range(401))


def test_job_over_documents(spark, odd):
    got = {r.doc_id: r for r in c.contaminated_documents(spark, odd).collect()}
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select(F.col("item_id").cast("string"), "text").collect()]
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    assert all(len(w) == 10 for w in windows)
    once = {doc_id for doc_id, _ in docs if [d for d, _ in docs].count(doc_id) == 1}
    for doc_id, text in docs:
        if doc_id not in once:
            continue
        own, hit, found = words(text), set(), set()
        for at in range(len(own) - 9):
            if (key := tuple(own[at : at + 10])) in windows:
                hit.update(range(at, at + 10))
                found |= windows[key]
        ids = ",".join(sorted(found - {None}))
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items) == (len(own), len(hit), len(found - {None}))
        assert r.items_sha256 == hashlib.sha256(ids.encode()).hexdigest() and r.contaminated == bool(hit)
