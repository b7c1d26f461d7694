"""Text probabilities agree with a plain count of words and a plain sum over segmentations."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brewlens.llm import lattice_model as m
from brewlens.llm.pieces import BYTE_WEIGHT, load_vocabulary


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def spelled(word, by_piece):
    """Probability of all segmentations, by plain recursion over prefixes."""
    total = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - 48), end):
            weight = by_piece.get(word[start:end], BYTE_WEIGHT if end - start == 1 else None)
            if weight is not None:
                total[end] += total[start] * math.exp(weight)
    return total[-1]


def brute(rows):
    """(n_tokens, n_known, train_tokens, base_score, score) of each (text, learn)."""
    vocabulary = load_vocabulary()
    by_piece = {p: w for p, w in zip(vocabulary.pieces, vocabulary.weights) if p}
    tokens = [[w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", lower(t))] + [b""] for t, _ in rows]
    counts = Counter(w for own, (_, learn) in zip(tokens, rows) if learn for w in own)
    total, kinds = sum(counts.values()), len(counts)

    def score(word):
        pieces = spelled(b" " + word, by_piece) if word else math.exp(m.END_WEIGHT)
        spread = m.DISCOUNT * kinds / total if total else 1
        return math.log10((max(counts[word] - m.DISCOUNT, 0) / total if total else 0) + spread * pieces)

    return [
        (len(own), sum(w in counts for w in own), total,
         sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), sum(map(score, own)))
        for own in tokens
    ]


ROWS = [("The cat sat on the mat", True), ("the cat\tran away É é", True), ("A dog sat on THE log", False), (None, True), ("", False),
        ("the cat sat", None), (" \n ", True), ("the cat sat on the mat " * 50, True), ("q" * 30, False)]


@pytest.mark.parametrize("common", [m.COMMON_WORDS, 4, 0])
def test_matches_plain_computation(spark, common):
    docs = spark.createDataFrame([(i // 2, t, x) for i, (t, x) in enumerate(ROWS)], "doc_id long, text string, score boolean")
    got = m.score_texts(docs.coalesce(1), F.col("score"), common_words=common).collect()
    expected = sorted((i // 2, *e) for i, e in enumerate(brute(ROWS)))
    found = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got)
    assert [f[:4] for f in found] == [e[:4] for e in expected]
    for f, e in zip(found, expected):
        assert f[4:] == pytest.approx(e[4:], rel=1e-9, abs=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = m.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and -30 < row.score < 0
    assert m.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_job_over_documents(spark, small):
    got = m.document_log_probabilities(spark, small).collect()
    docs = spark.read.parquet(f"{small}/documents.parquet").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 != 2).alias("learn")).collect()
    expected = dict(zip([d.doc_id for d in docs], brute([(d.text, d.learn) for d in docs])))
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(expected[r.doc_id], rel=1e-6)
    assert {r.doc_id for r in got if r.held_out} == {d.doc_id for d in docs if not d.learn}
