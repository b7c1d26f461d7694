"""Line probabilities agree with enumerating all labellings, and held-out labels are predicted."""

import os
from itertools import product

import numpy as np
import pytest

from brewlens.llm import line_quality as q
from tests.llm.accuracy import held_out_figures


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(4)
    sizes = [3, 0, 1, 5, 5]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    raw, moves = rng.standard_normal(sum(sizes)), rng.standard_normal((2, 2))
    expected, pairs = np.zeros(len(raw)), np.zeros((2, 2))
    for start, stop in zip(bounds, bounds[1:]):
        ways = list(product((0, 1), repeat=stop - start))
        weight = np.array([np.exp(sum(raw[start + i] * y for i, y in enumerate(w)) + sum(moves[a, b] for a, b in zip(w, w[1:]))) for w in ways])
        weight /= weight.sum()
        for way, p in zip(ways, weight):
            expected[start:stop] += p * np.array(way)
            for a, b in zip(way, way[1:]):
                pairs[a, b] += p
    bad, found = q.forward_backward(raw, moves, bounds)
    assert np.allclose(bad, expected) and np.allclose(found, pairs)


def made_up_sample():
    """Good texts, and texts in which some lines are noise."""
    good = "\n".join(["A plain sentence with several ordinary words in it.", "Another one follows, as usual."] * 3)
    noise = good + "\n" + "\n".join(["### $$$ %%% ^^^ &&& *** ((( )))", "one | two | three | four | five"] * 4)
    return [(i, noise if i % 4 == 0 else good) for i in range(200)], [(i, int(i % 4 != 0)) for i in range(200)]


def test_odd_texts(spark):
    docs, labels = made_up_sample()
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = q.fit_quality(docs, spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, quality int"))
    texts = [None, "", " \n\n", "One ordinary line of text.", "### $$$ %%% ^^^ &&&\n" * 2000, "x" * 50_000]
    scores = [r.quality for r in q.with_quality(spark.createDataFrame([(t, 1) for t in texts], "text string, QUALITY int"), model).collect()]
    assert min(scores[:4]) > 0.5 > q.GOOD_FROM > scores[4] and all(0 <= s <= 1 for s in scores)
    assert q.with_quality(docs.limit(0), model).count() == 0
    none = q.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert none.score([b"x", None]).tolist() == pytest.approx([0.5, 0.5])


def test_held_out_documents(spark, medium):
    large = os.path.join(os.path.dirname(medium), "sf0.1")
    accuracy, area = held_out_figures(q.document_quality(spark, large), spark.read.parquet(f"{large}/labels.parquet"), "quality")
    assert accuracy > 0.9 and area > 0.95
