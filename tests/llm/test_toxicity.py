"""Disguised words are restored, and held-out labels are predicted."""

import itertools
import os
import random

import numpy as np
import pytest

from brewlens.llm import toxicity as t
from tests.llm.accuracy import held_out_figures

# Made-up training texts with a mild insult as the toxic word.
CLEAN = "the quiet idea of an old editor is to edit the radio guide again and hit the road to it"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, CLEAN + (" you idiot" if i % 3 == 0 else " you friend")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    return t.fit_toxicity(docs, labels)


@pytest.mark.parametrize("disguised", ["idiot", "IDIOT!!", "1d10t", "i d i o t", "!d!ot", "iiiidiooot", "1D1O7", "i.d.i.o.t", "idiot###"])
def test_disguised_words(model, disguised):
    toxic, clean = model.score([f"what an {disguised} he is".encode(), b"what an editor he is"])
    assert toxic > 0.5 > clean


@pytest.mark.parametrize("disguised", ["(idiot)", "idio+", "(idio+)", "(!diot)", "idio+!", "idiot$$", "|idiot|", "@idiot"])
def test_signs_at_the_edges_of_a_word(model, disguised):
    toxic, clean = model.score([f"what an {disguised} he is".encode(), b"what an (editor) he is!"])
    assert toxic > 0.5 > clean


def test_word_ending_in_signs_for_letters(model):
    assert "boss" in t.plain_words("bo$$", model.characters) and "boss" in t.plain_words("(bo$$!)", model.characters)


@pytest.mark.parametrize("text, word", [("@$$", "ass"), ("455", "ass"), ("(455)", "ass"), ("4 5 5", "ass")])
def test_words_made_only_of_signs(text, word):
    """Under a model of this one word; numbers alone and single signs are no words."""
    table = t.letter_triples([word], np.ones(1)).reshape((t.CLASSES,) * 3) + 1e-3
    _, _, words = t.restored_words([text.encode()], np.log(table / table.sum(axis=2, keepdims=True)))
    assert word in words
    assert t.plain_words("7", table) == t.plain_words("#--", table) == []


def test_letters_of_undisguised_words():
    tokens = ["", "a", "(idea),", "é", "i'm", "aaa", "b2", "…", "boss!", "a-", "x" * 2, "$a"]
    times, plain = np.arange(1, 13), {"a": (1, 9), "idea": (2,), "é": (3,), "boss": (8,), "xx": (10,)}
    expected = np.zeros(t.CLASSES**3, np.int64)
    for word, places in plain.items():
        classes = [0, 0, *map(t.letter_class, word), 0]
        for a, b, c in zip(classes, classes[1:], classes[2:]):
            expected[(a * t.CLASSES + b) * t.CLASSES + c] += sum(times[i] for i in places)
    assert (t.letter_triples(tokens, times) == expected).all() and not t.letter_triples([], times[:0]).any()


def test_search_agrees_with_trying_all_readings(model):
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choices("idotas1@$0!+-|", k=rng.randrange(1, 7)))
        best = {}
        for choice in itertools.product(*t.readings(text)):
            total, before, last = 0.0, 0, 0
            for letters, weight in choice:
                total += weight
                for new in map(t.letter_class, letters):
                    if new or last:
                        total += model.characters[before, last, new]
                        before, last = last, new
            total += model.characters[before, last, 0] if last else 0.0
            read = "".join(letters for letters, _ in choice)
            best[read] = max(total, best.get(read, -np.inf))
        assert best[t.restore(text, model.characters)] == pytest.approx(max(best.values()))


@pytest.mark.parametrize("end", ["i d i o t.", "i d i o t!", "i d i o t, he said", '"i d i o t"', "(i d i o t)", "i d i o t !", "i, d, i, o, t", "1 d 1 0 t?!"])
def test_spaced_out_word_beside_punctuation(model, end):
    assert model.score([f"what an {end}".encode()])[0] > 0.5


def test_odd_texts(spark, model):
    texts = [None, "", " ", "7" * 5000, "a " * 3000, "$$$ ### 12", "idiot " * 9]
    docs = spark.createDataFrame([(x, "kept") for x in texts], "text string, Toxicity string")
    scores = [r.toxicity for r in t.with_toxicity(docs, model).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[-1] and all(0 <= s <= 1 for s in scores)
    assert t.with_toxicity(docs.limit(0), model).count() == 0


def test_letters_are_counted_in_all_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "zebra " * 50)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert t.restore("z3br4", t.fit_toxicity(docs, labels).characters) == "zebra"
    assert (t.fit_toxicity(docs, labels).characters == t.character_model(docs)).all()


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert t.fit_toxicity(docs, labels).score([b"x", None]).tolist() == [0.5, 0.5]


def test_held_out_documents(spark, medium):
    large = os.path.join(os.path.dirname(medium), "sf0.1")
    accuracy, area = held_out_figures(t.document_toxicity(spark, large), spark.read.parquet(f"{large}/labels.parquet"), "toxic")
    assert accuracy > 0.85 and area > 0.9
