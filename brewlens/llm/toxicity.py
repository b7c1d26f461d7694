"""Toxicity of texts whose words may be disguised by leetspeak, spacing or repeated letters.

A disguised word is seen as the output of a noisy channel: each sign stands for
one of several letters, for a gap, or for nothing.  A Viterbi search over this
lattice finds the reading that a character model of the corpus finds likeliest
(``1d1oooot``, ``i d i o t``).  A logistic model then scores the restored words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from brewlens.llm.labels import SAMPLE_ROWS, fit_logistic, held_out, labelled_sample
from brewlens.llm.texts import SPACED, Words, append_columns, blocks, lower_batches, text_bytes
from brewlens.session import WorkArea, work_area

TOXIC_FROM = 0.5

#: Letters that a sign can stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}

#: Natural-log weights of a sign that can be a letter standing for one, or for nothing or a gap.
AS_LETTER, AS_OTHER = -1.0, -6.0

#: Natural-log weight of a gap where a space or another sign stands between letters; nothing weighs 0.
AS_GAP = -0.5

#: Signs around a word that are no part of it; NO_LETTERS are those that cannot stand for a letter either.
AROUND = ".,;:?!\"'()[]{}<>#%&*-_=/\\|~`^+…«»“”„‘’¿¡"
NO_LETTERS = "".join(set(AROUND) - set(READINGS))

#: Signs that at a word's edge may be either a letter or no part of it, and those in between.
EDGE = AROUND + "".join(sign for sign in READINGS if not sign.isalnum())

#: Letter classes of the character model: 0 a gap, 1-26 a-z, 27 any other letter.
CLASSES = 28

#: So many one-letter words in a row may be one spaced-out word.
SPACED_OUT = 3

#: Restored words that the score looks at, at most, and the toxic documents that must hold one.
WORD_FEATURES = 5_000
LEAST_DOCUMENTS = 3

#: Ridge penalty of the word weights, by cross-validation on the labelled sample.
PENALTY = 0.3

#: Text whose words are held as Python strings at a time.
BLOCK_BYTES = 4_000_000
TRIPLE = re.compile(r"(.)\1\1")


def letter_class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27


def readings(text: str) -> list[list[tuple[str, float]]]:
    """For each sign of ``text``, or run of one letter, what it can stand for, with log weights."""
    out: list[list[tuple[str, float]]] = []
    for match in re.finditer(r"(.)\1*", text, re.DOTALL):
        sign, times = match[1], len(match[0])
        if sign.isalpha():
            out.append([(sign * times, 0.0)] if times < 3 else [(sign, 0.0), (sign * 2, 0.0)])
        elif letters := [(letter, AS_LETTER) for letter in READINGS.get(sign, "")]:
            out += [[*letters, ("", AS_OTHER), (" ", AS_OTHER)]] * (times if times < 3 else 1)
        else:
            out.append([("", 0.0), (" ", AS_GAP)])
    return out


def restore(text: str, model: np.ndarray) -> str:
    """The likeliest reading of ``text`` under the character model."""
    paths = {(0, 0): (0.0, "")}
    done: list[str] = []
    for options in readings(text):
        ahead: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, read) in paths.items():
            for letters, weight in options:
                total, before, last = score + weight, a, b
                for letter in letters:
                    new = letter_class(letter)
                    if new or last:  # a gap after a gap changes nothing
                        total += model[before, last, new]
                        before, last = last, new
                if (before, last) not in ahead or total > ahead[before, last][0]:
                    ahead[before, last] = total, read + letters
        paths = ahead
        if len(paths) == 1:  # all readings agree so far
            ((state, (score, read)),) = paths.items()
            done.append(read)
            paths = {state: (score, "")}
    end = max(paths.items(), key=lambda p: p[1][0] + (model[p[0][0], p[0][1], 0] if p[0][1] else 0.0))
    return "".join(done) + end[1][1]


def edge_readings(text: str) -> list[str]:
    """``text`` without the signs around it, and with those that may be letters: all of them, or the nearest and its repeats."""
    text = text.strip(NO_LETTERS + " ")
    core = text.strip(EDGE + " ")
    start = len(text) - len(text.lstrip(EDGE + " "))
    before, after = text[:start], text[start + len(core) :]
    starts = ["", before, before[len(before.rstrip(before[-1:])) :] if before else ""]
    ends = ["", after, after[: len(after) - len(after.lstrip(after[:1]))] if after else ""]
    return list(dict.fromkeys(a + core + b for a in starts for b in ends))


def can_be_word(text: str) -> bool:
    """Whether ``text`` has a letter, or signs enough that can stand for letters, as in ``@$$``."""
    return any(map(str.isalpha, text)) or sum(sign in READINGS for sign in text) > 1


def plain_words(token: str, model: np.ndarray) -> list[str]:
    """The words that a token without white space can stand for; both count if a sign at its edge may be a letter."""
    bare = token.strip(NO_LETTERS)
    if bare.isalpha() and not TRIPLE.search(bare):  # most words are not disguised
        return [bare]
    if not can_be_word(token):
        return []
    found: list[str] = []
    for core in edge_readings(token):
        found += [core] if core.isalpha() and not TRIPLE.search(core) else restore(core, model).split()
    return found


def restored_words(texts: list[bytes | None], model: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Which text holds which restored word: pairs (text, word), each once, and the words."""
    words = Words([(t or b"").translate(SPACED) for t in texts])
    tokens = [w.decode(errors="replace") for w in words.distinct.to_pylist()]
    numbers: dict[str, int] = {}
    found = [[numbers.setdefault(w, len(numbers)) for w in plain_words(t, model)] for t in tokens]
    many = np.array([len(f) for f in found], np.int64)
    flat = np.array([w for f in found for w in f], np.int64)
    text = np.repeat(np.arange(len(texts)), words.counts)
    text, first, times = text, (np.cumsum(many) - many)[words.codes], many[words.codes]
    place = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
    pairs = [np.repeat(text, times) * (1 << 32) + (flat[place] if len(flat) else place)]
    single = np.concatenate(([False], np.array([is_single(t) for t in tokens] or [False])[words.codes], [False]))
    ends = np.concatenate(([True], text[1:] != text[:-1], [True])) if len(text) else np.ones(1, bool)
    for start, stop in single_runs(single[1:-1], ends):
        spelled = " ".join(tokens[c] for c in words.codes[start:stop])
        if can_be_word(spelled):
            own = [numbers.setdefault(w, len(numbers)) for reading in edge_readings(spelled) for w in restore(reading, model).split()]
            pairs.append(np.array(own, np.int64) + text[start] * (1 << 32))
    every = np.unique(np.concatenate(pairs))
    return every >> 32, every & 0xFFFFFFFF, list(numbers)


def is_single(token: str) -> bool:
    """Whether a token is one letter or sign, alone or with punctuation around it."""
    return len(token) == 1 or len(token.strip(NO_LETTERS)) == 1 or len(token.strip(AROUND)) == 1


def single_runs(single: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Runs of at least SPACED_OUT one-letter words that lie within one text."""
    change = np.flatnonzero(np.diff(np.concatenate(([0], single.astype(np.int8), [0]))))
    out = []
    for start, stop in zip(change[::2].tolist(), change[1::2].tolist()):
        if stop - start >= SPACED_OUT:
            cuts = [start, *(start + 1 + np.flatnonzero(ends[start + 1 : stop])).tolist(), stop]
            out += [(a, b) for a, b in zip(cuts, cuts[1:]) if b - a >= SPACED_OUT]
    return out


def letter_triples(tokens: list[str], times: np.ndarray) -> np.ndarray:
    """How often each letter class follows each two others in the undisguised words among ``tokens``.

    These are words of letters, perhaps with signs around them, and no letter
    three times in a row.
    """
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 3
    signs = np.frombuffer("".join(f"\n\n{token}\n" for token in tokens).encode("utf-32-le", "replace"), np.uint32)
    distinct, place = np.unique(signs, return_inverse=True)
    kinds = [chr(sign) for sign in distinct.tolist()]
    classes = np.array([letter_class(k) if k.isalpha() else 0 for k in kinds] or [0])[place]
    odd = np.array([not k.isalpha() and k not in AROUND and k != "\n" for k in kinds] or [False])[place]
    letter, token = classes > 0, np.repeat(np.arange(len(tokens)), lengths)
    starts = letter & ~np.concatenate(([False], letter[:-1]))
    odd[2:] |= letter[2:] & (signs[2:] == signs[1:-1]) & (signs[2:] == signs[:-2])
    plain = (np.bincount(token[starts], minlength=len(tokens)) == 1) & (np.bincount(token[odd], minlength=len(tokens)) == 0)
    last = np.concatenate(([0], classes[:-1]))
    before = np.where(last > 0, np.concatenate(([0], last[:-1])), 0)
    used = (letter | (last > 0)) & plain[token]
    return np.bincount(((before * CLASSES + last) * CLASSES + classes)[used], times[token[used]], CLASSES**3).astype(np.int64)


def character_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each letter class after two others, from the undisguised words of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                words = Words([(t or b"").translate(SPACED) for t in text_bytes(block, "text")])
                tokens = [w.decode(errors="replace") for w in words.distinct.to_pylist()]
                counts = letter_triples(tokens, np.bincount(words.codes, minlength=len(tokens)))
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["triple", "n"])

    lower_batches(texts.sparkSession)
    table = np.full(CLASSES**3, 0.1)
    for row in texts.select("text").mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        table[row["triple"]] += row["n"]  # 28^3 rows at most
    table = table.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(table / table.sum(axis=2, keepdims=True))


class ToxicityModel:
    """Character model, the restored words with a weight, and the intercept."""

    def __init__(self, characters: np.ndarray, words: dict[str, float], intercept: float):
        self.characters, self.words, self.intercept = characters, words, intercept

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        text, word, names = restored_words(texts, self.characters)
        weights = np.array([self.words.get(n, 0.0) for n in names] or [0.0])
        raw = np.bincount(text, weights[word], len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, word_features: int = WORD_FEATURES, work: WorkArea | None = None
) -> ToxicityModel:
    """Learn words from at most ``rows`` labelled documents (see ``labelled_sample``), and letters from all ``docs``.

    The words looked at are those that toxic documents hold most beyond
    their share, ``word_features`` at most.
    """
    work = work_area(docs.sparkSession, work)
    sample = work.materialize(labelled_sample(docs, labels, "toxic", rows), "toxicity_sample")
    characters = character_model(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                text, word, names = restored_words(text_bytes(block, "text"), characters)
                label = block.column("label").to_numpy()
                held = pa.array(names, pa.string()).take(pa.array(word))
                bounds = np.searchsorted(text, np.arange(len(label) + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), held)
                yield pa.RecordBatch.from_arrays([pa.array(label, pa.int32()), lists], names=["label", "words"])

    held = work.materialize(sample.mapInArrow(run, "label int, words array<string>"), "toxicity_words")
    toxic, clean = (int(n or 0) for n in held.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first())
    counted = held.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")
    )
    excess = F.col("toxic") * F.log((F.col("toxic") + 0.5) * (clean + 1) / ((F.col("clean") + 0.5) * (toxic + 1)))
    chosen = counted.where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("excess", excess).where("excess > 4")
    names = [r["word"] for r in chosen.orderBy(F.desc("excess"), "word").limit(word_features).collect()]
    kept = held.select("label", F.array_intersect("words", F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")).alias("words"))
    rows_ = kept.toArrow()
    number = {n: i for i, n in enumerate(names)}
    lists, label = rows_.column("words").to_pylist(), rows_.column("label").to_numpy()
    feature = np.array([number[w] for own in lists for w in own], np.int64)
    row = np.repeat(np.arange(len(lists)), [len(own) for own in lists]) if lists else feature
    weights, intercept = fit_logistic(row, feature, np.ones(len(row)), label, len(names), PENALTY)
    return ToxicityModel(characters, dict(zip(names, weights.tolist())), intercept)


SCORE = StructType([StructField("toxicity", DoubleType())])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 for each whole text; null and empty texts have the score of a text without toxic words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_columns(docs, text_column, SCORE, lambda texts: [pa.array(shared.value.score(texts))], BLOCK_BYTES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, and whether its label was kept from the model."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = with_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )
