"""Document quality from a linear-chain conditional random field over the document's lines.

Every line is good or bad.  What counts is how the line looks, how its
neighbours look, and whether the lines around it are good.  The forward-backward
recursion gives each line's probability of being bad; the document's quality
follows from their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from brewlens.llm.labels import SAMPLE_ROWS, fit_logistic, held_out, labelled_sample
from brewlens.llm.texts import append_columns, blocks, text_bytes
from brewlens.session import WorkArea, work_area

GOOD_FROM = 0.3

LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
DIGITS = b"0123456789"

#: Looks of a line, each 0 or 1.
LOOKS = (
    "few_letters", "very_few_letters", "many_digits", "capitals", "few_different_words", "one_repeated_word",
    "long_words", "short_words", "few_words", "bars", "repeated_line", "no_final_stop",
)
FEATURES = 3 * len(LOOKS) + 1

#: Rounds of gradient ascent, and passes that label the training lines anew.
ROUNDS, PASSES = 60, 2

#: Weight of the squared parameters in the fit.
PENALTY = 1.0


def line_looks(text: bytes | None) -> tuple[list[tuple[bool, ...]], list[int]]:
    """The looks and the length of each line that is not blank."""
    looks, lengths, seen = [], [], set()
    for line in (text or b"").split(b"\n"):
        words = line.split()
        if not words:
            continue
        signs = len(line) - len(words) + 1
        letters = signs - len(line.translate(None, LETTERS).replace(b" ", b""))
        capitals, small = len(line) - len(line.translate(None, CAPITALS)), len(line) - len(line.translate(None, SMALL))
        kinds = len(set(words))
        looks.append((
            letters < 0.9 * signs, letters < 0.75 * signs, len(line) - len(line.translate(None, DIGITS)) > 0.2 * signs,
            capitals > small, len(words) > 4 and kinds < 0.6 * len(words), len(words) > 4 and kinds < 3,
            signs > 11 * len(words), signs < 3 * len(words), len(words) < 4, line.count(b"|") > 1, line in seen,
            line.rstrip()[-1:] not in (b".", b"!", b"?"),
        ))
        lengths.append(len(line))
        seen.add(line)
    return looks, lengths


class Lines:
    """The lines of several texts, end to end, with their features and the bounds of each text."""

    def __init__(self, own: np.ndarray, lengths: np.ndarray, counts: list[int] | np.ndarray):
        self.bounds = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        self.lengths = lengths
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        full = np.diff(self.bounds) > 0
        before[self.bounds[:-1][full]] = 0
        after[self.bounds[1:][full] - 1] = 0
        self.features = np.hstack((own, before, after, np.ones((len(own), 1), np.float32)))

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Lines:
        found = [line_looks(t) for t in texts]
        own = np.array([look for looks, _ in found for look in looks], np.float32).reshape(-1, len(LOOKS))
        return cls(own, np.array([n for _, lengths in found for n in lengths], float), [len(looks) for looks, _ in found])

    def by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0.0], np.cumsum(values)))[self.bounds])


def forward_backward(raw: np.ndarray, moves: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being bad, and of each pair of states with the line before.

    ``raw`` is the score of "bad" over "good" for each line and ``moves`` the
    2 x 2 scores of neighbouring states.  The texts advance line by line
    together; messages are kept as log odds of "bad".
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    ahead, behind = np.zeros(len(raw)), np.zeros(len(raw))

    def passed(odds: np.ndarray, m: np.ndarray) -> np.ndarray:
        return np.logaddexp(m[0, 1], m[1, 1] + odds) - np.logaddexp(m[0, 0], m[1, 0] + odds)

    for step in range(1, sizes.max(initial=0)):
        at = starts[: np.searchsorted(-sizes, -step, side="left")] + step
        ahead[at] = passed(ahead[at - 1] + raw[at - 1], moves)
        at = (starts + sizes)[: len(at)] - 1 - step
        behind[at] = passed(behind[at + 1] + raw[at + 1], moves.T)
    bad = 1 / (1 + np.exp(-np.clip(ahead + raw + behind, -500, 500)))
    inner = np.ones(len(raw), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    here = np.flatnonzero(inner)
    first, second = ahead[here - 1] + raw[here - 1], raw[here] + behind[here]
    pair = np.stack([moves[0, 0] + 0 * first, moves[0, 1] + second, moves[1, 0] + first, moves[1, 1] + first + second])
    pair = np.exp(pair - pair.max(axis=0))
    return bad, (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2)


def fit_field(lines: Lines, bad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and state moves that make the labels ``bad`` of the lines likeliest."""
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    inner = np.ones(len(bad), bool)
    inner[lines.bounds[:-1][np.diff(lines.bounds) > 0]] = False
    here = np.flatnonzero(inner)
    seen = np.bincount(bad[here - 1].astype(int) * 2 + bad[here].astype(int), minlength=4).reshape(2, 2)
    squares, move_squares = np.full(FEATURES, 1e-9), np.full((2, 2), 1e-9)
    for _ in range(ROUNDS):
        found, pairs = forward_backward(lines.features @ weights, moves, lines.bounds)
        slope = lines.features.T @ (bad - found) - PENALTY * weights
        move_slope = seen - pairs - PENALTY * moves
        squares, move_squares = squares + slope**2, move_squares + move_slope**2
        weights = weights + 0.5 * slope / np.sqrt(squares)
        moves = moves + 0.5 * move_slope / np.sqrt(move_squares)
    return weights, moves


class QualityModel:
    """The field's parameters, and how a document's share of bad text becomes its quality."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray, slope: float, intercept: float):
        self.weights, self.moves, self.slope, self.intercept = weights, moves, slope, intercept

    def bad_share(self, lines: Lines) -> np.ndarray:
        bad, _ = forward_backward(lines.features @ self.weights, self.moves, lines.bounds)
        return lines.by_text(bad * lines.lengths) / np.maximum(lines.by_text(lines.lengths), 1)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.bad_share(Lines.of(texts)) + self.intercept, -500, 500)))


def learn(lines: Lines, good: np.ndarray) -> QualityModel:
    """Fit the field to documents known to be good or not.

    Only documents are labelled.  Lines of good documents are good.  A line of
    another document is bad if lines like it are commoner there than in good
    documents, its most suspicious line always; the fitted field then
    labels the lines of these documents again.
    """
    document = np.repeat(np.arange(len(good)), np.diff(lines.bounds))
    row, feature = np.nonzero(lines.features[:, : len(LOOKS)])
    other = ~good[document]
    weights, intercept = fit_logistic(row, feature, np.ones(len(row)), other.astype(float), len(LOOKS))
    raw = lines.features[:, : len(LOOKS)] @ weights + intercept
    usual = other.mean() if len(other) else 0.5
    raw = raw - np.log(max(usual, 1e-9) / max(1 - usual, 1e-9))
    for turn in range(PASSES):
        most = np.full(len(good), -np.inf)
        np.maximum.at(most, document, raw)
        bad = other & ((raw > 0) | (raw == most[document]))
        weights, moves = fit_field(lines, bad.astype(float))
        found, _ = forward_backward(lines.features @ weights, moves, lines.bounds)
        raw = found - 0.5
    model = QualityModel(weights, moves, 0.0, 0.0)
    share = model.bad_share(lines)
    slope, intercept = fit_logistic(np.arange(len(share)), np.zeros(len(share), np.int64), share, good.astype(float), 1, penalty=0.01)
    return QualityModel(weights, moves, float(slope[0]), intercept)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS // 4, work: WorkArea | None = None) -> QualityModel:
    """Learn from at most ``rows`` labelled documents (see ``labelled_sample``).

    Tasks reduce the sampled texts to the looks of their lines; only these
    come to the driver.
    """
    sample = labelled_sample(docs, labels, "quality", rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found = [line_looks(t) for t in text_bytes(block, "text")]
                packed = [np.packbits(np.array(looks, bool).reshape(-1, len(LOOKS)), axis=1).tobytes() for looks, _ in found]
                lengths = pa.array([n for _, n in found], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(packed, pa.binary()), lengths], names=["label", "looks", "lengths"])

    table = sample.mapInArrow(run, "label int, looks binary, lengths array<int>").toArrow()
    packed = np.frombuffer(b"".join(table.column("looks").to_pylist()), np.uint8).reshape(-1, -(-len(LOOKS) // 8))
    lengths = table.column("lengths").combine_chunks()
    lines = Lines(
        np.unpackbits(packed, axis=1, count=len(LOOKS)).astype(np.float32),
        lengths.flatten().to_numpy().astype(float),
        np.diff(lengths.offsets.to_numpy()),
    )
    return learn(lines, table.column("label").to_numpy() == 1)


SCORE = StructType([StructField("quality", DoubleType())])


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality`` from 0 to 1 for each whole text; null and blank texts have no bad line."""
    return append_columns(docs, text_column, SCORE, lambda texts: [pa.array(model.score(texts))])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, and whether its label was kept from the model."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = with_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted")
    )
