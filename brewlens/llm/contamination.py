"""Benchmark passages in training texts, found with an FM-index of each shard of documents.

The benchmark is cut into windows of consecutive words.  Every task indexes
its own documents: the word sequence is sorted by suffix and its Burrows-Wheeler
transform kept as a wavelet matrix.  All windows are searched backwards at once
through rank queries; the positions of the matches are read off from the
sampled suffixes, and overlapping matches merge into spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from brewlens.llm.texts import Words, append_columns
from brewlens.session import work_area

WINDOW_WORDS = 10

#: Benchmark text searched in one pass over the documents; a larger benchmark takes several passes.
#: The windows of a pass take about 45 times its bytes while they are built, and 9 times in each task.
PASS_BYTES = 8_000_000

#: Every so many words of a run, the suffix keeps its position.
SAMPLE_EVERY = 8

#: Lower-cases A-Z and blanks every byte that is not a digit, a letter or part of a non-ASCII character.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPAN = StructType([StructField(n, IntegerType()) for n in ("first_word", "past_word", "start", "end")])
FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("item_ids", ArrayType(StringType())),
    StructField("removal_spans", ArrayType(SPAN)),
])


@dataclass
class Windows:
    """Distinct benchmark windows as rows of word numbers (from 1), right-aligned and padded with 0.

    The items of window w are ``names[i]`` for the i in ``items[bounds[w]:bounds[w + 1]]``.
    """

    words: dict[bytes, int]
    rows: np.ndarray
    lengths: np.ndarray
    names: list[str]
    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, benchmark: list[tuple[str | None, str | None]], size: int) -> Windows:
        words = Words([(text or "").encode().translate(WORD_BYTES) for _, text in benchmark])
        numbers, counts = words.codes.astype(np.int32) + 1, words.counts
        many = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
        text, first = np.repeat(np.arange(len(many)), many), np.repeat(words.bounds[:-1] - np.cumsum(many) + many, many)
        first += np.arange(len(first))
        lengths = np.minimum(counts, size)[text]
        rows = np.zeros((len(first), size), np.int32)
        for back in range(size):
            long = lengths > back
            rows[long, size - 1 - back] = numbers[(first + lengths - 1 - back)[long]]
        # Equal windows are one; its rows compare as plain bytes.
        _, kept, window = np.unique(rows.view(np.dtype((np.void, rows.itemsize * size))).ravel(), return_index=True, return_inverse=True)
        names = sorted({item for item, _ in benchmark if item is not None})
        number = {name: i for i, name in enumerate(names)}
        item = np.array([number.get(item, -1) for item, _ in benchmark] or [0], np.int64)[text]
        pairs = np.unique((window * len(names) + item)[item >= 0])
        bounds = np.searchsorted(pairs, np.arange(len(kept) + 1) * len(names))
        return cls(
            {w: i for i, w in enumerate(words.distinct.to_pylist(), 1)}, rows[kept], lengths[kept],
            names, (pairs % max(1, len(names))).astype(np.int32), bounds,
        )

    def items_of(self, window: int) -> list[str]:
        return [self.names[i] for i in self.items[self.bounds[window] : self.bounds[window + 1]]]


class WaveletMatrix:
    """A sequence of numbers with rank queries, one bit plane a level."""

    def __init__(self, sequence: np.ndarray, largest: int):
        self.planes: list[tuple[int, np.ndarray, int]] = []  # shift, zeros before each place, zeros in all
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            one = (sequence >> shift & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~one, dtype=np.int32))).astype(np.int32)
            self.planes.append((shift, zeros, int(zeros[-1])))
            sequence = np.concatenate((sequence[~one], sequence[one]))

    def rank(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``number`` stands before ``place``."""
        start = np.zeros_like(place)
        for shift, zeros, total in self.planes:
            one = (number >> shift & 1).astype(bool)
            start = np.where(one, total + start - zeros[start], zeros[start])
            place = np.where(one, total + place - zeros[place], zeros[place])
        return place - start

    def at(self, place: np.ndarray) -> np.ndarray:
        number = np.zeros_like(place)
        for _, zeros, total in self.planes:
            one = zeros[place + 1] == zeros[place]
            number = number * 2 + one
            place = np.where(one, total + place - zeros[place], zeros[place])
        return number


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes; each 0 sorts before everything else and differs from other zeros."""
    ends = np.flatnonzero(sequence == 0)
    rank = sequence.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    order, reach = np.argsort(rank, kind="stable"), 1
    while True:
        ranked = rank[order]
        classes = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
        rank = np.empty(len(sequence), np.int64)
        rank[order] = classes
        if classes[-1] == len(sequence) - 1:
            return order
        following = np.zeros(len(sequence), np.int64)
        following[:-reach] = rank[reach:]
        rank = rank * len(sequence) + following
        order, reach = np.argsort(rank, kind="stable"), reach * 2


class ShardIndex:
    """FM-index of a sequence of word numbers in which each 0 ends a run; the last number must be 0."""

    def __init__(self, sequence: np.ndarray, largest: int):
        order = suffix_order(sequence)
        self.last = WaveletMatrix(sequence[order - 1], largest)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=largest + 1))))
        starts = np.concatenate(([True], sequence[:-1] == 0))
        kept = starts | (np.arange(len(sequence)) % SAMPLE_EVERY == 0)
        self.sampled = kept[order]
        self.sample = np.where(self.sampled, order, -1)[self.sampled]
        self.sample_row = np.cumsum(self.sampled) - 1

    def step(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.smaller[number] + self.last.rank(number, place)

    def count(self, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows that occur, and the range of suffixes that start with each."""
        which = np.arange(len(windows.rows))
        low = np.zeros(len(which), np.int64)
        high = np.full(len(which), len(self.sampled), np.int64)
        for column in reversed(range(windows.rows.shape[1])):
            number = windows.rows[which, column]
            more = number > 0
            low[more], high[more] = self.step(number[more], low[more]), self.step(number[more], high[more])
            left = low < high
            which, low, high = which[left], low[left], high[left]
        return which, low, high

    def locate(self, place: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes at ``place``: steps back to the nearest sampled one."""
        found, open_, steps = np.zeros(len(place), np.int64), np.arange(len(place)), 0
        while len(open_):
            here = self.sampled[place]
            found[open_[here]] = self.sample[self.sample_row[place[here]]] + steps
            open_, place = open_[~here], place[~here]
            place, steps = self.step(self.last.at(place), place), steps + 1
        return found


def candidate_runs(numbers: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of at least ``shortest`` benchmark words within a text, each closed by a 0, and their positions.

    A word that no window holds (number 0) cannot lie in a match, so leaving
    out the other runs loses none.
    """
    known = np.concatenate(([False], numbers > 0, [False]))
    cut = np.flatnonzero(known[1:] != known[:-1])
    starts, stops = cut[::2], cut[1::2]
    inner = ends[(ends > 0) & (ends < len(numbers))]
    inner = np.unique(inner[known[inner] & known[inner + 1]])  # a text ends inside a run
    starts, stops = np.sort(np.append(starts, inner)), np.sort(np.append(stops, inner))
    long = stops - starts >= shortest
    starts, sizes = starts[long], (stops - starts)[long] + 1
    place = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    sequence = np.append(numbers, 0)[place]
    sequence[np.cumsum(sizes) - 1] = 0
    return sequence, place


def find_windows(texts: list[bytes | None], windows: Windows) -> list[pa.Array]:
    """The FOUND columns of the texts."""
    words = Words([(t or b"").translate(WORD_BYTES) for t in texts])
    numbers = np.array([windows.words.get(w, 0) for w in words.distinct.to_pylist()] or [0], np.int32)[words.codes]
    hit, items = np.zeros(len(numbers), bool), [set() for _ in texts]
    shortest = int(windows.lengths.min(initial=WINDOW_WORDS))
    sequence, place = candidate_runs(numbers, words.bounds, shortest)
    if len(sequence) and len(windows.rows):
        index = ShardIndex(sequence, len(windows.words))
        which, low, high = index.count(windows)
        many = high - low
        window = np.repeat(which, many)
        start = place[index.locate(np.arange(many.sum()) + np.repeat(high - np.cumsum(many), many))]
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + windows.lengths[window], -1)
        hit = np.cumsum(change[:-1]) > 0
        text = np.searchsorted(words.bounds, start, side="right") - 1
        for pair in np.unique(text * len(windows.rows) + window).tolist():
            items[pair // len(windows.rows)].update(windows.items_of(pair % len(windows.rows)))
    hits = np.diff(np.concatenate(([0], np.cumsum(hit)))[words.bounds])
    spans: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
    for row in np.flatnonzero(hits).tolist():
        spans[row] = merged_spans(texts[row], hit[words.bounds[row] : words.bounds[row + 1]])
    return [
        pa.array(words.counts, pa.int64()),
        pa.array(hits, pa.int64()),
        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        pa.array(spans, pa.list_(pa.struct([(name, pa.int32()) for name in SPAN.names]))),
    ]


def merged_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Each stretch of hit words, as a range of words and of bytes."""
    edges = [m.span() for m in WORD.finditer(text)]
    turns = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).tolist()
    return [(a, b, edges[a][0], edges[b - 1][1]) for a, b in zip(turns[::2], turns[1::2])]


def benchmark_passes(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items (id, text) in parts of about ``pass_bytes`` text, one part in memory at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // pass_bytes) or 1
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        yield [tuple(row) for row in chosen.collect()]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``docs`` with the benchmark items whose words each text repeats.

    ``benchmark`` has item_id and text.  A window is ``window_words``
    consecutive words of an item; an item of fewer words is one window.  Adds
    n_words, n_hit (words inside any occurrence of a window), item_ids (sorted
    distinct ids of the items found) and removal_spans (the stretches of hit
    words, as ranges of words and of bytes of the UTF-8 text).

    Null and blank texts have no words and no hits.  Repeated rows are judged
    alike.  Items without words match nothing; an item without an id counts
    for the hits but is not named.  The documents are never shuffled; a
    benchmark above ``pass_bytes`` is searched in several passes, each over
    all documents.
    """
    spark = docs.sparkSession
    marked, work = docs, work_area(spark)
    for number, part in enumerate(benchmark_passes(benchmark, pass_bytes)):
        windows = spark.sparkContext.broadcast(Windows.of(part, window_words))
        if number:
            marked = marked.withColumns({f"earlier_{name}": F.col(name) for name in EARLIER})
        marked = append_columns(marked, text_column, FOUND, lambda texts, w=windows: find_windows(texts, w.value))
        if number:
            marked = work.materialize(with_earlier(marked), "contamination")
    return marked


#: What a later pass over the documents adds to.
EARLIER = ("item_ids", "removal_spans")


def with_earlier(marked: DataFrame) -> DataFrame:
    """Unite the findings of a pass with those of the earlier ones."""
    kind = f"array<{SPAN.simpleString()}>"

    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["past_word"], span["past_word"]).alias("past_word"),
            last["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
        )
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["past_word"] >= span["first_word"])
        return F.when(
            touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)).cast(kind)
        ).otherwise(F.concat(done, F.array(span)).cast(kind))

    both = F.array_sort(F.concat("earlier_removal_spans", "removal_spans"))
    return (
        marked.withColumn("removal_spans", F.aggregate(both, F.array().cast(kind), add))
        .withColumn("n_hit", F.aggregate("removal_spans", F.lit(0).cast("bigint"),
                                         lambda n, s: n + s["past_word"] - s["first_word"]))
        .withColumn("item_ids", F.array_sort(F.array_union("earlier_item_ids", "item_ids")))
        .drop(*(f"earlier_{name}" for name in EARLIER))
    )


def cut_contamination(marked: DataFrame, text_column: str = "text") -> DataFrame:
    """Cut the removal spans out of the texts and drop the columns that ``mark_contamination`` added."""
    raw, spans = F.col(text_column).cast("binary"), F.col("removal_spans")

    def between(i):
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["end"])
        stop = F.coalesce(F.get(spans, i)["start"], F.octet_length(raw))
        return F.substring(raw, start + 1, stop - start).cast("string")

    rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), between), "")
    return marked.withColumn(
        text_column, F.when(F.size(spans) > 0, rest).otherwise(F.col(text_column))
    ).drop(*FOUND.names)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its word count, the words it shares with the benchmark, and which items those are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
