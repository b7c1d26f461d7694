"""Log-probability of texts, summed over every way to write their words.

A word's lattice has an arc for every vocabulary piece in it, weighted by the
vocabulary's own score, and one arc for the whole word, weighted by how often
the training texts hold it.  The forward recursion in log space adds up all
paths, so no single segmentation is preferred.  The mass of the two kinds of
arc follows absolute discounting: what is taken off the counts of seen words
is what the pieces spread over all words, seen or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from brewlens.llm.pieces import Vocabulary, load_vocabulary, search
from brewlens.llm.texts import SPACED, Words, append_columns, sums
from brewlens.session import WorkArea, work_area

#: Taken off the count of each seen word.
DISCOUNT = 0.75

#: Natural-log weight of the end of a text among the pieces.
END_WEIGHT = -7.0

#: Words whose figures every task keeps at hand, at most, and the longest of them in bytes; the others are joined.
COMMON_WORDS = 400_000
COMMON_BYTES = 64

#: The text block that one count table covers.
COUNT_BYTES = 8_000_000

#: The token that ends a text.
END = b""


def word_counts(docs: DataFrame) -> DataFrame:
    """(token, count) of all words of ``docs`` (text, learn); only rows with ``learn`` count, the others add 0.

    Each block of texts is counted before anything is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from brewlens.llm.texts import blocks, text_bytes

        for batch in batches:
            for block in blocks(batch, "text", COUNT_BYTES):
                words = Words([(t or b"").translate(SPACED) for t in text_bytes(block, "text")])
                learn = block.column("learn").to_numpy(zero_copy_only=False)
                counted = np.bincount(words.codes[np.repeat(learn, words.counts)], minlength=len(words.distinct))
                yield pa.RecordBatch.from_arrays([words.distinct, pa.array(counted, pa.int64())], names=["token", "count"])
                yield pa.RecordBatch.from_arrays([pa.array([END], pa.binary()), pa.array([int(learn.sum())])], names=["token", "count"])

    counted = docs.select("text", "learn").mapInArrow(run, "token binary, count long")
    return counted.groupBy("token").agg(F.sum("count").alias("count"))


def with_piece_scores(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``words`` with ``pieces``, the natural log of the probability of all the segmentations of each token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("token")
            marked = pc.binary_join_element_wise(pa.scalar(b" "), tokens, pa.scalar(b""))
            score = np.zeros(len(tokens))
            for part, lattices in search(marked, vocabulary, best=False):
                score[part] = lattices.score[lattices.end]
            score[pc.equal(tokens, pa.scalar(END)).to_numpy(zero_copy_only=False)] = END_WEIGHT
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "pieces"])

    return words.mapInArrow(run, StructType([*words.schema.fields, StructField("pieces", DoubleType())]))


def token_figures(counted: DataFrame, total: int, kinds: int) -> DataFrame:
    """(token, known, base, score): log10 of the add-one probability and of the lattice's, for each token."""
    count, ln10 = F.col("count"), float(np.log(10))
    base = F.log10((count + 1) / F.lit(float(total + kinds + 1)))
    spread = DISCOUNT * kinds / total if total else 1.0
    unseen = F.col("pieces") / ln10 + float(np.log10(spread))
    seen: Column = F.log10((count - DISCOUNT) / F.lit(float(total or 1)) + F.exp("pieces") * spread)
    return counted.select("token", "count", (count > 0).cast("long").alias("known"), base.alias("base"),
                          F.when(count > 0, seen).otherwise(unseen).alias("score"))


def common_tokens(figures: DataFrame, most: int) -> pa.Table:
    """The figures of the most frequent tokens of limited length, at most ``most``.

    The least count is read off a table of count ranges, so nothing is sorted.
    """
    short = figures.where(F.octet_length("token") <= COMMON_BYTES)
    size = F.floor(F.log2(F.col("count") + 1) * 8)
    held, least = 0, 0
    for row in sorted(short.groupBy(size.alias("size")).count().collect(), reverse=True):  # 512 ranges at most
        held += row["count"]
        if held > most:
            least = row["size"] + 1
            break
    return short.where(size >= least).select("token", "known", "base", "score").toArrow()


FIGURES = ("known", "base", "score")
PARTIAL = StructType([
    StructField("n_tokens", LongType()),
    StructField("known", DoubleType()),
    StructField("base", DoubleType()),
    StructField("score", DoubleType()),
    StructField("rare", ArrayType(BinaryType())),
])


def score_block(texts: list[bytes | None], common: pa.Table) -> list[pa.Array]:
    """Sums over the common tokens of each text, and its other tokens."""
    words = Words([(t or b"").translate(SPACED) for t in texts])
    place = pc.index_in(words.distinct, value_set=common.column("token"))
    end = pc.index(common.column("token"), pa.scalar(END, pa.binary())).as_py()
    rare = place.is_null().to_numpy(zero_copy_only=False)[words.codes]
    place = pc.fill_null(place, len(common)).to_numpy(zero_copy_only=False)[words.codes]
    out = [pa.array(words.counts + 1)]
    for name in FIGURES:
        values = common.column(name).to_numpy().astype(float)
        own = sums(np.append(values, 0.0)[place], words.bounds)
        out.append(pa.array(own + (values[end] if end >= 0 else 0.0)))
    bounds = np.concatenate(([0], np.cumsum(rare)))[words.bounds]
    left = pc.take(words.distinct, pa.array(words.codes[rare]))
    if end < 0:  # the end is rare itself
        ends = np.arange(len(texts)) + bounds[1:]
        left = pa.array(np.insert(np.array(left.to_pylist(), object), bounds[1:], END).tolist(), pa.binary())
        bounds = np.concatenate(([0], ends + 1))
    return [*out, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), left)]


def score_texts(
    docs: DataFrame,
    learn: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: Vocabulary | None = None,
    common_words: int = COMMON_WORDS,
    work: WorkArea | None = None,
) -> DataFrame:
    """(id, learn, n_tokens, n_known, train_tokens, base_score, score) of each row of ``docs``.

    The model learns from the rows where ``learn`` holds.  Words are separated
    by white space, A-Z count as a-z, and each text ends with one more token.
    ``score`` is the log10 probability of the text; ``base_score`` that of a
    plain word model with add-one smoothing, for comparison.  Null and blank
    texts are an end token alone.  Without training texts all mass is with the
    pieces.

    The figures of common words travel to the texts; texts send only their
    rare words to the word table, so no text is ever shuffled.
    """
    work = work_area(docs.sparkSession, work)
    vocabulary = vocabulary or load_vocabulary()
    rows = docs.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    counted = work.materialize(with_piece_scores(word_counts(rows), vocabulary), "word_counts")
    totals = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    figures = token_figures(counted, *totals)
    common = docs.sparkSession.sparkContext.broadcast(common_tokens(figures, common_words))
    scored = append_columns(rows, "text", PARTIAL, lambda texts: score_block(texts, common.value), COUNT_BYTES)
    scored = work.materialize(scored.drop("text").withColumn("row", F.monotonically_increasing_id()), "partial_scores")
    rare = scored.select("row", F.explode("rare").alias("token")).join(figures, "token")
    rare = rare.groupBy("row").agg(*(F.sum(name).alias(f"rare_{name}") for name in FIGURES))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))

    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "learn",
        "n_tokens",
        both("known").cast("long").alias("n_known"),
        F.lit(totals[0]).cast("long").alias("train_tokens"),
        both("base").alias("base_score"),
        both("score").alias("score"),
    )


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document under a model of six sevenths of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(docs, ~held_out)
    return scored.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
