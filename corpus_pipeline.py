"""From raw documents to training data: the corpus operators in a row.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  ``run`` writes every stage's result to the shared folder
and goes on from there, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm import contamination, line_quality, piece_codec, simhash, toxicity
from brewlens.session import work_area


def beside(docs: DataFrame, added: Iterable[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``step``, whose own columns ``added`` may share their names."""
    names = {name.lower() for name in added}
    aside = {c: f"documents_{i}" for i, c in enumerate(docs.columns) if c.lower() in names}
    after = step(docs.withColumnsRenamed(aside))
    return after.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line classifier does not reject."""
    model = line_quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return beside(docs, ["quality"], lambda d: line_quality.with_quality(d, model).where(F.col("quality") >= line_quality.GOOD_FROM))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose restored words are not toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return beside(docs, ["toxicity"], lambda d: toxicity.with_toxicity(d, model).where(F.col("toxicity") < toxicity.TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; those with no other word go."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")

    def cut(rows: DataFrame) -> DataFrame:
        marked = contamination.mark_contamination(rows, benchmark)
        marked = marked.where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
        if "n_chars" in marked.columns:
            rest = contamination.cut_contamination(marked.withColumn("was_cut", F.col("n_hit") > 0))
            return rest.withColumn("n_chars", F.when(F.col("was_cut"), F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
        return contamination.cut_contamination(marked)

    return beside(docs, [*contamination.FOUND.names, "was_cut"], cut)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their piece ids, and whether decoding these restores the text."""
    return piece_codec.encode_restorable(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    work, docs = work_area(spark), spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
