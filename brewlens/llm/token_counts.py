"""How many vocabulary pieces each text takes, without writing the pieces.

The different words of a block of texts are inserted in a prefix tree.  The
best unigram score of each tree node is computed once for all words that share
the prefix, and the node where a word ends keeps its number of pieces; a text
then adds up the numbers of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from brewlens.llm.pieces import PART_END, Vocabulary, load_vocabulary, search, units
from brewlens.llm.texts import Words, append_columns, sums

COUNTS = StructType([StructField("n_tokens", LongType()), StructField("n_bytes", LongType())])


def count_block(texts: list[bytes | None], vocabulary: Vocabulary) -> list[pa.Array]:
    words = Words([units(t, vocabulary) for t in texts], PART_END)
    pieces = np.zeros(len(words.distinct), np.int64)
    for part, lattices in search(words.distinct, vocabulary, best=True):
        pieces[part] = lattices.pieces[lattices.end]
    return [pa.array(sums(pieces[words.codes], words.bounds)), pa.array([len(t or b"") for t in texts], pa.int64())]


def count_tokens(docs: DataFrame, text_column: str = "text", vocabulary: Vocabulary | None = None) -> DataFrame:
    """``docs`` with n_tokens, the pieces of each text's best segmentation, and n_bytes; both 0 for null and empty texts."""
    vocabulary = vocabulary or load_vocabulary()
    return append_columns(docs, text_column, COUNTS, lambda texts: count_block(texts, vocabulary))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of vocabulary pieces and of bytes of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs).select("doc_id", *COUNTS.names)
