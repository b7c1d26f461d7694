"""Texts as vocabulary pieces and back, by the shortest path through a weighted transducer.

The vocabulary's normaliser is compiled into a transducer that rewrites
characters, its pieces and the byte-by-number fallback into an automaton over
bytes whose arcs cost minus the log-weight of the piece they complete.
Composed with a text, the two span all ways to write it; the cheapest path
(smallest sum of costs) gives the piece ids.  Repeated words of a block are
solved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from brewlens.llm.pieces import PART_END, Vocabulary, load_vocabulary, search, units
from brewlens.llm.texts import Words, append_columns


def encode_block(texts: list[bytes | None], vocabulary: Vocabulary) -> pa.ListArray:
    words = Words([units(t, vocabulary) for t in texts], PART_END)
    counts, found = np.zeros(len(words.distinct), np.int64), []
    start, used = np.zeros(len(words.distinct), np.int64), 0
    for part, lattices in search(words.distinct, vocabulary, best=True):
        ids, many = lattices.paths()
        start[part], counts[part] = used + np.cumsum(many) - many, many
        used += len(ids)
        found.append(ids)
    ids = np.concatenate([*found, np.zeros(1, np.int32)])
    many = counts[words.codes]
    stops = np.concatenate(([0], np.cumsum(many)))
    place = np.arange(stops[-1]) + np.repeat(start[words.codes] - stops[:-1], many)
    missing = np.array([t is None for t in texts], bool)
    return pa.ListArray.from_arrays(
        pa.array(stops[words.bounds], pa.int32()), pa.array(ids[place]), mask=pa.array(missing)
    )


def encode(
    docs: DataFrame, text_column: str = "text", ids_column: str = "piece_ids", vocabulary: Vocabulary | None = None
) -> DataFrame:
    """``docs`` with the piece ids of each whole text.

    A null text has null ids, an empty one none.  Any UTF-8 text can be
    encoded, since bytes that no piece covers are written by number.  What the
    vocabulary's normaliser rewrites is encoded, and decoded later, as rewritten.
    """
    vocabulary = vocabulary or load_vocabulary()
    result = StructType([StructField(ids_column, ArrayType(IntegerType()))])
    return append_columns(docs, text_column, result, lambda texts: [encode_block(texts, vocabulary)])


def decode_block(ids: pa.ListArray, written: pa.Array) -> pa.Array:
    pieces = written.take(ids.flatten())
    stops = np.concatenate(([0], np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)))
    bounds = stops[np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))))]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[: stops[-1]] if len(pieces) else np.zeros(0, np.uint8)
    full = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][full])  # the mark of each first word
    bounds = bounds - np.concatenate(([0], np.cumsum(full)))
    texts = pa.Array.from_buffers(
        pa.string(), len(ids), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    )
    return pc.if_else(ids.is_null(), None, texts)


def decode(
    rows: DataFrame, ids_column: str = "piece_ids", text_column: str = "decoded", vocabulary: Vocabulary | None = None
) -> DataFrame:
    """``rows`` with the text that each list of piece ids stands for; null ids give a null text."""
    written = pa.array((vocabulary or load_vocabulary()).written, pa.binary())
    kept = rows.select(*(F.col(f"`{c}`") for c in rows.columns if c.lower() != text_column.lower()))
    schema = StructType([*kept.schema.fields, StructField(text_column, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = decode_block(part.column(ids_column), written)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)

    return kept.mapInArrow(run, schema)


def encode_restorable(
    docs: DataFrame, text_column: str = "text", ids_column: str = "piece_ids", vocabulary: Vocabulary | None = None
) -> DataFrame:
    """As ``encode``, with ``restored``: whether decoding the ids, in the same task, gives the very text."""
    vocabulary = vocabulary or load_vocabulary()
    written = pa.array(vocabulary.written, pa.binary())
    result = StructType([StructField(ids_column, ArrayType(IntegerType())), StructField("restored", BooleanType())])

    def describe(texts: list[bytes | None]) -> list[pa.Array]:
        ids = encode_block(texts, vocabulary)
        same = pc.equal(decode_block(ids, written).cast(pa.binary()), pa.array(texts, pa.binary()))
        return [ids, pc.fill_null(same, True)]  # null texts have null ids

    return append_columns(docs, text_column, result, describe)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piece ids, how many they are, and whether decoding them restores the text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_restorable(docs).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")
