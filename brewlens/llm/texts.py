"""Texts inside Arrow tasks: bounded blocks, distinct words, appended result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes that a task works on at a time, whatever the number of rows.
BLOCK_BYTES = 4_000_000

#: Rows of whole texts that Spark hands to a task at a time; its default of 10,000 can fill an executor.
BATCH_ROWS = 2_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: Lower-cases A-Z and turns every white-space byte into a space.
SPACED = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256)).lower()


def blocks(batch: pa.RecordBatch, text_column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``limit`` text bytes each; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, length in enumerate(lengths.tolist()):
        if held and held + length > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if start < len(lengths):
        yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, text_column: str) -> list[bytes | None]:
    column = batch.column(text_column)
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


class Words:
    """The words of some texts, each distinct word held once.

    ``distinct`` is the Arrow array of different words, ``codes`` the position
    there of each word in reading order, and ``bounds`` where each text's
    codes start and end.
    """

    def __init__(self, texts: list[bytes], separator: bytes = b" "):
        parts = pc.split_pattern(pa.array(texts, pa.binary()), separator)
        coded = parts.flatten().dictionary_encode()
        self.distinct = coded.dictionary
        codes = coded.indices.to_numpy(zero_copy_only=False)
        bounds = parts.offsets.to_numpy().astype(np.int64)
        if len(codes) and (empty := pc.index(self.distinct, pa.scalar(b"", self.distinct.type)).as_py()) >= 0:
            full = codes != empty
            bounds = np.concatenate(([0], np.cumsum(full)))[bounds]
            codes = codes[full]
        self.codes, self.bounds = codes, bounds

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each pair of neighbouring bounds."""
    return np.diff(np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))[bounds])


def lower_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to BATCH_ROWS rows."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def append_columns(
    rows: DataFrame,
    text_column: str,
    results: StructType,
    describe: Callable[[list[bytes | None]], list[pa.Array]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``rows`` with the result columns that ``describe`` derives from each text.

    Texts reach ``describe`` as UTF-8 bytes, a block at a time, without a
    shuffle.  As with ``withColumn``, a result replaces an input column of
    the same name.  Lowers the session's Arrow batches to BATCH_ROWS rows, so
    that a batch of long texts fits in memory.
    """
    lower_batches(rows.sparkSession)
    taken = {name.lower() for name in results.names}
    if text_column.lower() in taken:
        raise ValueError(f"a result column has the text column's name, {text_column}")
    kept = rows.select(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in taken))
    schema = StructType([*kept.schema.fields, *results.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_column, block_bytes):
                found = describe(text_bytes(block, text_column))
                yield pa.RecordBatch.from_arrays([*block.columns, *found], names=names)

    return kept.mapInArrow(run, schema)
