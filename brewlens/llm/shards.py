"""Documents dealt to storage shards of limited size by extendible hashing.

A shard is a prefix of hash bits.  All documents start in the shard of the
empty prefix; a shard above the byte limit splits on its next bit, and no other
shard changes.  The bits of the document's id come first.  Bits of the row's own
number follow, so even rows that repeat one id without end can be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.session import WorkArea, work_area

SHARD_BYTES = 32_000_000

#: Hash bits of a row: 64 of its id and 64 of its number.
ALL_BITS = 128

#: Bits by which one pass over the rows extends the directory of the shards that are still too large.
PASS_BITS = 12


def directory_pass(cells: DataFrame, closed_depth: int, depth: int, limit: int) -> DataFrame:
    """(cell, shard): the shortest prefix of each cell, over ``closed_depth`` bits, whose rows fit; else null.

    ``cells`` has the bytes and rows of each prefix of ``depth`` bits.
    """
    depths = range(closed_depth, depth + 1)
    prefixes = cells.select("cell", "bytes", "rows", F.explode(F.array(*map(F.lit, depths))).alias("bits"))
    prefixes = prefixes.withColumn("shard", F.col("cell").substr(F.lit(1), F.col("bits")))
    fits = prefixes.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    fits = fits.where((F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.length("shard") == ALL_BITS))
    found = prefixes.join(fits.select("shard"), "shard").groupBy("cell").agg(F.min_by("shard", "bits").alias("shard"))
    return cells.select("cell").join(found, "cell", "left")


def assign_shards(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    pass_bits: int = PASS_BITS,
    work: WorkArea | None = None,
) -> DataFrame:
    """``docs`` with the UTF-8 bytes of each text, ``n_bytes``, and its ``shard``.

    A shard is a string of hash bits; no shard is a prefix of another.  Every
    shard holds at most ``shard_bytes`` of text, save that a longer text has a
    shard of its own.  Null texts count 0 bytes; null ids hash like any value,
    and rows that repeat an id keep their own texts.  Small tables have the one
    shard ''.  Input columns named like the two results are replaced.
    """
    work = work_area(docs.sparkSession, work)
    bits = [F.lpad(F.bin(F.xxhash64(c)), 64, "0") for c in (F.col(f"`{id_column}`"), F.monotonically_increasing_id())]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_bytes", "shard")]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.octet_length(F.col(f"`{text_column}`")), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.concat(*bits).alias("hash"),
    )
    rows = work.materialize(rows, "hashed_rows")  # numbers must not change later
    open_rows, done, depth = rows.select("n_bytes", "hash"), [], 0
    while True:
        closed, depth = depth, min(ALL_BITS, depth + pass_bits)
        cell = F.substring("hash", 1, depth)
        cells = open_rows.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        directory = work.materialize(directory_pass(cells, closed, depth, shard_bytes), "shard_directory")
        # only cells of this pass's open shards are in the directory, so a row finds its shard in one pass alone
        placed = rows.withColumn("cell", cell).join(directory.where("shard is not null"), "cell")
        done.append(placed.select("row.*", "n_bytes", "shard"))
        oversized = directory.where("shard is null").select("cell")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, done)
        open_rows = open_rows.withColumn("cell", cell).join(oversized, "cell", "left_semi").select("n_bytes", "hash")
        open_rows = work.materialize(open_rows, "oversized_rows")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards`` to a new folder, one folder with one file for each shard.

    The folders are named by the shard's bits after a ``b``, which keeps
    leading zeros when they are read back as a column.
    """
    named = sharded.withColumn("shard", F.concat(F.lit("b"), "shard"))
    named.repartition("shard").write.mode("errorifexists").partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage shard of each document and the document's bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "n_bytes", "shard")
