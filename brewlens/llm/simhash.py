"""Near-duplicate documents by SimHash: every pair of fingerprints a few bits apart is found.

Fingerprints are compared tile by tile.  A tile holds fingerprints whose four
16-bit quarters have the same population counts; two fingerprints differ in
at least as many bits as these counts differ in sum, so tile pairs beyond the
radius are never formed.  The rest are compared exactly, with an exclusive-or
and a bit count over whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from brewlens.llm.components import connected_components
from brewlens.llm.texts import append_columns
from brewlens.session import WorkArea, work_area

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

#: Fingerprints in a tile at most; fuller population-count classes are split.
TILE_ROWS = 32_768

#: Fingerprint pairs compared in one array operation.
PAIRS_AT_ONCE = 2_000_000

FINGERPRINT = StructType([StructField("simhash", LongType())])


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    words = (text or b"").lower().split()
    shingles = [b" ".join(s) for s in zip(*(words[k:] for k in range(size)))] if len(words) > size else words and [b" ".join(words)]
    return np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(shingles))


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(part, axis=1, bitorder="little").view(np.uint64)  # eight byte-sized counters in each number
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)  # which 255 rows cannot overflow
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of each whole text as the signed number ``simhash``.

    Words are separated by white space and A-Z count as a-z.  Every shingle
    counts as often as it occurs.  A shorter text is one shingle; a null or
    blank text has fingerprint 0.
    """

    def describe(texts: list[bytes | None]) -> list[pa.Array]:
        found = [majority_bits(shingle_hashes(t, shingle_words)) for t in texts]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return append_columns(docs, text_column, FINGERPRINT, describe)


def tile_links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``distance`` do, one a fingerprint at most."""
    label = np.arange(len(left) + len(right))
    step = max(1, PAIRS_AT_ONCE // len(right))
    for start in range(0, len(left), step):
        near = np.bitwise_count(left[start : start + step, None] ^ right) <= distance
        a, b = np.nonzero(near)
        a, b = a + start, b + len(left)
        while len(a):
            roots = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], roots)
            np.minimum.at(label, label[b], roots)
            while np.any(label[label] != label):
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    linked = np.flatnonzero(label != np.arange(len(label)))
    both = np.concatenate((left, right))
    return both[linked], both[label[linked]]


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of distinct ``simhash`` within ``max_distance`` bits.

    A class of equal population counts is split into tiles of about
    ``tile_rows``, so no task holds a large group, and near copies add one
    link each, not one a pair.
    """
    word = F.col("simhash")
    counts = [F.bit_count(F.shiftrightunsigned(word, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]
    coded = fingerprints.select("simhash", sum(c * 17**k for k, c in enumerate(counts)).cast("int").alias("class"))
    sizes = coded.groupBy("class").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))  # 17^4 rows at most
    tiles = (
        coded.join(F.broadcast(sizes), "class")
        .groupBy("class", F.pmod(F.xxhash64("simhash"), F.col("parts")).alias("part"))
        .agg(F.collect_list("simhash").alias("own"))
    )
    near = [o for o in product(range(-max_distance, max_distance + 1), repeat=4) if sum(map(abs, o)) <= max_distance]
    ahead = [o for o in near if o >= (0, 0, 0, 0)]  # of two classes, one looks for the other
    digits = [F.pmod(F.floor(F.col("class") / 17**k), F.lit(17)) for k in range(4)]
    inside = [
        F.when(
            F.expr("true") if not any(o) else
            (digits[0] + o[0]).between(0, 16) & (digits[1] + o[1]).between(0, 16)
            & (digits[2] + o[2]).between(0, 16) & (digits[3] + o[3]).between(0, 16),
            F.col("class") + sum(d * 17**k for k, d in enumerate(o)),
        )
        for o in ahead
    ]
    seekers = tiles.select(
        F.col("class").alias("from_class"), F.col("part").alias("from_part"), "own",
        F.explode(F.array_compact(F.array(*inside))).alias("class"),
    )
    pairs = seekers.join(tiles.withColumnRenamed("own", "other"), "class").where(
        (F.col("class") != F.col("from_class")) | (F.col("part") >= F.col("from_part"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = batch.columns
            sides = [(x.flatten().to_numpy().view(np.uint64), np.cumsum(np.concatenate(([0], np.diff(x.offsets.to_numpy()))))) for x in (own, other)]
            (a, at), (b, to) = sides
            found = [tile_links(a[at[i] : at[i + 1]], b[to[i] : to[i + 1]], max_distance) for i in range(len(batch))]
            if found := [f for f in found if len(f[0])]:
                ends = [np.concatenate(side).view(np.int64) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])

    return pairs.select("own", "other").mapInArrow(compare, "a long, b long").distinct()


def group_fingerprints(hashed: DataFrame, max_distance: int, work: WorkArea) -> DataFrame:
    """(id, simhash, component_id) from a written table of (id, simhash)."""
    first = work.materialize(hashed.groupBy("simhash").agg(F.min("id").alias("first_id")), "fingerprint_ids")
    joined = connected_components(fingerprint_links(first, max_distance), work)
    reached = first.join(joined.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = reached.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = reached.join(smallest, "component").select("simhash", "component_id")
    return hashed.join(component, "simhash").select("id", "simhash", "component_id")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    work: WorkArea | None = None,
) -> DataFrame:
    """(id, simhash, component_id) of each row of ``docs``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest id that a chain of
    links reaches.  Blank and null texts share fingerprint 0 and are linked
    like any others.  Repeated rows stay; a null id is never the smallest
    unless its whole component has none.
    """
    work = work_area(docs.sparkSession, work)
    narrow = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    hashed = work.materialize(with_fingerprints(narrow, "text", shingle_words).select("id", "simhash"), "fingerprints")
    return group_fingerprints(hashed, max_distance, work).withColumnRenamed("id", id_column)


def without_near_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    work: WorkArea | None = None,
) -> DataFrame:
    """The rows of ``docs`` with one row, the first read, of each near-duplicate group.

    Rows are told apart by a number of their own, so repeated ids and repeated
    rows need no care.
    """
    work = work_area(docs.sparkSession, work)
    columns = [f"column_{i}" for i in range(len(docs.columns))]  # so that no name clashes with the two added ones
    renamed = with_fingerprints(docs.toDF(*columns), columns[docs.columns.index(text_column)], shingle_words)
    numbered = work.materialize(renamed.withColumn("id", F.monotonically_increasing_id()), "numbered_documents")
    groups = group_fingerprints(numbered.select("id", "simhash"), max_distance, work)
    first = groups.where("id = component_id").select("id")
    return numbered.join(first, "id", "left_semi").select(*columns).toDF(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
