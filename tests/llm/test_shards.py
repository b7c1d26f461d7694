"""Shards agree with splitting buckets one bit at a time."""

import random

from brewlens.llm import shards


def check(rows, limit):
    """Every shard fits unless it is one row, its sibling shows why it was split, and no prefix overlaps."""
    total = {}
    for r in rows:
        size, count = total.get(r.shard, (0, 0))
        total[r.shard] = size + r.n_bytes, count + 1
    assert all(size <= limit or count == 1 for size, count in total.values())
    for shard in total:
        for bits in range(len(shard)):
            inside = [t for s, t in total.items() if s.startswith(shard[:bits])]
            assert sum(t[0] for t in inside) > limit and sum(t[1] for t in inside) > 1 and shard[:bits] not in total
    return total


def test_splits_only_oversized_shards(spark):
    rng = random.Random(3)
    rows = [(i, "x" * rng.choice([0, 1, 10, 300])) for i in range(400)] + [(7, "é" * 40)] * 200 + [(None, None), (401, "y" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for pass_bits in (3, 12):
        got = shards.assign_shards(docs, shard_bytes=1000, pass_bits=pass_bits).collect()
        assert sorted((r.doc_id or -1, r.n_bytes) for r in got) == sorted((i or -1, len((t or "").encode())) for i, t in rows)
        assert len(check(got, 1000)) > 40


def test_rows_keep_their_texts_and_shards_are_written_apart(spark, tmp_path):
    rows = [(i % 5, f"{i} " * 60, i, "old") for i in range(300)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash long, Shard string")
    got = shards.assign_shards(docs, shard_bytes=2000, pass_bits=2)
    assert got.columns == ["doc_id", "text", "hash", "n_bytes", "shard"]
    assert sorted(map(str, got.select("doc_id", "text", "hash").collect())) == sorted(map(str, docs.drop("Shard").collect()))
    check(got.collect(), 2000)
    shards.write_shards(got, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {(r.hash, r.shard) for r in back.collect()} == {(r.hash, "b" + r.shard) for r in got.collect()}
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in (tmp_path / "out").glob("shard=*"))


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert [r.shard for r in shards.assign_shards(docs).collect()] == ["", ""]
    assert shards.assign_shards(docs.limit(0)).count() == 0


def test_job_over_documents(spark, medium):
    got = shards.document_shards(spark, medium)
    assert got.count() == spark.read.parquet(f"{medium}/documents.parquet").count()
    check(got.collect(), shards.SHARD_BYTES)
