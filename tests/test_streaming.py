"""Feed stream tables: final results, restarts, replayed batches and corrections."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brewlens.schema import FEED_COLUMNS, REVIEW_COLUMNS
from brewlens.sources.tables import read_reviews, table_path
from brewlens.streaming import jobs as J
from brewlens.streaming.feed import COMMIT_SCHEMA, FeedTables, clean_feed_rows, run_feed_stream
from tests.conftest import assert_rows_equal, duck, rows

FINAL = {
    "current_reviews": J.STREAM_FEED_UPSERT_SQL,
    "item_rollup": J.STREAM_ITEM_ROLLUP_SQL,
    "style_stats": J.STREAM_STYLE_STATS_SQL,
    "null_counts": J.STREAM_NULL_COUNTS_SQL,
}


def _scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=tempfile.gettempdir())


def _split_feed(data_dir, parts):
    """The feed table cut into ``parts`` files in ingestion order, as arriving files."""
    table = pq.read_table(table_path(data_dir, "review_feed"))
    table = table.take(pc.sort_indices(table, [("ingested_at", "ascending"), ("review_id", "ascending")]))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _final(spark, tables, data_dir, name):
    schema = clean_feed_rows(spark.read.parquet(table_path(data_dir, "review_feed"))).schema
    return rows(getattr(tables, name)(schema))


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_jobs_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    for job, sql in [(J.stream_feed_upsert, J.STREAM_FEED_UPSERT_SQL), (J.stream_item_rollup, J.STREAM_ITEM_ROLLUP_SQL),
                     (J.stream_style_stats, J.STREAM_STYLE_STATS_SQL), (J.stream_null_counts, J.STREAM_NULL_COUNTS_SQL)]:
        assert_rows_equal(rows(job(spark, data_dir)), duck(sql, data_dir))


def test_stop_and_restart_gives_the_same_tables(spark, odd):
    source, root = _scratch("feed-src-"), _scratch("feed-tables-")
    pieces = _split_feed(odd, 4)
    schema = spark.read.parquet(table_path(odd, "review_feed")).schema
    tables = FeedTables(spark, root)
    # first run sees two files, one per batch; the stream then stops
    for k in range(2):
        pq.write_table(pieces[k], os.path.join(source, f"part-{k}.parquet"))
    run_feed_stream(spark, source, schema, tables, f"{root}/checkpoint", files_per_batch=1)
    # two more files arrive; a restart on the same checkpoint picks up only those
    for k in range(2, 4):
        pq.write_table(pieces[k], os.path.join(source, f"part-{k}.parquet"))
    run_feed_stream(spark, source, schema, FeedTables(spark, root), f"{root}/checkpoint", files_per_batch=1)
    assert tables.commits().count() == 4
    for name, sql in FINAL.items():
        assert_rows_equal(_final(spark, tables, odd, name), duck(sql, odd))


def test_replayed_batch_is_not_applied_twice(spark, odd):
    root = _scratch("feed-tables-")
    tables = FeedTables(spark, root)
    feed = spark.read.parquet(table_path(odd, "review_feed"))
    tables.apply_batch(feed, 0)
    before = {name: _final(spark, tables, odd, name) for name in FINAL}
    tables.apply_batch(feed, 0)
    for name in FINAL:
        assert_rows_equal(_final(spark, tables, odd, name), before[name])


def test_redelivery_and_correction(spark):
    # made-up deliveries: review 1 moves from item 10 to item 20, review 2 is redelivered unchanged
    cols = ("review_id long, ingested_at timestamp, brewery_id long, brewery_name string, review_time timestamp, "
            "review_overall double, review_aroma double, review_appearance double, review_profilename string, "
            "beer_style string, review_palate double, review_taste double, beer_name string, beer_abv double, "
            "beer_beerid long")
    import datetime as dt

    t0 = dt.datetime(2020, 1, 1)

    def row(rid, day, item, overall, style="S"):
        return (rid, t0 + dt.timedelta(days=day), 1, "b", t0, overall, 3.0, 3.0, "p", style, 3.0, 3.0, "n", 5.0, item)

    tables = FeedTables(spark, _scratch("feed-tables-"))
    first = spark.createDataFrame([row(1, 1, 10, 4.0), row(2, 1, 10, 2.0)], cols)
    second = spark.createDataFrame([row(1, 2, 20, 5.0, "T"), row(2, 1, 10, 2.0)], cols)
    tables.apply_batch(first, 0)
    tables.apply_batch(second, 1)
    items = {r["beer_beerid"]: r for r in tables.item_rollup(first.schema).collect()}
    assert set(items) == {10, 20}
    assert items[10]["nreviews"] == 1 and items[10]["review_overall"] == 2.0
    assert items[20]["nreviews"] == 1 and items[20]["review_overall"] == 5.0
    styles = {r["beer_style"]: r for r in tables.style_stats(first.schema).collect()}
    assert styles["S"]["nreviews"] == 1 and styles["S"]["sd_score"] is None
    assert styles["T"]["avg_score"] == 5.0
    nulls = {r["column_name"]: r for r in tables.null_counts(first.schema).collect()}
    assert nulls["review_id"]["rows"] == 4


def test_batch_reads_the_current_table_once(spark, odd, monkeypatch):
    tables = FeedTables(spark, _scratch("feed-tables-"), ("items", "styles", "changes"))
    tables.start_from(read_reviews(spark, odd))
    feed = spark.read.parquet(table_path(odd, "review_feed"))
    known = tables.current_reviews(clean_feed_rows(feed).schema).count()
    read, current = spark.sparkContext.accumulator(0), FeedTables.current_reviews

    def counted(*args):
        df = current(*args)
        return spark.createDataFrame(df.rdd.map(lambda row: (read.add(1), row)[1]), df.schema)

    monkeypatch.setattr(FeedTables, "current_reviews", counted)
    tables.apply_batch(feed, 0)
    assert read.value == known


def test_reviews_without_an_id_stay_one_row(spark, odd):
    # made-up deliveries: review 1 and one without an id are known, and both are delivered again, twice the same
    feed = clean_feed_rows(spark.read.parquet(table_path(odd, "review_feed"))).limit(1).drop("review_id", "ingested_at")
    ids = spark.createDataFrame([(1,), (None,)], "review_id long")
    known = ids.crossJoin(feed).select(*REVIEW_COLUMNS)
    again = known.withColumn("ingested_at", F.lit("2020-01-01").cast("timestamp")).withColumn("beer_abv", F.lit(99.0)).select(*FEED_COLUMNS)
    tables = FeedTables(spark, _scratch("feed-tables-"), ("changes",))
    tables.start_from(known)
    tables.apply_batch(again.union(again), 0)
    current = tables.current_reviews(again.schema).select("review_id", "beer_abv")
    assert_rows_equal(rows(current), [(1, 99.0), (None, 99.0)])
    changes = {r["review_id"]: (r["change"], r["changed_columns"]) for r in tables.changes().collect()}
    assert changes == {1: ("superseded", ["beer_abv"]), None: ("new", [])}


def test_current_table_has_one_row_per_review(spark, odd):
    root = _scratch("feed-tables-")
    tables = FeedTables(spark, root)
    for k, piece in enumerate(_split_feed(odd, 4)):
        pq.write_table(piece, f"{root}-{k}.parquet")
        tables.apply_batch(spark.read.parquet(f"{root}-{k}.parquet"), k)
        seen = spark.read.parquet(*[f"{root}-{j}.parquet" for j in range(k + 1)]).select("review_id").distinct().count()
        folders = [f for part, f in tables.last_commit()[1].items() if part.startswith("reviews/")]
        stored = spark.read.parquet(*folders)
        assert stored.count() == stored.select("review_id").distinct().count() == seen
    # rows of the two newest commits stay on disk, older ones are gone
    assert not os.path.exists(f"{root}/data/batch=0") or not any(f.endswith(".parquet") for _, _, fs in os.walk(f"{root}/data/batch=0") for f in fs)


def test_stop_between_data_and_commit(spark, odd, monkeypatch):
    root = _scratch("feed-tables-")
    feed = spark.read.parquet(table_path(odd, "review_feed"))
    half = feed.where("review_id % 2 = 0")
    tables = FeedTables(spark, root)
    tables.apply_batch(half, 0)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(FeedTables, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.apply_batch(feed, 1)
    assert_rows_equal(_final(spark, tables, odd, "null_counts"), [(c, half.count(), n) for c, _, n in _final(spark, tables, odd, "null_counts")])
    restarted = FeedTables(spark, root)
    restarted.apply_batch(feed.where("review_id % 2 = 1"), 1)
    for name, sql in FINAL.items():
        assert_rows_equal(_final(spark, restarted, odd, name), duck(sql, odd))


@pytest.mark.parametrize("which, parts", [("medium", 1), ("odd", 1), ("odd", 3)])
def test_changes_match_sql_however_the_feed_is_cut(spark, request, which, parts):
    data_dir = request.getfixturevalue(which)
    tables = FeedTables(spark, _scratch("feed-changes-"), ("changes",))
    tables.start_from(read_reviews(spark, data_dir))
    pieces = _split_feed(data_dir, parts)
    for k, piece in enumerate([*pieces, pieces[0]]):  # the first piece is delivered twice
        path = f"{tables.root}-{k}.parquet"
        pq.write_table(piece, path)
        tables.apply_batch(spark.read.parquet(path), k)
    got = tables.changes().drop("batch_id")
    assert_rows_equal([(*r[:5], str(r[5]), *r[6:]) for r in rows(got)],
                      [(*r[:5], str(r[5]), *r[6:]) for r in duck(J.STREAM_FEED_CHANGES_SQL, data_dir)])


def test_review_buckets_stay_fixed(spark):
    # reviews of a kept table are looked up by these buckets, so the formula must not drift
    from brewlens.streaming.feed import REVIEW_BUCKETS, review_bucket

    ids = spark.createDataFrame([(i,) for i in (0, 1, 2, 42, 123456789, -5)], "review_id long")
    got = [tuple(r) for r in ids.select("review_id", review_bucket().alias("b")).collect()]
    assert REVIEW_BUCKETS == 16
    assert got == [(0, 12), (1, 2), (2, 13), (42, 14), (123456789, 15), (-5, 12)]


def test_table_with_another_bucket_count_is_refused(spark, odd):
    root = _scratch("feed-tables-")
    spark.createDataFrame([(0, "a", 8, {})], COMMIT_SCHEMA).write.parquet(f"{root}/commits")
    feed = spark.read.parquet(table_path(odd, "review_feed"))
    with pytest.raises(ValueError, match="8 buckets"):
        FeedTables(spark, root).apply_batch(feed, 1)
