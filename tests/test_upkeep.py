"""Validation, deduplication and the feed merge against SQL and their laws."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from brewlens.plans import upkeep as U
from brewlens.plans.archives import ingest_review_archives
from brewlens.schema import RATINGS
from brewlens.session import WorkArea
from brewlens.sources.tables import read_feed, read_reviews
from tests.conftest import assert_matches_sql, assert_rows_equal, rows

CASES = [
    (U.dedupe_reviews, U.DEDUPE_REVIEWS_SQL),
    (U.validate_reviews, U.VALIDATE_REVIEWS_SQL),
    (U.merge_feed_into_reviews, U.MERGE_FEED_INTO_REVIEWS_SQL),
    (U.merged_item_rollup, U.MERGED_ITEM_ROLLUP_SQL),
    (U.quarantined_reviews, U.REVIEW_QUARANTINE_SQL),
]


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_upkeep_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_validation_accounts_for_every_row(spark, odd):
    reviews = read_reviews(spark, odd)
    valid, quarantined = U.split_valid(reviews)
    assert valid.count() + quarantined.count() == reviews.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_first_failed_rule_is_reported(spark):
    # made-up rows: one valid, one with two problems, one out of range
    base = dict(review_id=1, brewery_id=2, beer_beerid=3, beer_style="s", beer_name="n",
                review_overall=4.0, review_aroma=4.0, review_appearance=4.0, review_palate=4.0,
                review_taste=4.0, beer_abv=float("nan"))
    rows_in = [base, {**base, "review_id": None, "beer_name": None}, {**base, "review_taste": 5.5}]
    df = spark.createDataFrame(rows_in).select(*base.keys())
    df = df.withColumn("beer_abv", F.when(~F.isnan("beer_abv"), F.col("beer_abv")))
    valid, quarantined = U.split_valid(df)
    assert valid.count() == 1 and valid.first()["beer_abv"] is None
    reasons = sorted(r["reason"] for r in quarantined.collect())
    assert reasons == ["review_id is missing", "review_taste outside 1 to 5"]


def test_dedupe_is_idempotent(spark, odd):
    once = U.dedupe_of(read_reviews(spark, odd))
    assert_rows_equal(rows(U.dedupe_of(once)), rows(once))


def test_merge_twice_equals_merge_once(spark, odd):
    feed = read_feed(spark, odd)
    once = U.merge_of(read_reviews(spark, odd), feed)
    twice = U.merge_of(once, feed)
    assert_rows_equal(rows(twice), rows(once))
    ids = read_reviews(spark, odd).select("review_id").union(feed.select("review_id")).distinct().count()
    assert once.count() == ids


def test_merge_tasks_stay_small_as_tables_grow(spark, small, monkeypatch):
    monkeypatch.setattr(U, "ROWS_A_TASK", 100, raising=False)
    merged = U.merge_of(read_reviews(spark, small), read_feed(spark, small))
    tasks = merged.groupBy(F.spark_partition_id().alias("task")).count()
    assert tasks.agg(F.max("count")).first()[0] < 200


def test_merge_deals_reviews_out_without_sorting_them(spark, small, monkeypatch):
    monkeypatch.setattr(U, "ROWS_A_TASK", 10, raising=False)
    merged = U.merge_of(read_reviews(spark, small), read_feed(spark, small))
    # with more tasks, each reader of the tables would hold its reviews in memory to sort them by task
    assert merged.rdd.getNumPartitions() == 200


def test_item_refresh_merges_in_small_tasks(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(U, "ROWS_A_TASK", 500, raising=False)
    U.merged_item_rollup(spark, small, WorkArea(spark, str(tmp_path)))
    merged = spark.read.parquet(f"{tmp_path}/brewlens/merged-reviews/*")
    # each task of the merge wrote one file
    assert merged.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 800


def test_consolidated_reviews_account_for_both_parts(spark, medium):
    got = U.consolidated_reviews(spark, medium)
    archived = ingest_review_archives(spark, medium).drop("archive_id").distinct()
    ratings_fit = " AND ".join(f"{c} BETWEEN 1 AND 5" for c in RATINGS)
    known = "brewery_id IS NOT NULL AND beer_beerid IS NOT NULL AND beer_style IS NOT NULL AND beer_name IS NOT NULL"
    assert got.where("archive_id IS NOT NULL").count() == archived.where(f"{known} AND {ratings_fit}").count() > 0
    current = f"WITH {U.MERGED_REVIEWS_SQL} SELECT NULL, * FROM merged WHERE {known} AND {ratings_fit}"
    assert_matches_sql(got.where("review_id IS NOT NULL"), current, medium)
    assert got.where(~F.expr(f"{known} AND {ratings_fit}")).count() == 0


def test_archived_copies_are_one_review(spark):
    # made-up reviews: one in two archives, one without an item name, and a current one with the same values
    review = dict(brewery_id=1, brewery_name=None, review_time=datetime(2020, 1, 1), review_profilename=None, beer_style="s",
                  beer_name="n", beer_abv=float("nan"), beer_beerid=3, **dict.fromkeys(RATINGS, 4.0))
    types = "review_id long, archive_id long, brewery_name string, brewery_id long, review_time timestamp, beer_abv double, " \
            "beer_beerid long, beer_name string, beer_style string, review_profilename string, " + \
            ", ".join(f"{c} double" for c in RATINGS)
    names = [part.split()[0] for part in types.split(", ")]

    def table(*changes):
        return spark.createDataFrame([tuple({**review, **c}.get(n) for n in names) for c in changes], types)

    archived = table({"archive_id": 8}, {"archive_id": 7}, {"archive_id": 9, "beer_name": None}).drop("review_id")
    valid, bad = U.consolidate(table({"review_id": 1, "beer_abv": None}).drop("archive_id"), archived)
    got = sorted(((r["archive_id"], r["review_id"], r["beer_abv"]) for r in valid.collect()), key=str)
    assert got == [(7, None, None), (None, 1, None)]
    assert [(r["archive_id"], r["reason"]) for r in bad.collect()] == [(9, "beer_name is missing")]
