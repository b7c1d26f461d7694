import pytest
from pyspark.sql import functions as F

from brewlens.plans import items as P
from tests.conftest import assert_matches_sql, rows


CASES = [
    (P.item_rollup, P.ITEM_ROLLUP_SQL),
    (P.item_catalog, P.ITEM_CATALOG_SQL),
    (P.producer_rollup, P.PRODUCER_ROLLUP_SQL),
    (P.strong_items, P.STRONG_ITEMS_SQL),
    (P.strongest_producers, P.STRONGEST_PRODUCERS_SQL),
    (P.top_producer_reviews, P.TOP_PRODUCER_REVIEWS_SQL),
    (P.style_strength, P.STYLE_STRENGTH_SQL),
    (P.style_abv_bands, P.STYLE_ABV_BANDS_SQL),
    (P.band_item_totals, P.BAND_ITEM_TOTALS_SQL),
    (P.review_threshold_costs, P.REVIEW_THRESHOLD_COSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_item_jobs_match_sql(spark, request, job, sql, scale):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_rollup_counts_every_row(spark, medium):
    total = spark.read.parquet(f"{medium}/beer_reviews.parquet").count()
    assert P.item_rollup(spark, medium).agg(F.sum("nreviews")).first()[0] == total


def test_producer_rollup_counts_every_row_and_item(spark, medium):
    reviews = spark.read.parquet(f"{medium}/beer_reviews.parquet")
    got = P.producer_rollup(spark, medium).agg(F.sum("nreviews"), F.sum("nitems")).first()
    pairs = reviews.select("brewery_id", "beer_beerid").distinct().count()
    assert (got[0], got[1]) == (reviews.count(), pairs)


def test_producer_rollup_on_hand_built_rows(spark):
    # made-up reviews: producer 1 has two items, one review repeated and one
    # without an ABV; producer 2 has a single complete review
    cols = "review_id long, brewery_id long, beer_beerid long, review_overall double, review_aroma double, " \
           "review_appearance double, review_palate double, review_taste double, beer_abv double"
    data = [
        (1, 1, 10, 4.0, 3.5, 4.0, 3.0, 4.5, 5.0),
        (2, 1, 10, 3.0, 3.0, 3.5, 3.5, 3.0, 5.0),
        (2, 1, 10, 3.0, 3.0, 3.5, 3.5, 3.0, 5.0),
        (3, 1, 11, 5.0, 4.5, 4.5, 4.0, 5.0, None),
        (4, 2, 20, 2.0, 2.5, 3.0, 2.0, 2.5, 8.0),
    ]
    got = {r["brewery_id"]: r.asDict() for r in P.producer_rollup_of(spark.createDataFrame(data, cols)).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["nitems"], got[1]["nreviews"]) == (2, 4)
    assert got[1]["review_overall"] == pytest.approx((4.0 + 3.0 + 3.0 + 5.0) / 4)
    assert got[1]["review_taste"] == pytest.approx((4.5 + 3.0 + 3.0 + 5.0) / 4)
    assert got[1]["beer_abv"] is None
    assert (got[2]["nitems"], got[2]["nreviews"], got[2]["beer_abv"]) == (1, 1, 8.0)


def test_producer_ranking_reads_no_names(spark, small):
    from brewlens.plans.items import items_for, producer_abv_of

    plan = producer_abv_of(items_for(spark, small, None, ["brewery_id"]))._jdf.queryExecution().executedPlan().toString()
    assert "brewery_id" in plan and "brewery_name" not in plan and "beer_name" not in plan
