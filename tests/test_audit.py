import math

import pytest
from pyspark.sql import functions as F

from brewlens.plans import audit as A
from brewlens.plans.items import ITEMS_SQL
from tests.conftest import assert_matches_sql, duck, rows

CASES = [
    (A.review_profile, A.REVIEW_PROFILE_SQL),
    (A.null_counts, A.NULL_COUNTS_SQL),
    (A.reviews_without_producer_name, A.REVIEWS_WITHOUT_PRODUCER_NAME_SQL),
    (A.mislabelled_item_reviews, A.MISLABELLED_ITEM_REVIEWS_SQL),
    (A.producer_name_search, A.PRODUCER_NAME_SEARCH_SQL),
    (A.id_name_cardinality, A.ID_NAME_CARDINALITY_SQL),
    (A.functional_dependency_check, A.FUNCTIONAL_DEPENDENCY_CHECK_SQL),
    (A.dependency_violations, A.DEPENDENCY_VIOLATIONS_SQL),
    (A.items_missing_abv, A.ITEMS_MISSING_ABV_SQL),
    (A.namesake_producers, A.NAMESAKE_PRODUCERS_SQL),
    (A.namesake_items, A.NAMESAKE_ITEMS_SQL),
    (A.repeated_review_rows, A.REPEATED_REVIEW_ROWS_SQL),
    (A.first_rows_preview, A.FIRST_ROWS_PREVIEW_SQL),
    (A.item_abv_summary, A.ITEM_ABV_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_audit_jobs_match_sql(spark, request, job, sql, scale):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_approx_cardinality_within_five_percent(spark, odd):
    exact = A.id_name_cardinality(spark, odd).first().asDict()
    approx = A.approx_id_name_cardinality(spark, odd).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def _rank_ok(values, q, p):
    """q is a value of the column whose rank is within 1% of n of 1+(n-1)p."""
    values = sorted(values)
    n = len(values)
    target = 1 + (n - 1) * p
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_profile_quartiles_are_close_ranks(spark, odd):
    prof = {r["column_name"]: r for r in A.approx_review_profile(spark, odd).collect()}
    exact = {r[0]: r for r in duck(A.REVIEW_PROFILE_SQL, odd)}
    for col in ("review_overall", "beer_abv", "review_id"):
        vals = [r[0] for r in duck(
            f"SELECT CAST(CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS DOUBLE) FROM beer_reviews "
            f"WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))", odd)]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, prof[col][name], p), (col, name)
        assert math.isclose(prof[col]["mean"], exact[col][7], rel_tol=1e-9)
        assert prof[col]["nulls"] == exact[col][3]


def test_approx_item_abv_summary(spark, odd):
    approx = A.approx_item_abv_summary(spark, odd).first()
    exact = duck(A.ITEM_ABV_SUMMARY_SQL, odd)[0]
    assert approx["missing"] == exact[6]
    assert math.isclose(approx["mean"], exact[3], rel_tol=1e-9)
    assert approx["min"] == exact[0] and approx["max"] == exact[5]
    abvs = [round(r[0], 9) for r in duck(f"WITH {ITEMS_SQL} SELECT beer_abv FROM item_info WHERE beer_abv IS NOT NULL", odd)]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert _rank_ok(abvs, round(approx[name], 9), p)


def test_approx_style_rating_quartiles(spark, medium):
    got = A.approx_style_rating_quartiles(spark, medium)
    assert got.count() == duck("SELECT count(DISTINCT beer_style) * 3 FROM beer_reviews", medium)[0][0]
    row = got.where(F.col("column_name") == "review_overall").orderBy(F.desc("n")).first()
    vals = [r[0] for r in duck(
        f"SELECT review_overall FROM beer_reviews WHERE beer_style = $${row['beer_style']}$$ "
        "AND review_overall IS NOT NULL", medium)]
    assert row["n"] == len(vals)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert _rank_ok(vals, row[name], p)


def test_approx_cardinalities_count_null_and_sketch_other_types(spark):
    from brewlens.operators.quality import cardinalities

    rows = [(i % 50, None if i % 7 == 0 else f"n{i % 30}", float(i % 40) / 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, name string, x double")
    cols = {"k": "k", "name": "name", "x": "x"}
    exact = cardinalities(df, cols).first().asDict()
    approx = cardinalities(df, cols, approx=True).first().asDict()
    assert exact == {"k": 50, "name": 31, "x": 40}
    assert approx == exact  # small counts are exact in the sketch
    empty = cardinalities(df.limit(0), cols, approx=True).first().asDict()
    assert empty == {"k": 0, "name": 0, "x": 0}
