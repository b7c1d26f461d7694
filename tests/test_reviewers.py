"""Reviewer and damped-score jobs against the reference SQL, on ordinary and odd rows."""

import datetime as dt
import re

import pytest

from brewlens.plans import reviewers
from brewlens.schema import REVIEW_COLUMNS
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    for job, sql in (
        (reviewers.damped_item_scores, reviewers.DAMPED_ITEM_SCORES_SQL),
        (reviewers.reviewer_rollup, reviewers.REVIEWER_ROLLUP_SQL),
    ):
        assert_matches_sql(job(spark, data_dir), sql, data_dir, rel=1e-6, abs_=1e-9)


def test_reviewer_rollup_keeps_nameless_reviews_in_the_item_means(spark, tmp_path):
    # made-up reviews: (id, reviewer, item, overall rating)
    made = [
        (1, "a", 10, 4.0), (1, "a", 10, 4.0),  # delivered twice
        (2, "a", 10, 4.0), (3, "a", 20, 3.0),  # the same item and rating again, as another review
        (4, None, 10, 1.0), (5, "", 20, 5.0), (6, "A", 10, float("nan")),
    ]
    schema = ", ".join(f"{c} {kind}" for c, kind in (
        ("review_id", "long"), ("brewery_id", "long"), ("brewery_name", "string"), ("review_time", "timestamp"),
        ("review_overall", "double"), ("review_aroma", "double"), ("review_appearance", "double"), ("review_profilename", "string"),
        ("beer_style", "string"), ("review_palate", "double"), ("review_taste", "double"), ("beer_name", "string"),
        ("beer_abv", "double"), ("beer_beerid", "long")))
    day = dt.datetime(2020, 1, 1)
    rows = [(i, 1, "b", day, overall, 3.0, 3.0, name, "s", 3.0, 3.0, "n", 5.0, item) for i, name, item, overall in made]
    df = spark.createDataFrame(rows, schema)
    assert df.columns == REVIEW_COLUMNS
    df.write.parquet(str(tmp_path / "beer_reviews.parquet"))
    got = {r["review_profilename"]: r for r in reviewers.reviewer_rollup(spark, str(tmp_path)).collect()}
    assert set(got) == {"a", ""}
    assert (got["a"]["nreviews"], got["a"]["nitems"]) == (3, 2)
    assert got["a"]["mean_deviation"] == pytest.approx((1 + 1 - 1) / 3)  # item means 3 and 4
    assert (got[""]["nreviews"], got[""]["mean_deviation"]) == (1, 1.0)


def test_reviewer_rollup_reads_and_shuffles_the_reviews_once(spark, medium):
    result = reviewers.reviewer_rollup(spark, medium)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 1 and len(scans[0].split(",")) == 5
