import pytest
from pyspark.sql import functions as F

from brewlens.plans import recommend as R
from tests.conftest import assert_matches_sql

CASES = [
    (R.item_scores, R.ITEM_SCORES_SQL),
    (R.best_candidates, R.BEST_CANDIDATES_SQL),
    (R.best_candidates_top30, R.BEST_CANDIDATES_TOP30_SQL),
    (R.band_candidates, R.BAND_CANDIDATES_SQL),
    (R.recommendations, R.RECOMMENDATIONS_SQL),
    (R.style_picks, R.STYLE_PICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_recommend_jobs_match_sql(spark, request, job, sql, scale):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_styles_without_items_stay(spark, small, tmp_path):
    """A made-up style that only a later review of an item names has no items of its own."""
    reviews = spark.read.parquet(f"{small}/beer_reviews.parquet")
    late = reviews.orderBy("review_id").limit(1).withColumns({"review_id": F.lit(2**60), "beer_style": F.lit("Made-up")})
    reviews.unionByName(late).write.parquet(f"{tmp_path}/beer_reviews.parquet")
    got = {r.beer_style: tuple(r)[1:] for r in R.style_picks(spark, str(tmp_path)).collect()}
    assert got["Made-up"] == (0, 0, None, None, None, None) and len(got) == reviews.select("beer_style").distinct().count() + 1
