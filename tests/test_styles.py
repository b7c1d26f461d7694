import pytest

from brewlens.plans import histograms as H
from brewlens.plans import styles as S
from tests.conftest import assert_matches_sql

CASES = [
    (S.style_stats, S.STYLE_STATS_SQL),
    (S.style_ranking, S.STYLE_RANKING_SQL),
    (S.style_points_within_limits, S.STYLE_POINTS_WITHIN_LIMITS_SQL),
    (S.style_ellipses, S.STYLE_ELLIPSES_SQL),
    (S.top_style_ellipses, S.TOP_STYLE_ELLIPSES_SQL),
    (S.style_marginal_histograms, S.STYLE_MARGINAL_HISTOGRAMS_SQL),
    (S.style_marginal_box_stats, S.STYLE_MARGINAL_BOX_STATS_SQL),
    (S.style_segment_profile, S.STYLE_SEGMENT_PROFILE_SQL),
    (H.item_abv_histogram, H.ITEM_ABV_HISTOGRAM_SQL),
    (H.item_abv_histogram_capped, H.ITEM_ABV_HISTOGRAM_CAPPED_SQL),
    (H.review_count_histogram, H.REVIEW_COUNT_HISTOGRAM_SQL),
    (H.review_count_histogram_capped, H.REVIEW_COUNT_HISTOGRAM_CAPPED_SQL),
    (H.style_abv_histogram, H.STYLE_ABV_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_style_jobs_match_sql(spark, request, job, sql, scale):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, rel=1e-9, abs_=1e-9)
