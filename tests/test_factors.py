"""Regressions against a brute-force least-squares fit, and the rating grid against SQL."""

import math

import numpy as np
import pytest

from brewlens.functions.stats import t_two_sided_p
from brewlens.operators.ordinal import fit_ordinal
from brewlens.operators.regression import fit_ols, fit_single_factors
from brewlens.plans import factors as Fa
from brewlens.sources.tables import read_reviews
from tests.conftest import assert_matches_sql

ASPECTS = ["review_aroma", "review_appearance", "review_palate", "review_taste"]


def _numpy_fit(data_dir):
    import duckdb

    cols = ", ".join(["review_overall", *ASPECTS])
    where = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ["review_overall", *ASPECTS])
    x = duckdb.sql(f"SELECT {cols} FROM '{data_dir}/beer_reviews.parquet' WHERE {where}").fetchnumpy()
    y = x["review_overall"]
    a = np.column_stack([np.ones(len(y))] + [x[c] for c in ASPECTS])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    return a, y, beta


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_four_aspect_model_matches_least_squares(spark, request, which):
    data_dir = request.getfixturevalue(which)
    a, y, beta = _numpy_fit(data_dir)
    n, p = a.shape
    resid = y - a @ beta
    rss = float(resid @ resid)
    s2 = rss / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(a.T @ a)) * s2)
    got = {r["term"]: r for r in Fa.ols_coefficients(spark, data_dir).collect()}
    for term, b, s in zip(["intercept", *ASPECTS], beta, se):
        assert got[term]["estimate"] == pytest.approx(b, rel=1e-9, abs=1e-12)
        assert got[term]["std_error"] == pytest.approx(s, rel=1e-7)
        assert got[term]["t_value"] == pytest.approx(b / s, rel=1e-7)
    fit = Fa.ols_fit(spark, data_dir).first()
    tss = float(((y - y.mean()) ** 2).sum())
    assert fit["n"] == n and fit["df"] == n - 5
    assert fit["r_squared"] == pytest.approx(1 - rss / tss, rel=1e-9)
    assert fit["residual_se"] == pytest.approx(math.sqrt(s2), rel=1e-9)
    assert fit["adj_r_squared"] == pytest.approx(1 - s2 / (tss / (n - 1)), rel=1e-9)
    assert fit["f_statistic"] == pytest.approx((tss - rss) / 4 / s2, rel=1e-7)
    q = Fa.ols_residual_quantiles(spark, data_dir).first()
    expect = np.quantile(resid, [0, 0.25, 0.5, 0.75, 1])
    assert [q["min"], q["q1"], q["median"], q["q3"], q["max"]] == pytest.approx(list(expect), abs=1e-9)


def test_aliased_predictor_gets_no_estimate(spark):
    # made-up rows: c is exactly a + b, so it carries no information of its own
    data = [(float(i % 7), float(i % 5), float(i % 7 + i % 5), float((i * 13) % 11)) for i in range(60)]
    df = spark.createDataFrame(data, "a double, b double, c double, y double")
    fit = fit_ols(df, "y", ["a", "b", "c"])
    assert fit.slopes[2] is None and fit.rank == 3
    x = np.array([[1.0, r[0], r[1]] for r in data])
    beta, *_ = np.linalg.lstsq(x, np.array([r[3] for r in data]), rcond=None)
    assert [fit.intercept, fit.slopes[0], fit.slopes[1]] == pytest.approx(list(beta), abs=1e-9)
    terms = dict((t[0], t) for t in fit.coefficients())
    assert terms["c"][1:] == (None, None, None, None)


def test_single_factor_uses_each_aspects_own_rows(spark):
    # made-up rows with gaps in different columns and one constant column
    data = [
        (4.0, 3.5, None, 2.0), (3.0, 3.0, 4.0, 2.0), (5.0, 4.5, 4.5, 2.0), (2.0, None, 2.5, 2.0),
        (3.5, 3.0, 3.0, 2.0), (4.5, 4.0, 5.0, 2.0), (None, 1.0, 1.0, 2.0), (1.5, 2.0, 1.0, 2.0),
    ]
    df = spark.createDataFrame(data, "y double, a double, b double, k double")
    fits = fit_single_factors(df, "y", ["a", "b", "k"])
    for fit, idx in zip(fits[:2], [1, 2]):
        pts = [(r[idx], r[0]) for r in data if r[idx] is not None and r[0] is not None]
        x = np.array([p[0] for p in pts])
        y = np.array([p[1] for p in pts])
        slope, icpt = np.polyfit(x, y, 1)
        assert fit.n == len(pts)
        assert fit.slopes[0] == pytest.approx(slope, rel=1e-9)
        assert fit.intercept == pytest.approx(icpt, rel=1e-9)
        rss = float(((y - icpt - slope * x) ** 2).sum())
        se = math.sqrt(rss / (len(pts) - 2) / float(((x - x.mean()) ** 2).sum()))
        assert fit.slope_se[0] == pytest.approx(se, rel=1e-9)
    assert fits[2].slopes[0] is None


def test_single_factor_table(spark, medium):
    got = {r["term"]: r for r in Fa.ols_single_factor(spark, medium).collect()}
    assert set(got) == set(ASPECTS)
    x, y, _ = _numpy_fit(medium)
    for k, aspect in enumerate(ASPECTS, 1):
        r = got[aspect]
        rss = float(np.polyfit(x[:, k], y, 1, full=True)[1][0])
        tss = float(((y - y.mean()) ** 2).sum())
        assert r["n"] == len(y) and r["r_squared"] == pytest.approx(1 - rss / tss)
        assert r["residual_se"] == pytest.approx(math.sqrt(rss / (len(y) - 2)))
        assert r["adj_r_squared"] == pytest.approx(1 - rss / (len(y) - 2) / (tss / (len(y) - 1)))
        assert r["p_value"] == pytest.approx(t_two_sided_p(r["t_value"], r["n"] - 2))


def test_t_tail_probability():
    # two-sided 5% critical values of Student's t
    assert t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_two_sided_p(1.959963984540, 1e9) == pytest.approx(0.05, rel=1e-6)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_rating_grid_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(Fa.rating_grid_2d(spark, data_dir), Fa.RATING_GRID_2D_SQL, data_dir)


def test_predictions_score_latest_delivery(spark, medium):
    import duckdb

    fit = Fa.overall_model(read_reviews(spark, medium))
    got = {r["review_id"]: r for r in Fa.overall_rating_predictions(spark, medium).collect()}
    feed = duckdb.sql(
        f"SELECT review_id, arg_max({{'o': review_overall, 'a': review_aroma, 'p': review_appearance, "
        f"'l': review_palate, 't': review_taste}}, ingested_at) AS r FROM '{medium}/review_feed.parquet' GROUP BY review_id"
    ).fetchall()
    assert len(got) == len(feed)
    for rid, r in feed:
        x = [r["a"], r["p"], r["l"], r["t"]]
        if any(v is None for v in x):
            assert got[rid]["predicted"] is None
            continue
        pred = fit.intercept + sum(b * v for b, v in zip(fit.slopes, x))
        assert got[rid]["predicted"] == pytest.approx(pred, rel=1e-12)
        assert got[rid]["residual"] == pytest.approx(r["o"] - pred, abs=1e-9)


def _ordinal_fit(x, level):
    """Slopes, thresholds and standard errors by plain ascent with numeric derivatives."""
    k, m = x.shape[1], int(level.max())

    def gain(params):
        cuts = np.concatenate(([-np.inf], params[k:], [np.inf]))
        below = 1 / (1 + np.exp(np.clip(x @ params[:k] - cuts[:, None], -500, 500)))
        return np.log(np.maximum(below[level + 1, np.arange(len(x))] - below[level, np.arange(len(x))], 1e-300)).sum()

    def numeric(params, h=1e-3):
        eye = np.eye(k + m) * h
        slope = np.array([(gain(params + e) - gain(params - e)) / (2 * h) for e in eye])
        bend = np.array([[(gain(params + a + b) - gain(params + a - b) - gain(params - a + b) + gain(params - a - b)) / (4 * h * h) for b in eye] for a in eye])
        return slope, bend

    shares = np.array([(level <= c).mean() for c in range(m)])
    params = np.concatenate((np.zeros(k), np.log(shares / (1 - shares))))
    for _ in range(12):
        slope, bend = numeric(params)
        params = params - np.linalg.solve(bend, slope)
    return params, np.sqrt(np.diag(np.linalg.inv(-numeric(params)[1])))


def test_ordinal_fit_matches_numeric_derivatives(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(1, 6, (600, 2)).astype(float)
    level = np.clip(np.floor(x @ [0.9, 0.3] + rng.logistic(size=600)), 2, 5) - 2
    rows = spark.createDataFrame([(*map(float, r), float(v) / 2, 1) for r, v in zip(x, level)], "a double, b double, y double, n long")
    levels, estimates, errors = fit_ordinal(rows, "y", ["a", "b"], "n")
    expected, expected_errors = _ordinal_fit(x, level.astype(int))
    assert levels == [0, 0.5, 1, 1.5]
    assert estimates == pytest.approx(expected, rel=1e-3, abs=1e-4) and errors == pytest.approx(expected_errors, rel=1e-3, abs=1e-4)


def test_ordinal_fit_without_a_maximum(spark):
    rows = spark.createDataFrame([(float(i), float(i > 4), 1) for i in range(9)], "a double, y double, n long")
    assert fit_ordinal(rows, "y", ["a"], "n")[1:] == (None, None)
    assert fit_ordinal(rows.where("a < 3"), "y", ["a"], "n") == ([0.0], None, None)


def test_ordinal_factors_of_the_reviews(spark, small):
    got = Fa.ordinal_factors(spark, small).collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1)) and [r.term for r in got[:4]] == Fa.ASPECTS
    cuts = [r for r in got if r.term == "threshold"]
    assert sorted(cuts, key=lambda r: r.level) == sorted(cuts, key=lambda r: r.estimate) and all(r.std_error > 0 for r in got)
