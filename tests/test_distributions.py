"""Hand-sized cases for the histogram, grid, ellipse and box operators."""

import math

import pytest
from pyspark.sql import functions as F

from brewlens.operators import distributions as D


def test_auto_histogram_one_to_ten(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    got = [tuple(r) for r in D.histogram_auto(df, "x").orderBy("bin").collect()]
    assert got == [(0, 0.0, 2.0, 2), (1, 2.0, 4.0, 2), (2, 4.0, 6.0, 2), (3, 6.0, 8.0, 2), (4, 8.0, 10.0, 2)]


def test_auto_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    assert [tuple(r) for r in D.histogram_auto(df, "x").collect()] == [(0, 3.0, 3.0, 2)]
    assert D.histogram_auto(df.where("x > 5"), "x").count() == 0


def test_bins_add_up_and_respect_edges(spark):
    vals = [0.1 * i for i in range(0, 40)] + [2.0, 2.0, 0.3]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    bins = D.histogram_auto(df, "x").collect()
    assert sum(r["count"] for r in bins) == len(vals)
    for r in bins:
        inside = [v for v in vals if (r["lower"] < v <= r["upper"]) or (r["bin"] == 0 and v == r["lower"])]
        assert len(inside) == r["count"], r


def test_ellipse_example(spark):
    pts = spark.createDataFrame([("s", 3.0, 3.0), ("s", 3.0, 5.0), ("s", 5.0, 3.0), ("s", 5.0, 5.0), ("s", 2.0, 4.0)],
                                "g string, x double, y double")
    inside = pts.where(F.col("x").between(2.5, 5.5) & F.col("y").between(2.5, 5.5))
    ell = D.normal_ellipses(inside, ["g"], "x", "y", 0.9, 51).orderBy("vertex").collect()
    assert len(ell) == 52 and ell[0]["n"] == 4
    assert ell[0]["x"] == pytest.approx(7.816589, abs=1e-6) and ell[0]["y"] == pytest.approx(4.0, abs=1e-9)
    # every vertex lies at Mahalanobis distance r from the centre
    r = 3.305263
    for v in ell:
        dx, dy = v["x"] - 4.0, v["y"] - 4.0
        vx = vy = 4.0 / 3.0
        assert math.sqrt(dx * dx / vx + dy * dy / vy) == pytest.approx(r, abs=1e-6)


def test_ellipse_skips_small_or_flat_groups(spark):
    pts = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 2.0), ("a", 3.0, 3.0), ("a", 4.0, 4.0),
                                 ("b", 1.0, 2.0), ("b", 2.0, 1.0), ("b", 3.0, 3.0)], "g string, x double, y double")
    assert D.normal_ellipses(pts, ["g"], "x", "y", 0.9, 51).count() == 0


def test_marginal_histogram_edges(spark):
    df = spark.createDataFrame([("s", 1.0), ("s", 5.0)], "g string, v double")
    rows = D.fixed_histogram(df, ["g"], "v", 1.0, 5.0, 30).orderBy("bin").collect()
    assert len(rows) == 30
    assert rows[0]["lower"] == pytest.approx(0.896552, abs=1e-6)
    assert [r["bin"] for r in rows if r["count"]] == [0, 29]


def test_box_stats(spark):
    df = spark.createDataFrame([("s", v) for v in (1.0, 2.0, 3.0, 10.0)], "g string, v double")
    r = D.box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"], r["n"]) == (1.0, 3.0, 1, 4)


def test_grid_constant_axis(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 1.0, 3.0), ("a", 1.0, 3.0)], "g string, x double, y double")
    got = sorted(tuple(r) for r in D.grid_2d(df, "g", "x", "y", 35).collect())
    assert [r[1] for r in got] == [0, 0]
    assert sum(r[5] for r in got) == 3
