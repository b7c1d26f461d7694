"""Sort-based positions and quantiles against brute force on hand-built rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlens.operators.ordering import exact_quantiles, top_k, with_positions


def _rows():
    rnd = random.Random(7)
    out = []
    # one hot group holding about a third of the rows, many ties, nulls
    for i in range(3000):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([None, 1.0, 2.0, 2.0, 3.5, 10.0]) if i % 7 else float(rnd.randint(-50, 50))
        out.append((i, g, v))
    return out


def test_positions_match_sorted_order(spark):
    data = _rows()
    df = spark.createDataFrame(data, "id long, g string, v double").repartition(5)
    got = {r["id"]: r["position"] for r in with_positions(
        df, [F.col("v").desc_nulls_last(), F.col("id").asc()], partition_by=["g"]).collect()}
    by_group = {}
    for i, g, v in data:
        by_group.setdefault(g, []).append((v is None, -(v or 0.0), i))
    for g, items in by_group.items():
        for pos, (_, _, i) in enumerate(sorted(items), start=1):
            assert got[i] == pos


def test_positions_without_groups(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    got = with_positions(df, [F.col("k").asc(), F.col("id").asc()]).collect()
    assert sorted(r["position"] for r in got) == list(range(1, 1001))
    assert all(r["position"] == r["k"] + 1 for r in got)


@pytest.mark.parametrize("probs", [[0.0, 0.25, 0.5, 0.75, 1.0], [0.1, 0.9]])
def test_quantiles_match_numpy(spark, probs):
    data = _rows()
    df = spark.createDataFrame(data, "id long, g string, v double").repartition(6)
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in {"hot", "a", "b", "c", None}:
        vals = np.array(sorted(v for _, gg, v in data if gg == g and v is not None))
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p, method="linear")), abs=1e-12)


def test_quantiles_edge_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    got = {r["prob"]: r["quantile"] for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}
    one = spark.createDataFrame([(4.0,), (None,)], "x double")
    assert [r["quantile"] for r in exact_quantiles(one, "x", [0.5]).collect()] == [4.0]
    none = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(none, "x", [0.5]).count() == 0


def test_top_k(spark):
    df = spark.range(100).withColumn("s", F.col("id") % 10)
    got = top_k(df, [F.col("s").desc(), F.col("id").asc()], 5).collect()
    assert [(r["position"], r["id"]) for r in got] == [(1, 9), (2, 19), (3, 29), (4, 39), (5, 49)]
