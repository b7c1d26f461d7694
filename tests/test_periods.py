"""Quartiles of months, years and ranges of months from stored profiles, against sorted values."""

import math

import pytest
from pyspark.sql import functions as F

from brewlens.plans import periods
from brewlens.plans.upkeep import dedupe_of
from brewlens.schema import ITEM_MEASURES
from brewlens.sources.tables import read_reviews


def check(row, values):
    values, n = sorted(values), len(values)
    assert row.n == n
    if not n:
        assert row[3:] == (None,) * 6
        return
    assert (row["min"], row["max"]) == (values[0], values[-1]) and row["mean"] == pytest.approx(math.fsum(values) / n)
    for name, p in periods.QUARTILES.items():
        ranks = [i for i, v in enumerate(values, 1) if v == row[name]]
        assert ranks and min(abs(i - 1 - (n - 1) * p) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_profiles_match_sorted_values(spark, request, which):
    data_dir = request.getfixturevalue(which)
    reviews = dedupe_of(read_reviews(spark, data_dir))
    table = reviews.where("review_time is not null").select(F.date_format("review_time", "yyyy-MM").alias("month"), *ITEM_MEASURES).toPandas()
    got = {(r.period, r.column_name): r for r in periods.rating_profile_by_period(spark, data_dir).collect()}
    months = set(table["month"])
    assert len(got) == 6 * (len(months) + len({m[:4] for m in months}) + 1)
    for (period, column), row in got.items():
        chosen = table if period == "all" else table[table["month"].str.startswith(period)]
        check(row, chosen[column].dropna().tolist())
    some = periods.monthly_profiles(reviews).where("month between '2010-11' and '2012-02'")
    for row in periods.combined_profiles(some, F.array(F.lit("winters"))).collect():
        check(row, table[(table["month"] >= "2010-11") & (table["month"] <= "2012-02")][row.column_name].dropna().tolist())
