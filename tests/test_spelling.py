"""Close names against comparing every pair."""

import random

import pytest

from brewlens.operators.spelling import close_names, plain_form
from brewlens.plans.audit import producer_name_matches
from tests.conftest import sf_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute(names, limit):
    forms, names = {n: plain_form(n) for n in names}, sorted(names, key=str.encode)
    pairs = ((a, b) for i, a in enumerate(names) for b in names[i + 1:] if abs(len(forms[a]) - len(forms[b])) <= limit)
    pairs = ((a, b, distance(forms[a], forms[b])) for a, b in pairs)
    return {p for p in pairs if p[2] <= limit}


def test_plain_form():
    assert plain_form("  BRAUEREI\u00a0\tSTRASSE ") == plain_form("Brauerei Straße") and plain_form("Cafe\u0301") == plain_form("CAFÉ")


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_agrees_with_comparing_all_pairs(spark, limit):
    rng = random.Random(limit)
    names = {"", " ", "a", "Straße", "STRASSE", "Cafe\u0301 ", "café", "x" * 400, "x" * 401}
    names |= {"".join(rng.choices("abB é", k=rng.randrange(7))) for _ in range(150)}
    got = close_names(spark.createDataFrame([(n,) for n in names], "name string"), limit).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == brute(names, limit)


def test_producer_names(spark):
    large = sf_dir("sf0.1")  # the smaller tables hold no close names
    reviews = spark.read.parquet(f"{large}/beer_reviews.parquet").select("brewery_name", "brewery_id").distinct().collect()
    ids = {}
    for name, i in reviews:
        ids.setdefault(name, set()).add(i)
    ids.pop(None, None)
    got = {tuple(r)[:3]: (r.ids_a, r.ids_b) for r in producer_name_matches(spark, large).collect()}
    assert got == {p: (sorted(ids[p[0]]), sorted(ids[p[1]])) for p in brute(ids, 1)} and got
