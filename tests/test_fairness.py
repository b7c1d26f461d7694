"""Item and reviewer effects against a direct solution, and recommendations against a plain search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlens.plans import fairness
from brewlens.session import work_area
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_match_sql(spark, request, monkeypatch, tables):
    data_dir = request.getfixturevalue(tables)
    monkeypatch.setattr(fairness, "BLOCK", 7)
    assert_matches_sql(fairness.reviews_until_stable(spark, data_dir), fairness.REVIEWS_UNTIL_STABLE_SQL, data_dir)
    assert_matches_sql(fairness.single_producer_reviewers(spark, data_dir), fairness.SINGLE_PRODUCER_REVIEWERS_SQL, data_dir)


@pytest.fixture(scope="module")
def solved(spark, small):
    """The reviews of the small table, and the item and reviewer effects by one direct solve."""
    reviews = fairness.rated_once(spark, small).select("beer_beerid", "review_profilename", "review_overall").toPandas()
    items = sorted(reviews["beer_beerid"].unique())
    people = sorted(reviews["review_profilename"].dropna().unique())
    column = {("i", v): k for k, v in enumerate(items)} | {("p", v): len(items) + k for k, v in enumerate(people)}
    design = np.zeros((len(reviews), len(column)))
    for row, (item, person) in enumerate(zip(reviews["beer_beerid"], reviews["review_profilename"])):
        design[row, column["i", item]] = 1
        if ("p", person) in column:
            design[row, column["p", person]] = 1
    mean = reviews["review_overall"].mean()
    found = np.linalg.solve(design.T @ design + 5 * np.eye(len(column)), design.T @ (reviews["review_overall"].to_numpy() - mean))
    return reviews, mean, {key: found[k] for key, k in column.items()}


def test_adjusted_ratings_match_direct_solution(spark, small, solved):
    reviews, mean, effect = solved
    got = {r["beer_beerid"]: r for r in fairness.adjusted_item_ratings(spark, small).collect()}
    plain = reviews.groupby("beer_beerid")["review_overall"].agg(["count", "mean"])
    assert set(got) == set(plain.index)
    for item, (n, average) in plain.iterrows():
        assert got[item]["nreviews"] == n and got[item]["mean_overall"] == pytest.approx(average)
        assert got[item]["adjusted_overall"] == pytest.approx(mean + effect["i", item], rel=1e-3)


def test_recommendations_are_the_best_unreviewed_items(spark, small, solved):
    reviews, mean, effect = solved
    got = {}
    for r in sorted(fairness.personal_recommendations(spark, small).collect(), key=lambda r: r["rank"]):
        got.setdefault(r["review_profilename"], []).append((r["beer_beerid"], r["predicted_overall"]))
    items = sorted((-e, key[1]) for key, e in effect.items() if key[0] == "i")
    seen = reviews.groupby("review_profilename")["beer_beerid"].agg(set)
    assert set(got) == set(seen.index)
    for person, theirs in seen.items():
        best = [mean - e + effect["p", person] for e, item in items if item not in theirs][:3]
        assert not {item for item, _ in got[person]} & theirs and len({item for item, _ in got[person]}) == len(best)
        assert [p for _, p in got[person]] == pytest.approx(best, abs=4e-3)


def test_few_free_items(spark):
    # made-up ratings of four items: one reviewer has a single item left, the other two
    ratings = spark.createDataFrame(
        [(i, p, 1, 4.0) for p, own in (("ann", (1, 2, 4)), ("bo", (2, 3))) for i in own],
        "beer_beerid long, review_profilename string, n long, total double",
    )
    items = spark.createDataFrame([(1, 0.4), (2, 0.3), (3, 0.2), (4, 0.2)], "beer_beerid long, effect double")
    people = spark.createDataFrame([("ann", 0.0), ("bo", -1.0)], "review_profilename string, effect double")
    got = fairness.best_unreviewed(ratings, 3.0, items, people, work_area(spark)).collect()
    assert sorted((r[0], r[1], r[2], round(r[3], 6)) for r in got) == [("ann", 1, 3, 3.2), ("bo", 1, 1, 2.4), ("bo", 2, 4, 2.2)]


def test_effects_predict_better_than_item_means(spark, medium):
    errors = fairness.held_out_errors(fairness.rated_once(spark, medium)).first()
    assert errors["effects_error"] < errors["item_means_error"]


def test_effects_of_groups_that_share_no_item(spark):
    """Made-up ratings: each group rates its own items, one of them a point higher."""
    rng = np.random.default_rng(4)
    rows = [(i + 20 * g, f"{g}-{p}", 1, float(np.clip(round(2 * (3 + g + rng.normal())) / 2, 1, 5)))
            for g in range(2) for p in range(400) for i in range(20) if rng.random() < 0.8]
    ratings = spark.createDataFrame(rows, "beer_beerid long, review_profilename string, n long, total double")
    people = {p: 40 + k for k, p in enumerate(sorted({r[1] for r in rows}))}
    normal, right = 5 * np.eye(40 + len(people)), np.zeros(40 + len(people))
    mean = np.mean([r[3] for r in rows])
    for item, person, _, rating in rows:
        at = [item, people[person]]
        normal[np.ix_(at, at)] += 1
        right[at] += rating - mean
    exact = np.linalg.solve(normal, right)
    _, items, reviewers = fairness.effects(ratings, work_area(spark))
    assert all(abs(r.effect - exact[r.beer_beerid]) < fairness.EFFECT_ERROR for r in items.collect())
    assert all(abs(r.effect - exact[people[r.review_profilename]]) < fairness.EFFECT_ERROR for r in reviewers.collect())


def test_recommendations_for_reviewers_without_ratings(spark, small, tmp_path):
    reviews = spark.read.parquet(f"{small}/beer_reviews.parquet")
    ids = sorted(r[0] for r in reviews.select("beer_beerid").distinct().collect())
    first = reviews.limit(1).drop("beer_beerid", "review_id")
    rows = spark.createDataFrame([(-1 - k, i) for k, i in enumerate(ids[:-2])], "review_id long, beer_beerid long")
    silent = first.crossJoin(rows).withColumns({"review_profilename": F.lit("made-up"), "review_overall": F.lit(float("nan"))})
    reviews.unionByName(silent).write.parquet(f"{tmp_path}/beer_reviews.parquet")
    got = fairness.personal_recommendations(spark, str(tmp_path))
    assert {r.beer_beerid for r in got.where("review_profilename = 'made-up'").collect()} == set(ids[-2:])
    assert got.groupBy("review_profilename").count().where("count < 3").count() == 1
