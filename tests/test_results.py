"""Writing the result tables and the full analysis run."""

import tempfile

from pyspark.sql import functions as F

from brewlens.plans import factors, items, recommend, styles
from brewlens.plans.results import answers_after_feed, full_analysis_run, save_result, write_result_tables
from brewlens.session import WorkArea
from tests.conftest import assert_rows_equal, rows


def test_result_tables_round_trip(spark, small):
    root = tempfile.mkdtemp(prefix="results-", dir=tempfile.gettempdir())
    listing = write_result_tables(spark, small, root=root).collect()
    assert all(r["verified"] for r in listing)
    params = sorted(r["parameter"] for r in listing if r["parameter"])
    assert params == ["k=3", "k=5", "k=7"]
    kept = {r["result"]: r["path"] for r in listing if r["parameter"] is None}
    assert_rows_equal(rows(spark.read.parquet(kept["strongest_producers"])),
                      rows(items.strongest_producers(spark, small)))


def test_save_result_keeps_nulls_and_counts(spark):
    # made-up rows with nulls in every column
    df = spark.createDataFrame([(1, None), (None, "x"), (None, None)], "a long, b string")
    path = tempfile.mkdtemp(prefix="save-", dir=tempfile.gettempdir()) + "/t"
    assert save_result(df, path) == (3, True)
    assert spark.read.parquet(path).where(F.col("a").isNull()).count() == 2


def test_full_run_answers_four_questions(spark, small):
    answers = full_analysis_run(spark, small).collect()
    assert len(answers) == 4
    kept = {a["result"]: (a["answer"], spark.read.parquet(a["path"])) for a in answers}
    producer, style = items.strongest_producers(spark, small), styles.style_ranking(spark, small)
    for result, job, name in (("strongest_producers", producer, "brewery_id"), ("style_ranking", style, "beer_style")):
        answer, table = kept[result]
        assert str(job.where("position = 1").first()[name]) in answer
        assert_rows_equal(rows(table), rows(job))
    answer, picks = kept["recommendations"]
    assert_rows_equal(rows(picks), rows(recommend.recommendations(spark, small)))
    assert all(r["beer_name"] in answer for r in picks.collect())


def test_parameter_result_has_one_folder_per_value(spark, small):
    from brewlens.plans.results import save_partitioned_result

    ell = styles.top_style_ellipses(spark, small)
    path = tempfile.mkdtemp(prefix="param-", dir=tempfile.gettempdir()) + "/ellipses"
    counts, ok = save_partitioned_result(ell, path, "k")
    assert ok and set(counts) == {3, 5, 7}
    for k in (3, 5, 7):
        expected = ell.where(F.col("k") == k).drop("k")
        assert_rows_equal(rows(spark.read.parquet(f"{path}/k={k}")), rows(expected))
        assert counts[k] == expected.count()
    empty_path = tempfile.mkdtemp(prefix="param-", dir=tempfile.gettempdir()) + "/empty"
    assert save_partitioned_result(ell.limit(0), empty_path, "k") == ({}, True)


def test_jobs_share_the_item_table(spark, medium):
    work = WorkArea(spark)
    jobs = (factors.rating_grid_2d, styles.style_marginal_histograms, styles.style_marginal_box_stats, styles.top_style_ellipses)
    for job in jobs:
        assert_rows_equal(rows(job(spark, medium, work=work)), rows(job(spark, medium)))
    assert len(work._kept) == 1


def test_style_statistics_and_model_are_made_once_a_run(spark, small, monkeypatch):
    fits, written, fit, write = [], [], factors.overall_model, WorkArea.write
    monkeypatch.setattr(factors, "overall_model", lambda reviews: fits.append(1) or fit(reviews))
    monkeypatch.setattr(WorkArea, "write", lambda self, df, name, *more: written.append(name) or write(self, df, name, *more))
    work = WorkArea(spark)
    for job in (factors.ols_coefficients, factors.ols_fit, styles.style_stats, styles.style_ranking):
        job(spark, small, work=work)
    ellipses = styles.top_style_ellipses(spark, small, work=work)
    assert len(fits) == written.count("style-stats") == 1
    assert not any("beer_reviews" in path for path in ellipses.inputFiles())


def test_shared_statistics_give_the_same_results(spark, odd, medium):
    work = WorkArea(spark)
    for data_dir in (odd, medium):  # one work area serves several tables
        for job in (styles.style_stats, styles.style_ranking, styles.top_style_ellipses, factors.ols_coefficients, factors.ols_fit):
            assert_rows_equal(rows(job(spark, data_dir, work=work)), rows(job(spark, data_dir)))


def test_answers_before_and_after_the_feed(spark, small, tmp_path):
    got = {r["question"]: r for r in answers_after_feed(spark, small, root=str(tmp_path / "run")).collect()}
    assert list(got) == ["strongest_producer", "pick_low", "pick_medium", "pick_high", "main_factor", "best_style"]
    assert all(r["changed"] == (r["before"] != r["after"]) for r in got.values())
    merged = str(tmp_path / "run" / "after-tables")
    top = items.strongest_producers(spark, merged).where("position = 1").first()
    assert got["strongest_producer"]["after"] == str(top["brewery_id"])
    picks = {r["band"]: str(r["beer_beerid"]) for r in recommend.recommendations(spark, merged).collect()}
    assert {band: got[f"pick_{band}"]["after"] for band in picks} == picks
    assert spark.read.parquet(str(tmp_path / "run" / "after" / "item_catalog")).count() > 0

    # a feed whose versions all stand in the reviews already changes no answer
    spark.read.parquet(f"{merged}/beer_reviews.parquet").write.parquet(str(tmp_path / "beer_reviews.parquet"))
    spark.read.parquet(f"{small}/review_feed.parquet").write.parquet(str(tmp_path / "review_feed.parquet"))
    again = answers_after_feed(spark, str(tmp_path), root=str(tmp_path / "again")).collect()
    assert not any(r["changed"] for r in again)
    assert {r["question"]: r["before"] for r in again} == {question: r["after"] for question, r in got.items()}
