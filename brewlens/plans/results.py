"""Run the analysis end to end and keep every result as its own table.

``write_result_tables`` saves each result under ``<root>/<result>/`` (and
``<root>/<result>/<param>=<value>/`` for results computed per parameter
value), reads each one back and checks it against what was written.
``full_analysis_run`` is the whole analysis: load, audit, roll up, answer the
four questions (strongest producer, three picks, rating factors, best
style), write every result and return the answers with where they are kept.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.plans import audit, factors, items, recommend, styles
from brewlens.plans.upkeep import dedupe_of, merged_reviews_of
from brewlens.schema import TOP_STYLE_SWEEP
from brewlens.session import WorkArea, work_area
from brewlens.sources.tables import read_reviews, table_path

Job = Callable[[SparkSession, str], DataFrame]

# The analysis results kept as tables, in the order the analysis makes them.
ANALYSIS_RESULTS: dict[str, Job] = {
    "item_rollup": items.item_rollup,
    "item_catalog": items.item_catalog,
    "strong_items": items.strong_items,
    "strongest_producers": items.strongest_producers,
    "style_abv_bands": items.style_abv_bands,
    "best_candidates": recommend.best_candidates,
    "recommendations": recommend.recommendations,
    "ols_coefficients": factors.ols_coefficients,
    "ols_fit": factors.ols_fit,
    "rating_grid_2d": factors.rating_grid_2d,
    "style_stats": styles.style_stats,
    "style_ranking": styles.style_ranking,
    "style_marginal_histograms": styles.style_marginal_histograms,
    "style_marginal_box_stats": styles.style_marginal_box_stats,
}

# Results over several values of a parameter: (parameter name, values, job of
# the values).  The job computes all values at once and returns the parameter
# as a column, and takes the run's work area; the table is written with one
# folder per value.
PARAMETER_RESULTS: dict[str, tuple[str, tuple, Callable[..., DataFrame]]] = {
    "top_style_ellipses": ("k", TOP_STYLE_SWEEP, styles.top_style_ellipses),
}

# The audit results the full run keeps beside the analysis.
AUDIT_RESULTS: dict[str, Job] = {
    "review_profile": audit.review_profile,
    "null_counts": audit.null_counts,
    "functional_dependency_check": audit.functional_dependency_check,
    "repeated_review_rows": audit.repeated_review_rows,
    "namesake_producers": audit.namesake_producers,
    "items_missing_abv": audit.items_missing_abv,
}

WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ]
)


def save_result(df: DataFrame, path: str) -> tuple[int, bool]:
    """Write ``df`` to ``path`` and read it back; (rows written, read-back matches).

    The row count is observed while writing, so the result is computed once;
    the check reads the written files back and compares rows and schema.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    written = int(seen.get["rows"])
    back = df.sparkSession.read.parquet(path)
    same_shape = [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in df.schema.fields]
    return written, same_shape and back.count() == written


def save_partitioned_result(df: DataFrame, path: str, param: str) -> tuple[dict, bool]:
    """Write ``df`` under ``path`` with one folder per value of ``param`` and read it back.

    Returns the rows written per value and whether the read-back matches:
    the same columns and, summed over the values, the rows observed while
    writing.  A value without rows gets no folder.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").partitionBy(param).parquet(path)
    written = int(seen.get["rows"])
    if written == 0:
        return {}, True
    back = df.sparkSession.read.parquet(path)
    # one row per parameter value
    counts = {r[param]: int(r["count"]) for r in back.groupBy(param).count().collect()}
    same_columns = sorted(back.columns) == sorted(df.columns)
    return counts, same_columns and sum(counts.values()) == written


def _run(job: Job, spark: SparkSession, data_dir: str, work: WorkArea) -> DataFrame:
    """Run ``job``, handing it the run's work area when it takes one."""
    if "work" in inspect.signature(job).parameters:
        return job(spark, data_dir, work=work)
    return job(spark, data_dir)


def write_results(
    spark: SparkSession, data_dir: str, jobs: dict[str, Job], root: str,
    parameter_jobs: dict | None = None, work: WorkArea | None = None,
) -> DataFrame:
    """Save each job's result under ``root``; one row per table written.

    All jobs share one work area, so intermediate tables they have in common
    (the item table above all) are computed and written once per run.
    """
    work = work_area(spark, work)
    out = []
    for name, job in jobs.items():
        path = f"{root}/{name}"
        rows, ok = save_result(_run(job, spark, data_dir, work), path)
        out.append((name, None, path, rows, ok))
    for name, (param, values, job) in (parameter_jobs or {}).items():
        path = f"{root}/{name}"
        counts, ok = save_partitioned_result(job(spark, data_dir, tuple(values), work=work), path, param)
        for value in values:
            out.append((name, f"{param}={value}", f"{path}/{param}={value}", counts.get(value, 0), ok))
    return spark.createDataFrame(out, WRITTEN_SCHEMA)


def write_result_tables(
    spark: SparkSession, data_dir: str, work: WorkArea | None = None, root: str | None = None
) -> DataFrame:
    """Save every analysis result as its own table and list what was written."""
    work = work_area(spark, work)
    return write_results(spark, data_dir, ANALYSIS_RESULTS, root or work.fresh("results"), PARAMETER_RESULTS, work)


ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("question", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


def _answers(spark: SparkSession, written: dict[str, str]) -> list[tuple]:
    """Read the answers off the written result tables (a few rows each)."""
    read = spark.read.parquet
    top = read(written["strongest_producers"]).where(F.col("position") == 1).first()
    producer = (f"producer {top['brewery_id']}: mean item ABV {top['mean_abv']:.2f} over {top['n']} items"
                if top else "no producer")
    picks = read(written["recommendations"]).orderBy("band").collect()
    pick_text = "; ".join(f"{r['band']}: {r['beer_name']} ({r['beer_style']}, score {r['tot']:.2f})" for r in picks)
    coef = read(written["ols_coefficients"]).where((F.col("term") != "intercept") & F.col("t_value").isNotNull())
    strongest = coef.orderBy(F.abs("t_value").desc(), "term").first()
    fit = read(written["ols_fit"]).first()
    factor = (f"{strongest['term']} (estimate {strongest['estimate']:.3f}, t {strongest['t_value']:.1f}); "
              f"R squared {fit['r_squared']:.3f}" if strongest and fit and fit["r_squared"] is not None else "no fit")
    best = read(written["style_ranking"]).where(F.col("position") == 1).first()
    style = (f"{best['beer_style']}: aroma {best['avg_aroma']:.2f} + appearance {best['avg_appearance']:.2f}"
             if best else "no style")
    return [
        ("Which producer makes the strongest items?", producer, "strongest_producers", written["strongest_producers"]),
        ("Which three items to recommend?", pick_text or "no candidates", "recommendations", written["recommendations"]),
        ("What drives the overall rating?", factor, "ols_coefficients", written["ols_coefficients"]),
        ("Which style is best on aroma and appearance?", style, "style_ranking", written["style_ranking"]),
    ]


def full_analysis_run(
    spark: SparkSession, data_dir: str, work: WorkArea | None = None, root: str | None = None
) -> DataFrame:
    """The whole analysis: audit, results and the four answers, every table written.

    Returns one row per question with its answer and the table it comes
    from; the list of every table written is kept at ``<root>/_written``.
    """
    work = work_area(spark, work)
    root = root or work.fresh("analysis")
    listing = write_results(spark, data_dir, {**AUDIT_RESULTS, **ANALYSIS_RESULTS}, root, PARAMETER_RESULTS, work)
    listing.write.mode("errorifexists").parquet(f"{root}/_written")
    written = {r["result"]: r["path"] for r in listing.where(F.col("parameter").isNull()).collect()}
    return spark.createDataFrame(_answers(spark, written), ANSWER_SCHEMA)


ANSWER_JOBS = ("strongest_producers", "recommendations", "ols_coefficients", "style_ranking")

CHANGES_SCHEMA = "question string, before string, after string, changed boolean"


def short_answers(spark: SparkSession, root: str) -> dict[str, str | None]:
    """The analysis's answers as ids and names, from the result tables below ``root``; null where there is none."""
    producers, picks, terms, ranking = (spark.read.parquet(f"{root}/{name}") for name in ANSWER_JOBS)
    first = producers.where("position = 1").first()
    best = {r["band"]: str(r["beer_beerid"]) for r in picks.select("band", "beer_beerid").collect()}
    factor = terms.where("term != 'intercept' AND estimate IS NOT NULL").orderBy(F.desc("estimate"), "term").first()
    style = ranking.where("position = 1").first()
    return {
        "strongest_producer": str(first["brewery_id"]) if first else None,
        **{f"pick_{band}": best.get(band) for band in ("low", "medium", "high")},
        "main_factor": factor["term"] if factor else None,
        "best_style": style["beer_style"] if style else None,
    }


def answers_after_feed(
    spark: SparkSession, data_dir: str, work: WorkArea | None = None, root: str | None = None
) -> DataFrame:
    """Which answers of the analysis change once the feed is merged into the reviews.

    Both states of the review table are written and analysed by the same
    jobs.  The results after the merge are all kept, below ``<root>/after``;
    those before it only as far as the answers need them.
    """
    work = work_area(spark, work)
    root = root or work.fresh("feed-answers")
    states = {"before": dedupe_of(read_reviews(spark, data_dir)), "after": merged_reviews_of(spark, data_dir)}
    for state, reviews in states.items():
        reviews.write.mode("errorifexists").parquet(table_path(f"{root}/{state}-tables", "beer_reviews"))
    needed = {name: ANALYSIS_RESULTS[name] for name in ANSWER_JOBS}
    write_results(spark, f"{root}/before-tables", needed, f"{root}/before", work=work)
    write_results(spark, f"{root}/after-tables", ANALYSIS_RESULTS, f"{root}/after", PARAMETER_RESULTS, work)
    before, after = short_answers(spark, f"{root}/before"), short_answers(spark, f"{root}/after")
    rows = [(question, old, after[question], old != after[question]) for question, old in before.items()]
    return spark.createDataFrame(rows, CHANGES_SCHEMA)
