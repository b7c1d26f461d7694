"""What drives the overall rating? Regressions of overall on the four aspects.

The fits come from one aggregation pass each (see ``operators.regression``);
residual quantiles and predictions then apply the fitted coefficients as
plain column expressions, so every step stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.operators.distributions import grid_2d
from brewlens.operators.ordering import exact_quantiles, quantile_columns
from brewlens.operators.ordinal import fit_ordinal
from brewlens.operators.regression import OlsFit, fit_ols, fit_single_factors
from brewlens.plans.items import ITEMS_SQL, items_for
from brewlens.schema import ASPECTS, GRID_BINS, ITEM
from brewlens.session import WorkArea, work_area
from brewlens.sources.tables import read_feed, read_reviews

RESPONSE = "review_overall"

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)

FIT_SCHEMA = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("df", T.LongType()),
        T.StructField("residual_se", T.DoubleType()),
        T.StructField("r_squared", T.DoubleType()),
        T.StructField("adj_r_squared", T.DoubleType()),
        T.StructField("f_statistic", T.DoubleType()),
        T.StructField("f_p_value", T.DoubleType()),
    ]
)

SINGLE_FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("slope", T.DoubleType()),
        T.StructField("slope_se", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("r_squared", T.DoubleType()),
        T.StructField("adj_r_squared", T.DoubleType()),
        T.StructField("residual_se", T.DoubleType()),
    ]
)

# Short aspect names used as labels of the rating grid, with their columns.
GRID_ASPECTS = {
    "aroma": "review_aroma",
    "appearance": "review_appearance",
    "palate": "review_palate",
    "taste": "review_taste",
}


def overall_model(reviews: DataFrame) -> OlsFit:
    """review_overall on an intercept and the four aspects, over complete rows."""
    return fit_ols(reviews, RESPONSE, ASPECTS)


def shared_model(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> OlsFit:
    """The four-aspect model of the review table, fitted once for all jobs with the same work area."""
    reviews = read_reviews(spark, data_dir)
    return work.once("overall-model", data_dir, lambda: overall_model(reviews)) if work else overall_model(reviews)


def ols_coefficients(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Estimate, standard error, t and p of each term of the four-aspect model."""
    fit = shared_model(spark, data_dir, work)
    return spark.createDataFrame(fit.coefficients(), COEFFICIENT_SCHEMA)


def ols_fit(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Residual error, R squared, adjusted R squared and F test of the four-aspect model."""
    fit = shared_model(spark, data_dir, work)
    return spark.createDataFrame([fit.fit_summary()], FIT_SCHEMA)


def ordinal_factors(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Slope of each aspect, and thresholds, with overall ratings as ordered classes instead of numbers.

    Equal rows are folded first, so each pass of the fit reads only the different
    combinations of ratings.
    """
    reviews = read_reviews(spark, data_dir)
    complete = reviews.select(RESPONSE, *ASPECTS).dropna(how="any").groupBy(RESPONSE, *ASPECTS).agg(F.count("*").alias("n"))
    rows = work_area(spark, work).materialize(complete, "rating-combinations")
    used = [a for a, slope in zip(ASPECTS, overall_model(reviews).slopes) if slope is not None]
    levels, estimates, errors = fit_ordinal(rows, RESPONSE, used, "n")
    terms = [*used, *levels[:-1]]
    found = {} if estimates is None else {t: (float(e), float(s)) for t, e, s in zip(terms, estimates, errors)}
    out = [(i, a, None, *found.get(a, (None, None))) for i, a in enumerate(ASPECTS, 1)]
    out += [(i, "threshold", c, *found.get(c, (None, None))) for i, c in enumerate(levels[:-1], len(ASPECTS) + 1)]
    return spark.createDataFrame(out, "position bigint, term string, level double, estimate double, std_error double")


def residuals_of(reviews: DataFrame, fit: OlsFit) -> DataFrame:
    """One residual per complete row: review_overall minus the fitted value."""
    complete = reviews.select(RESPONSE, *ASPECTS).dropna(how="any")
    return complete.select((F.col(RESPONSE) - fit.prediction()).alias("residual"))


def ols_residual_quantiles(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Minimum, quartiles and maximum of the residuals of the four-aspect model.

    Residuals are computed per row with the fitted coefficients as literals;
    the quartiles come from the distributed exact-quantile operator, so no
    step sorts all residuals in one task.
    """
    reviews = read_reviews(spark, data_dir)
    res = residuals_of(reviews, overall_model(reviews))
    names = {0.0: "min", 0.25: "q1", 0.5: "median", 0.75: "q3", 1.0: "max"}
    return quantile_columns(exact_quantiles(res, "residual", list(names), work=work), [], names)


def ols_single_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall rating on each aspect alone: slope, its test and the variance explained."""
    fits = fit_single_factors(read_reviews(spark, data_dir), RESPONSE, ASPECTS)
    out = []
    for fit in fits:
        slope, se = fit.slopes[0], fit.slope_se[0]
        if slope is None:
            out.append((fit.predictors[0], fit.n, fit.intercept, None, None, None, None, None, None, None))
            continue
        _, t_value, p_value = fit.coefficients()[1][2:]
        n, _, sigma, r2, adj, _, _ = fit.fit_summary()
        out.append((fit.predictors[0], n, fit.intercept, slope, se, t_value, p_value, r2, adj, sigma))
    return spark.createDataFrame(out, SINGLE_FACTOR_SCHEMA)


def latest_deliveries(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Per review_id, ``columns`` of its delivery with the greatest ingested_at."""
    return feed.groupBy("review_id").agg(
        F.max_by(F.struct(*columns), F.col("ingested_at")).alias("_r")
    ).select("review_id", *[F.col("_r")[c].alias(c) for c in columns])


def overall_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted overall rating and residual for the latest delivery of every feed review.

    The model is fitted on the review table; its coefficients become literals
    of a projection over the feed, so scoring is a narrow map after one
    aggregation that keeps each review's latest delivery.
    """
    fit = overall_model(read_reviews(spark, data_dir))
    latest = latest_deliveries(read_feed(spark, data_dir), [ITEM, RESPONSE, *ASPECTS])
    any_missing: Column = F.lit(False)
    for a in ASPECTS:
        any_missing = any_missing | F.col(a).isNull()
    predicted = F.when(~any_missing, fit.prediction())
    return latest.select("review_id", ITEM, predicted.alias("predicted"), RESPONSE).select(
        "review_id", ITEM, "predicted", (F.col(RESPONSE) - F.col("predicted")).alias("residual")
    )


def rating_grid_2d(
    spark: SparkSession, data_dir: str, bins: int = GRID_BINS, work: WorkArea | None = None
) -> DataFrame:
    """Items counted on a grid of mean overall rating against each aspect's mean.

    The item means are one aggregation; the four aspect views are stacked
    into one long table so that a single grid pass (with a four-row range
    table broadcast to it) serves them all.
    """
    items = items_for(spark, data_dir, work, [])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("aspect"), F.col(col).alias("y")) for name, col in GRID_ASPECTS.items()])
    )
    points = items.select(F.col(RESPONSE).alias("x"), stacked.alias("_p")).select(
        F.col("_p.aspect").alias("aspect"), "x", F.col("_p.y").alias("y")
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return grid_2d(points, "aspect", "x", "y", bins)


# Reference SQL (DuckDB) for the rating grid: the same bins, found by the
# estimate-and-check rule against the reported edges.

RATING_GRID_2D_SQL = "WITH " + ITEMS_SQL + """,
pts AS (
  SELECT 'aroma' AS aspect, review_overall AS x, review_aroma AS y FROM item_info
  UNION ALL SELECT 'appearance', review_overall, review_appearance FROM item_info
  UNION ALL SELECT 'palate', review_overall, review_palate FROM item_info
  UNION ALL SELECT 'taste', review_overall, review_taste FROM item_info
),
p AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL),
rng AS (
  SELECT aspect, min(x) AS x0, (max(x) - min(x)) / 35.0 AS xw, min(y) AS y0, (max(y) - min(y)) / 35.0 AS yw
  FROM p GROUP BY aspect
),
org AS (
  SELECT *, CASE WHEN xw > 0 THEN floor(x0 / xw) * xw ELSE x0 END AS xo,
            CASE WHEN yw > 0 THEN floor(y0 / yw) * yw ELSE y0 END AS yo
  FROM rng
),
guess AS (
  SELECT p.aspect, p.x, p.y, o.xo, o.xw, o.yo, o.yw,
         CASE WHEN o.xw > 0 THEN greatest(0, CAST(ceil((p.x - o.xo) / o.xw) AS BIGINT) - 1) ELSE 0 END AS gx,
         CASE WHEN o.yw > 0 THEN greatest(0, CAST(ceil((p.y - o.yo) / o.yw) AS BIGINT) - 1) ELSE 0 END AS gy
  FROM p JOIN org o USING (aspect)
),
binned AS (
  SELECT aspect, xo, xw, yo, yw,
         CASE WHEN xw = 0 THEN 0
              WHEN x <= xo + gx * xw AND gx > 0 THEN gx - 1
              WHEN x > xo + (gx + 1) * xw THEN gx + 1 ELSE gx END AS x_bin,
         CASE WHEN yw = 0 THEN 0
              WHEN y <= yo + gy * yw AND gy > 0 THEN gy - 1
              WHEN y > yo + (gy + 1) * yw THEN gy + 1 ELSE gy END AS y_bin
  FROM guess
)
SELECT aspect, CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin,
       any_value(xo) + x_bin * any_value(xw) AS x_lower, any_value(yo) + y_bin * any_value(yw) AS y_lower,
       count(*) AS count
FROM binned GROUP BY aspect, x_bin, y_bin"""
