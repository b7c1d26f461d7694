"""Which style is best on aroma and appearance? Style statistics, ranking and spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.functions.nulls import strict_avg, strict_stddev
from brewlens.operators import distributions as D
from brewlens.operators.ordering import top_k, with_positions
from brewlens.operators.quality import summary
from brewlens.operators.rollup import rollup
from brewlens.plans.items import ITEMS_SQL, shared_item_table
from brewlens.schema import (
    CHOSEN_STYLES,
    ELLIPSE_LEVEL,
    ELLIPSE_LIMITS,
    ELLIPSE_SEGMENTS,
    ITEM,
    MARGINAL_BINS,
    MARGINAL_LIMITS,
    TOP_STYLE_SWEEP,
)
from brewlens.session import WorkArea
from brewlens.sources.tables import read_reviews

STYLE_MEASURES = {
    "avg_aroma": "review_aroma",
    "avg_appearance": "review_appearance",
    "avg_score": "review_overall",
}
STYLE_DEVIATIONS = {
    "sd_aroma": "review_aroma",
    "sd_appearance": "review_appearance",
    "sd_score": "review_overall",
}


def style_stats_of(reviews: DataFrame) -> DataFrame:
    """Per style over its reviews: strict means and sample deviations, and the review count."""
    return reviews.groupBy("beer_style").agg(
        *[strict_avg(c).alias(n) for n, c in STYLE_MEASURES.items()],
        *[strict_stddev(c).alias(n) for n, c in STYLE_DEVIATIONS.items()],
        F.count(F.lit(1)).alias("nreviews"),
    )


def style_stats(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Per style: review count, mean and deviation of aroma, appearance and overall rating.

    Jobs run with the same work area share one written table, so the reviews are read once.
    """
    stats = style_stats_of(read_reviews(spark, data_dir))
    return work.once("style-stats", data_dir, lambda: work.materialize(stats, "style-stats")) if work else stats


def style_order():
    return [F.col("ap_arr_comb").desc_nulls_last(), F.col("beer_style").asc()]


def ranked_styles_of(stats: DataFrame, work: WorkArea | None = None) -> DataFrame:
    styles = stats.withColumn("ap_arr_comb", F.col("avg_appearance") + F.col("avg_aroma"))
    return with_positions(styles, style_order(), work=work)


def style_ranking(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Styles ranked by mean appearance plus mean aroma over their reviews."""
    ranked = ranked_styles_of(style_stats(spark, data_dir, work), work)
    return ranked.select("position", "beer_style", "avg_aroma", "avg_appearance", "avg_score", "ap_arr_comb", "nreviews")


def top_styles_of(stats: DataFrame, k: int) -> DataFrame:
    """The ``k`` best styles of the ranking, as (beer_style, position)."""
    styles = stats.withColumn("ap_arr_comb", F.col("avg_appearance") + F.col("avg_aroma"))
    return top_k(styles, style_order(), k).select("beer_style", "position")


def item_points_of(reviews: DataFrame) -> DataFrame:
    """Per item: style from its first review, x = mean aroma, y = mean appearance (strict means)."""
    return points_of(rollup(reviews, ITEM, ["review_aroma", "review_appearance"], "nreviews", ["beer_style"]))


def points_of(items: DataFrame) -> DataFrame:
    return items.select("beer_style", ITEM, F.col("review_aroma").alias("x"), F.col("review_appearance").alias("y"))


def within(lo: float, hi: float):
    return F.col("x").between(lo, hi) & F.col("y").between(lo, hi)


def style_points_within_limits(spark: SparkSession, data_dir: str, k: int = max(TOP_STYLE_SWEEP)) -> DataFrame:
    """Item points of the top ``k`` styles that fall inside the plotted limits."""
    reviews = read_reviews(spark, data_dir)
    top = top_styles_of(style_stats_of(reviews), k)
    pts = item_points_of(reviews).where(within(*ELLIPSE_LIMITS))
    # the top-k table has at most k rows
    return pts.join(F.broadcast(top), "beer_style").select("beer_style", ITEM, "x", "y")


def style_ellipses(spark: SparkSession, data_dir: str) -> DataFrame:
    """90% normal data ellipse of item mean aroma against appearance, for every style."""
    pts = item_points_of(read_reviews(spark, data_dir)).where(within(*ELLIPSE_LIMITS))
    ell = D.normal_ellipses(pts, ["beer_style"], "x", "y", ELLIPSE_LEVEL, ELLIPSE_SEGMENTS)
    return ell.select("beer_style", "vertex", "n", "x", "y")


def top_style_ellipses(
    spark: SparkSession, data_dir: str, sweep: Sequence[int] = TOP_STYLE_SWEEP, work: WorkArea | None = None
) -> DataFrame:
    """Ellipses of the top 3, 5 and 7 styles: fitted once for the top seven, repeated per k."""
    top = top_styles_of(style_stats(spark, data_dir, work), max(sweep))
    pts = _item_points(spark, data_dir, work).where(within(*ELLIPSE_LIMITS)).join(F.broadcast(top), "beer_style")
    ell = D.normal_ellipses(pts, ["beer_style", "position"], "x", "y", ELLIPSE_LEVEL, ELLIPSE_SEGMENTS)
    ks = F.explode(F.array(*[F.lit(int(k)) for k in sweep])).alias("k")
    return ell.select(ks, "*").where(F.col("position") <= F.col("k")).select(
        F.col("k").cast("int").alias("k"), "beer_style", "vertex", "x", "y"
    )


def _item_points(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Item points of all styles, from the shared item table of a given work area."""
    return points_of(shared_item_table(spark, data_dir, work)) if work else item_points_of(read_reviews(spark, data_dir))


def _chosen_points(
    spark: SparkSession, data_dir: str, styles: Sequence[str], work: WorkArea | None = None
) -> DataFrame:
    """Item points whose first-review style is one of ``styles``.

    Means use all of an item's reviews, and an item can change style on
    later reviews, so the style filter applies to the item table, not to the
    reviews.
    """
    return _item_points(spark, data_dir, work).where(F.col("beer_style").isin(list(styles)))


def _axes(points: DataFrame) -> DataFrame:
    return points.select("beer_style", F.col("x").alias("_x"), F.col("y").alias("_y")).unpivot(
        ["beer_style"], ["_x", "_y"], "axis", "value"
    ).select("beer_style", F.substring("axis", 2, 1).alias("axis"), "value")


def style_marginal_histograms(
    spark: SparkSession, data_dir: str, styles: Sequence[str] = CHOSEN_STYLES, work: WorkArea | None = None
) -> DataFrame:
    """Fixed-range histograms of item mean aroma (x) and appearance (y) for chosen styles."""
    pts = _chosen_points(spark, data_dir, styles, work)
    pts = pts.where(within(*MARGINAL_LIMITS))
    return D.fixed_histogram(_axes(pts), ["beer_style", "axis"], "value", *MARGINAL_LIMITS, MARGINAL_BINS)


def style_marginal_box_stats(
    spark: SparkSession, data_dir: str, styles: Sequence[str] = CHOSEN_STYLES, work: WorkArea | None = None
) -> DataFrame:
    """Quartiles, whiskers and outliers of item mean aroma (x) and appearance (y) for chosen styles."""
    pts = _chosen_points(spark, data_dir, styles, work).where(within(*MARGINAL_LIMITS))
    box = D.box_stats(_axes(pts), ["beer_style", "axis"], "value", work=work)
    return box.select("beer_style", "axis", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def style_segment_profile(
    spark: SparkSession, data_dir: str, styles: Sequence[str] = CHOSEN_STYLES, work: WorkArea | None = None
) -> DataFrame:
    """Summary of item mean aroma and appearance within chosen styles (no axis limits)."""
    pts = _chosen_points(spark, data_dir, styles, work)
    long = pts.select("beer_style", F.col("x").alias("review_aroma"), F.col("y").alias("review_appearance")).unpivot(
        ["beer_style"], ["review_aroma", "review_appearance"], "column_name", "value"
    )
    return summary(long, "value", ["beer_style", "column_name"], exact=True, work=work)


# Reference SQL (DuckDB).

STYLE_STATS_BODY_SQL = ITEMS_SQL + """,
style_stats AS (
  SELECT beer_style,
         CASE WHEN count(review_aroma) = count(*) THEN avg(review_aroma) END AS avg_aroma,
         CASE WHEN count(review_appearance) = count(*) THEN avg(review_appearance) END AS avg_appearance,
         CASE WHEN count(review_overall) = count(*) THEN avg(review_overall) END AS avg_score,
         CASE WHEN count(review_aroma) = count(*) THEN stddev_samp(review_aroma) END AS sd_aroma,
         CASE WHEN count(review_appearance) = count(*) THEN stddev_samp(review_appearance) END AS sd_appearance,
         CASE WHEN count(review_overall) = count(*) THEN stddev_samp(review_overall) END AS sd_score,
         count(*) AS nreviews
  FROM clean GROUP BY beer_style
),
style_rank AS (
  SELECT row_number() OVER (ORDER BY avg_appearance + avg_aroma DESC NULLS LAST, beer_style) AS position,
         beer_style, avg_aroma, avg_appearance, avg_score, avg_appearance + avg_aroma AS ap_arr_comb, nreviews
  FROM style_stats
),
points AS (
  SELECT beer_style, beer_beerid, review_aroma AS x, review_appearance AS y FROM item_info
)"""

STYLE_STATS_SQL = "WITH " + STYLE_STATS_BODY_SQL + """
SELECT beer_style, avg_aroma, avg_appearance, avg_score, sd_aroma, sd_appearance, sd_score, nreviews
FROM style_stats"""

STYLE_RANKING_SQL = "WITH " + STYLE_STATS_BODY_SQL + " SELECT * FROM style_rank"

STYLE_POINTS_WITHIN_LIMITS_SQL = "WITH " + STYLE_STATS_BODY_SQL + """
SELECT p.beer_style, p.beer_beerid, p.x, p.y
FROM points p JOIN style_rank r ON p.beer_style = r.beer_style
WHERE r.position <= 7 AND p.x BETWEEN 2.5 AND 5.5 AND p.y BETWEEN 2.5 AND 5.5"""

_ELLIPSE_SQL = """,
moments AS (
  SELECT {keys}, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_samp(x) AS vx, var_samp(y) AS vy,
         covar_samp(x, y) AS cxy
  FROM pts GROUP BY {keys}
),
shape AS (
  SELECT *, vy - cxy * cxy / vx AS rest,
         sqrt((n - 1) * (pow(0.1, -2.0 / (n - 1)) - 1)) AS r
  FROM moments WHERE n >= 4 AND vx > 0 AND vy - cxy * cxy / vx > 0
),
verts AS (
  SELECT s.*, CAST(j AS INTEGER) AS vertex, 2 * pi() * j / 51 AS t
  FROM shape s, range(0, 52) v(j)
)"""

STYLE_ELLIPSES_SQL = "WITH " + STYLE_STATS_BODY_SQL + """,
pts AS (SELECT * FROM points WHERE x BETWEEN 2.5 AND 5.5 AND y BETWEEN 2.5 AND 5.5)""" + _ELLIPSE_SQL.format(
    keys="beer_style") + """
SELECT beer_style, vertex, n, mx + r * sqrt(vx) * cos(t) AS x,
       my + r * (cxy / sqrt(vx) * cos(t) + sqrt(rest) * sin(t)) AS y
FROM verts"""

TOP_STYLE_ELLIPSES_SQL = "WITH " + STYLE_STATS_BODY_SQL + """,
pts AS (
  SELECT p.*, r.position FROM points p JOIN style_rank r ON p.beer_style = r.beer_style
  WHERE r.position <= 7 AND x BETWEEN 2.5 AND 5.5 AND y BETWEEN 2.5 AND 5.5
)""" + _ELLIPSE_SQL.format(keys="beer_style, position") + """
SELECT CAST(k AS INTEGER) AS k, beer_style, vertex, mx + r * sqrt(vx) * cos(t) AS x,
       my + r * (cxy / sqrt(vx) * cos(t) + sqrt(rest) * sin(t)) AS y
FROM verts, (VALUES (3), (5), (7)) ks(k) WHERE position <= k"""

_CHOSEN_SQL = "('Imperial Stout', 'Double / Imperial Stout')"

_AXES_SQL = STYLE_STATS_BODY_SQL + f""",
chosen AS (SELECT * FROM points WHERE beer_style IN {_CHOSEN_SQL}),
boxed AS (SELECT * FROM chosen WHERE x BETWEEN 1 AND 5 AND y BETWEEN 1 AND 5),
axes AS (
  SELECT beer_style, 'x' AS axis, x AS value FROM boxed
  UNION ALL SELECT beer_style, 'y' AS axis, y AS value FROM boxed
)"""

STYLE_MARGINAL_HISTOGRAMS_SQL = "WITH " + _AXES_SQL + """,
params AS (SELECT 4.0 / 29 AS w, (floor(1 / (4.0 / 29) - 0.5) + 0.5) * (4.0 / 29) AS o),
binned AS (
  SELECT beer_style, axis, greatest(0, CAST(ceil((value - o) / w) AS BIGINT) - 1) AS bin
  FROM axes, params
),
counts AS (SELECT beer_style, axis, bin, count(*) AS count FROM binned GROUP BY ALL),
frame AS (SELECT DISTINCT beer_style, axis FROM axes)
SELECT f.beer_style, f.axis, CAST(b AS INTEGER) AS bin, o + b * w AS lower, o + (b + 1) * w AS upper,
       coalesce(c.count, 0) AS count
FROM frame f CROSS JOIN range(0, 30) r(b) CROSS JOIN params
LEFT JOIN counts c ON c.beer_style = f.beer_style AND c.axis = f.axis AND c.bin = b"""

STYLE_MARGINAL_BOX_STATS_SQL = "WITH " + _AXES_SQL + """,
q AS (
  SELECT beer_style, axis, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM axes GROUP BY beer_style, axis
)
SELECT q.beer_style, q.axis, q.n, q.q1, q.median, q.q3,
       min(a.value) FILTER (WHERE a.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(a.value) FILTER (WHERE a.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE a.value < q.q1 - 1.5 * (q.q3 - q.q1) OR a.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN axes a ON a.beer_style = q.beer_style AND a.axis = q.axis
GROUP BY q.beer_style, q.axis, q.n, q.q1, q.median, q.q3"""

STYLE_SEGMENT_PROFILE_SQL = "WITH " + STYLE_STATS_BODY_SQL + f""",
chosen AS (SELECT * FROM points WHERE beer_style IN {_CHOSEN_SQL}),
long AS (
  SELECT beer_style, 'review_aroma' AS column_name, x AS value FROM chosen
  UNION ALL SELECT beer_style, 'review_appearance', y FROM chosen
)
SELECT beer_style, column_name, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS q3,
       max(value) AS max, count(*) FILTER (WHERE value IS NULL) AS missing
FROM long GROUP BY beer_style, column_name"""
