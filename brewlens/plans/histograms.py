"""Histograms with automatic round breaks behind the threshold choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.operators.distributions import histogram_auto
from brewlens.operators.rollup import rollup
from brewlens.plans.items import ITEMS_SQL, items_for, style_strength_of
from brewlens.schema import ITEM, ITEM_MEASURES
from brewlens.session import WorkArea
from brewlens.sources.tables import read_reviews

ABV_CAP = 20.0
REVIEW_COUNT_CAP = 100


def _item_abv(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(read_reviews(spark, data_dir), ITEM, ITEM_MEASURES, "nreviews").select("beer_abv")


def item_abv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of item mean ABV."""
    return histogram_auto(_item_abv(spark, data_dir), "beer_abv")


def item_abv_histogram_capped(spark: SparkSession, data_dir: str, cap: float = ABV_CAP) -> DataFrame:
    """Histogram of item mean ABV at most ``cap``, hiding extreme values."""
    return histogram_auto(_item_abv(spark, data_dir).where(F.col("beer_abv") <= cap), "beer_abv")


def _review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir).groupBy(ITEM).agg(F.count(F.lit(1)).alias("nreviews"))


def review_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the number of reviews per item."""
    return histogram_auto(_review_counts(spark, data_dir), "nreviews")


def review_count_histogram_capped(spark: SparkSession, data_dir: str, cap: int = REVIEW_COUNT_CAP) -> DataFrame:
    """Histogram of reviews per item for items with at most ``cap`` reviews."""
    return histogram_auto(_review_counts(spark, data_dir).where(F.col("nreviews") <= cap), "nreviews")


def style_abv_histogram(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Histogram of style mean ABV, used to choose the band edges."""
    styles = style_strength_of(items_for(spark, data_dir, work, ["beer_style"]))
    return histogram_auto(styles, "abv")


# Reference SQL (DuckDB): the breaks follow Sturges' rule rounded to 1, 2, 5 or 10.

def _histogram_sql(values_sql: str) -> str:
    return "WITH " + ITEMS_SQL + f""",
vals AS ({values_sql}),
stats AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi FROM vals),
cell AS (SELECT *, (hi - lo) / ceil(log2(n) + 1) AS c FROM stats WHERE n > 0),
base AS (SELECT *, pow(10, floor(log10(c))) AS b FROM cell WHERE hi > lo),
wid AS (
  SELECT *, b * CASE WHEN c / b <= 1.4 THEN 1 WHEN c / b <= 2.8 THEN 2 WHEN c / b <= 7 THEN 5 ELSE 10 END AS w
  FROM base
),
brk AS (SELECT *, floor(lo / w) AS f, CAST(ceil(hi / w) - floor(lo / w) AS BIGINT) AS nb FROM wid),
bins AS (SELECT CAST(i AS INTEGER) AS bin, (f + i) * w AS lower, (f + i + 1) * w AS upper FROM brk, range(0, nb) r(i)),
counted AS (
  SELECT b.bin, b.lower, b.upper,
         count(v.v) FILTER (WHERE (v.v > b.lower OR (b.bin = 0 AND v.v >= b.lower)) AND v.v <= b.upper) AS count
  FROM bins b LEFT JOIN vals v ON v.v >= b.lower AND v.v <= b.upper
  GROUP BY b.bin, b.lower, b.upper
)
SELECT bin, lower, upper, count FROM counted
UNION ALL
SELECT 0, lo, hi, n FROM stats WHERE n > 0 AND hi = lo"""


ITEM_ABV_HISTOGRAM_SQL = _histogram_sql("SELECT beer_abv AS v FROM item_info WHERE beer_abv IS NOT NULL")
ITEM_ABV_HISTOGRAM_CAPPED_SQL = _histogram_sql("SELECT beer_abv AS v FROM item_info WHERE beer_abv <= 20")
REVIEW_COUNT_HISTOGRAM_SQL = _histogram_sql("SELECT CAST(nreviews AS DOUBLE) AS v FROM item_info")
REVIEW_COUNT_HISTOGRAM_CAPPED_SQL = _histogram_sql(
    "SELECT CAST(nreviews AS DOUBLE) AS v FROM item_info WHERE nreviews <= 100"
)
STYLE_ABV_HISTOGRAM_SQL = _histogram_sql(
    "SELECT avg(CAST(beer_abv AS DECIMAL(38,12))) AS v FROM item_info GROUP BY beer_style HAVING count(beer_abv) > 0"
)
