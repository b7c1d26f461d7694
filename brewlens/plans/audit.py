"""Profile and audit the review table: completeness, keys, dependencies, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.operators import dependencies, quality
from brewlens.operators.ordering import top_k
from brewlens.operators.rollup import rollup
from brewlens.operators.spelling import close_names
from brewlens.plans.items import CLEAN_REVIEWS_SQL, ITEMS_SQL
from brewlens.schema import ITEM, ITEM_MEASURES, REVIEW_COLUMNS
from brewlens.session import WorkArea, work_area
from brewlens.sources.tables import read_reviews


def review_profile(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Every column: type, rows, nulls and, for numbers, min, exact quartiles, mean, max."""
    return quality.profile(read_reviews(spark, data_dir), exact=True, work=work)


def approx_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``review_profile`` with sketch-based quartiles, in a single pass."""
    return quality.profile(read_reviews(spark, data_dir), exact=False)


NULL_COLUMNS = {
    "null_overall": "review_overall",
    "null_style": "beer_style",
    "null_palate": "review_palate",
    "null_taste": "review_taste",
    "null_aroma": "review_aroma",
    "null_appearance": "review_appearance",
    "null_abv": "beer_abv",
}


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in the style, ABV and rating columns, in one pass."""
    return quality.null_counts(read_reviews(spark, data_dir), NULL_COLUMNS)


def reviews_without_producer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows whose producer name is null (empty or blank names are not)."""
    return read_reviews(spark, data_dir).where(F.col("brewery_name").isNull())


def mislabelled_item_reviews(spark: SparkSession, data_dir: str, marker: str = "WRONG") -> DataFrame:
    """Review rows whose item name contains ``marker``, case-sensitively."""
    return read_reviews(spark, data_dir).where(F.col("beer_name").contains(marker))


def producer_name_search(spark: SparkSession, data_dir: str, pattern: str = "Brauerei") -> DataFrame:
    """Review rows whose producer name contains a match of the regular expression ``pattern``."""
    return read_reviews(spark, data_dir).where(F.col("brewery_name").rlike(pattern))


CARDINALITY_COLUMNS = {
    "brewery_ids": "brewery_id",
    "brewery_names": "brewery_name",
    "beer_ids": "beer_beerid",
    "beer_names": "beer_name",
}


def id_name_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct producer and item ids against distinct names (names compared exactly)."""
    return quality.cardinalities(read_reviews(spark, data_dir), CARDINALITY_COLUMNS)


def approx_id_name_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``id_name_cardinality`` from HyperLogLog sketches (within 1% typically)."""
    return quality.cardinalities(read_reviews(spark, data_dir), CARDINALITY_COLUMNS, approx=True)


DEPENDENTS = ["brewery_id", "beer_style", "beer_abv"]


def _dependency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = quality.dependency_counts(read_reviews(spark, data_dir), ITEM, DEPENDENTS)
    return counts.select(
        ITEM,
        F.col("n_brewery_id").alias("n_breweries"),
        F.col("n_beer_style").alias("n_styles"),
        F.col("n_beer_abv").alias("n_abvs"),
        "nreviews",
    )


def functional_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of distinct producers, styles and ABVs of any item (1 = holds)."""
    return _dependency_counts(spark, data_dir).agg(
        F.max("n_breweries").alias("max_breweries"),
        F.max("n_styles").alias("max_styles"),
        F.max("n_abvs").alias("max_abvs"),
    )


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose producer, style or ABV differs between their reviews."""
    counts = _dependency_counts(spark, data_dir)
    return counts.where((F.col("n_breweries") > 1) | (F.col("n_styles") > 1) | (F.col("n_abvs") > 1))


def minimal_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of review columns that determines another column, and the rows that bear it out."""
    return dependencies.minimal_dependencies(read_reviews(spark, data_dir))


def items_missing_abv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least one review without an ABV."""
    per_item = read_reviews(spark, data_dir).groupBy(ITEM).agg(F.bool_or(F.col("beer_abv").isNull()).alias("_m"))
    return per_item.agg(F.count_if("_m").cast("long").alias("items_missing_abv"))


def namesake_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer names used by two or more producer ids."""
    reviews = read_reviews(spark, data_dir).where(F.col("brewery_name").isNotNull())
    names = reviews.groupBy("brewery_name").agg(
        F.count_distinct("brewery_id").cast("long").alias("n_ids"), F.count(F.lit(1)).alias("nreviews")
    )
    return names.where(F.col("n_ids") >= 2)


def namesake_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item names used by two or more item ids, with the producers behind them."""
    names = read_reviews(spark, data_dir).groupBy("beer_name").agg(
        F.count_distinct(ITEM).cast("long").alias("n_ids"),
        F.count_distinct("brewery_id").cast("long").alias("n_breweries"),
    )
    return names.where(F.col("n_ids") >= 2)


def repeated_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered more than once, with their number of copies."""
    ids = read_reviews(spark, data_dir).groupBy("review_id").agg(F.count(F.lit(1)).alias("copies"))
    return ids.where(F.col("copies") >= 2)


def first_rows_preview(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The first ``k`` distinct review rows in review_id order, numbered from 1."""
    head = quality.first_distinct_rows(read_reviews(spark, data_dir), "review_id", k)
    ranked = top_k(head, [F.col("review_id").asc()], k)
    return ranked.select(F.col("position").cast("int").alias("position"), *REVIEW_COLUMNS)


def _item_abv(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(read_reviews(spark, data_dir), ITEM, ITEM_MEASURES, "nreviews").select("beer_abv")


def item_abv_summary(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Item mean ABV: min, exact quartiles, mean, max and items without one."""
    return quality.summary(_item_abv(spark, data_dir), "beer_abv", exact=True, work=work)


def approx_item_abv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``item_abv_summary`` with sketch-based quartiles."""
    return quality.summary(_item_abv(spark, data_dir), "beer_abv", exact=False)


STYLE_RATING_COLUMNS = ["review_aroma", "review_appearance", "review_overall"]


def approx_style_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per style and rating: non-null count and sketch-based quartiles over its reviews."""
    reviews = read_reviews(spark, data_dir).select("beer_style", *STYLE_RATING_COLUMNS)
    long = reviews.unpivot(["beer_style"], STYLE_RATING_COLUMNS, "column_name", "value")
    stats = long.groupBy("beer_style", "column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), quality.APPROX_ACCURACY).alias("_q"),
    )
    return stats.select(
        "beer_style", "column_name", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def producer_name_matches(spark: SparkSession, data_dir: str, max_distance: int = 1, work: WorkArea | None = None) -> DataFrame:
    """Pairs of producer names that differ only in spelling, with the ids that use each."""
    reviews = read_reviews(spark, data_dir).where(F.col("brewery_name").isNotNull())
    ids = reviews.groupBy(F.col("brewery_name").alias("name")).agg(F.sort_array(F.collect_set("brewery_id")).alias("ids"))
    names = work_area(spark, work).materialize(ids, "producer-names")
    pairs = close_names(names, max_distance)
    for side in "ab":
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("ids").alias(f"ids_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "ids_a", "ids_b")


# Reference SQL (DuckDB) for the audit results.

_SELECT_REVIEW_COLUMNS = ", ".join(REVIEW_COLUMNS)

NULL_COUNTS_SQL = "WITH " + CLEAN_REVIEWS_SQL + """
SELECT count(*) FILTER (WHERE review_overall IS NULL) AS null_overall,
       count(*) FILTER (WHERE beer_style IS NULL) AS null_style,
       count(*) FILTER (WHERE review_palate IS NULL) AS null_palate,
       count(*) FILTER (WHERE review_taste IS NULL) AS null_taste,
       count(*) FILTER (WHERE review_aroma IS NULL) AS null_aroma,
       count(*) FILTER (WHERE review_appearance IS NULL) AS null_appearance,
       count(*) FILTER (WHERE beer_abv IS NULL) AS null_abv
FROM clean"""

REVIEWS_WITHOUT_PRODUCER_NAME_SQL = (
    "WITH " + CLEAN_REVIEWS_SQL + f" SELECT {_SELECT_REVIEW_COLUMNS} FROM clean WHERE brewery_name IS NULL"
)

MISLABELLED_ITEM_REVIEWS_SQL = (
    "WITH " + CLEAN_REVIEWS_SQL + f" SELECT {_SELECT_REVIEW_COLUMNS} FROM clean WHERE contains(beer_name, 'WRONG')"
)

PRODUCER_NAME_SEARCH_SQL = (
    "WITH " + CLEAN_REVIEWS_SQL
    + f" SELECT {_SELECT_REVIEW_COLUMNS} FROM clean WHERE regexp_matches(brewery_name, 'Brauerei')"
)

ID_NAME_CARDINALITY_SQL = """
SELECT count(DISTINCT brewery_id) + max(CASE WHEN brewery_id IS NULL THEN 1 ELSE 0 END) AS brewery_ids,
       count(DISTINCT brewery_name) + max(CASE WHEN brewery_name IS NULL THEN 1 ELSE 0 END) AS brewery_names,
       count(DISTINCT beer_beerid) + max(CASE WHEN beer_beerid IS NULL THEN 1 ELSE 0 END) AS beer_ids,
       count(DISTINCT beer_name) + max(CASE WHEN beer_name IS NULL THEN 1 ELSE 0 END) AS beer_names
FROM beer_reviews"""

DEPENDENCY_SQL = CLEAN_REVIEWS_SQL + """,
dep AS (
  SELECT beer_beerid,
         count(DISTINCT brewery_id) + max(CASE WHEN brewery_id IS NULL THEN 1 ELSE 0 END) AS n_breweries,
         count(DISTINCT beer_style) + max(CASE WHEN beer_style IS NULL THEN 1 ELSE 0 END) AS n_styles,
         count(DISTINCT beer_abv) + max(CASE WHEN beer_abv IS NULL THEN 1 ELSE 0 END) AS n_abvs,
         count(*) AS nreviews
  FROM clean GROUP BY beer_beerid
)"""

FUNCTIONAL_DEPENDENCY_CHECK_SQL = "WITH " + DEPENDENCY_SQL + """
SELECT max(n_breweries) AS max_breweries, max(n_styles) AS max_styles, max(n_abvs) AS max_abvs FROM dep"""

DEPENDENCY_VIOLATIONS_SQL = "WITH " + DEPENDENCY_SQL + """
SELECT beer_beerid, n_breweries, n_styles, n_abvs, nreviews FROM dep
WHERE n_breweries > 1 OR n_styles > 1 OR n_abvs > 1"""

ITEMS_MISSING_ABV_SQL = "WITH " + CLEAN_REVIEWS_SQL + """
SELECT count(DISTINCT beer_beerid) AS items_missing_abv FROM clean WHERE beer_abv IS NULL"""

NAMESAKE_PRODUCERS_SQL = """
SELECT brewery_name, count(DISTINCT brewery_id) AS n_ids, count(*) AS nreviews
FROM beer_reviews WHERE brewery_name IS NOT NULL GROUP BY brewery_name
HAVING count(DISTINCT brewery_id) >= 2"""

NAMESAKE_ITEMS_SQL = """
SELECT beer_name, count(DISTINCT beer_beerid) AS n_ids, count(DISTINCT brewery_id) AS n_breweries
FROM beer_reviews GROUP BY beer_name HAVING count(DISTINCT beer_beerid) >= 2"""

REPEATED_REVIEW_ROWS_SQL = """
SELECT review_id, count(*) AS copies FROM beer_reviews GROUP BY review_id HAVING count(*) >= 2"""

FIRST_ROWS_PREVIEW_SQL = "WITH " + CLEAN_REVIEWS_SQL + f""",
d AS (SELECT DISTINCT {_SELECT_REVIEW_COLUMNS} FROM clean)
SELECT CAST(row_number() OVER (ORDER BY review_id) AS INTEGER) AS position, {_SELECT_REVIEW_COLUMNS}
FROM d ORDER BY review_id LIMIT 6"""

ITEM_ABV_SUMMARY_SQL = "WITH " + ITEMS_SQL + """
SELECT min(beer_abv) AS min, quantile_cont(beer_abv, 0.25) AS q1, quantile_cont(beer_abv, 0.5) AS median,
       avg(beer_abv) AS mean, quantile_cont(beer_abv, 0.75) AS q3, max(beer_abv) AS max,
       count(*) FILTER (WHERE beer_abv IS NULL) AS missing
FROM item_info"""


def _profile_sql() -> str:
    numeric = {"review_id", "brewery_id", "review_overall", "review_aroma", "review_appearance",
               "review_palate", "review_taste", "beer_abv", "beer_beerid"}
    types = {"review_time": "timestamp", "brewery_name": "string", "review_profilename": "string",
             "beer_style": "string", "beer_name": "string",
             "review_id": "bigint", "brewery_id": "bigint", "beer_beerid": "bigint"}
    parts = []
    for c in REVIEW_COLUMNS:
        t = types.get(c, "double")
        if c in numeric:
            v = f"CAST({c} AS DOUBLE)"
            stats = (f"min({v}), quantile_cont({v}, 0.25), quantile_cont({v}, 0.5), avg({v}), "
                     f"quantile_cont({v}, 0.75), max({v})")
        else:
            stats = ", ".join(["CAST(NULL AS DOUBLE)"] * 6)
        parts.append(f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {stats} FROM clean")
    return "WITH " + CLEAN_REVIEWS_SQL + "\n" + "\nUNION ALL\n".join(parts)


REVIEW_PROFILE_SQL = _profile_sql()
