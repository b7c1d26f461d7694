"""Item-level tables and the question "which producer makes the strongest items?"."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.functions.nulls import exact_avg
from brewlens.operators.ordering import with_positions
from brewlens.operators.rollup import (
    group_sizes,
    item_table,
    null_safe_join,
    percent_rank_of_sizes,
    rollup,
)
from brewlens.schema import (
    HIGH_BAND_MIN,
    ITEM,
    ITEM_ATTRIBUTES,
    ITEM_MEASURES,
    LOW_BAND_MAX,
    MIN_REVIEWS,
    PRODUCER,
    REVIEW_COLUMNS,
    STRONG_ABV,
)
from brewlens.session import WorkArea, work_area
from brewlens.sources.tables import read_reviews

ROLLUP_COLUMNS = [ITEM, "nreviews", *ITEM_MEASURES]


def shared_item_table(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """The item table (measures and attributes), written once per work area and read back.

    Jobs that derive several tables from the items (catalogue counts, style
    bands, candidates) would otherwise re-scan and re-shuffle the reviews for
    every branch that prunes a different set of columns; jobs run with the
    same work area reuse the table written first.
    """
    work = work_area(spark, work)
    return work.kept("items", data_dir, lambda: item_table(read_reviews(spark, data_dir)))


def items_for(
    spark: SparkSession, data_dir: str, work: WorkArea | None = None, attributes: Sequence[str] = ITEM_ATTRIBUTES
) -> DataFrame:
    """The item table: the work area's shared copy when one is given, else computed in the plan.

    Name the ``attributes`` needed, so that the plan reads no others.
    """
    if work is None:
        return item_table(read_reviews(spark, data_dir), attributes)
    return shared_item_table(spark, data_dir, work)


def item_rollup_of(reviews: DataFrame) -> DataFrame:
    """Review count and strict means of the five ratings and ABV per item."""
    return rollup(reviews, ITEM, ITEM_MEASURES, "nreviews")


def item_rollup(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Item table: one row per item; written to the shared folder."""
    if work is None:
        return work_area(spark).materialize(item_rollup_of(read_reviews(spark, data_dir)), "item_rollup")
    return work.materialize(shared_item_table(spark, data_dir, work).select(*ROLLUP_COLUMNS), "item_rollup")


def catalog_of(items: DataFrame) -> DataFrame:
    """Add how many items share the producer name and the style, and their percent ranks.

    Producer frequency is counted by name, as the analysis does: namesakes
    merge and all unnamed producers form one group.  Both counts are computed
    as small grouped tables and joined back null-safely, so a producer with a
    tenth of all items is split by the adaptive skew handling instead of
    landing in one window task.
    """
    brewery = percent_rank_of_sizes(group_sizes(items, "brewery_name", "brewery_count"), "brewery_count", "brewery_p")
    style = percent_rank_of_sizes(group_sizes(items, "beer_style", "style_count"), "style_count", "style_p")
    out = null_safe_join(items, brewery, ["brewery_name"], "left")
    return null_safe_join(out, style, ["beer_style"], "left")


CATALOG_COLUMNS = [
    ITEM, "brewery_id", "brewery_name", "beer_style", "beer_name",
    "brewery_count", "style_count", "style_p", "brewery_p",
]


def item_catalog(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Item catalogue: attributes from each item's first review, producer and style frequency."""
    work = work_area(spark, work)
    items = shared_item_table(spark, data_dir, work)
    return work.materialize(catalog_of(items).select(*CATALOG_COLUMNS), "item_catalog")


def strong_items(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Every item above 15% mean ABV with its producer, ordered by producer name."""
    items = items_for(spark, data_dir, work).where(F.col("beer_abv") > STRONG_ABV)
    ranked = with_positions(
        items, [F.col("brewery_name").asc_nulls_last(), F.col(ITEM).asc()], work=work
    )
    return ranked.select(
        "position", ITEM, "nreviews", *ITEM_MEASURES[:-1], "beer_abv",
        "brewery_id", "brewery_name", "beer_style", "beer_name",
    )


def producer_abv_of(items: DataFrame) -> DataFrame:
    """Mean item ABV per producer id (nulls skipped) and its item count (all items)."""
    return items.groupBy("brewery_id").agg(
        exact_avg("beer_abv").alias("mean_abv"), F.count(F.lit(1)).alias("n")
    )


def producer_order():
    return [F.col("mean_abv").desc_nulls_last(), F.col("brewery_id").asc()]


def strongest_producers(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Producer ids ranked by the mean ABV of their items."""
    producers = producer_abv_of(items_for(spark, data_dir, work, ["brewery_id"]))
    return with_positions(producers, producer_order(), work=work).select("position", "brewery_id", "mean_abv", "n")


def producer_rollup_of(reviews: DataFrame) -> DataFrame:
    """Per producer id: distinct items, reviews and strict means of the ratings and ABV.

    The counterpart of the item rollup one level up, grouped by the producer
    id each review carries.  It runs as two grouped aggregations: by
    (producer, item) and then by producer, carrying row counts, non-null
    counts and sums.  The first shuffle spreads a producer holding a large
    share of all reviews over its items, the second moves one pre-aggregated
    row per item, and the distinct item count needs no separate distinct
    pass.  A mean is null when any of the producer's reviews lacks the value.
    Every buffer is fixed-width, so both steps are hash aggregations; names
    are not keys and are left to the item catalogue.
    """
    per_item = reviews.groupBy(PRODUCER, ITEM).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(c).alias(f"_c_{c}") for c in ITEM_MEASURES],
        *[F.sum(c).alias(f"_s_{c}") for c in ITEM_MEASURES],
    )
    return per_item.groupBy(PRODUCER).agg(
        F.count(F.lit(1)).alias("nitems"),
        F.sum("_n").alias("nreviews"),
        *[
            F.when(F.sum(f"_c_{c}") == F.sum("_n"), F.sum(f"_s_{c}") / F.sum("_n")).alias(c)
            for c in ITEM_MEASURES
        ],
    )


def producer_rollup(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Producer table: one row per producer id with its item and review counts and mean ratings."""
    return producer_rollup_of(read_reviews(spark, data_dir))


def top_producer_reviews(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Every review row of the producer with the highest mean item ABV.

    The winner is one row (a global top-1 over the producer table), so it is
    broadcast and the reviews are filtered by a broadcast join instead of a
    shuffle.
    """
    reviews = read_reviews(spark, data_dir)
    top = producer_abv_of(items_for(spark, data_dir, work, ["brewery_id"])).orderBy(*producer_order()).limit(1)
    return reviews.join(F.broadcast(top), "brewery_id", "inner").select("mean_abv", "n", *REVIEW_COLUMNS)


def style_strength_of(items: DataFrame) -> DataFrame:
    """Mean item ABV (nulls skipped) and item count per style."""
    return items.groupBy("beer_style").agg(exact_avg("beer_abv").alias("abv"), F.count(F.lit(1)).alias("n"))


def style_strength(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Mean item ABV and item count per style."""
    return style_strength_of(items_for(spark, data_dir, work, ["beer_style"]))


def band_of(abv: str = "abv", low_max: float = LOW_BAND_MAX, high_min: float = HIGH_BAND_MIN):
    """low if abv <= low_max, medium if strictly between, high if >= high_min, else null."""
    a = F.col(abv)
    return (
        F.when(a <= low_max, F.lit("low"))
        .when((a > low_max) & (a < high_min), F.lit("medium"))
        .when(a >= high_min, F.lit("high"))
    )


def style_bands_of(items: DataFrame) -> DataFrame:
    return style_strength_of(items).withColumn("band", band_of())


def style_abv_bands(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Each style's mean item ABV, item count and strength band."""
    return style_bands_of(items_for(spark, data_dir, work, ["beer_style"]))


BANDS = ["low", "medium", "high"]


def band_item_totals(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Items per strength band, with empty bands reported as 0."""
    bands = style_bands_of(items_for(spark, data_dir, work, ["beer_style"]))
    totals = bands.where(F.col("band").isNotNull()).groupBy("band").agg(F.sum("n").alias("items"))
    all_bands = spark.createDataFrame([(b,) for b in BANDS], "band string")
    return all_bands.join(F.broadcast(totals), "band", "left").select(
        "band", F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items")
    )


def review_threshold_costs(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """How many items pass the review gate, lack an ABV, or both."""
    items = items_for(spark, data_dir, work, [])
    no_abv = F.col("beer_abv").isNull()
    return items.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("nreviews") >= MIN_REVIEWS).alias("items_min_reviews"),
        F.count_if(no_abv).alias("items_no_abv"),
        F.count_if(no_abv & (F.col("nreviews") > MIN_REVIEWS)).alias("items_no_abv_over_5"),
    )


# Reference SQL (DuckDB) for the item-level results.  Each statement states
# the result over the raw tables, as a test of the jobs above.

CLEAN_REVIEWS_SQL = """
clean AS (
  SELECT * REPLACE (CASE WHEN isnan(beer_abv) THEN NULL ELSE beer_abv END AS beer_abv,
                    CASE WHEN isnan(review_overall) THEN NULL ELSE review_overall END AS review_overall,
                    CASE WHEN isnan(review_aroma) THEN NULL ELSE review_aroma END AS review_aroma,
                    CASE WHEN isnan(review_appearance) THEN NULL ELSE review_appearance END AS review_appearance,
                    CASE WHEN isnan(review_palate) THEN NULL ELSE review_palate END AS review_palate,
                    CASE WHEN isnan(review_taste) THEN NULL ELSE review_taste END AS review_taste)
  FROM beer_reviews
)"""

ITEMS_SQL = CLEAN_REVIEWS_SQL + """,
items AS (
  SELECT beer_beerid, count(*) AS nreviews,
         CASE WHEN count(review_overall) = count(*) THEN avg(review_overall) END AS review_overall,
         CASE WHEN count(review_aroma) = count(*) THEN avg(review_aroma) END AS review_aroma,
         CASE WHEN count(review_appearance) = count(*) THEN avg(review_appearance) END AS review_appearance,
         CASE WHEN count(review_palate) = count(*) THEN avg(review_palate) END AS review_palate,
         CASE WHEN count(review_taste) = count(*) THEN avg(review_taste) END AS review_taste,
         CASE WHEN count(beer_abv) = count(*) THEN avg(beer_abv) END AS beer_abv,
         arg_min({'brewery_id': brewery_id, 'brewery_name': brewery_name,
                  'beer_style': beer_style, 'beer_name': beer_name}, review_id) AS first
  FROM clean GROUP BY beer_beerid
),
item_info AS (
  SELECT beer_beerid, nreviews, review_overall, review_aroma, review_appearance, review_palate,
         review_taste, beer_abv, first.brewery_id AS brewery_id, first.brewery_name AS brewery_name,
         first.beer_style AS beer_style, first.beer_name AS beer_name
  FROM items
)"""

ITEM_ROLLUP_SQL = "WITH " + ITEMS_SQL + """
SELECT beer_beerid, nreviews, review_overall, review_aroma, review_appearance, review_palate,
       review_taste, beer_abv FROM item_info"""

CATALOG_SQL = ITEMS_SQL + """,
bc AS (SELECT brewery_name, count(*) AS brewery_count FROM item_info GROUP BY brewery_name),
sc AS (SELECT beer_style, count(*) AS style_count FROM item_info GROUP BY beer_style),
cat AS (
  SELECT i.*, bc.brewery_count, sc.style_count
  FROM item_info i
  JOIN bc ON i.brewery_name IS NOT DISTINCT FROM bc.brewery_name
  JOIN sc ON i.beer_style IS NOT DISTINCT FROM sc.beer_style
),
catalog AS (
  SELECT *,
         CASE WHEN count(*) OVER () > 1 THEN
           CAST((rank() OVER (ORDER BY style_count) - 1) AS DOUBLE) / (count(*) OVER () - 1) END AS style_p,
         CASE WHEN count(*) OVER () > 1 THEN
           CAST((rank() OVER (ORDER BY brewery_count) - 1) AS DOUBLE) / (count(*) OVER () - 1) END AS brewery_p
  FROM cat
)"""

ITEM_CATALOG_SQL = "WITH " + CATALOG_SQL + """
SELECT beer_beerid, brewery_id, brewery_name, beer_style, beer_name, brewery_count, style_count,
       style_p, brewery_p FROM catalog"""

STRONG_ITEMS_SQL = "WITH " + ITEMS_SQL + """
SELECT row_number() OVER (ORDER BY brewery_name ASC NULLS LAST, beer_beerid) AS position,
       beer_beerid, nreviews, review_overall, review_aroma, review_appearance, review_palate,
       review_taste, beer_abv, brewery_id, brewery_name, beer_style, beer_name
FROM item_info WHERE beer_abv > 15"""

PRODUCERS_SQL = ITEMS_SQL + """,
producers AS (
  SELECT brewery_id, avg(CAST(beer_abv AS DECIMAL(38,12))) AS mean_abv, count(*) AS n FROM item_info GROUP BY brewery_id
),
ranked AS (
  SELECT row_number() OVER (ORDER BY mean_abv DESC NULLS LAST, brewery_id) AS position, *
  FROM producers
)"""

STRONGEST_PRODUCERS_SQL = "WITH " + PRODUCERS_SQL + """
SELECT position, brewery_id, mean_abv, n FROM ranked"""

TOP_PRODUCER_REVIEWS_SQL = "WITH " + PRODUCERS_SQL + """
SELECT p.mean_abv, p.n, c.review_id, c.brewery_id, c.brewery_name, c.review_time, c.review_overall,
       c.review_aroma, c.review_appearance, c.review_profilename, c.beer_style, c.review_palate,
       c.review_taste, c.beer_name, c.beer_abv, c.beer_beerid
FROM ranked p JOIN clean c ON c.brewery_id = p.brewery_id WHERE p.position = 1"""

STYLE_STRENGTH_BODY_SQL = ITEMS_SQL + """,
styles AS (SELECT beer_style, avg(CAST(beer_abv AS DECIMAL(38,12))) AS abv, count(*) AS n FROM item_info GROUP BY beer_style),
banded AS (
  SELECT *, CASE WHEN abv <= 5 THEN 'low' WHEN abv > 5 AND abv < 7 THEN 'medium'
                 WHEN abv >= 7 THEN 'high' END AS band
  FROM styles
)"""

STYLE_STRENGTH_SQL = "WITH " + STYLE_STRENGTH_BODY_SQL + " SELECT beer_style, abv, n FROM styles"

STYLE_ABV_BANDS_SQL = "WITH " + STYLE_STRENGTH_BODY_SQL + " SELECT beer_style, abv, n, band FROM banded"

BAND_ITEM_TOTALS_SQL = "WITH " + STYLE_STRENGTH_BODY_SQL + """
SELECT b.band, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS items
FROM (VALUES ('low'), ('medium'), ('high')) b(band) LEFT JOIN banded s ON s.band = b.band
GROUP BY b.band"""

REVIEW_THRESHOLD_COSTS_SQL = "WITH " + ITEMS_SQL + """
SELECT count(*) AS items,
       CAST(sum(CASE WHEN nreviews >= 5 THEN 1 ELSE 0 END) AS BIGINT) AS items_min_reviews,
       CAST(sum(CASE WHEN beer_abv IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS items_no_abv,
       CAST(sum(CASE WHEN beer_abv IS NULL AND nreviews > 5 THEN 1 ELSE 0 END) AS BIGINT) AS items_no_abv_over_5
FROM item_info"""

PRODUCER_ROLLUP_SQL = "WITH " + CLEAN_REVIEWS_SQL + """
SELECT brewery_id, count(DISTINCT beer_beerid) AS nitems, count(*) AS nreviews,
       CASE WHEN count(review_overall) = count(*) THEN avg(review_overall) END AS review_overall,
       CASE WHEN count(review_aroma) = count(*) THEN avg(review_aroma) END AS review_aroma,
       CASE WHEN count(review_appearance) = count(*) THEN avg(review_appearance) END AS review_appearance,
       CASE WHEN count(review_palate) = count(*) THEN avg(review_palate) END AS review_palate,
       CASE WHEN count(review_taste) = count(*) THEN avg(review_taste) END AS review_taste,
       CASE WHEN count(beer_abv) = count(*) THEN avg(beer_abv) END AS beer_abv
FROM clean GROUP BY brewery_id"""
