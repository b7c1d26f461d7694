"""The streamed feed tables as jobs of (spark, data_dir).

Each job streams the whole feed once (``availableNow``) into a fresh folder
of the shared area and returns the table it asked for.  The same
``FeedTables`` folder can instead be kept and fed again as new feed files
arrive; each call then resumes from the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlens.session import WorkArea, work_area
from brewlens.sources.tables import read_reviews, table_path
from brewlens.streaming.feed import FeedTables, clean_feed_rows, feed_schema, run_feed_stream


def stream_feed(
    spark: SparkSession, data_dir: str, parts: tuple[str, ...], work: WorkArea | None = None,
    files_per_batch: int | None = None, known: DataFrame | None = None,
) -> FeedTables:
    """Stream the feed table of ``data_dir`` into new ``FeedTables`` keeping ``parts``, starting from ``known`` reviews."""
    root = work_area(spark, work).fresh("feed-stream")
    tables = FeedTables(spark, root, parts)
    if known is not None:
        tables.start_from(known)
    run_feed_stream(spark, table_path(data_dir, "review_feed"), feed_schema(spark, data_dir), tables,
                    f"{root}/checkpoint", files_per_batch)
    return tables


def _clean_schema(spark: SparkSession, data_dir: str):
    return clean_feed_rows(spark.read.parquet(table_path(data_dir, "review_feed"))).schema


def stream_feed_upsert(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Latest delivered version of every review, kept from the feed stream."""
    return stream_feed(spark, data_dir, ("reviews",), work).current_reviews(_clean_schema(spark, data_dir))


def stream_item_rollup(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Per-item review counts and strict means over the latest version of each review."""
    return stream_feed(spark, data_dir, ("items",), work).item_rollup(_clean_schema(spark, data_dir))


def stream_style_stats(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Per-style counts, means and deviations over the latest version of each review."""
    return stream_feed(spark, data_dir, ("styles",), work).style_stats(_clean_schema(spark, data_dir))


def stream_null_counts(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Rows read and missing values per feed column, over every delivered row."""
    return stream_feed(spark, data_dir, ("nulls",), work).null_counts(_clean_schema(spark, data_dir))


def stream_feed_changes(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Every version the feed delivered: new or a correction, and which columns it changed."""
    return stream_feed(spark, data_dir, ("changes",), work, known=read_reviews(spark, data_dir)).changes()


# Reference SQL (DuckDB) for the final tables after the whole feed is read.

_FEED_COLS = ("review_id, ingested_at, brewery_id, brewery_name, review_time, review_overall, review_aroma, "
              "review_appearance, review_profilename, beer_style, review_palate, review_taste, beer_name, "
              "beer_abv, beer_beerid")

LATEST_FEED_SQL = f"""
clean AS (
  SELECT * REPLACE (CASE WHEN isnan(beer_abv) THEN NULL ELSE beer_abv END AS beer_abv) FROM review_feed
),
latest AS (
  SELECT {_FEED_COLS} FROM clean
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)"""

STREAM_FEED_UPSERT_SQL = "WITH " + LATEST_FEED_SQL + " SELECT * FROM latest"

STREAM_ITEM_ROLLUP_SQL = "WITH " + LATEST_FEED_SQL + """
SELECT beer_beerid, count(*) AS nreviews,
       CASE WHEN count(review_overall) = count(*) THEN avg(review_overall) END AS review_overall,
       CASE WHEN count(review_aroma) = count(*) THEN avg(review_aroma) END AS review_aroma,
       CASE WHEN count(review_appearance) = count(*) THEN avg(review_appearance) END AS review_appearance,
       CASE WHEN count(review_palate) = count(*) THEN avg(review_palate) END AS review_palate,
       CASE WHEN count(review_taste) = count(*) THEN avg(review_taste) END AS review_taste,
       CASE WHEN count(beer_abv) = count(*) THEN avg(beer_abv) END AS beer_abv
FROM latest GROUP BY beer_beerid"""

STREAM_STYLE_STATS_SQL = "WITH " + LATEST_FEED_SQL + """
SELECT beer_style, avg(review_aroma) AS avg_aroma, avg(review_appearance) AS avg_appearance,
       avg(review_overall) AS avg_score, stddev_samp(review_aroma) AS sd_aroma,
       stddev_samp(review_appearance) AS sd_appearance, stddev_samp(review_overall) AS sd_score,
       count(*) AS nreviews
FROM latest GROUP BY beer_style"""

STREAM_NULL_COUNTS_SQL = f"""
WITH c AS (SELECT * REPLACE (CASE WHEN isnan(beer_abv) THEN NULL ELSE beer_abv END AS beer_abv) FROM review_feed)
SELECT column_name, (SELECT count(*) FROM c) AS rows, nulls FROM (
  UNPIVOT (SELECT {', '.join(f'count(*) - count({c}) AS {c}' for c in _FEED_COLS.split(', '))} FROM c)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls
)"""


_COMPARED = [c for c in _FEED_COLS.split(", ") if c not in ("review_id", "ingested_at")]

# Without batch_id, whose numbering depends on how the feed arrives.
STREAM_FEED_CHANGES_SQL = f"""
WITH versions AS (
  SELECT DISTINCT {_FEED_COLS}, 1 AS delivered FROM review_feed
  UNION ALL BY NAME SELECT DISTINCT *, NULL::TIMESTAMP AS ingested_at, 0 AS delivered FROM beer_reviews
),
clean AS (SELECT * REPLACE (CASE WHEN isnan(beer_abv) THEN NULL ELSE beer_abv END AS beer_abv) FROM versions),
lined AS (
  SELECT *, lag(delivered) OVER w AS old, lag(ingested_at) OVER w AS old_ingested_at, lag(review_overall) OVER w AS old_overall,
         {', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END AS new_{c}" for c in _COMPARED)}
  FROM clean WINDOW w AS (PARTITION BY review_id ORDER BY delivered, ingested_at)
)
SELECT review_id, ingested_at, beer_beerid, CASE WHEN old IS NULL THEN 'new' ELSE 'superseded' END AS change, old_ingested_at,
       CASE WHEN old IS NULL THEN [] ELSE list_filter([{', '.join(f'new_{c}' for c in _COMPARED)}], lambda x: x IS NOT NULL) END
         AS changed_columns,
       review_overall, old_overall
FROM lined WHERE delivered = 1"""
