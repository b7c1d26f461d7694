"""Keep the review table clean and current: validate, deduplicate, merge the feed.

Each job writes its result to the shared folder (a fresh folder per run, so
a re-run never overwrites what an earlier run wrote) and returns the table
read back.  Each row is shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.plans.archives import ingest_review_archives
from brewlens.plans.items import item_rollup_of
from brewlens.schema import CSV_COLUMNS, FEED_COLUMNS, RATINGS, REVIEW_COLUMNS
from brewlens.session import WorkArea, work_area
from brewlens.sources.tables import clean_reviews, read_feed, read_reviews

# Validation rules in the order they are checked: (reason, failing condition).
REQUIRED = ["review_id", "brewery_id", "beer_beerid", "beer_style", "beer_name", *RATINGS]
RATING_RANGE = (1.0, 5.0)

# Reviews that one task of the merge sorts, about 300 bytes each: the usual number, and the most.
ROWS_A_TASK = 250_000
MOST_ROWS_A_TASK = 2_000_000

# Rows dealt to more tasks than this are first sorted by task, in the memory of
# the task that read them (default of spark.shuffle.sort.bypassMergeThreshold).
TASKS_WITHOUT_SORT = 200


def validation_rules(required: Sequence[str] = REQUIRED) -> list[tuple[str, Column]]:
    rules = [(f"{c} is missing", F.col(c).isNull()) for c in required]
    lo, hi = RATING_RANGE
    rules += [(f"{c} outside {lo:g} to {hi:g}", (F.col(c) < lo) | (F.col(c) > hi)) for c in RATINGS]
    return rules


def first_failed_rule(required: Sequence[str] = REQUIRED) -> Column:
    """Name of the first rule a row breaks, or null for a valid row."""
    reason: Column = F.lit(None).cast("string")
    for name, failed in reversed(validation_rules(required)):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def split_valid(
    reviews: DataFrame, work: WorkArea | None = None, required: Sequence[str] = REQUIRED
) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``) from one scan and one write.

    Every row is tagged with its first failed rule and written once,
    partitioned by outcome; the two results are the two partitions read back,
    so each side is read by partition pruning rather than a second pass.
    """
    work = work_area(reviews.sparkSession, work)
    tagged = reviews.select(*reviews.columns, first_failed_rule(required).alias("reason")).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )
    path = work.write(tagged, "validated-reviews", partition_by=["outcome"])
    back = reviews.sparkSession.read.schema(tagged.schema).parquet(path)
    valid = back.where(F.col("outcome") == "valid").select(*reviews.columns)
    quarantined = back.where(F.col("outcome") == "quarantined").select(*reviews.columns, "reason")
    return valid, quarantined


def validate_reviews(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """The valid review rows; the rest are quarantined with the first rule they break."""
    valid, _ = split_valid(read_reviews(spark, data_dir), work)
    return valid


def quarantined_reviews(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """The quarantined review rows with their reason."""
    _, quarantined = split_valid(read_reviews(spark, data_dir), work)
    return quarantined


def dedupe_of(reviews: DataFrame) -> DataFrame:
    """Each review once; repeated deliveries are equal in every column."""
    return reviews.distinct()


def dedupe_reviews(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """The review table with each review once; written to the shared folder."""
    return work_area(spark, work).materialize(dedupe_of(read_reviews(spark, data_dir)), "deduped-reviews")


def merge_tasks(reviews: int) -> int:
    """Number of tasks that merge so many reviews.

    It grows with the reviews until dealing them out would need a sort, then
    stays while the tasks can still take more reviews each.
    """
    return max(min(reviews // ROWS_A_TASK + 1, TASKS_WITHOUT_SORT), reviews // MOST_ROWS_A_TASK + 1)


def merge_of(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert ``feed`` into ``base``: per review_id the latest feed delivery, else the base row.

    Base and feed rows are unioned, dealt out by review_id and reduced by one
    ``max_by`` over (from the feed, ingested_at).  A task sorts whole reviews
    for this, so both tables are counted first and the number of tasks grows
    with them.  Applying the same feed again picks the same rows, so the merge
    is idempotent.
    """
    columns = [c for c in REVIEW_COLUMNS if c != "review_id"]
    rank_base = F.struct(F.lit(0).alias("from_feed"), F.lit(None).cast("timestamp").alias("at"))
    rank_feed = F.struct(F.lit(1).alias("from_feed"), F.col("ingested_at").alias("at"))
    both = base.select("review_id", F.struct(*columns).alias("_r"), rank_base.alias("_rank")).unionByName(
        feed.select("review_id", F.struct(*columns).alias("_r"), rank_feed.alias("_rank"))
    )
    tasks = merge_tasks(base.count() + feed.count())
    latest = both.repartition(tasks, "review_id").groupBy("review_id").agg(F.max_by("_r", "_rank").alias("_r"))
    return latest.select("review_id", *[F.col("_r")[c].alias(c) for c in columns])


def merged_reviews_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_of(read_reviews(spark, data_dir), read_feed(spark, data_dir).select(*FEED_COLUMNS))


def merge_feed_into_reviews(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """The review table with the feed merged in; written to the shared folder."""
    return work_area(spark, work).materialize(merged_reviews_of(spark, data_dir), "merged-reviews")


def merged_item_rollup(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """The item table refreshed from the merged reviews; written to the shared folder."""
    work = work_area(spark, work)
    return work.materialize(item_rollup_of(merge_feed_into_reviews(spark, data_dir, work)), "merged-items")


def consolidate(current: DataFrame, archived: DataFrame, work: WorkArea | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) reviews of the current table and the archives together.

    Archived reviews have no review_id: those equal in every CSV column are one
    review, kept with its smallest archive_id.
    """
    once = clean_reviews(archived).groupBy(*CSV_COLUMNS).agg(F.min("archive_id").alias("archive_id"))
    both = current.withColumn("archive_id", F.lit(None).cast("bigint")).unionByName(once, allowMissingColumns=True)
    return split_valid(both.select("archive_id", *REVIEW_COLUMNS), work, [c for c in REQUIRED if c != "review_id"])


def consolidated_reviews(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Every valid review of the review table, the later feed and the archives, once and in its latest version."""
    work = work_area(spark, work)
    return consolidate(merged_reviews_of(spark, data_dir), ingest_review_archives(spark, data_dir, work), work)[0]


# Reference SQL (DuckDB) for the upkeep jobs over the raw tables.

def _clean_sql(table: str) -> str:
    doubles = ["beer_abv", *RATINGS]
    fixes = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in doubles)
    return f"SELECT * REPLACE ({fixes}) FROM {table}"


_COLS = ", ".join(REVIEW_COLUMNS)

DEDUPE_REVIEWS_SQL = f"SELECT DISTINCT {_COLS} FROM ({_clean_sql('beer_reviews')})"

VALIDATE_REVIEWS_SQL = f"""
SELECT {_COLS} FROM ({_clean_sql('beer_reviews')})
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED)}
  AND {' AND '.join(f'{c} BETWEEN 1 AND 5' for c in RATINGS)}"""

REVIEW_QUARANTINE_SQL = f"""
SELECT {_COLS}, CASE
  {' '.join(f"WHEN {c} IS NULL THEN '{c} is missing'" for c in REQUIRED)}
  {' '.join(f"WHEN {c} NOT BETWEEN 1 AND 5 THEN '{c} outside 1 to 5'" for c in RATINGS)}
  END AS reason
FROM ({_clean_sql('beer_reviews')})
WHERE {' OR '.join(f'{c} IS NULL' for c in REQUIRED)}
   OR {' OR '.join(f'{c} NOT BETWEEN 1 AND 5' for c in RATINGS)}"""

MERGED_REVIEWS_SQL = f"""
base AS (SELECT DISTINCT {_COLS} FROM ({_clean_sql('beer_reviews')})),
latest AS (
  SELECT {_COLS} FROM ({_clean_sql('review_feed')})
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
merged AS (
  SELECT * FROM latest
  UNION ALL SELECT * FROM base WHERE review_id NOT IN (SELECT review_id FROM latest)
)"""

MERGE_FEED_INTO_REVIEWS_SQL = "WITH " + MERGED_REVIEWS_SQL + " SELECT * FROM merged"

MERGED_ITEM_ROLLUP_SQL = "WITH " + MERGED_REVIEWS_SQL + """
SELECT beer_beerid, count(*) AS nreviews,
       CASE WHEN count(review_overall) = count(*) THEN avg(review_overall) END AS review_overall,
       CASE WHEN count(review_aroma) = count(*) THEN avg(review_aroma) END AS review_aroma,
       CASE WHEN count(review_appearance) = count(*) THEN avg(review_appearance) END AS review_appearance,
       CASE WHEN count(review_palate) = count(*) THEN avg(review_palate) END AS review_palate,
       CASE WHEN count(review_taste) = count(*) THEN avg(review_taste) END AS review_taste,
       CASE WHEN count(beer_abv) = count(*) THEN avg(beer_abv) END AS beer_abv
FROM merged GROUP BY beer_beerid"""
