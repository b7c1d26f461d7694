"""Reviewers and small samples: how generously people rate, and scores that trust few reviews less."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.plans.items import CLEAN_REVIEWS_SQL, ITEMS_SQL, items_for
from brewlens.plans.recommend import score
from brewlens.plans.upkeep import dedupe_of
from brewlens.schema import ITEM
from brewlens.session import WorkArea
from brewlens.sources.tables import read_reviews

#: An item's score counts as if it had so many more reviews of average score.
PRIOR_REVIEWS = 5


def damped_item_scores(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Each item's weighted score, pulled towards the mean of all reviews the more the fewer reviews it has."""
    prior = read_reviews(spark, data_dir).agg(F.avg(score())).first()[0]
    items = items_for(spark, data_dir, work, []).select(ITEM, "nreviews", score().alias("tot"))
    damped = (F.col("nreviews") * F.col("tot") + F.lit(PRIOR_REVIEWS) * F.lit(prior).cast("double")) / (F.col("nreviews") + PRIOR_REVIEWS)
    return items.withColumn("damped", damped)


def reviewer_rollup(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Each reviewer's reviews, items, mean rating, mean deviation from the items' means, and active time.

    Copies of a review are equal in every column, so the id and the columns used
    are enough to tell reviews apart.  Reviews without a name count in the items'
    means and are left out last: a filter before the join would give its two sides
    different reviews, each with a scan and a shuffle of its own.
    """
    columns = ["review_id", "review_profilename", ITEM, "review_overall", "review_time"]
    reviews = dedupe_of(read_reviews(spark, data_dir).select(*columns)).where(F.col("review_overall").isNotNull())
    folded = reviews.groupBy("review_profilename", ITEM).agg(
        F.count("*").alias("n"), F.sum("review_overall").alias("total"),
        F.min("review_time").alias("first_review"), F.max("review_time").alias("last_review"),
    )
    means = reviews.groupBy(ITEM).agg(F.avg("review_overall").alias("item_mean"))
    rolled = folded.join(means, ITEM).groupBy("review_profilename").agg(
        F.sum("n").alias("nreviews"),
        F.count("review_profilename").alias("nitems"),  # 0 for the reviews without a name
        (F.sum("total") / F.sum("n")).alias("mean_overall"),
        (F.sum(F.col("total") - F.col("n") * F.col("item_mean")) / F.sum("n")).alias("mean_deviation"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
    )
    return rolled.where(F.col("nitems") > 0)


# Reference SQL (DuckDB) for the results above.

DAMPED_ITEM_SCORES_SQL = "WITH " + ITEMS_SQL + """,
prior AS (SELECT avg(review_overall + 0.5 * review_aroma + review_taste + 0.5 * review_appearance + review_palate) AS p FROM clean),
scored AS (SELECT beer_beerid, nreviews,
                  review_overall + 0.5 * review_aroma + review_taste + 0.5 * review_appearance + review_palate AS tot FROM item_info)
SELECT beer_beerid, nreviews, tot, (nreviews * tot + 5 * p) / (nreviews + 5) AS damped FROM scored, prior"""

REVIEWER_ROLLUP_SQL = "WITH " + CLEAN_REVIEWS_SQL + """,
once AS (SELECT DISTINCT * FROM clean WHERE review_overall IS NOT NULL),
deviated AS (SELECT *, review_overall - avg(review_overall) OVER (PARTITION BY beer_beerid) AS deviation FROM once)
SELECT review_profilename, count(*) AS nreviews, count(DISTINCT beer_beerid) AS nitems, avg(review_overall) AS mean_overall,
       avg(deviation) AS mean_deviation, min(review_time) AS first_review, max(review_time) AS last_review
FROM deviated WHERE review_profilename IS NOT NULL GROUP BY review_profilename"""
