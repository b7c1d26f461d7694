"""Fair ratings: how generous reviewers are, how good items are, and how many reviews a mean needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlens.operators.ordering import with_positions
from brewlens.plans.items import CLEAN_REVIEWS_SQL
from brewlens.plans.upkeep import dedupe_of
from brewlens.schema import ITEM, PRODUCER
from brewlens.session import WorkArea, work_area
from brewlens.sources.tables import read_reviews

REVIEWER = "review_profilename"
#: Weight of the penalty on large effects: each effect is damped as by so many average reviews.
PENALTY = 5.0
#: Largest error allowed in an item's effect, in rating points.
EFFECT_ERROR = 0.0005
#: Reviews of one item whose running total one task takes.
BLOCK = 10_000
#: Items recommended to each reviewer.
PICKS = 3


def rated_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with an overall rating, once."""
    return dedupe_of(read_reviews(spark, data_dir)).where(F.col("review_overall").isNotNull())


def single_producer_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer, the reviews by people who reviewed no other producer, beside all others.

    Reviews are folded by reviewer and producer first, so a busy producer or
    reviewer is a few rows when the two are compared.
    """
    folded = rated_once(spark, data_dir).where(F.col(REVIEWER).isNotNull()).groupBy(REVIEWER, PRODUCER).agg(
        F.count("*").alias("n"), F.sum("review_overall").alias("total")
    )
    single = F.col("producers") == 1
    producers = folded.groupBy(REVIEWER).agg(F.count("*").alias("producers"))
    return folded.join(producers, REVIEWER).groupBy(PRODUCER).agg(
        F.sum("n").alias("nreviews"),
        F.count_if(single).alias("single_reviewers"),
        F.coalesce(F.sum(F.when(single, F.col("n"))), F.lit(0)).alias("single_reviews"),
        (F.sum(F.when(single, F.col("total"))) / F.sum(F.when(single, F.col("n")))).alias("single_mean"),
        (F.sum(F.when(~single, F.col("total"))) / F.sum(F.when(~single, F.col("n")))).alias("other_mean"),
    )


def reviews_until_stable(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """How far item means are from their final value after k reviews, for every k.

    Running totals are taken in blocks of BLOCK reviews, so an item with very many
    reviews is spread over tasks.
    """
    reviews = rated_once(spark, data_dir).select(ITEM, "review_time", "review_id", "review_overall")
    placed = with_positions(reviews, [F.asc("review_time"), F.asc("review_id")], out="k", partition_by=[ITEM], work=work)
    placed = placed.withColumn("block", F.floor((F.col("k") - 1) / BLOCK))
    of_item = Window.partitionBy(ITEM)
    earlier = of_item.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(ITEM, "block").agg(F.count("*").alias("n"), F.sum("review_overall").alias("total")).select(
        ITEM, "block", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("earlier"),
        F.sum("n").over(of_item).alias("n"), (F.sum("total").over(of_item) / F.sum("n").over(of_item)).alias("final_mean"),
    )
    so_far = F.sum("review_overall").over(Window.partitionBy(ITEM, "block").orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    running = placed.select(ITEM, "block", "k", so_far.alias("so_far")).join(blocks, [ITEM, "block"])
    gap = F.abs((F.col("earlier") + F.col("so_far")) / F.col("k") - F.col("final_mean"))
    return running.where(F.col("k") < F.col("n")).groupBy("k").agg(F.count("*").alias("n_items"), F.avg(gap).alias("mean_gap"))


def unexplained(cells: DataFrame) -> DataFrame:
    """Per item, the sum of ``value`` less what its reviewers' own damped means explain."""
    people = cells.where(F.col(REVIEWER).isNotNull()).groupBy(REVIEWER).agg((F.sum("value") / (F.sum("n") + PENALTY)).alias("part"))
    left = F.col("value") - F.col("n") * F.coalesce("part", F.lit(0.0))
    return cells.join(people, REVIEWER, "left").groupBy(ITEM).agg(F.sum(left).alias("left"))


def effects(ratings: DataFrame, work: WorkArea) -> tuple[float, DataFrame, DataFrame]:
    """(mean, item effects, reviewer effects) that explain ``ratings`` with the least penalised square error.

    ``ratings`` has one row per item and reviewer with the number ``n`` and the sum
    ``total`` of their ratings.  With the reviewers' effects eliminated, the item
    effects solve a linear system S a = g, here by conjugate gradients.  Off the
    diagonal S has no positive entry, and its row sums are PENALTY at least.  So no
    effect is further from the exact one than the largest residual divided by its
    row sum; the steps end when that is below EFFECT_ERROR.
    """
    mean = ratings.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    off_mean = F.col("total") - F.col("n") * F.lit(mean)
    state = work.materialize(
        unexplained(ratings.withColumn("value", off_mean)).withColumnRenamed("left", "residual")
        .join(unexplained(ratings.withColumn("value", F.col("n").cast("double"))), ITEM)
        .join(ratings.groupBy(ITEM).agg((F.sum("n") + PENALTY).alias("scale")), ITEM)
        .select(ITEM, F.lit(0.0).alias("effect"), "residual", (F.col("residual") / F.col("scale")).alias("step"),
                "scale", (F.col("left") + PENALTY).alias("row_sum")), "item-effects",
    )
    weight, error = F.sum(F.col("residual") ** 2 / F.col("scale")), F.max(F.abs("residual") / F.col("row_sum"))
    size, worst = state.agg(weight, error).first()
    while worst and worst >= EFFECT_ERROR:
        moved = unexplained(ratings.join(state.select(ITEM, "step"), ITEM).withColumn("value", F.col("n") * F.col("step")))
        state = work.materialize(
            state.join(moved, ITEM).withColumn("image", F.col("left") + PENALTY * F.col("step")).drop("left"), "item-effects"
        )
        length = size / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        state = state.withColumns({
            "effect": F.col("effect") + length * F.col("step"), "residual": F.col("residual") - length * F.col("image"),
        }).drop("image")
        before, (size, worst) = size, state.agg(weight, error).first()
        state = state.withColumn("step", F.col("residual") / F.col("scale") + size / before * F.col("step"))
    items = state.select(ITEM, "effect")
    rest = F.sum(off_mean - F.col("n") * F.col("effect"))
    given = ratings.where(F.col(REVIEWER).isNotNull()).join(items, ITEM)
    reviewers = work.materialize(given.groupBy(REVIEWER).agg((rest / (F.sum("n") + PENALTY)).alias("effect")), "reviewer-effects")
    return mean, items, reviewers


def by_item_and_reviewer(reviews: DataFrame) -> DataFrame:
    """Number and sum of the ratings of each item by each reviewer; 0 where they reviewed it without one."""
    return reviews.groupBy(ITEM, REVIEWER).agg(
        F.count("review_overall").alias("n"), F.coalesce(F.sum("review_overall"), F.lit(0.0)).alias("total")
    )


def adjusted_item_ratings(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Each item's mean rating beside one freed of its reviewers' generosity and damped when reviews are few."""
    work = work_area(spark, work)
    ratings = work.materialize(by_item_and_reviewer(rated_once(spark, data_dir)), "ratings")
    mean, items, _ = effects(ratings, work)
    plain = ratings.groupBy(ITEM).agg(F.sum("n").alias("nreviews"), (F.sum("total") / F.sum("n")).alias("mean_overall"))
    return plain.join(items, ITEM).select(ITEM, "nreviews", "mean_overall", (F.lit(mean) + F.col("effect")).alias("adjusted_overall"))


def best_unreviewed(ratings: DataFrame, mean: float, items: DataFrame, reviewers: DataFrame, work: WorkArea) -> DataFrame:
    """Per reviewer, the PICKS items with the highest expected rating among those they have not reviewed.

    A reviewer's generosity shifts all their ratings alike, so everyone shares one
    order of items, and the picks are the first places in it that the reviewer has
    not taken.  With a reviewer's places p1 < p2 < ..., pj - j places before pj are
    free, so the q-th free place is q plus the number of pj with pj - j < q.  No
    reviewer meets an item that is neither theirs nor a pick.
    """
    placed = work.materialize(with_positions(items, [F.desc("effect"), F.asc(ITEM)], out="place"), "item-places")
    taken = ratings.where(F.col(REVIEWER).isNotNull()).join(placed.select(ITEM, "place"), ITEM)
    free_before = F.col("place") - F.row_number().over(Window.partitionBy(REVIEWER).orderBy("place"))
    skipped = taken.select(REVIEWER, free_before.alias("free")).groupBy(REVIEWER).agg(
        *(F.count_if(F.col("free") < q).alias(f"skipped_{q}") for q in range(1, PICKS + 1))
    )
    picks = F.explode(F.array(*(
        F.struct(F.lit(q).cast("bigint").alias("rank"), (F.lit(q) + F.col(f"skipped_{q}")).alias("place")) for q in range(1, PICKS + 1)
    )))
    chosen = skipped.select(REVIEWER, picks.alias("pick")).select(REVIEWER, "pick.*")
    generosity = reviewers.withColumnRenamed("effect", "generosity")
    return chosen.join(placed, "place").join(generosity, REVIEWER).select(
        REVIEWER, "rank", ITEM, (F.lit(mean) + F.col("effect") + F.col("generosity")).alias("predicted_overall")
    )


def personal_recommendations(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Three items for every reviewer that they have not reviewed and would probably rate highest.

    A review without an overall rating teaches nothing, but its item counts as reviewed.
    """
    work = work_area(spark, work)
    ratings = work.materialize(by_item_and_reviewer(dedupe_of(read_reviews(spark, data_dir))), "ratings")
    return best_unreviewed(ratings, *effects(ratings, work), work)


def held_out_errors(reviews: DataFrame, work: WorkArea | None = None) -> DataFrame:
    """Root mean square errors on a fifth of the reviews, learning from the rest: of the effects and of item means."""
    work = work_area(reviews.sparkSession, work)
    held_out = F.pmod(F.xxhash64("review_id"), F.lit(5)) == 0
    ratings = work.materialize(by_item_and_reviewer(reviews.where(~held_out)), "training-ratings")
    mean, items, reviewers = effects(ratings, work)
    means = ratings.groupBy(ITEM).agg((F.sum("total") / F.sum("n")).alias("item_mean"))
    tested = reviews.where(held_out).join(items.join(means, ITEM), ITEM, "left").join(
        reviewers.withColumnRenamed("effect", "generosity"), REVIEWER, "left"
    )

    def error(prediction):
        return F.sqrt(F.avg(F.pow(F.col("review_overall") - prediction, 2)))

    return tested.agg(
        error(F.lit(mean) + F.coalesce("effect", F.lit(0.0)) + F.coalesce("generosity", F.lit(0.0))).alias("effects_error"),
        error(F.coalesce("item_mean", F.lit(mean))).alias("item_means_error"),
    )


def recommendation_errors(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """How well the expected ratings behind the recommendations fit reviews they were not learned from."""
    return held_out_errors(rated_once(spark, data_dir), work)


# Reference SQL (DuckDB) for the results that SQL can state.

REVIEWS_UNTIL_STABLE_SQL = "WITH " + CLEAN_REVIEWS_SQL + """,
once AS (SELECT DISTINCT * FROM clean WHERE review_overall IS NOT NULL),
running AS (
  SELECT row_number() OVER w AS k, avg(review_overall) OVER w AS so_far,
         count(*) OVER (PARTITION BY beer_beerid) AS n, avg(review_overall) OVER (PARTITION BY beer_beerid) AS final_mean
  FROM once WINDOW w AS (PARTITION BY beer_beerid ORDER BY review_time, review_id ROWS UNBOUNDED PRECEDING))
SELECT k, count(*) AS n_items, avg(abs(so_far - final_mean)) AS mean_gap FROM running WHERE k < n GROUP BY k"""

SINGLE_PRODUCER_REVIEWERS_SQL = "WITH " + CLEAN_REVIEWS_SQL + """,
once AS (SELECT DISTINCT * FROM clean WHERE review_overall IS NOT NULL AND review_profilename IS NOT NULL),
people AS (SELECT review_profilename, count(DISTINCT brewery_id) = 1 AS single FROM once GROUP BY review_profilename)
SELECT brewery_id, count(*) AS nreviews, count(DISTINCT review_profilename) FILTER (single) AS single_reviewers,
       count(*) FILTER (single) AS single_reviews, avg(review_overall) FILTER (single) AS single_mean,
       avg(review_overall) FILTER (NOT single) AS other_mean
FROM once JOIN people USING (review_profilename) GROUP BY brewery_id"""
