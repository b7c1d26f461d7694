"""Profiles of ratings and ABV over time, from monthly profiles that combine into longer periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.plans.upkeep import dedupe_of
from brewlens.schema import ITEM_MEASURES
from brewlens.session import WorkArea, work_area
from brewlens.sources.tables import read_reviews

#: Size of the quantile sketches; ranks are then off by well under 1% of the values.
SKETCH_SIZE = 1000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def monthly_profiles(reviews: DataFrame) -> DataFrame:
    """(month, column_name, n, min, max, total, sketch) of each measure; ``total`` is null without values."""
    month = F.date_format("review_time", "yyyy-MM").alias("month")
    profiles = [
        F.struct(
            F.lit(c).alias("column_name"), F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max"),
            F.sum(c).alias("total"), F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch"),
        ).alias(c)
        for c in ITEM_MEASURES
    ]
    by_month = reviews.where(F.col("review_time").isNotNull()).groupBy(month).agg(*profiles)
    return by_month.select("month", F.inline(F.array(*ITEM_MEASURES)))


def combined_profiles(months: DataFrame, periods: Column) -> DataFrame:
    """Profiles of longer periods from those of months alone; ``periods`` is the array of those that a month is part of.

    For a range of months, pass these months and an array with one name.
    """
    merged = months.withColumn("period", F.explode(periods)).groupBy("period", "column_name").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.sum("total").alias("total"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quartiles = {name: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name) for name, p in QUARTILES.items()}
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean")
    return merged.select("period", "column_name", "n", "min", quartiles["q1"], quartiles["median"], mean, quartiles["q3"], "max")


def rating_profile_by_period(spark: SparkSession, data_dir: str, work: WorkArea | None = None) -> DataFrame:
    """Profiles per month, year and overall; reviews are read once, for the months."""
    months = work_area(spark, work).materialize(monthly_profiles(dedupe_of(read_reviews(spark, data_dir))), "monthly-profiles")
    return combined_profiles(months, F.array("month", F.substring("month", 1, 4), F.lit("all")))
