"""Read the review tables stored as Parquet.

Each reader returns the table with NaN turned into null in every double
column, so that "missing" has one representation for all later steps.  The
replacement is a projection, so column pruning and filter pushdown still
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.functions.nulls import nan_to_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def utc_timestamp(df: DataFrame, name: str):
    """A timestamp stored without zone (wall-clock UTC) as a proper UTC timestamp."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    as_local = F.col(name).cast("timestamp")
    return as_local if tz in ("UTC", "Etc/UTC", "GMT", "Z") else F.to_utc_timestamp(as_local, tz)


def clean_reviews(df: DataFrame) -> DataFrame:
    """NaN becomes null in double columns and zone-less times become UTC timestamps."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(field.name).alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(utc_timestamp(df, field.name).alias(field.name))
        else:
            cols.append(df[field.name])
    return df.select(*cols)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table: one row per delivered review."""
    return clean_reviews(spark.read.parquet(table_path(data_dir, "beer_reviews")))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later deliveries of reviews, with their ``ingested_at`` time."""
    return clean_reviews(spark.read.parquet(table_path(data_dir, "review_feed")))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw export archive (gzip-compressed tar in ``content``)."""
    return spark.read.parquet(table_path(data_dir, "review_archives"))
