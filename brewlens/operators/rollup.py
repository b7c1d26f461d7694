"""Per-group aggregates: item rollups, keep-first, group sizes, percent ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.functions.nulls import strict_avg
from brewlens.schema import ITEM, ITEM_ATTRIBUTES, ITEM_MEASURES


def rollup(
    df: DataFrame,
    key: str | Sequence[str] = ITEM,
    measures: Sequence[str] = ITEM_MEASURES,
    count_name: str = "nreviews",
    attributes: Sequence[str] = (),
    first_by: str = "review_id",
) -> DataFrame:
    """One row per key: row count and the strict mean of each measure.

    With ``attributes``, also keeps those columns from the key's row with the
    smallest ``first_by`` (the stand-in for "first row in file order").  Rows
    are then folded by key and attributes first, with fixed-size counts and
    sums, and the few rows left of each key second; only the attributes named
    are read.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not attributes:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *[strict_avg(c).alias(c) for c in measures])
    folded = df.groupBy(*keys, *attributes).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(first_by).alias("_first_by"),
        *[F.count(c).alias(f"_c_{c}") for c in measures],
        *[F.sum(c).alias(f"_s_{c}") for c in measures],
    )
    rows = F.sum("_n")
    out = folded.groupBy(*keys).agg(
        rows.alias(count_name),
        *[F.when(F.sum(f"_c_{c}") == rows, F.sum(f"_s_{c}") / rows).alias(c) for c in measures],
        F.min_by(F.struct(*attributes), F.col("_first_by")).alias("_first"),
    )
    return out.select(*keys, count_name, *measures, *[F.col("_first")[a].alias(a) for a in attributes])


def item_table(reviews: DataFrame, attributes: Sequence[str] = ITEM_ATTRIBUTES) -> DataFrame:
    """Item measures and the named item attributes in one pass over the reviews."""
    return rollup(reviews, ITEM, ITEM_MEASURES, "nreviews", attributes)


def keep_first(df: DataFrame, key: str, columns: Sequence[str], order_col: str) -> DataFrame:
    """The whole row (``columns``) with the smallest ``order_col`` per key."""
    return df.groupBy(key).agg(F.min_by(F.struct(*columns), F.col(order_col)).alias("_r")).select(
        key, *[F.col("_r")[c].alias(c) for c in columns if c != key]
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    keep = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*keep, *rest_l, *rest_r)


def group_sizes(df: DataFrame, key: str, out: str) -> DataFrame:
    """Rows per distinct value of ``key``; null values form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def percent_rank_of_sizes(sizes: DataFrame, size_col: str, out: str) -> DataFrame:
    """Percent rank of a group size over the rows of all groups.

    ``sizes`` has one row per group and its size ``c``.  Each of the group's
    ``c`` rows holds the value ``c``, so the percent rank of ``c`` is
    (rows whose group is smaller) / (rows - 1), and null when there is one row.
    Groups are first folded into one row per distinct size: k distinct sizes
    need at least 1 + 2 + ... + k rows, so that table has at most sqrt(2N)
    rows for N rows in all and the single-partition window over it is cheap.
    That bound still grows with the data, so the join back carries no
    broadcast hint: the adaptive planner broadcasts the table when its
    measured size is small and shuffles it otherwise.
    """
    freq = sizes.groupBy(size_col).agg((F.col(size_col) * F.count(F.lit(1))).alias("_rows"))
    ordered = Window.orderBy(size_col).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    freq = freq.select(
        size_col,
        F.try_divide(
            F.coalesce(F.sum("_rows").over(ordered), F.lit(0)).cast("double"),
            (F.sum("_rows").over(whole) - 1).cast("double"),
        ).alias(out),
    )
    return sizes.join(freq, size_col, "left")
