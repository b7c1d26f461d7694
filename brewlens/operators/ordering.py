"""Positions over a total order and exact quantiles, without a single-task sort.

Both work the way a distributed sort does: range-partition the rows on the
sort key, sort each partition, write the result to the shared folder, then
turn per-partition counts into offsets with a small table (one row per
partition and group).  No step moves a whole group into one task, so a group
holding a third of all rows is split across partitions like any other range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.session import WorkArea, work_area

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe(left: str, right: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]


#: A lookup table of at most so many narrow rows is sent to the tasks, sparing a shuffle of the large side.
SMALL_ROWS = 50_000


def sent_if_small(table: DataFrame, work: WorkArea) -> DataFrame:
    """``table``, written and counted, marked for broadcast if it has SMALL_ROWS rows at most."""
    written = work.materialize(table, "lookups")
    return F.broadcast(written) if written.count() <= SMALL_ROWS else written


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    out: str = "position",
    partition_by: Sequence[str] = (),
    work: WorkArea | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order_by`` order, restarting per ``partition_by``.

    ``order_by`` must be a total order (end it with a unique key) so that the
    numbering is deterministic.
    """
    work = work_area(df.sparkSession, work)
    groups = list(partition_by)
    keys = [F.col(c).asc_nulls_first() for c in groups] + list(order_by)
    ordered = df.repartitionByRange(_partitions(df), *keys).sortWithinPartitions(*keys)
    tagged = work.materialize(ordered.withColumn("_seq", F.monotonically_increasing_id()), "positions")
    tagged = tagged.withColumn("_part", F.shiftright("_seq", 33)).withColumn(
        "_idx", F.col("_seq").bitwiseAND(F.lit(_LOW_BITS))
    )
    per = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = tagged.alias("t").join(
        sent_if_small(per, work).alias("p"), [F.col("t._part") == F.col("p._part"), *_null_safe("t", "p", groups)]
    )
    position = F.col("p._off") + F.col("t._idx") - F.col("p._first") + 1
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], position.alias(out))


def _running_weight(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one sorted partition: inclusive running total of ``_w``."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    total = 0
    for pdf in batches:
        ends = total + np.cumsum(pdf["_w"].to_numpy(dtype=np.int64))
        if len(ends):
            total = int(ends[-1])
        pdf["_part"] = np.int32(part)
        pdf["_end"] = ends.astype(np.int64)
        yield pdf


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_by: Sequence[str] = (),
    out: str = "quantile",
    work: WorkArea | None = None,
) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, as (groups..., prob, out).

    The p-quantile of n sorted non-null values x1..xn sits at h = 1 + (n-1)p:
    x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)]).  Equal values
    are first folded into (value, count) pairs, the pairs are range-sorted and
    their running counts give each value's span of ranks.  Only the two ranks
    around each h are looked up.  Groups without values give no rows.
    """
    spark = df.sparkSession
    work = work_area(spark, work)
    groups = list(group_by)
    pairs = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_w"))
    keys = [F.col(c).asc_nulls_first() for c in groups] + [F.col(value).asc()]
    ordered = pairs.repartitionByRange(_partitions(df), *keys).sortWithinPartitions(*keys)
    schema = T.StructType(
        pairs.schema.fields
        + [T.StructField("_part", T.IntegerType()), T.StructField("_end", T.LongType())]
    )
    ranked = work.materialize(ordered.mapInPandas(_running_weight, schema), "quantile-ranks")

    per = ranked.groupBy("_part", *groups).agg(
        F.sum("_w").alias("_tot"), F.min(F.col("_end") - F.col("_w")).alias("_base")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_tot").over(Window.partitionBy(*groups))
    )
    targets = per.select(
        "_part", *groups, "_off", "_base", "_tot",
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"), "_n",
    ).withColumn("_h", F.lit(1.0) + (F.col("_n") - 1).cast("double") * F.col("prob"))
    targets = targets.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.floor("_h").cast("long").alias("k")),
                F.struct(F.lit(1).alias("side"), F.ceil("_h").cast("long").alias("k")),
            )
        ).alias("_t"),
    ).select("*", "_t.side", "_t.k").drop("_t")
    targets = targets.where((F.col("k") > F.col("_off")) & (F.col("k") <= F.col("_off") + F.col("_tot")))

    rank_end = F.col("g._off") + F.col("r._end") - F.col("g._base")
    hit = ranked.alias("r").join(
        sent_if_small(targets, work).alias("g"),
        [F.col("r._part") == F.col("g._part"), *_null_safe("r", "g", groups),
         F.col("g.k") > rank_end - F.col("r._w"), F.col("g.k") <= rank_end],
    )
    res = hit.groupBy(*[F.col(f"g.{c}").alias(c) for c in groups], F.col("g.prob").alias("prob")).agg(
        F.max(F.when(F.col("g.side") == 0, F.col(f"r.{value}"))).alias("_lo"),
        F.max(F.when(F.col("g.side") == 1, F.col(f"r.{value}"))).alias("_hi"),
        F.max("g._h").alias("_h"),
    )
    frac = F.col("_h") - F.floor("_h")
    return res.select(
        *groups, "prob",
        (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).cast("double").alias(out),
    )


def quantile_columns(
    quantiles: DataFrame, group_by: Sequence[str], names: dict[float, str], value: str = "quantile"
) -> DataFrame:
    """Pivot (groups..., prob, value) to one column per probability."""
    return quantiles.groupBy(*group_by).agg(
        *[F.max(F.when(F.col("prob") == F.lit(float(p)), F.col(value))).alias(n) for p, n in names.items()]
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, out: str = "position") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k.

    Planned as a per-partition top-k followed by a merge of k rows per
    partition, so only k rows ever meet in one task.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
