"""Profiling and data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.functions.nulls import distinct_count_with_null
from brewlens.operators.ordering import exact_quantiles, quantile_columns
from brewlens.session import WorkArea

QUARTILES = {0.25: "q1", 0.5: "median", 0.75: "q3"}
APPROX_ACCURACY = 10000  # rank error at most n/10000


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType))
    ]


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-null numeric value, as doubles."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())


def profile(df: DataFrame, exact: bool = True, work: WorkArea | None = None) -> DataFrame:
    """One row per column: type, rows, nulls and, for numbers, min, quartiles, mean, max.

    Counts, minimum, mean and maximum come from one aggregation over the
    table.  Quartiles are exact (sort-based, see ``exact_quantiles``) or, with
    ``exact=False``, approximate from mergeable sketches in the same pass.
    """
    numeric = numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.avg(v).alias(f"{c}__mean")]
        if not exact:
            aggs.append(
                F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), APPROX_ACCURACY).alias(f"{c}__q")
            )
    wide = df.agg(*aggs)
    entries = []
    for f in df.schema.fields:
        c, is_num = f.name, f.name in numeric
        none = F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").cast("long").alias("rows"),
                F.col(f"{c}__nulls").cast("long").alias("nulls"),
                (F.col(f"{c}__min") if is_num else none).alias("min"),
                (F.col(f"{c}__q")[0] if is_num and not exact else none).alias("q1"),
                (F.col(f"{c}__q")[1] if is_num and not exact else none).alias("median"),
                (F.col(f"{c}__mean") if is_num else none).alias("mean"),
                (F.col(f"{c}__q")[2] if is_num and not exact else none).alias("q3"),
                (F.col(f"{c}__max") if is_num else none).alias("max"),
            )
        )
    out = wide.select(F.inline(F.array(*entries)))
    if not exact or not numeric:
        return out
    quart = quantile_columns(
        exact_quantiles(_long_values(df, numeric), "value", list(QUARTILES), ["column_name"], work=work),
        ["column_name"],
        QUARTILES,
    )
    joined = out.drop("q1", "median", "q3").join(F.broadcast(quart), "column_name", "left")
    return joined.select(
        "column_name", "data_type", "rows", "nulls", "min", "q1", "median", "mean", "q3", "max"
    )


def summary(
    df: DataFrame,
    value: str,
    group_by: Sequence[str] = (),
    exact: bool = True,
    work: WorkArea | None = None,
) -> DataFrame:
    """min, q1, median, mean, q3, max over non-null values and ``missing`` (null count) per group."""
    groups = list(group_by)
    v = F.col(value)
    base = df.groupBy(*groups).agg(
        F.min(v).cast("double").alias("min"),
        F.avg(v).cast("double").alias("mean"),
        F.max(v).cast("double").alias("max"),
        F.count_if(v.isNull()).cast("long").alias("missing"),
        *(
            []
            if exact
            else [F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), APPROX_ACCURACY).alias("_q")]
        ),
    )
    if exact:
        quart = quantile_columns(exact_quantiles(df, value, list(QUARTILES), groups, work=work), groups, QUARTILES)
        base = base.join(quart, groups, "left") if groups else _attach(base, quart)
    else:
        base = base.select("*", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return base.select(*groups, "min", "q1", "median", "mean", "q3", "max", "missing")


def _attach(one_row: DataFrame, quart: DataFrame) -> DataFrame:
    """Attach a one-row quartile table (possibly empty) to a one-row summary."""
    keyed = one_row.withColumn("_k", F.lit(1))
    return keyed.join(F.broadcast(quart.withColumn("_k", F.lit(1))), "_k", "left").drop("_k")


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: for each (output name -> column), the number of null rows, in one pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(name) for name, c in columns.items()])


# log2 of the register count of the approximate distinct-count sketches:
# 2^16 registers give a relative standard error of about 0.4%
SKETCH_LG_K = 16


def cardinalities(df: DataFrame, columns: dict[str, str], approx: bool = False) -> DataFrame:
    """One row: distinct values per column, null counted as a value of its own.

    The approximate form merges HyperLogLog sketches (``hll_sketch_agg``):
    each task builds a fixed-size binary sketch per column and only the
    sketches move, so the cost is one scan whatever the cardinality.
    Columns of other types than integers, strings and binary are sketched
    through their string form.
    """
    sketchable = (T.IntegerType, T.LongType, T.StringType, T.BinaryType)
    types = {f.name: f.dataType for f in df.schema.fields}

    def count(c: str):
        if not approx:
            return distinct_count_with_null(c)
        v = F.col(c) if isinstance(types[c], sketchable) else F.col(c).cast("string")
        estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, SKETCH_LG_K)), F.lit(0))
        return (estimate + F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))).cast("long")

    return df.agg(*[count(c).alias(name) for name, c in columns.items()])


def dependency_counts(df: DataFrame, key: str, dependents: Sequence[str]) -> DataFrame:
    """Per key: rows, and distinct values of each dependent (null is a value).

    Rows are first folded to distinct (key, dependents) combinations with
    their counts, which is small when the dependency nearly holds, so the
    distinct counts that follow work on little data.
    """
    combos = df.groupBy(key, *dependents).agg(F.count(F.lit(1)).alias("_rows"))
    return combos.groupBy(key).agg(
        F.sum("_rows").cast("long").alias("nreviews"),
        *[distinct_count_with_null(c).alias(f"n_{c}") for c in dependents],
    )


def first_distinct_rows(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` distinct rows with the smallest ``key`` (copies share a key).

    A plain distinct would shuffle the whole table.  Instead the k-th smallest
    distinct key is found from a small top-K of keys (K grows until it holds k
    distinct keys or the whole table), and only rows up to it are
    deduplicated; the bound is pushed into the scan.
    """
    size = max(8 * k, 64)
    while True:
        head = df.select(key).where(F.col(key).isNotNull()).orderBy(key).limit(size)
        stats = head.agg(F.count_distinct(key).alias("d"), F.count(F.lit(1)).alias("n")).first()
        if stats["d"] >= k or stats["n"] < size:
            break
        size *= 8
    bound = head.distinct().orderBy(key).limit(k).agg(F.max(key)).first()[0]
    if bound is None:
        return df.limit(0)
    return df.where(F.col(key) <= F.lit(bound)).distinct().orderBy(key).limit(k)
