"""Histograms, 2-D grids, data ellipses and box statistics, returned as tables.

Bins everywhere are closed on the right, (lower, upper], and the first bin
also holds its lower edge.  A value's bin is first estimated from
(x - origin) / width and then checked against the bin's own reported edges,
so rounding in the division never puts a value on the wrong side of an edge.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlens.operators.ordering import exact_quantiles, quantile_columns
from brewlens.operators.quality import QUARTILES
from brewlens.session import WorkArea


def bin_index(x: Column, origin: Column, width: Column, edge=None) -> Column:
    """Index b of the bin (edge(b), edge(b+1)] holding x; bin 0 keeps its left edge.

    ``edge(b)`` defaults to origin + b*width and must be the expression the
    caller reports as the bin's lower edge.
    """
    if edge is None:
        def edge(b: Column) -> Column:
            return origin + b.cast("double") * width
    guess = F.greatest(F.lit(0), (F.ceil((x - origin) / width) - 1).cast("long"))
    lower = edge(guess)
    upper = edge(guess + 1)
    return (
        F.when((x <= lower) & (guess > 0), guess - 1).when(x > upper, guess + 1).otherwise(guess).cast("int")
    )


def auto_breaks(n: int, lo: float, hi: float) -> tuple[int, float, int]:
    """(first, width, bins) of round breaks, the breaks being (first + b) * width, for ``n`` values in [lo, hi].

    Sturges' rule k = ceil(log2(n) + 1) gives the cell (hi - lo) / k, rounded
    up to 1, 2, 5 or 10 times a power of ten; breaks are the multiples of the
    width that cover [lo, hi].  Equal values give one bin [v, v] (width 0).
    """
    if hi == lo:
        return 0, 0.0, 1
    k = math.ceil(math.log2(n) + 1)
    cell = (hi - lo) / k
    base = 10.0 ** math.floor(math.log10(cell))
    ratio = cell / base
    unit = 1 if ratio <= 1.4 else 2 if ratio <= 2.8 else 5 if ratio <= 7 else 10
    width = base * unit
    first = math.floor(lo / width)
    last = math.ceil(hi / width)
    return int(first), width, max(1, int(last - first))


def histogram_auto(df: DataFrame, value: str) -> DataFrame:
    """Histogram with automatic round breaks: (bin, lower, upper, count), empty bins included.

    One aggregation gives n, min and max (a single row to the driver), the
    breaks follow from them, and a grouped count on the bin index does the
    rest with a map-side partial count.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if not stats["n"]:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    first, width, bins = auto_breaks(stats["n"], stats["lo"], stats["hi"])
    start = float(stats["lo"])
    if width == 0:
        counted = vals.agg(F.count(F.lit(1)).alias("count")).select(F.lit(0).alias("bin"), "count")
    else:
        # edges are (first + b) * width, the same products that are reported
        def edge(b: Column) -> Column:
            return (F.lit(float(first)) + b.cast("double")) * F.lit(width)

        idx = bin_index(F.col("v"), F.lit(first * width), F.lit(width), edge)
        counted = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = (F.lit(float(first)) + F.col("bin").cast("double")) * F.lit(width) if width else F.lit(start)
    upper = (F.lit(float(first)) + (F.col("bin") + 1).cast("double")) * F.lit(width) if width else F.lit(start)
    return all_bins.join(F.broadcast(counted), "bin", "left").select(
        "bin", lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def grid_2d(points: DataFrame, group: str, x: str, y: str, bins: int) -> DataFrame:
    """Occupied cells of a ``bins``-per-axis grid, per group.

    Per group and axis: width = (max - min) / bins and origin =
    floor(min / width) * width, so bins + 1 cells can occur; a constant axis
    has a single bin 0 starting at its value.  The per-group ranges form a
    table with one row per group; the adaptive planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise, so
    a grouping with many groups does not ship an unbounded table to every task.
    """
    ranges = points.groupBy(group).agg(
        F.min(x).alias("_x0"), F.max(x).alias("_x1"), F.min(y).alias("_y0"), F.max(y).alias("_y1")
    )
    for a in ("x", "y"):
        w = (F.col(f"_{a}1") - F.col(f"_{a}0")) / F.lit(float(bins))
        ranges = ranges.withColumn(f"_{a}w", w).withColumn(
            f"_{a}o", F.when(F.col(f"_{a}w") > 0, F.floor(F.col(f"_{a}0") / F.col(f"_{a}w")) * F.col(f"_{a}w"))
            .otherwise(F.col(f"_{a}0"))
        )
    joined = points.join(ranges, group)

    def idx(a: str, c: str) -> Column:
        return F.when(F.col(f"_{a}w") > 0, bin_index(F.col(c), F.col(f"_{a}o"), F.col(f"_{a}w"))).otherwise(0)

    cells = joined.groupBy(group, idx("x", x).alias("x_bin"), idx("y", y).alias("y_bin")).agg(
        F.count(F.lit(1)).alias("count"), F.first("_xo").alias("_xo"), F.first("_xw").alias("_xw"),
        F.first("_yo").alias("_yo"), F.first("_yw").alias("_yw"),
    )
    return cells.select(
        group, "x_bin", "y_bin",
        (F.col("_xo") + F.col("x_bin").cast("double") * F.col("_xw")).alias("x_lower"),
        (F.col("_yo") + F.col("y_bin").cast("double") * F.col("_yw")).alias("y_lower"),
        "count",
    )


def ellipse_radius(n: Column, level: float) -> Column:
    """sqrt(2 F(level; 2, n-1)) written in closed form: sqrt(d ((1-level)^(-2/d) - 1))."""
    d = (n - 1).cast("double")
    tail = round(1.0 - level, 12)
    return F.sqrt(d * (F.pow(F.lit(tail), F.lit(-2.0) / d) - 1))


def normal_ellipses(
    points: DataFrame, group: Sequence[str], x: str, y: str, level: float, segments: int
) -> DataFrame:
    """Vertices of the ``level`` bivariate-normal data ellipse per group.

    Moments come from one grouped aggregation; each qualifying group (at
    least four points, positive variance, non-singular covariance) then
    expands to segments + 1 vertices.  Returns (group..., n, vertex, x, y).
    """
    g = list(group)
    m = points.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"), F.covar_samp(x, y).alias("_cxy"),
    )
    m = m.where((F.col("n") >= 4) & (F.col("_vx") > 0))
    m = m.withColumn("_rest", F.col("_vy") - F.col("_cxy") * F.col("_cxy") / F.col("_vx")).where(F.col("_rest") > 0)
    m = m.withColumn("_r", ellipse_radius(F.col("n"), level))
    v = m.select("*", F.explode(F.sequence(F.lit(0), F.lit(segments))).alias("vertex"))
    t = F.lit(2 * math.pi) * F.col("vertex").cast("double") / F.lit(float(segments))
    sx = F.sqrt("_vx")
    return v.select(
        *g, "n", F.col("vertex").cast("int").alias("vertex"),
        (F.col("_mx") + F.col("_r") * sx * F.cos(t)).alias("x"),
        (F.col("_my") + F.col("_r") * (F.col("_cxy") / sx * F.cos(t) + F.sqrt("_rest") * F.sin(t))).alias("y"),
    )


def fixed_histogram(
    long: DataFrame, group: Sequence[str], value: str, lo: float, hi: float, bins: int
) -> DataFrame:
    """``bins`` bins of width (hi-lo)/(bins-1) per group, centred so that lo and hi fall inside.

    origin = (floor(lo/width - 0.5) + 0.5) * width.  Every group present gets
    all bins, empty ones with count 0.
    """
    g = list(group)
    width = (hi - lo) / (bins - 1)
    origin = (math.floor(lo / width - 0.5) + 0.5) * width
    idx = bin_index(F.col(value), F.lit(origin), F.lit(width))
    counted = long.groupBy(*g, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    present = counted.select(*g).distinct()
    frame = present.select(*g, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = frame.join(counted, [*g, "bin"], "left")
    return out.select(
        *g, F.col("bin").cast("int").alias("bin"),
        (F.lit(origin) + F.col("bin").cast("double") * F.lit(width)).alias("lower"),
        (F.lit(origin) + (F.col("bin") + 1).cast("double") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_stats(long: DataFrame, group: Sequence[str], value: str, work: WorkArea | None = None) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group.

    Whiskers are the furthest values within 1.5 interquartile ranges of the
    box; values beyond them are outliers.  The quartiles (one row per group)
    are joined back to the values, and one more grouped pass finds the
    whiskers.
    """
    g = list(group)
    q = quantile_columns(exact_quantiles(long, value, list(QUARTILES), g, work=work), g, QUARTILES)
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("_iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("_iqr")
    v = F.col(value)
    # one quartile row per group: broadcast by the adaptive planner when it is
    # measured small, a shuffle join when there are many groups
    joined = long.where(v.isNotNull()).join(q, g)
    return joined.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.count_if((v < lo_fence) | (v > hi_fence)).cast("long").alias("outliers"),
    )
