"""Tables maintained from the review feed as a stream.

The feed is read with Structured Streaming's file source; each micro-batch
is handled by ``foreachBatch`` with ordinary distributed DataFrame steps:

* the batch is reduced to the latest delivery per review_id;
* the current table is kept in hash buckets of review_id, and the buckets that
  a batch touches are read once and written anew with one row per review;
* on the way, the current rows of the reviews in the batch are set aside.  The
  deliveries are compared with those, and only newer ones become changes (a
  redelivery of the same version changes nothing);
* a change adds its new version to the item and style figures and retracts the
  old one.  The figures are sums, so a correction replaces what it corrects;
* every delivered row adds to the per-column null counts;
* on request, every version is logged with what it changed.

A batch's work follows the size of the current tables, not the number of
batches before it.

Exactly once: a batch writes to a new folder of its own, and a commit that names
the current folder of every table is written last.  Readers go by the last
commit, and a batch that Spark replays after a restart is found committed and
skipped.  Together with the stream's own checkpoint (offsets), stopping and
restarting at any point gives the same final tables as one uninterrupted run.
Folders that no longer hold current rows are removed two commits later by the
run that wrote them; those of an earlier run stay.

Sums are exact, so retractions cancel exactly: ratings are multiples of 0.5, and
strengths are summed as decimals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.functions.nulls import EXACT_SCALE, nan_to_null
from brewlens.schema import FEED_COLUMNS, ITEM, ITEM_MEASURES, STYLE
from brewlens.sources.tables import table_path, utc_timestamp

STYLE_FIGURES = {"aroma": "review_aroma", "appearance": "review_appearance", "score": "review_overall"}
PARTS = ("reviews", "items", "styles", "nulls")
# Hash buckets of review_id in the current table.  A table keeps the count it was
# created with, since a review's earlier version is found by its bucket.
REVIEW_BUCKETS = 16
SUM_TYPE = f"decimal(38,{EXACT_SCALE})"
COMMIT_SCHEMA = "batch bigint, attempt string, buckets int, folders map<string,string>"
CHANGE_COLUMNS = ["review_id", "ingested_at", "batch_id", ITEM, "change", "old_ingested_at", "changed_columns", "review_overall", "old_overall"]


def review_bucket() -> Column:
    return F.pmod(F.xxhash64("review_id"), F.lit(REVIEW_BUCKETS)).cast("int")


def feed_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    return spark.read.parquet(table_path(data_dir, "review_feed")).schema


def clean_feed_rows(df: DataFrame) -> DataFrame:
    """NaN becomes null in double columns and zone-less times become UTC timestamps."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(f.name).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(utc_timestamp(df, f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def latest_per_review(df: DataFrame) -> DataFrame:
    """Per review_id, the delivery with the greatest ingested_at (all feed columns); null counts as the smallest."""
    rest = [c for c in FEED_COLUMNS if c != "review_id"]
    return df.groupBy("review_id").agg(F.max_by(F.struct(*rest), F.struct("ingested_at")).alias("_r")).select(
        "review_id", *[F.col("_r")[c].alias(c) for c in rest]
    )


def _item_contribution(sign: Column) -> list[Column]:
    out = [sign.alias("n")]
    for m in ITEM_MEASURES:
        out.append((sign * F.coalesce(F.col(m), F.lit(0.0)).cast(SUM_TYPE)).alias(f"sum_{m}"))
        out.append((sign * F.col(m).isNull().cast("long")).alias(f"nulls_{m}"))
    return out


def _style_contribution(sign: Column) -> list[Column]:
    out = [sign.alias("n")]
    for name, m in STYLE_FIGURES.items():
        v = F.coalesce(F.col(m), F.lit(0.0))
        out += [
            (sign * v).alias(f"sum_{name}"),
            (sign * v * v).alias(f"sq_{name}"),
            (sign * F.col(m).isNull().cast("long")).alias(f"nulls_{name}"),
        ]
    return out


def _sum_by(df: DataFrame, key: str) -> DataFrame:
    """Sums of the other columns per ``key``, in types that stay the same when summed again."""
    kinds = {c: SUM_TYPE if kind.startswith("decimal") else kind for c, kind in df.dtypes if c != key}
    return df.groupBy(key).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in kinds.items()])


def version_changes(versions: DataFrame, current: DataFrame) -> DataFrame:
    """What each version newer than its review's ``current`` row changed in the version before it.

    Both have the feed's columns; ``current`` has at most one row per review.
    """
    compared = [c for c in FEED_COLUMNS if c not in ("review_id", "ingested_at")]
    both = versions.distinct().withColumn("_kept", F.lit(False)).unionByName(current.withColumn("_kept", F.lit(True)))
    order = Window.partitionBy("review_id").orderBy(F.asc_nulls_first("ingested_at"), "_kept")
    old = F.lag(F.struct(*FEED_COLUMNS)).over(order)
    kept_later = F.count_if("_kept").over(order.rowsBetween(0, Window.unboundedFollowing))
    lined = both.withColumn("_old", old).withColumn("_kept_later", kept_later).where(F.col("_kept_later") == 0)
    is_new = F.col("_old").isNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in compared]))
    return lined.select(
        "review_id", "ingested_at", ITEM,
        F.when(is_new, "new").otherwise("superseded").alias("change"),
        F.col("_old.ingested_at").alias("old_ingested_at"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        "review_overall", F.col("_old.review_overall").alias("old_overall"),
    )


class FeedTables:
    """The feed-derived tables kept under ``root``, and the batch logic that updates them.

    ``parts`` are those of PARTS to keep, and "changes" for the log of changes.  One
    stream at a time may write to a root.
    """

    def __init__(self, spark: SparkSession, root: str, parts: Iterable[str] = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = set(parts)
        if self.parts & {"items", "styles", "changes"}:
            self.parts.add("reviews")
        self._last: tuple[int, dict[str, str]] | None = None
        self._written: set[str] = set()

    # -- committed state ---------------------------------------------------

    def _path(self, path: str):
        """The file system of ``path`` and its name there."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def commits(self) -> DataFrame:
        """One row per applied batch: the folders that hold the tables' current rows after it."""
        fs, path = self._path(f"{self.root}/commits")
        if not fs.exists(path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")

    def last_commit(self) -> tuple[int | None, dict[str, str]]:
        """(batch, folders) of the last commit; (None, {}) before the first."""
        last = self.commits().orderBy(F.desc("batch")).first()
        if last is None:
            return None, {}
        if last["buckets"] != REVIEW_BUCKETS:
            raise ValueError(f"the reviews under {self.root} are in {last['buckets']} buckets, not {REVIEW_BUCKETS}")
        return last["batch"], last["folders"]

    def _rows(self, folders: list[str | None], schema: T.StructType) -> DataFrame:
        found = [f for f in folders if f]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def _schemas(self, feed: T.StructType) -> dict[str, T.StructType]:
        base = self.spark.createDataFrame([], feed)
        return {
            "reviews": base.select(*FEED_COLUMNS).schema,
            "items": _sum_by(base.select(ITEM, *_item_contribution(F.lit(1).cast("long"))), ITEM).schema,
            "styles": _sum_by(base.select(STYLE, *_style_contribution(F.lit(1).cast("long"))), STYLE).schema,
            "nulls": T.StructType([T.StructField("column_name", T.StringType()), T.StructField("rows", T.LongType()),
                                   T.StructField("nulls", T.LongType())]),
        }

    # -- readers of the current tables -------------------------------------

    def _current(self, part: str, feed: T.StructType, folders: dict[str, str] | None = None) -> DataFrame:
        folders = self.last_commit()[1] if folders is None else folders
        return self._rows([folders.get(part)], self._schemas(feed)[part])

    def current_reviews(
        self, feed: T.StructType, buckets: Iterable[int] = range(REVIEW_BUCKETS), folders: dict[str, str] | None = None
    ) -> DataFrame:
        """The latest version of every review delivered so far, or of those in ``buckets``."""
        folders = self.last_commit()[1] if folders is None else folders
        return self._rows([folders.get(f"reviews/{b}") for b in buckets], self._schemas(feed)["reviews"])

    def item_rollup(self, feed: T.StructType) -> DataFrame:
        means = [F.when(F.col(f"nulls_{m}") == 0, F.col(f"sum_{m}").cast("double") / F.col("n")).alias(m) for m in ITEM_MEASURES]
        return self._current("items", feed).select(ITEM, F.col("n").alias("nreviews"), *means)

    def style_stats(self, feed: T.StructType) -> DataFrame:
        n = F.col("n").cast("double")
        out = []
        for name in STYLE_FIGURES:
            ok = F.col(f"nulls_{name}") == 0
            out.append(F.when(ok, F.col(f"sum_{name}") / n).alias(f"avg_{name}"))
        for name in STYLE_FIGURES:
            ok = (F.col(f"nulls_{name}") == 0) & (F.col("n") > 1)
            var = (F.col(f"sq_{name}") - F.col(f"sum_{name}") * F.col(f"sum_{name}") / n) / (n - 1)
            out.append(F.when(ok, F.sqrt(F.greatest(var, F.lit(0.0)))).alias(f"sd_{name}"))
        return self._current("styles", feed).select(STYLE, *out, F.col("n").alias("nreviews"))

    def null_counts(self, feed: T.StructType) -> DataFrame:
        names = self.spark.createDataFrame([(c,) for c in feed.fieldNames()], "column_name string")
        return names.join(self._current("nulls", feed), "column_name", "left").select(
            "column_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        )

    def changes(self) -> DataFrame:
        """One row per delivered version of a review, with what it changed in the version before it."""
        schema = ("review_id bigint, ingested_at timestamp, beer_beerid bigint, change string, old_ingested_at timestamp, "
                  "changed_columns array<string>, review_overall double, old_overall double, batch_id bigint, attempt string")
        fs, path = self._path(f"{self.root}/changes")
        if not fs.exists(path):
            return self.spark.createDataFrame([], schema).select(*CHANGE_COLUMNS)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/changes")
        return rows.join(self.commits().select("attempt"), "attempt", "left_semi").select(*CHANGE_COLUMNS)

    # -- one micro-batch ---------------------------------------------------

    def start_from(self, reviews: DataFrame) -> None:
        """Begin with reviews known before the feed: later versions are compared with them."""
        if self.last_commit()[0] is None:
            known = reviews.withColumn("ingested_at", F.lit(None).cast("timestamp"))
            folder, attempt = self._new_folder(-1)
            self._commit(-1, attempt, self._write_reviews(latest_per_review(known), folder))

    def _new_folder(self, batch_id: int) -> tuple[str, str]:
        attempt = uuid.uuid4().hex[:12]
        return f"{self.root}/data/batch={batch_id}/attempt={attempt}", attempt

    def _set_aside(self, known: DataFrame, delivered: DataFrame, folder: str) -> str | None:
        """Write the ``known`` reviews by bucket, but those delivered again to a folder of their own, which is returned if there are any."""
        both = known.withColumn("_new", F.lit(False)).unionByName(
            delivered.select("review_id", F.lit(True).alias("_new")), allowMissingColumns=True
        )
        again = F.max("_new").over(Window.partitionBy("review_id"))
        place = F.when(F.col("_again"), F.lit("earlier")).otherwise(review_bucket().cast("string"))
        split = both.withColumn("_again", again).where(~F.col("_new")).select(*FEED_COLUMNS, place.alias("bucket"))
        split.write.partitionBy("bucket").parquet(f"{folder}/reviews")
        aside = f"{folder}/reviews/bucket=earlier"
        fs, path = self._path(aside)
        return aside if fs.exists(path) else None

    def _write_reviews(self, reviews: DataFrame, folder: str) -> dict[str, str]:
        """Add the reviews to the buckets in ``folder``; the folder of each bucket there."""
        by_bucket = reviews.select(*FEED_COLUMNS, review_bucket().alias("bucket"))
        by_bucket.write.mode("append").partitionBy("bucket").parquet(f"{folder}/reviews")
        fs, _ = self._path(folder)
        places = {f"reviews/{b}": f"{folder}/reviews/bucket={b}" for b in range(REVIEW_BUCKETS)}
        return {part: place for part, place in places.items() if fs.exists(self._path(place)[1])}

    def _write(self, df: DataFrame, folder: str, part: str) -> dict[str, str]:
        df.write.parquet(f"{folder}/{part}")
        return {part: f"{folder}/{part}"}

    def _commit(self, batch_id: int, attempt: str, written: dict[str, str]) -> None:
        """Make the written folders current, then remove what this run wrote and the last two commits don't name."""
        before = self._last[1] if self._last else {}
        folders = before | written
        self.spark.createDataFrame([(batch_id, attempt, REVIEW_BUCKETS, folders)], COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/commits")
        self._last = batch_id, folders
        self._written |= set(written.values())
        for folder in self._written - set(folders.values()) - set(before.values()):
            fs, path = self._path(folder)
            fs.delete(path, True)
            self._written.remove(folder)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of raw feed rows into the tables; a replayed batch is skipped."""
        if self._last is None:
            last, folders = self.last_commit()
            self._last = (-2 if last is None else last), folders
        last, folders = self._last
        if batch_id <= last:
            return
        folder, attempt = self._new_folder(batch_id)
        rows = clean_feed_rows(batch)
        feed, written = rows.schema, {}
        if "nulls" in self.parts:
            counts = rows.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in rows.columns])
            stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{c}").alias("nulls"))
                                          for c in rows.columns]))
            added = counts.select("rows", stacked.alias("_c")).select("_c.column_name", "rows", "_c.nulls")
            written |= self._write(_sum_by(self._current("nulls", feed, folders).unionByName(added), "column_name"), folder, "nulls")
        if "reviews" in self.parts:
            # written once, so that the steps below don't go back to the batch's source
            staging = f"{folder}/latest"
            latest_per_review(rows).select(*FEED_COLUMNS).write.parquet(staging)
            latest = self.spark.read.parquet(staging)
            buckets = [r[0] for r in latest.select(review_bucket()).distinct().collect()]  # at most REVIEW_BUCKETS
            aside = None
            if any(f"reviews/{b}" in folders for b in buckets):
                aside = self._set_aside(self.current_reviews(feed, buckets, folders), latest, folder)
            earlier = self._rows([aside], self._schemas(feed)["reviews"])
            if "changes" in self.parts:
                version_changes(rows.select(*FEED_COLUMNS), earlier.where(F.col("review_id").isNotNull())).write.parquet(
                    f"{self.root}/changes/batch_id={batch_id}/attempt={attempt}"
                )
            for part, key, contribution in (("items", ITEM, _item_contribution), ("styles", STYLE, _style_contribution)):
                if part in self.parts:
                    signed = self._signed(latest, earlier, [key, *ITEM_MEASURES]).select(key, *contribution(F.col("_sign")))
                    sums = _sum_by(self._current(part, feed, folders).unionByName(signed), key).where(F.col("n") > 0)
                    written |= self._write(sums, folder, part)
            written |= self._write_reviews(latest_per_review(earlier.unionByName(latest)), folder)
            self._written |= {staging, aside} - {None}
        self._commit(batch_id, attempt, written)

    def _signed(self, latest: DataFrame, earlier: DataFrame, columns: list[str]) -> DataFrame:
        """``columns`` of the versions that come in (_sign 1) and of those they replace (_sign -1)."""
        version = ["ingested_at", F.struct(*columns).alias("_r")]
        pairs = latest.select("review_id", *version).alias("new").join(
            earlier.select("review_id", *version).alias("old"), "review_id", "left"
        ).where(F.col("old._r").isNull() | F.col("old.ingested_at").isNull() | (F.col("new.ingested_at") > F.col("old.ingested_at")))
        sides = [F.struct(F.col(f"{side}._r").alias("_r"), F.lit(sign).cast("long").alias("_sign")) for side, sign in (("new", 1), ("old", -1))]
        return pairs.select(F.explode(F.array(*sides)).alias("_s")).where(F.col("_s._r").isNotNull()).select("_s._r.*", "_s._sign")


def watchable_path(spark: SparkSession, path: str) -> str:
    """The path the file source should watch for ``path``.

    A folder (where new feed files land) is watched as it is.  The file
    source only watches folders or globs, so a single file is watched
    through a glob that matches its name alone.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = path.rstrip("/")
        return f"{path[:-1]}[{path[-1]}]"
    return path


def run_feed_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    tables: FeedTables,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process everything available under ``source`` and stop; a later call resumes."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(watchable_path(spark, source))
        .writeStream.foreachBatch(tables.apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
