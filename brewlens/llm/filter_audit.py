"""How document filters interact: what each removes, alone and after others, in every order.

For each part of a corpus and each filter, the ids of the failing documents are
kept as a sorted posting list, cut into ranges of ids.  One merge over the lists
of a range counts the documents in each combination of lists.  It leaps over
stretches that belong to one list alone.  Every figure is a sum of such counts,
so neither texts nor documents are read again, whatever the number of orders.

A document is an id: rows that repeat one id in a part are one document, which
fails what any of them fails.  Rows without an id are one document, too.  Null
texts are empty, a null part is the part ''.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.session import WorkArea, work_area

#: Ids of a range; one merge holds at most this many ids of each list.
ID_RANGE = 8192

#: Groups over which copies of one text are spread to be compared with the smallest id.
SPREAD = 16

#: Stands for a missing id in the lists.
NO_ID = -(2**63)

ALL, GOOD, TOXIC = "all", "good", "toxic"
COUNTS = "part string, lists array<string>, documents bigint"
COUNTS_ARROW = pa.schema([("part", pa.string()), ("lists", pa.list_(pa.string())), ("documents", pa.int64())])

STEPS = "array<struct<filter_order:string,step:int,filter:int,alone:int,before:int,after:int,others:int>>"

SPACE = r"[ \t-\r]+"


def short(text: Column, words: Column) -> Column:
    return F.size(words) < 50


def repetitive(text: Column, words: Column) -> Column:
    return 100 * F.size(F.array_distinct(words)) < 65 * F.size(words)


def shouting(text: Column, words: Column) -> Column:
    return 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text)


def signs(text: Column, words: Column) -> Column:
    return text.rlike("[#$%&*|]")


#: Filters that judge a text by itself; each is true for texts that fail.
TEXT_FILTERS: dict[str, Callable[[Column, Column], Column]] = {"A": short, "B": repetitive, "C": shouting, "D": signs}

#: The filter that fails every text that a smaller id has, too.
COPIES = "E"


def judged(docs: DataFrame, id_column: str, text_column: str, part_column: str, filters: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """(part, id, text_hash, failed) of each row; ``failed`` names the text filters that it fails."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = docs.select(
        F.coalesce(F.col(f"`{part_column}`").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(f"`{id_column}`").cast("bigint"), F.lit(NO_ID)).alias("id"),
        text.alias("text"), F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
    )
    failed = F.array_compact(F.array(*(F.when(fails(F.col("text"), F.col("words")), name) for name, fails in filters.items())))
    return rows.select("part", "id", F.unhex(F.sha2("text", 256)).alias("text_hash"), failed.alias("failed"))


def later_copies(rows: DataFrame) -> DataFrame:
    """(part, id) of the rows whose text a smaller id has.  The rows of one text are spread over SPREAD groups."""
    first = rows.groupBy("text_hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    groups = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread")
    first = first.where("first_id < last_id").select("text_hash", "first_id", groups)
    spread = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")
    return rows.withColumn("spread", spread).join(first, ["text_hash", "spread"]).where("id > first_id").select("part", "id")


def posting_lists(entries: DataFrame) -> DataFrame:
    """Sorted ids of each (part, list) by range, from rows of (part, list, id)."""
    cell = F.floor(F.col("id") / ID_RANGE).alias("id_range")
    return entries.groupBy("part", "list", cell).agg(F.sort_array(F.collect_set("id")).alias("ids"))


def leap(ids: list[int], start: int, bound: int) -> int:
    """The first place from ``start`` on whose id is not below ``bound``: steps double, then a search between the last two."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        step *= 2
    return bisect_left(ids, bound, start + step // 2, min(start + step, len(ids)))


def merge(lists: dict[str, list[int]]) -> Counter[tuple[str, ...]]:
    """How many ids are in each combination of the sorted ``lists``."""
    found: Counter[tuple[str, ...]] = Counter()
    left = [[ids[0], 0, name, ids] for name, ids in sorted(lists.items()) if ids]
    while left:
        lowest = min(entry[0] for entry in left)
        here = [entry for entry in left if entry[0] == lowest]
        if len(here) == 1:
            others = [entry[0] for entry in left if entry[0] != lowest]
            _, place, name, ids = here[0]
            stop = leap(ids, place, min(others)) if others else len(ids)
            found[name,] += stop - place
            here[0][1] = stop
        else:
            found[tuple(entry[2] for entry in here)] += 1
            for entry in here:
                entry[1] += 1
        for entry in here:
            if entry[1] < len(entry[3]):
                entry[0] = entry[3][entry[1]]
            else:
                left.remove(entry)
    return found


def _merged_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the lists of each part and range; a range's rows come together, those that all parts share first."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, in_range in groupby(rows, lambda row: row["id_range"]):
        shared, out = {}, []
        for part, segments in groupby(in_range, lambda row: row["part"]):
            lists = {row["list"]: row["ids"] for row in segments}
            if part is None:
                shared = lists
            else:
                out += [{"part": part, "lists": names, "documents": n} for names, n in merge(lists | shared).items() if ALL in names]
        if out:
            yield pa.RecordBatch.from_pylist(out, COUNTS_ARROW)


def count_combinations(postings: DataFrame) -> DataFrame:
    """(part, lists, documents): how many documents of a part are in exactly these lists.

    Lists of the part null hold ids of any part; of these, only documents of the part count.
    """
    ranges = postings.repartition("id_range").sortWithinPartitions("id_range", F.col("part").asc_nulls_first())
    merged = ranges.select("id_range", "part", "list", "ids").mapInArrow(_merged_ranges, COUNTS)
    return merged.groupBy("part", "lists").agg(F.sum("documents").alias("documents"))


def interactions(combinations: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each step removes, for every order of the filters, from ``count_combinations``."""
    n, bit = len(filters), {name: 1 << i for i, name in enumerate(filters)}
    failed = reduce(Column.__add__, (F.array_contains("lists", name).cast("int") * b for name, b in bit.items()))
    counted = combinations.select("part", "lists", "documents", failed.alias("failed"))

    def unions(among: Column) -> Column:
        """Per set of filters, the documents that fail any of them."""
        hit = (F.when(among & (F.col("failed").bitwiseAND(F.lit(s)) != 0), F.col("documents")).otherwise(0) for s in range(1 << n))
        return F.array(*(F.sum(h) for h in hit))

    parts = counted.groupBy("part").agg(
        F.sum("documents").alias("total"), unions(F.lit(True)).alias("any"),
        unions(F.array_contains("lists", GOOD)).alias("good"), unions(F.array_contains("lists", TOXIC)).alias("toxic"),
    )
    removed = F.col("any")
    shares = []
    for name in filters:
        before = [s for s in range(1 << n) if not s & bit[name]]
        orders = {s: factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) for s in before}
        shares.append(reduce(Column.__add__, ((removed[s | bit[name]] - removed[s]) * orders[s] for s in before)))
    parts = parts.withColumn("shares", F.array(*shares))

    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({
                "filter_order": "".join(filters[j] for j in order), "step": step, "filter": i,
                "alone": 1 << i, "before": before, "after": before | 1 << i, "others": (1 << n) - 1 - (1 << i),
            })
            before |= 1 << i
    rows = parts.withColumn("at", F.explode(F.from_json(F.lit(json.dumps(steps)), STEPS)))

    def size(union: str, of: str = "any") -> Column:
        return F.get(F.col(of), F.col(f"at.{union}"))

    return rows.select(
        "part", "at.filter_order", "at.step", (F.col("total") - size("after")).alias("kept"),
        (size("after") - size("before")).alias("removed"),
        (size("alone") - size("after") + size("before")).alias("redundant"),
        (F.col("any")[(1 << n) - 1] - size("others")).alias("unique_fails"),
        (size("after", "good") - size("before", "good")).alias("good_lost"),
        (size("after", "toxic") - size("before", "toxic")).alias("toxic_lost"),
        F.get("shares", F.col("at.filter")).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
    filters: dict[str, Callable[[Column, Column], Column]] = TEXT_FILTERS,
    work: WorkArea | None = None,
) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed and more.

    ``labels`` has quality and toxic (0 or 1) of some ids.  ``redundant`` fail the
    step's filter but were gone before; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are removed documents so labelled; ``shapley``
    is what the filter removes, summed over all orders.  The number of orders is
    the factorial of the number of filters, so keep these few.
    """
    work = work_area(docs.sparkSession, work)
    rows = work.materialize(judged(docs, id_column, text_column, part_column, filters), "judged_documents")
    lists = F.concat(F.array(F.lit(ALL)), F.col("failed"))
    entries = [
        rows.select("part", F.explode(lists).alias("list"), "id"),
        later_copies(rows).select("part", F.lit(COPIES).alias("list"), "id"),
    ]
    for name, labelled in ((GOOD, F.col("quality") == 1), (TOXIC, F.col("toxic") == 1)):
        ids = F.coalesce(F.col(f"`{id_column}`").cast("bigint"), F.lit(NO_ID))
        entries.append(labels.where(labelled).select(F.lit(None).cast("string").alias("part"), F.lit(name).alias("list"), ids.alias("id")))
    postings = work.materialize(posting_lists(reduce(DataFrame.unionByName, entries)), "filter_postings")
    return interactions(count_combinations(postings), [*filters, COPIES])


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in all their orders."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return audit_filters(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
