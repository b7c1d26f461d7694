"""A Merkle manifest of a dataset, and a proof for each row of it.

The rows of each part (a language, say) are the leaves of a tree in id order.
Every run of up to eight neighbouring nodes folds into one node above, until a
part has one node, its root; the part roots fold in the same way into the root
of the dataset.  Whoever knows that root can check a row that arrived from
elsewhere with the digests beside its way up, without the other rows.

All levels are stored as one table of runs, each naming the run above it.  A
recursive query climbs from the leaves to the root.  Its rows are runs of
leaves, since up to eight leaves share all of their way but its first step; each
leaf keeps its own folded digest.

Rows with a null part form the first part.  Repeated ids are leaves of their
own, in the order of their digests.  An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.operators.ordering import sent_if_small, with_positions
from brewlens.session import WorkArea, work_area

#: Neighbouring nodes that fold into one.
RUN = 8

#: The tree over the part roots; those of the parts are "-" (null) and "=" with the part's value.
WHOLE = "*"

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = (
    "tree string, level int, run bigint, children array<string>, n bigint, digest string, "
    "up_tree string, up_level int, up_run bigint, place int"
)
LINK = ("up_tree", "up_level", "up_run", "place")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb (tree, run, up_tree, up_level, up_run, place, folded, beside) AS (
  SELECT tree, run, up_tree, up_level, up_run, place, folded, CAST('' AS BINARY) FROM {start}
  UNION ALL
  SELECT tree, run, next_tree, next_level, next_run, next_place,
         transform(folded, digest -> sha2(concat(before, digest, after), 256)), concat(beside, unhex(concat(before, after)))
  FROM (
    SELECT c.tree, c.run, c.folded, c.beside,
           r.up_tree AS next_tree, r.up_level AS next_level, r.up_run AS next_run, r.place AS next_place,
           array_join(slice(r.children, 1, c.place), '') AS before,
           array_join(slice(r.children, c.place + 2, size(r.children)), '') AS after
    FROM climb c JOIN {runs} r ON r.tree = c.up_tree AND r.level = c.up_level AND r.run = c.up_run
  )
)
SELECT tree, run, folded, beside FROM climb WHERE up_tree IS NULL
"""


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def above(nodes: DataFrame) -> Column:
    return F.floor(nodes["place"] / RUN).alias("run")


@dataclass
class Manifest:
    """``leaves`` holds runs of leaves, ``runs`` those of all nodes above, ``parts`` each part's root; ``root`` is the dataset's."""

    leaves: DataFrame
    runs: DataFrame
    parts: DataFrame
    root: str | None


def fold_levels(nodes: DataFrame, level: int, work: WorkArea) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level over ``nodes`` (tree, place, digest, n), and each tree's last node.

    ``n`` is the number of nodes that the tree has on their level.
    """
    levels, roots = [], [nodes.where("n = 1")]
    while not (left := nodes.where("n > 1")).isEmpty():
        members = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
        runs = left.groupBy("tree", "n", above(left)).agg(members.alias("children")).select(
            "tree", F.lit(level).alias("level"), "run", "children", F.ceil(F.col("n") / RUN).alias("n"),
            F.sha2(joined(F.col("children")), 256).alias("digest"),
        )
        levels.append(work.materialize(runs, "manifest_runs"))
        nodes, level = levels[-1].select("tree", F.col("run").alias("place"), "digest", "n"), level + 1
        roots.append(nodes.where("n = 1"))
    return levels, reduce(DataFrame.unionByName, roots).select("tree", "digest")


def linked(runs: DataFrame, parts: DataFrame) -> DataFrame:
    """``runs`` with the run above each, and its place there; null above the root of the dataset.

    ``parts`` has each part's place among the parts and their number.
    """
    inside, many = F.col("n") > 1, F.col("n_parts") > 1
    link = [
        F.when(inside, F.col("tree")).when(many, WHOLE),
        F.when(inside, F.col("level") + 1).when(many, 0),
        F.floor(F.when(inside, F.col("run")).when(many, F.col("part_place")) / RUN),
        (F.when(inside, F.col("run")).when(many, F.col("part_place")) % RUN).cast("int"),
    ]
    placed = runs.join(parts.select("tree", "part_place", "n_parts"), "tree", "left")
    return placed.select(*runs.columns, *(c.alias(name) for c, name in zip(link, LINK)))


def build_manifest(
    docs: DataFrame,
    id_column: str = "doc_id",
    part_column: str = "lang",
    fields: Sequence[str] = FIELDS,
    received: dict[str, str] | None = None,
    work: WorkArea | None = None,
) -> Manifest:
    """The tree over ``fields`` of all rows.

    ``received`` names, for some fields, the columns with the values that arrived
    elsewhere; their digests are kept beside the leaves, for ``prove`` to check.
    """
    work, received = work_area(docs.sparkSession, work), received or {}
    part = F.col(f"`{part_column}`").cast("string")
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), part), F.lit("-")).alias("tree"),
        F.col(f"`{id_column}`").alias("id"),
        row_digest([F.col(f"`{f}`") for f in fields]).alias("digest"),
        row_digest([F.col(f"`{received.get(f, f)}`") for f in fields]).alias("arrived"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = [F.col("id").asc_nulls_first(), F.col("digest"), F.col("arrived"), F.col("row")]
    rows = work.materialize(rows, "manifest_rows")  # sorting reads its input twice
    placed = with_positions(rows, order, partition_by=["tree"], work=work).withColumn("place", F.col("position") - 1)
    leaf = F.struct("place", "id", "digest", "arrived")
    runs = placed.groupBy("tree", above(placed)).agg(F.sort_array(F.collect_list(leaf)).alias("leaves"))
    runs = work.materialize(runs, "manifest_leaves")

    sizes = runs.groupBy("tree").agg(F.sum(F.size("leaves")).alias("n_leaves"))
    parts = with_positions(sizes, [F.col("tree")], work=work).withColumn("part_place", F.col("position") - 1)
    parts = work.materialize(parts.drop("position"), "manifest_parts")
    parts = sent_if_small(parts.withColumn("n_parts", F.lit(parts.count())), work)

    leaves = runs.join(parts.select("tree", "n_leaves"), "tree")
    own, n = F.col("leaves.digest"), F.ceil(F.col("n_leaves") / RUN)
    folded = F.when(F.col("n_leaves") == 1, own[0]).otherwise(F.sha2(joined(own), 256))
    levels, roots = fold_levels(leaves.select("tree", F.col("run").alias("place"), folded.alias("digest"), n.alias("n")), 1, work)
    parts = work.materialize(parts.join(roots.withColumnRenamed("digest", "subroot"), "tree"), "manifest_part_roots")
    tops = parts.select(F.lit(WHOLE).alias("tree"), F.col("part_place").alias("place"), F.col("subroot").alias("digest"), F.col("n_parts").alias("n"))
    top_levels, root = fold_levels(tops, 0, work)

    parts = sent_if_small(parts, work)
    stored = [*(linked(level, parts) for level in levels), *(linked(level, parts.limit(0)) for level in top_levels)]
    runs = reduce(DataFrame.unionByName, stored, docs.sparkSession.createDataFrame([], NODE))
    first = root.first()
    starts = leaves.select("tree", F.lit(0).alias("level"), "run", "leaves", n.alias("n"))
    return Manifest(linked(starts, parts), work.materialize(runs, "manifest"), parts, first and first["digest"])


def without(digests: Column, place: Column) -> Column:
    """The digests before and after a place of a run, joined."""
    return F.concat(joined(F.slice(digests, F.lit(1), place)), joined(F.slice(digests, place + 2, F.size(digests))))


def prove(manifest: Manifest, work: WorkArea | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) of each row.

    ``proof_sha256`` is the digest of all digests beside the row's way, from the
    leaf up.  ``folded_root`` is where the values that arrived lead with these.
    """
    spark = manifest.runs.sparkSession
    work = work_area(spark, work)
    own, arrived = F.col("leaves.digest"), F.col("leaves.arrived")

    def fold(digest: Column, place: Column) -> Column:
        left, right = F.slice(own, F.lit(1), place), F.slice(own, place + 2, F.size(own))
        return F.when(F.size(own) + F.col("run") == 1, digest).otherwise(F.sha2(F.concat(joined(left), digest, joined(right)), 256))

    start = manifest.leaves.select("tree", "run", *LINK, F.transform(arrived, fold).alias("folded"))
    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = work.materialize(spark.sql(CLIMB, start=start, runs=manifest.runs), "manifest_climb")
    finally:
        if limit:
            spark.conf.set(ROW_LIMIT, limit)
        else:
            spark.conf.unset(ROW_LIMIT)

    rows = manifest.leaves.select("tree", "run", "leaves").join(climbed, ["tree", "run"])
    rows = rows.select("tree", "folded", "beside", own.alias("run_digests"), F.posexplode("leaves").alias("at", "leaf"))
    rows = rows.join(manifest.parts.select("tree", "subroot"), "tree")
    proof = F.concat(without(F.col("run_digests"), F.col("at")), F.lower(F.hex("beside")))
    root, folded = F.lit(manifest.root).cast("string"), F.col("folded")[F.col("at")]
    return rows.select(
        "leaf.id", F.col("leaf.digest").alias("leaf"), "subroot", root.alias("root"), F.sha2(proof, 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == root).alias("verified"),
    )
