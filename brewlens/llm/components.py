"""Connected components of a link table, as joins and groupings with written rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.session import WorkArea


def connected_components(links: DataFrame, work: WorkArea) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); a component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are.  Links
    never grow in number, each round is written to the shared folder, and no
    group is ever gathered in one place.
    """
    links = work.materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select(F.greatest("b", "least").alias("a"), F.col("least").alias("b"))
        links = work.materialize(
            smaller.where("a != b").unionByName(smallest.toDF("a", "b")).distinct(), "links"
        )
    pairs = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.unionByName(roots)
