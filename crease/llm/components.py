"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point nodes at the smallest node seen from each centre; every link holds (u, v) with u > v.

    ``larger``: every node hands its smallest neighbour to its larger ones.
    Otherwise to its smaller ones and itself.  The smallest neighbour is an
    aggregate, so a hub costs one small row per task, and the join that hands
    it on can be split where a hub is hot.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else links
    smallest = both.groupBy(F.col("u").alias("c")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
    reached = both.join(smallest, F.col("u") == F.col("c"))
    if larger:
        moved = reached.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = reached.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select(F.col("c").alias("u"), F.col("m").alias("v")))
    return moved.where(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (u, v); the component is its smallest node.

    Nodes are numbers; a link of a node to itself or with a null end is
    ignored.  Each round is checkpointed, and the rounds, a logarithm of the
    longest path, end when a round changes nothing.
    """
    links = materialize(
        links.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    seen = None
    while True:
        links = materialize(_stars(_stars(links, larger=True), larger=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
