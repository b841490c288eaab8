"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.llm.common import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links each node's neighbours to the smallest of them: the larger ones, or the smaller ones.

    A node's least neighbour is an aggregate that is joined back, so a node with very many neighbours
    never has them in one place.
    """
    ends = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    near = ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else ends
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = near.join(least, "u")
    if large:
        linked = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.where("a != b")


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, any ordered type).

    A component is named by its smallest node. Rounds of large-star and small-star steps turn every
    component into a star around that node; each round is written under ``folder``, so lineage does
    not grow. Edges with a NULL end are left out.
    """
    current = saved(edges.where("a != b").select("a", "b").distinct(), f"{folder}/edges-0")
    mark, number = None, 0
    while True:
        size = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if size == mark or size[0] == 0:
            break
        mark, number = size, number + 1
        current = saved(_star(_star(current, large=True), large=False).distinct(), f"{folder}/edges-{number}")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
