"""Searching groups of candidate texts for linked pairs, where a group may be too large for one task.

A group above ``BLOCK_SHINGLES`` is dealt to blocks. A few of its texts, the pivots, are in all blocks, so the parts
of a large cluster that the blocks find are joined through them. After that, only texts outside the group's
largest cluster visit the other blocks, and are compared there with texts of other clusters. So every pair
that may still change the clusters is looked at, and a large cluster of near copies is never compared with itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworks.llm.common import MAX_ROW_BYTES, join_counted, saved
from basketworks.llm.components import connected_components
from basketworks.operators.joins import broadcast_if_small

BLOCK_SHINGLES = 1_000_000
PIVOTS = 32


class Clusters:
    """Clusters of numbered sets that are merged as links are found."""

    def __init__(self, of: np.ndarray):
        self.of = np.unique(of, return_inverse=True)[1]
        self.members: dict[int, list[int]] = {}
        for number, cluster in enumerate(self.of.tolist()):
            self.members.setdefault(cluster, []).append(number)

    def join(self, a: int, b: int) -> None:
        small, large = sorted((int(self.of[a]), int(self.of[b])), key=lambda c: len(self.members[c]))
        self.of[self.members[small]] = large
        self.members[large] += self.members.pop(small)


# Names and clusters of texts, given clusters known before and which texts are visitors. Only pairs of
# different clusters, and only pairs of a visitor and a resident if there are visitors, need to be compared.
Search = Callable[[pd.Series, np.ndarray, np.ndarray | None], tuple[list[bytes], np.ndarray]]


def _texts(source: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the text of each ``text_key``, once for each row however many copies the text has."""
    side = broadcast_if_small(rows, max_rows=1_000_000, max_bytes=MAX_ROW_BYTES)
    return (source.select(F.xxhash64("text").alias("text_key"), "text").join(side, "text_key")
            .groupBy(*rows.columns).agg(F.first("text").alias("text")))


def _searched(rows: DataFrame, search: Search) -> DataFrame:
    def of_block(block: pd.DataFrame) -> pd.DataFrame:
        visiting = block.visiting.to_numpy(bool)
        # Where clusters are known, only visitors bring anything new.
        if visiting.all() or block.cluster.notna().all() and not visiting.any():
            return pd.DataFrame({"a": [], "b": []})
        known = pd.factorize(block.cluster.where(block.cluster.notna(), block.text_key.astype(str)))[0]
        names, clusters = search(block.text, known, visiting if visiting.any() else None)
        table = pd.DataFrame({"a": names, "cluster": clusters})
        table["b"] = table.groupby("cluster")["a"].transform("min")
        return table.loc[table.a != table.b, ["a", "b"]]
    return rows.groupBy("component", "block", "party").applyInPandas(of_block, "a binary, b binary")


def search_groups(source: DataFrame, chosen: DataFrame, search: Search, folder: str,
                  block_shingles: int | None = None) -> DataFrame:
    """``set_id, root`` for every set that is linked to another one of its group.

    ``chosen`` has ``component, set_id, text_key, n_shingles`` for every distinct set, ``source`` the texts. A
    link is kept as an edge to the smallest set of its cluster.
    """
    sizes = chosen.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles or BLOCK_SHINGLES)).cast("int").alias("blocks"))
    chosen = saved(chosen.join(sizes, "component"), f"{folder}/chosen")
    own = F.pmod(F.xxhash64("text_key", F.lit(1)), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    large = chosen.where("blocks > 1")
    single = not large.limit(1).count()
    none = F.lit(None).cast("string").alias("cluster")

    order = Window.partitionBy("component").orderBy(F.xxhash64("text_key"))
    placed = chosen.select("component", "text_key", own.alias("block"))
    if not single:
        pivots = large.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= PIVOTS)
        placed = placed.unionByName(pivots.select("component", "text_key", every.alias("block"))).distinct()
    rows = _texts(source, placed).select("*", none, F.lit(0).alias("party"), F.lit(False).alias("visiting"))
    links = _searched(rows, search)
    if single:
        return links.toDF("set_id", "root")

    links = saved(links, f"{folder}/first_links")
    clusters = connected_components(links, f"{folder}/first").select(F.col("node").alias("set_id"), F.col("component").alias("_root"))
    known = saved(large.join(clusters, "set_id", "left").withColumn("cluster", F.hex(F.coalesce("_root", "set_id"))).drop("_root"),
                  f"{folder}/known")
    largest = (known.groupBy("component", "cluster").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("component").agg(F.max_by("cluster", F.struct("n", "cluster")).alias("largest")))
    strays = saved(known.join(largest, "component").where("cluster != largest").drop("largest"), f"{folder}/strays")
    # Visitors come in parties, so that a task never has more than two blocks of texts.
    parties = strays.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_shingles or BLOCK_SHINGLES)).cast("int").alias("parties"))
    party = F.pmod(F.xxhash64("text_key", F.lit(2)), F.col("parties")).cast("int")
    hosted = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    visits = (strays.join(parties, "component").select("component", "text_key", "cluster", party.alias("party"), "blocks")
              .select("component", "text_key", "cluster", "party", every.alias("block"), F.lit(True).alias("visiting")))
    homes = known.join(parties, "component").select("component", "text_key", "cluster", hosted.alias("party"), own.alias("block"),
                                                    F.lit(False).alias("visiting"))
    later = _searched(_texts(source, homes.unionByName(visits)), search)
    joined = connected_components(links.unionByName(later), f"{folder}/links")
    return joined.where("node != component").toDF("set_id", "root")


def with_components(rows: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_shingles, component_id``: each document with the smallest id that links reach.

    ``rows`` has ``doc_id, n_shingles, set_id``, and ``links`` the root of each linked set. Very many documents may have
    the same set or root.
    """
    copies = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    roots = saved(links.join(copies, "set_id"), f"{folder}/roots")
    named = saved(join_counted(rows, roots, "set_id", "n", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")), f"{folder}/named")
    several = (named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
               .where("n > 1"))
    return join_counted(named, saved(several, f"{folder}/several"), "root", "n", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
