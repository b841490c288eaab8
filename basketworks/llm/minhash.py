"""Near duplicates by joining MinHash signatures on the coordinates in which they agree.

Each coordinate of a signature is the least value of a random hash over a document's word shingles, so two
documents agree in a coordinate with a chance equal to their Jaccard similarity.

1. Equal shingle sets are one set. Each set is posted under every pair of coordinate and value.
2. Sets that reach the similarity agree in at least ``least_matches`` coordinates (the chance to miss a pair is below
   one in a billion). So values that only one set has drop out, and so do sets with too few others. What is left
   is ordered from rare to frequent, and only the first values of a set, one of which two linked sets must share,
   bring candidates together. Frequent values, such as those of a passage that many documents quote, stay out of it.
3. Candidates that hang together are searched by merging the short lists of first values; the longer ones are skipped
   and settled by comparing signatures. Pairs with enough matches are confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.llm.candidate_search import Clusters, search_groups, with_components
from basketworks.llm.common import join_counted, saved, text_of, use_text_batches
from basketworks.llm.components import connected_components
from basketworks.llm.ngram_join import Shingler, needed, set_id
from basketworks.session import run_folder
from basketworks.sources.tables import read_table

COORDINATES = 48
MISSED = 1e-9
# Shingles that are hashed for all coordinates at once.
TOGETHER = 20_000
SCAN = "doc_id long, text_key long, n_shingles long, set_id binary, signature array<long>"


def least_matches(coordinates: int, percent: int) -> int:
    """Coordinates in which two sets of that similarity agree at least, but for a chance of ``MISSED``."""
    share, chance = percent / 100, 0.0
    for matches in range(coordinates + 1):
        chance += math.comb(coordinates, matches) * share ** matches * (1 - share) ** (coordinates - matches)
        if chance > MISSED:
            return max(1, matches)
    return coordinates


class Signer:
    def __init__(self, coordinates: int):
        draw = np.random.default_rng(12)
        self.factor = draw.integers(0, 2 ** 63, (coordinates, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        self.mask = draw.integers(0, 2 ** 63, (coordinates, 1)).astype(np.uint64)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factor), 2 ** 64 - 1, np.uint64)
        for start in range(0, len(shingles), TOGETHER):
            values = (shingles[start:start + TOGETHER] ^ self.mask) * self.factor
            np.minimum(least, values.min(axis=1), out=least)
        return least


def _scan(batches: Iterator[pa.RecordBatch], width: int, coordinates: int) -> Iterator[pa.RecordBatch]:
    shingler, signer = Shingler(width), Signer(coordinates)
    names = [f.split(" ")[0] for f in SCAN.split(", ")]
    seen: set[bytes] = set()
    for batch in batches:
        sizes, ids, signatures = [], [], []
        for text in batch.column(2):
            shingles = shingler.of(text.as_py())
            name = set_id(shingles) if len(shingles) else None
            # A task signs equal sets once.
            new = name is not None and name not in seen
            if new:
                seen.add(name)
            sizes.append(len(shingles))
            ids.append(name)
            signatures.append(signer.of(shingles).view(np.int64) if new else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                                          pa.array(signatures, pa.list_(pa.int64()))], names)


def linked_signatures(sets: list[np.ndarray], signer: Signer, percent: int, least: int, known: np.ndarray,
                      visiting: np.ndarray | None) -> np.ndarray:
    """Cluster of every set, where linked sets are in one."""
    signatures = np.array([signer.of(s) for s in sets])
    coordinates = signatures.shape[1]
    _, value, times = np.unique(signatures, return_inverse=True, return_counts=True)
    value = value.reshape(signatures.shape)
    # Everyone's first values, from rare to frequent, and the sets that have them.
    first = np.take_along_axis(value, np.lexsort((value, times[value]))[:, :coordinates - least + 1], axis=1)
    posted = np.argsort(first, axis=None, kind="stable")
    ends = np.cumsum(np.bincount(first.ravel(), minlength=len(times)))
    owners = posted // first.shape[1]
    clusters = Clusters(known)
    sizes = np.array([len(s) for s in sets])
    for q in range(1, len(sets)):
        lists = [owners[(ends[v - 1] if v else 0):ends[v]] for v in first[q]]
        found = np.unique(np.concatenate([one[:one.searchsorted(q)] for one in lists]))
        found = found[clusters.of[found] != clusters.of[q]]
        if visiting is not None:
            found = found[visiting[found] != visiting[q]]
        matches = (value[found] == value[q]).sum(axis=1)
        found = found[np.argsort(matches, kind="stable")][np.sort(matches) >= least]
        while len(found := found[clusters.of[found] != clusters.of[q]]):
            other, found = int(found[-1]), found[:-1]
            if min(sizes[q], sizes[other]) < needed(int(max(sizes[q], sizes[other])), percent):
                continue
            shared = len(np.intersect1d(sets[q], sets[other], assume_unique=True))
            if 100 * shared >= percent * (sizes[q] + sizes[other] - shared):
                clusters.join(q, other)
    return clusters.of


def _candidates(sets: DataFrame, coordinates: int, least: int, folder: str) -> DataFrame:
    """Sets that may be linked to others, and how they hang together: ``node, component``."""
    posts = sets.select("key", F.explode("signature").alias("value"))
    shared = saved(posts.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{folder}/shared")
    met = join_counted(posts, shared, "value", "n").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("met"))
    # Values of one set alone would come first in the order, so fewer of the others count.
    first = F.slice("met", 1, F.size("met") - least + 1)
    lists = saved(met.where(F.size("met") >= least).select("key", F.explode(first.getField("value")).alias("value")), f"{folder}/first")
    heads = saved(lists.groupBy("value").agg(F.min("key").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1"), f"{folder}/heads")
    edges = join_counted(lists, heads, "value", "n").select(F.col("key").alias("a"), F.col("head").alias("b"))
    return connected_components(edges, f"{folder}/candidates")


def minhash_groups(docs: DataFrame, width: int = 5, percent: int = 85, coordinates: int = COORDINATES,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs without white space, A-Z lower-cased. A text with fewer than ``width`` words has one shingle, all
    its words; a NULL text or one without words has none and stands alone. ``component_id`` is the smallest id that
    links reach, NULLs aside, and the document of that id is ``kept``; where ids repeat, all their rows are. Other
    columns are not read; no rows give no rows.
    """
    use_text_batches(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "minhash")
    least = least_matches(coordinates, percent)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    scan = saved(source.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
                 .mapInArrow(lambda b: _scan(b, width, coordinates), SCAN), f"{folder}/scan")
    # One text stands for all rows with the same set.
    sets = saved(scan.where("signature IS NOT NULL").groupBy("set_id").agg(
        F.first(F.struct("text_key", "n_shingles", "signature")).alias("s")).select(F.xxhash64("set_id").alias("key"), "set_id", "s.*"),
        f"{folder}/sets")
    groups = _candidates(sets, coordinates, least, folder)
    chosen = sets.drop("signature").join(groups, F.col("key") == F.col("node")).select("component", "set_id", "text_key", "n_shingles")

    def search(texts: pd.Series, known: np.ndarray, visiting: np.ndarray | None) -> tuple[list[bytes], np.ndarray]:
        shingler = Shingler(width)
        found = [shingler.of(text) for text in texts]
        return [set_id(s) for s in found], linked_signatures(found, Signer(coordinates), percent, least, known, visiting)
    links = search_groups(source, chosen, search, folder)
    return (with_components(scan.select("doc_id", "n_shingles", "set_id"), links, folder)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return minhash_groups(read_table(spark, data_dir, "documents"))
