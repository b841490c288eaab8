"""Similarity join of documents on the word n-grams they share.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold; the
join returns the groups that links form:

1. One scan gives each document a fingerprint of its set, so that equal sets are handled once, and
   finds common shingles. All others come before them in one order, by hash.
2. Documents linked at threshold ``t`` share one of their ``n - ceil(t * n) + 1`` first shingles in
   that order. Only these are shuffled. Sets that have many of them in common with the head of a list are
   grouped; the head is the set with fewest shingles of its own, so edited copies gather around their original.
   Sets of different groups are then paired where they may meet first, unless what follows in each leaves too little to
   share (see ``_leaves_room``), and a pair joins its groups if sizes, positions and number of the shared shingles leave
   room for a link (see ``_may_be_linked``). So no linked pair is left out, and texts that merely share a passage stay apart.
3. Candidates that hang together are searched in one task. For each set, the inverted lists of its
   shingles are split as in DivideSkip: the short ones are merged to find sets that occur often enough,
   and for those the shingles of the long ones are looked up by binary search. Sets already in one group are not compared
   again. Large groups are divided, see ``candidate_search``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketworks.llm.candidate_search import Clusters, search_groups, with_components
from basketworks.llm.common import ROW, numbered, saved, text_of, use_text_batches, without_rows
from basketworks.llm.components import connected_components
from basketworks.session import run_folder
from basketworks.sources.tables import read_table

# A-Z in lower case and all white space as a space.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\v\f\r", bytes(range(97, 123)) + b" " * 5)
BASE = 0x5851F42D4C957F2D
PART_BYTES = 250_000
# Shingles count as common if this many of some COUNTED_TOGETHER shingles of a task are equal.
COMMON_DOCS = 3
COUNTED_TOGETHER = 1_000_000
MAX_COMMON = 1_000_000
# A shingle is hot if it holds more than one part in so many of all common ones.
HOT_PARTS = 5_000
# Sets are grouped before others if they share this part of their first shingles.
MUCH_SHARED = 0.4


class Shingler:
    """Shingle sets as sorted arrays of 64-bit hashes.

    A word's hash is a polynomial in a fixed odd base over random values of its bytes. Running sums over
    the text give the hashes of all its words at once.
    """

    def __init__(self, width: int):
        self.width = width
        self.value = np.random.default_rng(5).integers(1, 2 ** 63, 256).astype(np.uint64)
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.power):
            self.power, self.inverse = np.full((2, 2 * size), BASE, np.uint64)
            self.inverse[:] = pow(BASE, -1, 2 ** 64)
            self.power[0] = self.inverse[0] = 1
            self.power, self.inverse = np.cumprod(self.power), np.cumprod(self.inverse)

    def _word_hashes(self, plain: bytes) -> np.ndarray:
        codes = np.frombuffer(plain, np.uint8)
        self._grow(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.value[codes] * self.power[:len(codes)], out=sums[1:])
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = codes != 32
        edges = np.diff(inside)
        begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        return (sums[ends] - sums[begins]) * self.inverse[begins]

    def of(self, text: str | None) -> np.ndarray:
        plain = (text or "").encode("utf-8", "replace").translate(PLAIN)
        parts, start = [], 0
        while start < len(plain):
            # A very long text is hashed in parts that end between words.
            end = plain.find(b" ", start + PART_BYTES)
            end = len(plain) if end < 0 else end
            parts.append(self._word_hashes(plain[start:end]))
            start = end
        hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        if not len(hashes):
            return hashes
        width = min(self.width, len(hashes))
        count = len(hashes) - width + 1
        mixed = np.full(count, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
            mixed += hashes[k:count + k]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = np.sort(mixed ^ (mixed >> np.uint64(32)))
        return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def set_id(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


SCAN = "doc_id long, text_key long, n_shingles long, set_id binary, common array<long>, counts array<long>"


def _scan(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(width)
    names = [f.split(" ")[0] for f in SCAN.split(", ")]
    numbers = pa.list_(pa.int64())
    held: list[np.ndarray] = []
    size = 0

    def repeated() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held) if held else np.zeros(0, np.uint64), return_counts=True)
        often = counts >= COMMON_DOCS
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64())] * 3 + [pa.nulls(1, pa.binary()), pa.array([values[often].view(np.int64)], numbers),
                                             pa.array([counts[often]], numbers)], names)
    for batch in batches:
        sizes, ids = [], []
        for text in batch.column(2):
            shingles = shingler.of(text.as_py())
            sizes.append(len(shingles))
            ids.append(set_id(shingles) if len(shingles) else None)
            held.append(shingles)
            size += len(shingles)
            if size > COUNTED_TOGETHER:
                yield repeated()
                held, size = [], 0
        none = pa.nulls(len(sizes), numbers)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                          pa.array(ids, pa.binary()), none, none], names)
    yield repeated()


def needed(size: int, percent: int) -> int:
    """Shingles that a set must share with any set it is linked to."""
    return -(-percent * size // 100)


def _first_shingles(batches: Iterator[pa.RecordBatch], width: int, percent: int, common: np.ndarray,
                    counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """First shingles of each set, and as ``end`` the rank of the last of them in the order that all sets share."""
    shingler = Shingler(width)
    seen: set[bytes] = set()
    rank = np.empty(len(common), np.int64)
    rank[np.lexsort((common, counts))] = np.arange(len(common)) + 2 ** 62
    for batch in batches:
        keys, sizes, ends, lists = [], [], [], []
        for text in batch.column(0):
            shingles = shingler.of(text.as_py())
            name = set_id(shingles)
            # A task sends equal sets once.
            if not len(shingles) or name in seen:
                continue
            seen.add(name)
            first = len(shingles) - needed(len(shingles), percent) + 1
            place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
            often = np.flatnonzero(common[place] == shingles)
            rare = np.delete(shingles, often)[:first]
            if len(rare) < first:
                by_count = often[np.argsort(rank[place[often]])][:first - len(rare)]
                rare = np.concatenate([rare, shingles[by_count]])
                ends.append(int(rank[place[by_count[-1]]]))
            else:
                ends.append(int(rare[-1]) >> 2)
            keys.append(name)
            sizes.append(len(shingles))
            lists.append(rare.view(np.int64))
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(sizes, pa.int32()), pa.array(ends, pa.int64()),
                 pa.array(lists, pa.list_(pa.int64()))], ["set_id", "size", "end", "shingles"])


def linked_sets(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None,
                visiting: np.ndarray | None = None) -> np.ndarray:
    """Cluster of every set; sets are in one cluster when a chain of links joins them.

    Sets of one ``known`` cluster are not compared. With ``visiting``, only visitors are compared with residents.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    side = None if visiting is None else visiting[order]
    owner = np.repeat(np.arange(len(order), dtype=np.int32), sizes)
    _, token, frequency = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True,
                                    return_counts=True)
    token = token.astype(np.int32)
    # Inverted lists, one after the other: the sets of each shingle, from small to large.
    lists = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(frequency)
    begins = ends - frequency
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    clusters = Clusters(np.arange(len(order)) if known is None else known[order])
    for q in range(1, len(order)):
        least = needed(int(sizes[q]), percent)
        first = int(np.searchsorted(sizes, least))
        own = token[offsets[q]:offsets[q + 1]]
        own = own[frequency[own] > 1]
        if first >= q or len(own) < least:
            continue
        own = own[np.argsort(frequency[own], kind="stable")]
        longest = int(frequency[own[-1]])
        skipped = min(least - 1, int(least / (0.1 * math.log2(longest + 1) + 1)))
        short, long = own[:len(own) - skipped], own[len(own) - skipped:]
        merged = np.concatenate([lists[begins[t]:ends[t]] for t in short])
        hits = np.bincount(merged[(merged >= first) & (merged < q)], minlength=q)
        found = np.flatnonzero(hits >= least - skipped)
        if side is not None:
            found = found[side[found] != side[q]]
        while len(found := found[clusters.of[found] != clusters.of[q]]):
            other = found[-1]
            found = found[:-1]
            shared = int(hits[other]) + _held(token[offsets[other]:offsets[other + 1]], long)
            if 100 * shared >= percent * (int(sizes[q]) + int(sizes[other]) - shared):
                clusters.join(q, other)
    result = np.empty(len(order), np.int64)
    result[order] = clusters.of
    return result


def _held(tokens: np.ndarray, wanted: np.ndarray) -> int:
    """How many of the wanted shingles a set has, by binary search."""
    place = np.minimum(tokens.searchsorted(wanted), len(tokens) - 1)
    return int((tokens[place] == wanted).sum())


def _least_shared(percent: int, size_a: str, size_b: str) -> Column:
    """Shingles that two sets of these sizes must share to be linked."""
    return F.ceil(percent * (F.col(size_a) + F.col(size_b)) / F.lit(100 + percent))


def _leaves_room(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be linked if the shingle that they are joined on is the first one they share.

    Then neither has more to share than this shingle and those after it, ``rest``. ``known`` leaves out first shingles that no
    other group has. The other set could only have them behind its own first ones, so ``known`` counts for the set whose
    first shingles end earlier.
    """
    least = _least_shared(percent, "a.size", "b.size")
    in_a = F.when(F.col("a.end") <= F.col("b.end"), F.col("a.known")).otherwise(F.col("a.rest"))
    in_b = F.when(F.col("b.end") <= F.col("a.end"), F.col("b.known")).otherwise(F.col("b.rest"))
    return (in_a >= least) & (in_b >= least)


def _may_be_linked(percent: int) -> Column:
    """Whether two sets can be linked, from their sizes ``size_a, size_b`` and the first shingles that they share.

    ``n`` is their number, and ``first_a`` and ``last_a`` are the places of the first and last one in set a. Both sets have their
    shingles in the same order, so what else they share comes later in both.
    """
    least = _least_shared(percent, "size_a", "size_b")
    after_first = F.least(F.col("size_a") - F.col("first_a"), F.col("size_b") - F.col("first_b"))
    after_last = F.least(F.col("size_a") - F.col("last_a"), F.col("size_b") - F.col("last_b"))
    # The first shingles of one of the sets are all known to be shared or not; as many as ``needed`` less one follow.
    unseen = F.ceil(percent * F.greatest("size_a", "size_b") / F.lit(100)) - 1
    return (1 + after_first >= least) & (F.col("n") + F.least(after_last, unseen) >= least)


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs ``key_a, key_b`` of the sets in structs ``a`` and ``b``, which may come in any order."""
    return rows.select(F.least("a.key", "b.key").alias("key_a"), F.greatest("a.key", "b.key").alias("key_b")).distinct()


def _with_shared(pairs: DataFrame, listed: DataFrame) -> DataFrame:
    """``pairs`` with what ``_may_be_linked`` reads, from the first shingles of each set in ``listed``."""
    keys = pairs.select(F.explode(F.array("key_a", "key_b")).alias("key")).distinct()
    sets = listed.join(keys, "key").groupBy("key").agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "shingle"))).alias("first"))
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("key").alias(f"key_{side}"), F.col("size").alias(f"size_{side}"),
                                       F.col("first").alias(f"list_{side}")), f"key_{side}")
    # Shared shingles are in the order of both sets.
    pairs = pairs.withColumn("shared", F.array_intersect("list_a.shingle", "list_b.shingle")).where(F.size("shared") > 0)

    def place(side: str, at: int) -> Column:
        index = F.array_position(f"list_{side}.shingle", F.element_at("shared", at)).cast("int")
        return F.element_at(f"list_{side}.place", index)
    return pairs.select("key_a", "key_b", "size_a", "size_b", F.size("shared").alias("n"),
                        *[place(side, 1).alias(f"first_{side}") for side in "ab"],
                        *[place(side, -1).alias(f"last_{side}") for side in "ab"])


def _candidate_groups(source: DataFrame, scan: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """Sets that may be linked to another, and how they hang together: ``node, component``, where a node is a hash of a
    set's fingerprint."""
    counted = scan.where("common IS NOT NULL").select(F.explode(F.arrays_zip("common", "counts")).alias("s"))
    # The limit decides which shingles come last, not which sets are found.
    often = (counted.groupBy(F.col("s.common").alias("shingle")).agg(F.sum("s.counts").alias("n"))
             .orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toPandas())
    common = often.shingle.to_numpy(np.int64).view(np.uint64)
    sort = np.argsort(common)
    # A list that is never empty saves a case.
    common = np.append(common[sort], np.uint64(2 ** 64 - 1))
    counts = np.append(often.n.to_numpy(np.int64)[sort], 0)
    lists = (source.select("text").mapInArrow(lambda b: _first_shingles(b, width, percent, common, counts),
                                              "set_id binary, size int, end long, shingles array<long>")
             .select(F.xxhash64("set_id").alias("key"), "size", "end", F.posexplode("shingles").alias("place", "shingle"))
             .withColumn("place", F.col("place") + 1))
    # Most rows are dropped once they are shuffled, so only the last one of a set carries its end.
    first = F.floor((100 - percent) * F.col("size") / F.lit(100)) + 1
    lists = lists.withColumn("end", F.when(F.col("place") == first, F.col("end")))
    # The list of a shingle that very many sets have is looked at in parts. A set in it is taken to meet others.
    hot = often.shingle[often.n * HOT_PARTS > often.n.sum()].tolist()
    heavy = source.sparkSession.createDataFrame([(h,) for h in hot], "shingle long").withColumn("hot", F.lit(True))
    marked = lists.join(F.broadcast(heavy), "shingle", "left").withColumn("part", F.when(F.col("hot"), F.pmod("key", F.lit(64))))
    by_key = Window.partitionBy("shingle", "part").orderBy("key")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Several tasks may have sent the same set.
    again = F.coalesce(F.lag("key").over(by_key) == F.col("key"), F.lit(False))
    other = F.coalesce("hot", F.first("key").over(whole) != F.last("key").over(whole))
    of_set = Window.partitionBy("key")
    met = saved(marked.withColumns({"other": other, "again": again}).where(~F.col("again") & (F.col("other") | F.col("end").isNotNull())).select(
        "shingle", "key", "size", "place", "other", F.max("end").over(of_set).alias("end"),
        (first - F.count_if("other").over(of_set)).alias("own")).where("other").drop("other"), f"{folder}/met")
    # Every set of a list is tied to a head of about its size, so a list has fewer edges than sets. A head is tied to that of
    # the next smaller sizes, as a group of copies may have both.
    scale = F.floor(F.log2("size")).alias("scale")
    heads = met.groupBy("shingle", scale).agg(F.min(F.struct("own", "key", "size")).alias("head"))
    smaller = F.lag("head").over(Window.partitionBy("shingle").orderBy("scale"))
    ties = (met.select("shingle", "key", "size", scale).join(heads, ["shingle", "scale"])
            .unionByName(heads.select("shingle", "scale", "head.key", "head.size", smaller.alias("head"))))
    tied = (ties.where(f"key != head.key AND 100 * least(size, head.size) >= {percent} * greatest(size, head.size)")
            .groupBy(F.col("key").alias("a"), F.col("head.key").alias("b")).agg(
                F.count(F.lit(1)).alias("n"), F.min(F.least("size", "head.size")).alias("size")))
    groups = connected_components(tied.where(F.col("n") >= MUCH_SHARED * first).select("a", "b"), f"{folder}/tied")

    # Sets of different groups are paired. One of a pair is outside the group that has most sets of the list.
    placed = saved(met.join(groups.withColumnRenamed("node", "key"), "key", "left")
                   .withColumn("group", F.coalesce("component", "key")).drop("component", "own"), f"{folder}/placed")
    mixed = (placed.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
             .agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    # Later first shingles that other groups have, too, and all behind the first ones.
    known = F.count(F.lit(1)).over(of_set) - F.row_number().over(of_set.orderBy("place")) + 1 + F.col("size") - first
    listed = saved(placed.join(mixed.drop("groups"), "shingle").withColumn("known", known)
                   .withColumn("rest", F.col("size") - F.col("place") + 1), f"{folder}/mixed")
    a, b = (listed.select("shingle", F.struct("key", "size", "end", "known", "rest").alias(side), F.col("group").alias(f"group_{side}"), "main")
            for side in "ab")
    shared = (a.where("group_a != main").drop("main").join(b, "shingle")
              .where("group_a != group_b AND (group_b = main OR a.key < b.key)")
              .where(f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)").where(_leaves_room(percent)))
    met_first = saved(_pairs(shared), f"{folder}/pairs")
    pairs = _with_shared(met_first, listed).where(_may_be_linked(percent)).select("key_a", "key_b")
    return connected_components(pairs.union(groups).toDF("a", "b"), folder)


def _search(source: DataFrame, rows: DataFrame, candidates: DataFrame, width: int, percent: int,
            folder: str) -> DataFrame:
    """``set_id, root`` for every set that is linked to another."""
    # One text stands for all rows with the same set.
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"))
    chosen = (sets.withColumn("node", F.xxhash64("set_id")).join(candidates, "node")
              .select("component", "set_id", "text_key", "n_shingles"))

    def search(texts: pd.Series, known: np.ndarray, visiting: np.ndarray | None) -> tuple[list[bytes], np.ndarray]:
        shingler = Shingler(width)
        found = [shingler.of(text) for text in texts]
        return [set_id(s) for s in found], linked_sets(found, percent, known, visiting)
    return search_groups(source, chosen, search, folder)


def ngram_groups(docs: DataFrame, width: int = 5, percent: int = 75, id_column: str = "doc_id",
                 text_column: str = "text", exact: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Words are runs without white space, A-Z lower-cased. A text with fewer than ``width`` words has
    one shingle, all its words; a NULL text or one without words has none and stands alone.
    ``component_id`` is the smallest id that links reach, NULLs aside. Repeated rows are linked like
    other copies; other columns are not read; no rows give no rows. No linked pair is left out,
    with or without ``exact``, which stays for callers that name it.
    """
    use_text_batches(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "ngram_join")
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    scan = saved(source.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
                 .mapInArrow(lambda b: _scan(b, width), SCAN), f"{folder}/scan")
    rows = scan.where("n_shingles IS NOT NULL").select("doc_id", "text_key", "n_shingles", "set_id")
    candidates = _candidate_groups(source, scan, width, percent, folder)
    links = _search(source, rows, candidates, width, percent, folder)
    return with_components(rows.select("doc_id", "n_shingles", "set_id"), links, folder)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of linked documents, with all their columns.

    The row that comes first stays. Texts without words are linked with nothing and stay.
    """
    rows = numbered(docs, "ngram_join")
    groups = ngram_groups(rows, width, percent, id_column=ROW)
    return without_rows(rows, groups.where("doc_id != component_id").select(F.col("doc_id").alias(ROW)))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group it belongs to."""
    return ngram_groups(read_table(spark, data_dir, "documents"))
