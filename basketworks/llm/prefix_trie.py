"""The trie of conversation prefixes: which openings conversations share, and what rendering them once saves.

A node is a sequence of turns with which at least one conversation starts; the root has no turns.

1. Every conversation is read in order once and gives each of its prefixes a digest chained from the one before.
2. A count-min sketch counts the digests. It never counts too low, so a prefix that it counts once belongs to
   one conversation alone, and so do all longer ones. Such tails are nodes as they stand, without a shuffle.
3. Only the other prefixes are grouped by digest. A few of them may turn out to be single after all, which
   costs time but changes nothing. Sums over subtrees add what each conversation contributes to its prefixes.

The sketch has at most ``MAX_COUNTERS`` counters per row. A corpus with far more prefixes than that has
fewer tails recognised and more prefixes grouped; the result is the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.llm.common import join_counted, saved
from basketworks.session import run_folder

ROOT = bytes(16)
PREFIXES = "conv_id long, depth int, node binary, parent binary, chars long, is_end boolean"
# Counters per row of the sketch, and how many of them travel together.
MAX_COUNTERS, SLICE = 2 ** 26, 2 ** 16
# How a prefix is treated: the second and later prefixes of a tail, its first one, or grouped by digest.
IN_TAIL, TAIL_TOP, GROUPED = 0, 1, 2
# Conversations listed together while the ends of a node are put in order.
IDS_PER_PIECE = 10_000


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of conversations whose turns come in order, one conversation after the other."""
    names = [f.split(" ")[0] for f in PREFIXES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    last: tuple | None = None
    for batch in batches:
        rows = []
        for conv, role, text in zip(*batch.columns):
            conv, role, text = conv.as_py(), role.as_py().encode("utf-8", "replace"), text.as_py()
            if last is None or conv != last[0]:
                if last:
                    rows.append((*last, True))
                last = (conv, 0, ROOT, ROOT, 0)
            rows.append((*last, False))
            turn = last[2] + len(role).to_bytes(8, "little") + role + text.encode("utf-8", "replace")
            last = (conv, last[1] + 1, hashlib.blake2b(turn, digest_size=16).digest(), last[2], len(text))
        if rows:
            yield batch_of(rows)
    if last:
        yield batch_of([(*last, True)])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and prefix, the empty one included."""
    ordered = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "turn")
    found = (ordered.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
             .select("conv_id", "role", "text").mapInArrow(_chain, PREFIXES))
    if conversations is None:
        return found
    silent = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
              .join(ordered.select("conv_id").distinct(), "conv_id", "left_anti"))
    return found.unionByName(silent.select("conv_id", F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(ROOT).alias("parent"),
                                           F.lit(0).cast("long").alias("chars"), F.lit(True).alias("is_end")))


def _counters(nodes: pa.Array, width: int) -> np.ndarray:
    """The two counters of every digest."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), "<u8").reshape(-1, 2)
    return (halves % np.uint64(width)).astype(np.int64) + np.array([0, width])


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """This task's counts, up to 2, in slices."""
    counts = np.zeros(2 * width, np.uint8)
    for batch in batches:
        place, times = np.unique(_counters(batch.column(0), width), return_counts=True)
        counts[place] = np.minimum(counts[place] + times, 2)
    parts = counts.reshape(-1, min(SLICE, width))
    for k in np.flatnonzero(parts.any(axis=1)):
        yield pa.RecordBatch.from_arrays([pa.array([int(k)], pa.int32()), pa.array([zlib.compress(parts[k].tobytes(), 1)])],
                                         ["slice", "counts"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up slices that come in order, and keeps one bit per counter: whether it is above 1."""
    now, total = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(total > 1).tobytes()])],
                                          ["slice", "counts"])
    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
            if number != now:
                if now is not None:
                    yield done()
                now, total = number, counts
            else:
                total = np.minimum(total + counts, 2)
    if now is not None:
        yield done()


def repeated_counters(prefixes: DataFrame, max_counters: int = MAX_COUNTERS) -> np.ndarray:
    """The count-min sketch of all digests, as one bit per counter that tells if it is above 1."""
    width, wanted = 1024, min(max_counters, 8 * prefixes.count())
    while width < wanted:
        width *= 2
    slices = (prefixes.select("node").mapInArrow(lambda b: _sketch(b, width), "slice int, counts binary")
              .repartition("slice").sortWithinPartitions("slice").mapInArrow(_merged, "slice int, counts binary"))
    bits = np.zeros((2 * width // min(SLICE, width), min(SLICE, width) // 8), np.uint8)
    for number, packed in slices.collect():
        bits[number] = np.frombuffer(packed, np.uint8)
    return bits.reshape(2, -1)


def _screened(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    width = bits.shape[1] * 8
    flat = bits.reshape(-1)

    def maybe_shared(nodes: pa.Array) -> np.ndarray:
        place = _counters(nodes, width)
        return (flat[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).all(axis=1)
    for batch in batches:
        own, above = maybe_shared(batch.column("node")), maybe_shared(batch.column("parent"))
        treated = np.where(~above, IN_TAIL, np.where(own, GROUPED, TAIL_TOP)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(treated)], [*batch.schema.names, "treated"])


def _grouped_nodes(rows: DataFrame, folder: str) -> DataFrame:
    """Nodes of the prefixes that may be shared, and of the tails' first prefixes."""
    grouped = rows.where(F.col("treated") == GROUPED).drop("treated", "parent")
    members = saved(grouped.groupBy("node").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first"),
        F.count_if("is_end").alias("n_ends")), f"{folder}/members")
    single = [F.lit(1).cast("long").alias("n_convs"), F.col("conv_id").alias("first"), F.col("is_end").cast("long").alias("n_ends")]
    tops = rows.where(F.col("treated") == TAIL_TOP).drop("treated", "parent").select("*", *single)
    known = join_counted(grouped, members, "node", "n_convs").unionByName(tops)

    # The smallest member of a node speaks for it, and is the smallest of all longer prefixes of its own.
    speaks = F.col("first") == F.col("conv_id")
    path = Window.partitionBy("conv_id").orderBy("depth")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    whole = Window.partitionBy("conv_id")
    next_to = F.lag("depth").over(path) == F.col("depth") - 1
    has_next = F.lead("depth").over(path) == F.col("depth") + 1
    # A neighbour that is not among these rows is in a tail of the conversation's own.
    parent = F.when(F.col("depth") > 0, F.when(next_to, F.lag("first").over(path)).otherwise(F.col("conv_id")))
    child = F.when(has_next, F.lead("first").over(path) == F.col("conv_id")).otherwise(~F.col("is_end"))
    own_leaf = F.max(F.when(F.col("is_end"), speaks & (F.col("n_ends") == F.col("n_convs")))).over(whole)
    saving = F.when(speaks, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    each = known.select("node", "depth", "n_convs", "first", "n_ends", parent.alias("above"), child.cast("long").alias("child"),
                        F.coalesce(own_leaf, F.lit(True)).cast("long").alias("leaf"), F.sum(saving).over(below).alias("saved"))
    return each.groupBy("node").agg(
        F.min("first").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), F.min("n_ends").alias("n_ends"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                max_counters: int = MAX_COUNTERS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at them.

    ``turns`` has ``conv_id, turn, role, text``. Turns are in order of ``turn``, NULL first, then of role and text,
    so repeated rows are turns of their own; a NULL role or text is empty and rows without ``conv_id`` are
    left out. ``conversations`` may name further ones by ``conv_id``, which have no turns. Other columns are
    not read, and no rows give no nodes.

    The nodes have ``node`` (a digest), ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters not rendered again anywhere below) and
    ``n_ends``. The second table has ``node, conv_id`` for the ends of nodes with several conversations; a node
    with a single one ends with it if it has no children.
    """
    folder = run_folder(turns.sparkSession, "prefix_trie")
    prefixes = saved(conversation_prefixes(turns, conversations), f"{folder}/prefixes")
    bits = repeated_counters(prefixes, max_counters)
    fields = f"{PREFIXES}, treated int"
    rows = saved(prefixes.mapInArrow(lambda batches: _screened(batches, bits), fields), f"{folder}/screened")
    one = F.lit(1).cast("long")
    tails = rows.where(F.col("treated") == IN_TAIL).select(
        "node", "conv_id", "depth", F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"), one.alias("n_convs"),
        (~F.col("is_end")).cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.col("is_end").cast("long").alias("n_ends"))
    ends = rows.where((F.col("treated") == GROUPED) & F.col("is_end")).select("node", "conv_id")
    return tails.unionByName(_grouped_nodes(rows, folder)), ends


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, joined by commas, as they come in order."""
    now, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], ["ends_of", "joined"])
    for batch in batches:
        for node, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
            if node != now:
                if now is not None:
                    yield done()
                now, digest = node, hashlib.sha256(piece.as_py().encode())
            else:
                digest.update(b"," + piece.as_py().encode())
    if now is not None:
        yield done()


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with ``ends_sha256``: the digest of the ids that end there, in order and joined by commas.

    The ids are first put together by ranges, so no task holds or sorts all ids of a popular conversation.
    """
    listed = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("range")).agg(listed.alias("ids"))
    joined = (pieces.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
              .mapInArrow(_joined_digests, "ends_of binary, joined string"))
    several = (F.col("n_convs") > 1) & (F.col("n_ends") > 0)
    # Most nodes have one conversation and need no join.
    own: Column = F.sha2(F.when(F.col("n_ends") > 0, F.col("conv_id").cast("string")).otherwise(F.lit("")), 256)
    alone = nodes.where(~several).select("*", own.alias("ends_sha256"))
    return alone.unionByName(nodes.where(several).join(joined, F.col("node") == F.col("ends_of"))
                             .select(*nodes.columns, F.col("joined").alias("ends_sha256")))
