"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A-Z. The index is built in three steps:

1. Every row is written to a segment with its normalised text, a 64-bit key and a SHA-256 digest.
2. A directory over the leading bits of all repeated keys doubles until no bucket holds more than ``capacity``
   keys. Each bucket is a range of keys with one owner task.
3. The owner chains the texts of each key and compares them byte for byte. Copies are combined in every task
   before, so a text that a third of all rows share does not crowd its owner.

A lookup goes through the directory to a bucket, a key and the link of its chain with the row's text. Everything runs in
built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketworks.llm.common import ROW, join_counted, lower_ascii, numbered, saved, text_of, without_rows
from basketworks.session import run_folder
from basketworks.sources.tables import read_table

BUCKET_ENTRIES = 100_000
# The directory has at most 2 ** MAX_DEPTH slots.
MAX_DEPTH = 16


def _slot(depth: int) -> Column:
    """The directory slot of a key: its leading ``depth`` bits."""
    return F.shiftrightunsigned("key", 64 - depth).cast("int") if depth else F.lit(0)


def key_directory(keys: DataFrame, capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of every slot of an extendible-hash directory over ``keys``.

    The directory begins with one slot. While a bucket holds more than ``capacity`` keys, the directory doubles and that
    bucket's keys are divided by their next bit; other buckets stay whole and are found from several slots.
    """
    depth, buckets = 0, [0]
    while depth < max_depth:
        counts = {row[0]: row[1] for row in keys.groupBy(_slot(depth).alias("slot")).count().collect()}
        held: dict[int, int] = {}
        for slot, bucket in enumerate(buckets):
            held[bucket] = held.get(bucket, 0) + counts.get(slot, 0)
        if max(held.values()) <= capacity:
            break
        depth += 1
        doubled: list[int] = []
        for slot, bucket in enumerate(buckets):
            first = 0 if not doubled else doubled[-1] + (slot == 0 or buckets[slot - 1] != bucket)
            doubled += [first, first + (held[bucket] > capacity)]
        buckets = doubled
    return buckets


def with_bucket(rows: DataFrame, directory: list[int]) -> DataFrame:
    """``rows`` with the bucket that the directory names for their key."""
    depth = len(directory).bit_length() - 1
    return rows.withColumn("bucket", F.element_at(F.lit(directory), _slot(depth) + 1))


def build_index(segment: DataFrame, path: str, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, list[int]]:
    """Writes the index of all repeated keys and returns it with its directory.

    Every task first combines the copies it has, so a text that very many rows share reaches its owner a few times only.
    The owner of a bucket chains the different texts of a key: ``bucket, key, link, text_sha256, keep_id, keep_row, copies``.
    """
    shared = saved(segment.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{path}/keys")
    directory = key_directory(shared, capacity)
    rows = with_bucket(join_counted(segment, shared, "key", "n"), directory)
    best = F.max(F.struct("doc_id", ROW)).alias("best")
    combined = rows.groupBy("bucket", "key", "norm", (F.col(ROW) % 16).alias("_part")).agg(best, F.count(F.lit(1)).alias("copies"))
    # Grouping by the text itself compares the bytes; all texts of a key meet in the task that owns its bucket.
    owned = (combined.repartition("bucket").groupBy("bucket", "key", "norm")
             .agg(F.max("best").alias("best"), F.sum("copies").alias("copies")))
    chain = Window.partitionBy("bucket", "key").orderBy("norm")
    entries = owned.select("bucket", "key", F.row_number().over(chain).alias("link"), F.sha2("norm", 256).alias("text_sha256"),
                           F.col("best.doc_id").alias("keep_id"), F.col(f"best.{ROW}").alias("keep_row"), "copies")
    return saved(entries.sortWithinPartitions("bucket", "key", "link"), f"{path}/index"), directory


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, _row``.

    Of equal texts the row with the largest id stays; among repeated ids one row stays. A NULL text
    counts as empty and a NULL id loses to any other. Other columns are not read, except a row
    number ``_row`` of saved rows if ``docs`` has one. No rows give no rows.
    """
    is_numbered = ROW in docs.columns
    row = F.col(ROW) if is_numbered else F.monotonically_increasing_id()
    folder = run_folder(docs.sparkSession, "exact_dedup")
    norm = lower_ascii(text_of(text_column))
    texts = docs.select(row.alias(ROW), F.col(id_column).alias("doc_id"), norm.alias("norm")).withColumn("key", F.xxhash64("norm"))
    segment = texts.withColumn("text_sha256", F.sha2("norm", 256))
    # Texts of numbered rows are saved already and need no second copy.
    segment = saved(segment.drop("norm") if is_numbered else segment, f"{folder}/segment")
    index, directory = build_index(texts if is_numbered else segment.drop("text_sha256"), folder, capacity)
    # A lookup goes to the key's bucket and then to the link of its chain with the same text.
    place = F.struct("bucket", "key", "text_sha256").alias("place")
    rows = with_bucket(segment.select(ROW, "doc_id", "key", "text_sha256"), directory)
    found = join_counted(rows.select(ROW, "doc_id", "text_sha256", place), index.select(place, "keep_id", "keep_row", "copies"),
                         "place", "copies", "left")
    alone = F.col("copies").isNull()
    return found.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                        (alone | (F.col("keep_row") == F.col(ROW))).alias("kept"), "text_sha256", ROW)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = numbered(docs, "exact_dedup")
    return without_rows(rows, exact_duplicates(rows).where(~F.col("kept")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop(ROW)


DOCUMENT_COPIES_SQL = """
WITH n AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS norm FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM n WINDOW w AS (PARTITION BY norm)"""
