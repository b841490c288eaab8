"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.operators.joins import broadcast_if_small
from basketworks.session import run_folder

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
ROW = "_row"
# Row-id sides up to this size are broadcast, larger ones are shuffled.
MAX_ROW_BYTES = 48 * 1024 * 1024


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_of(name: str) -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def use_text_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Lets Python tasks receive texts in smaller batches than Spark's 10,000 rows, unless the session names a size.

    A batch is in memory as a whole, on both sides, and texts are long.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(rows))


def saved(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Writes ``df`` to ``path`` and returns it as read back, which cuts its lineage. ``options`` are Parquet's."""
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` with a row number in ``_row``, saved so that later reads see the same numbers."""
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    return saved(rows, f"{run_folder(docs.sparkSession, job)}/numbered")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of a ``numbered`` table whose number is not in ``dropped``, without the number."""
    side = broadcast_if_small(dropped.select(ROW), max_rows=4_000_000, max_bytes=MAX_ROW_BYTES * 2)
    return docs.join(side, ROW, "left_anti").drop(ROW)


def join_counted(rows: DataFrame, groups: DataFrame, key: str, count: str, how: str = "inner",
                 heavy_groups: int = 5_000) -> DataFrame:
    """Joins ``rows`` to ``groups``, which has one row per key with its number of rows in ``count``.

    Groups that hold more than one part in ``heavy_groups`` of all rows are few, so they are broadcast; what
    is left is shuffled and has no hot key. Both tables are read twice and should be saved ones.
    """
    total, size = groups.agg(F.coalesce(F.sum(count), F.lit(0)), F.count(F.lit(1))).first()
    if size * (24 + 16 * len(groups.columns)) <= MAX_ROW_BYTES:
        return rows.join(F.broadcast(groups), key, how)
    is_heavy = F.col(count) * heavy_groups > F.lit(total)
    heavy = F.broadcast(groups.where(is_heavy))
    rest = rows.join(heavy.select(key), key, "left_anti").join(groups.where(~is_heavy), key, how)
    return rows.join(heavy, key).unionByName(rest)
