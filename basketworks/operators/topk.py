"""Top-k with ties kept, without sorting whole tables in one task.

The rank of a row is 1 plus the number of rows of its group with a strictly greater value. It is
computed on the histogram of values (one row per distinct value and group), not on the rows, and
joined back on the value. A global top-k needs only the k largest values of the histogram.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank_histogram(df: DataFrame, value: str, partition_by: list[str], k: int) -> DataFrame:
    hist = df.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("_n"))
    if not partition_by:
        hist = hist.orderBy(F.col(value).desc()).limit(k)
    w = (Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    return hist.select(*partition_by, value,
                       (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("_rank"))


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose rank within their group is at most ``k``, with the rank added.

    Ties at the cut are all kept, so a group can return more than ``k`` rows. NULL group keys
    form a group of their own; rows with a NULL value are never ranked.
    """
    partition_by = list(partition_by or [])
    df = df.where(F.col(value).isNotNull())
    if not partition_by:
        # At most k rows.
        ranks = F.broadcast(_rank_histogram(df, value, [], k).where(F.col("_rank") <= k))
        return (df.join(ranks, value, "inner")
                .select(*df.columns, F.col("_rank").alias(rank_name)))
    ranks = _rank_histogram(df, value, partition_by, k).where(F.col("_rank") <= k)
    r = ranks.alias("_r")
    d = df.alias("_d")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_d.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in [*partition_by, value]])
    return (d.join(r, cond, "inner")
            .select(*[F.col(f"_d.{c}") for c in df.columns], F.col("_r._rank").alias(rank_name)))
