"""Estimates with stated error bounds: distinct counts, quantiles and frequent items.

Distinct counts use HyperLogLog sketches, whose buffers are bounded in size and merge map-side, so
no large set of values is ever held. Quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``), also merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.session import shared_folder


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.005) -> DataFrame:
    """One row: the estimated number of distinct values of ``column``.

    ``rsd`` is the relative standard error of the sketch; 0.005 keeps a 2% bound beyond 4 sigma.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_distinct_per_key(df: DataFrame, key: str, column: str, name: str, log_size: int = 14) -> DataFrame:
    """Per ``key``, the estimated number of distinct ``column`` values.

    A sketch has at most ``2 ** log_size`` registers (16 KB and a standard error of 0.7% for 14). It
    lists the values' hashes while they are few, so small sets are counted almost exactly.
    """
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, log_size)).cast("double").alias(name))


def approx_quantiles(df: DataFrame, column: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row with the approximate quantiles of ``column``; rank error at most 1/accuracy."""
    probs = list(quantiles.values())
    est = F.percentile_approx(column, probs, accuracy).alias("_q")
    return df.agg(est).select(*[F.col("_q")[i].cast("bigint").alias(name)
                                for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, column: str, support: float = 0.00075,
                  name: str = "cnt_est") -> DataFrame:
    """Values that make up at least ``support`` of all rows, with their counts, in one pass.

    Counts are summed map-side per task, so each task ships one row per distinct value it saw,
    and the counted table is checkpointed, so the total and the cut read it rather than the
    input again. The counts are exact, which meets any relative error bound; ``support`` lies
    between the must-report and must-not-report fractions.
    """
    shared_folder(df.sparkSession)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_cnt")).checkpoint(eager=True)
    total = counts.agg(F.sum("_cnt")).first()[0] or 0
    return (counts.where(F.col("_cnt") >= F.lit(support * total))
            .select(column, F.col("_cnt").cast("double").alias(name)))
