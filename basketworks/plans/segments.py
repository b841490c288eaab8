"""User segments: groups of users with similar buying habits, found by k-means over their order features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.operators import features
from basketworks.plans.orders import cleaned_tables
from basketworks.session import run_folder
from basketworks.sources.tables import table_overwrite, written

HABITS = ["u_ord_cnt", "u_avg_day_gap", "prod_uni_size", "u_avg_ord_prods"]


def scaled(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` shifted and scaled to mean 0 and standard deviation 1.

    A NULL counts as the column's mean; a column with one value, or none, becomes 0.
    """
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (
        ("mean", F.avg), ("sd", F.stddev_pop), ("known", F.count), ("min", F.min), ("max", F.max))]).first()

    def unit(c: str) -> F.Column:
        if stats[f"min_{c}"] == stats[f"max_{c}"]:
            return F.lit(0.0)
        # Filled values add nothing to the spread but count in it.
        sd = stats[f"sd_{c}"] * (stats[f"known_{c}"] / stats["n"]) ** 0.5
        return F.coalesce((F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(sd), F.lit(0.0))

    return rows.withColumns({c: unit(c) for c in columns})


def segmented(rows: DataFrame, columns: list[str], segments: int = 5, starts: int = 4) -> DataFrame:
    """``rows`` with ``segment``, the number of the nearest of ``segments`` k-means centres.

    K-means runs from several ``starts`` and the closest fit is kept, since one start may end in a
    poor split. Fewer distinct rows than segments leave some numbers unused; no rows give no rows.
    """
    points = rows.withColumn("_point", array_to_vector(F.array(*[F.col(c).cast("double") for c in columns])))
    if rows.isEmpty():
        return rows.withColumn("segment", F.lit(0))
    fits = [KMeans(k=segments, seed=seed, maxIter=200, tol=1e-6, featuresCol="_point", predictionCol="segment")
            .fit(points) for seed in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best.transform(points).drop("_point")


def user_segments(spark: SparkSession, data_dir: str, table: str = "user_segments",
                  table_dir: str | None = None) -> DataFrame:
    """Every user's segment, 0 to 4, by orders, day gap, products and basket size; saved as a table."""
    users = features.user_feature_table(*cleaned_tables(spark, data_dir)).select("user_id", *HABITS)
    # Written once: every pass of k-means reads the features, not the order lines.
    users = written(users, f"{run_folder(spark, 'user_segments')}/features")
    return table_overwrite(segmented(scaled(users, HABITS), HABITS).select("user_id", "segment"), table, table_dir)
