"""Merging batches of new orders into saved per-user tables, instead of recomputing them.

Both tables are ``KeyedTable``s keyed by ``user_id``. Each keeps, beside its public columns, what a
later merge needs to extend them exactly: the product-record table keeps the line count as an
integer, and the order-feature table keeps the sum and count of the non-NULL day gaps, so a mean
is extended by adding sums and counts, never by averaging means.

A batch is reduced to one row per user before it meets the table, so a merge shuffles at most one
changed row and one stored row per touched user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.operators import cleaning
from basketworks.sources.keyed import BUCKET, KeyedTable

PRODUCT_RECORD_COLUMNS = ["user_id", "prod_records", "prod_uni_size", "prod_total_size"]
ORDER_FEATURE_COLUMNS = ["user_id", "u_avg_day_gap", "u_ord_cnt"]


def _product_record_columns(sets: F.Column, lines: F.Column) -> list[F.Column]:
    records = F.array_sort(sets)
    return [records.alias("prod_records"), F.size(records).alias("prod_uni_size"),
            lines.cast("float").alias("prod_total_size"), lines.cast("bigint").alias("prod_lines")]


def product_record_changes(baskets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user of a batch of raw orders and lines: its product set and joined-line count."""
    joined = cleaning.order_lines_joined(baskets.select("order_id", "user_id", "order_number"),
                                         lines.select("order_id", "product_id"))
    per_user = joined.groupBy("user_id").agg(F.collect_set("product_id").alias("_set"),
                                             F.count(F.lit(1)).alias("_lines"))
    return per_user.select("user_id", *_product_record_columns(F.col("_set"), F.col("_lines")))


def _combine_product_records(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("user_id", BUCKET).agg(
        F.array_distinct(F.flatten(F.collect_list("prod_records"))).alias("_set"),
        F.sum("prod_lines").alias("_lines"))
    return merged.select("user_id", BUCKET, *_product_record_columns(F.col("_set"), F.col("_lines")))


def product_records_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, path, "user_id", buckets)


def save_user_product_records(spark: SparkSession, baskets: DataFrame, lines: DataFrame, path: str,
                              buckets: int = 64) -> DataFrame:
    """Computes the user product records of raw orders and lines and saves them at ``path``."""
    table = product_records_table(spark, path, buckets)
    return table.create(product_record_changes(baskets, lines)).select(*PRODUCT_RECORD_COLUMNS)


def merge_user_product_records(spark: SparkSession, baskets: DataFrame, lines: DataFrame, path: str,
                               batch_id: str, buckets: int = 64) -> DataFrame:
    """Merges a batch of new raw orders with their lines into the saved records at ``path``.

    Afterwards the table equals the records of all orders merged so far; merging the same
    ``batch_id`` again changes nothing.
    """
    table = product_records_table(spark, path, buckets)
    changes = product_record_changes(baskets, lines)
    return table.merge(changes, _combine_product_records, batch_id).select(*PRODUCT_RECORD_COLUMNS)


def _order_feature_columns(gap_sum: F.Column, gap_cnt: F.Column, orders: F.Column) -> list[F.Column]:
    mean = F.when(gap_cnt > 0, gap_sum.cast("double") / gap_cnt)
    return [mean.alias("u_avg_day_gap"), orders.cast("bigint").alias("u_ord_cnt"),
            gap_sum.cast("bigint").alias("gap_sum"), gap_cnt.cast("bigint").alias("gap_cnt")]


def order_feature_changes(baskets: DataFrame) -> DataFrame:
    """Per user of a batch of raw orders: gap sum and count, order count and the mean gap."""
    orders = cleaning.clean_baskets(baskets.select("order_id", "user_id", "order_number", "days_since_prior_order"))
    per_user = orders.groupBy("user_id").agg(F.sum("dspo").alias("_s"), F.count("dspo").alias("_c"),
                                             F.count(F.lit(1)).alias("_n"))
    return per_user.select("user_id", *_order_feature_columns(F.col("_s"), F.col("_c"), F.col("_n")))


def _combine_order_features(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("user_id", BUCKET).agg(F.sum("gap_sum").alias("_s"), F.sum("gap_cnt").alias("_c"),
                                                 F.sum("u_ord_cnt").alias("_n"))
    return merged.select("user_id", BUCKET, *_order_feature_columns(F.col("_s"), F.col("_c"), F.col("_n")))


def order_features_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, path, "user_id", buckets)


def save_user_order_features(spark: SparkSession, baskets: DataFrame, path: str,
                             buckets: int = 64) -> DataFrame:
    """Computes per-user gap and order-count features of raw orders and saves them at ``path``."""
    table = order_features_table(spark, path, buckets)
    return table.create(order_feature_changes(baskets)).select(*ORDER_FEATURE_COLUMNS)


def merge_user_order_features(spark: SparkSession, baskets: DataFrame, path: str, batch_id: str,
                              buckets: int = 64) -> DataFrame:
    """Merges a batch of new raw orders into the saved per-user features at ``path``.

    Users only in the batch are added, users not in it keep their rows, and merging the same
    ``batch_id`` again changes nothing.
    """
    table = order_features_table(spark, path, buckets)
    changes = order_feature_changes(baskets)
    return table.merge(changes, _combine_order_features, batch_id).select(*ORDER_FEATURE_COLUMNS)
