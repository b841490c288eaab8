"""Whole feature jobs: several feature sets from one read of the raw order tables.

``feature_transform_job`` is the validated job. It cleans the raw tables, writes the join of
orders to lines once to the shared folder (so the five feature sets read it instead of redoing
the join, and a lost executor re-reads files instead of recomputing the join), writes every
feature set there, and saves each user's product set as a catalog table.

``unfiltered_feature_job`` and ``last_order_check_job`` run on the raw rows as they are, with the
lenient parsing of the older jobs: no row is dropped before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.functions.columns import (composite_key, day_gap, digits_to_int, lenient_int, numeric_id,
                                           signed_digits_to_int, split_key, strip_white_space)
from basketworks.operators import cleaning, features
from basketworks.plans.orders import (JOINED_SQL, VALID_LINES_SQL, USER_AVG_BASKET_SIZE_SQL, USER_ORDER_FEATURES_SQL,
                                      USER_PRODUCT_SET_SQL, cleaned_tables, raw_tables)
from basketworks.session import run_folder
from basketworks.sources.tables import table_overwrite

# Columns of the joined lines that the feature sets read.
JOINED_COLUMNS = ["order_id", "user_id", "order_number", "order_hour_of_day", "product_id",
                  "add_to_cart_order", "reordered"]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def feature_transform_job(spark: SparkSession, data_dir: str, table: str = "user_pro_records",
                          table_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Cleans the raw tables, writes all feature sets and returns the saved user product records.

    Feature sets written under ``out_dir`` (default: a new folder of the shared folder):
    ``product_features`` (sales, reorders, rate), ``user_features`` (day gap, order count, mean
    basket size), ``order_sizes`` and ``pair_features`` (pair statistics, last order, share).
    """
    orders, lines, joined = cleaned_tables(spark, data_dir)
    folder = out_dir or run_folder(spark, "feature_job")
    joined = _write(joined.select(*JOINED_COLUMNS), f"{folder}/joined_lines")

    _write(features.product_reorder_features(lines), f"{folder}/product_features")
    sizes = _write(features.order_basket_size(lines), f"{folder}/order_sizes")
    users = features.user_order_features(orders).join(features.avg_basket_size(orders, sizes), "user_id", "left")
    _write(users, f"{folder}/user_features")
    _write(features.with_user_share(features.user_product_cross_features(joined)), f"{folder}/pair_features")

    records = features.user_product_set(joined)
    return table_overwrite(records, table, table_dir)


def _raw_join(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    baskets, lines = raw_tables(spark, data_dir)
    lines = cleaning.with_reorder_flag(lines)
    return baskets, lines, cleaning.join_order_lines(baskets, lines)


def unfiltered_feature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user of the raw join: distinct products as ',' text, line and distinct counts.

    Also writes, under ``out_dir``, the product reorder features, user gap features and mean
    basket sizes computed on the same unfiltered rows.
    """
    baskets, lines, joined = _raw_join(spark, data_dir)
    folder = out_dir or run_folder(spark, "unfiltered_job")
    typed_lines = lines.select("order_id", "product_id", lenient_int("reordered").alias("reordered"))
    _write(features.product_reorder_features(typed_lines), f"{folder}/product_features")
    typed_orders = baskets.select("order_id", "user_id", day_gap("days_since_prior_order").alias("dspo"))
    _write(features.user_order_features(typed_orders), f"{folder}/user_gap_features")
    _write(features.user_avg_basket_size(typed_orders, lines), f"{folder}/user_basket_sizes")
    return features.user_product_list(joined.select("user_id", "product_id"))


def last_order_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``user_prod`` text key of the raw join, the latest order by white-space-free number.

    Lines whose repaired number is not an optionally signed integer are left out. Ties between
    distinct orders go to the greater numeric order id.
    """
    _, _, joined = _raw_join(spark, data_dir)
    num = signed_digits_to_int(strip_white_space("order_number"))
    keyed = joined.select(composite_key("user_id", "product_id").alias("user_prod"),
                          num.alias("n"), "order_id", "order_hour_of_day").where(F.col("n").isNotNull())
    last = F.max(F.struct("n", numeric_id("order_id").alias("k"), F.col("order_id").alias("id"),
                          F.col("order_hour_of_day").alias("hour")))
    return (keyed.groupBy("user_prod").agg(last.alias("_last"))
            .select("user_prod", F.col("_last.n").alias("max_ord_num"),
                    F.col("_last.id").alias("last_order_id"),
                    F.col("_last.hour").alias("last_order_hour")))


def catalog_pair_features(spark: SparkSession, baskets: str, basket_lines: str) -> DataFrame:
    """Pair features of two named catalog tables as they are, keyed by the ``user_prod`` text.

    The key is split back into its ids, so an id holding '_' is cut there.
    """
    _, _, joined = _raw_join(spark, {"baskets": baskets, "basket_lines": basket_lines})
    pairs = joined.groupBy(composite_key("user_id", "product_id").alias("user_prod")).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.avg(digits_to_int("add_to_cart_order")).alias("avg_cart"), F.count(F.lit(1)).alias("prod_count"))
    return pairs.select("user_prod", split_key("user_prod", 0).alias("user_id"),
                        split_key("user_prod", 1).alias("product_id"), "order_count", "avg_cart", "prod_count")


CATALOG_PAIR_FEATURES_SQL = """
WITH j AS (SELECT concat_ws('_', user_id, product_id) AS user_prod, order_id,
                  CASE WHEN regexp_full_match(add_to_cart_order, '[0-9]+') THEN add_to_cart_order::INTEGER END AS pos
           FROM baskets JOIN basket_lines USING (order_id))
SELECT user_prod, string_split(user_prod, '_')[1] AS user_id, string_split(user_prod, '_')[2] AS product_id,
       count(DISTINCT order_id) AS order_count, avg(pos) AS avg_cart, count(*) AS prod_count
FROM j GROUP BY user_prod"""


def pair_feature_matrix(spark: SparkSession, data_dir: str, table: str = "pair_feature_matrix",
                        table_dir: str | None = None) -> DataFrame:
    """The wide per-pair feature matrix, saved as a table and returned as read back."""
    orders, lines, joined = cleaned_tables(spark, data_dir)
    matrix = features.pair_feature_matrix(orders, lines, joined)
    return table_overwrite(matrix, table, table_dir)


RAW_JOIN_SQL = "j AS (SELECT * FROM baskets JOIN basket_lines USING (order_id))"

UNFILTERED_FEATURE_JOB_SQL = f"""WITH {RAW_JOIN_SQL}
SELECT user_id, coalesce(array_to_string(list_sort(list(DISTINCT product_id)
                           FILTER (WHERE product_id IS NOT NULL)), ','), '') AS product_ids,
       count(product_id) AS prod_count, count(DISTINCT product_id) AS prod_discount
FROM j GROUP BY user_id"""

LAST_ORDER_CHECK_JOB_SQL = rf"""WITH {RAW_JOIN_SQL},
k AS (SELECT concat_ws('_', user_id, product_id) AS user_prod,
             regexp_replace(order_number, '\s', '', 'g') AS num, order_id, order_hour_of_day
      FROM j),
v AS (SELECT user_prod, TRY_CAST(num AS INTEGER) AS n, order_id, order_hour_of_day FROM k
      WHERE regexp_full_match(num, '[+-]?[0-9]+') AND TRY_CAST(num AS INTEGER) IS NOT NULL)
SELECT user_prod, n AS max_ord_num, order_id AS last_order_id, order_hour_of_day AS last_order_hour
FROM (SELECT *, row_number() OVER (PARTITION BY user_prod ORDER BY n DESC,
                 TRY_CAST(order_id AS DECIMAL(38,0)) DESC NULLS LAST, order_id DESC,
                 order_hour_of_day DESC NULLS LAST) AS rn FROM v)
WHERE rn = 1"""

# The saved table of the validated job is the per-user product set.
FEATURE_TRANSFORM_JOB_SQL = USER_PRODUCT_SET_SQL

PAIR_FEATURE_MATRIX_SQL = f"""WITH {JOINED_SQL},
p AS (SELECT user_id, product_id, count(DISTINCT order_id) AS orders_cnt,
             avg(add_to_cart_order) AS avg_pos_in_cart, count(*) AS n,
             arg_max(struct_pack(num := order_number, k := TRY_CAST(order_id AS DECIMAL(38,0)),
                                 id := order_id, hour := order_hour_of_day),
                     struct_pack(num := order_number, k := TRY_CAST(order_id AS DECIMAL(38,0)),
                                 id := order_id, hour := order_hour_of_day)) AS last
      FROM j GROUP BY user_id, product_id),
u AS ({USER_ORDER_FEATURES_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1)})),
b AS ({USER_AVG_BASKET_SIZE_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1)})),
pr AS (SELECT product_id, count(*) AS prod_cnt, avg(reordered) AS prod_rod_rate
       FROM ({VALID_LINES_SQL.split("AS (", 1)[1]} GROUP BY product_id)
SELECT p.user_id, p.product_id, orders_cnt, avg_pos_in_cart, CAST(n AS FLOAT) AS prod_size,
       last.num AS max_ord_num, last.id AS last_order_id, last.hour AS last_order_hour,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY p.user_id) AS prod_rate,
       u_avg_day_gap, u_ord_cnt, u_avg_ord_prods, prod_cnt, prod_rod_rate
FROM p JOIN u USING (user_id) LEFT JOIN b USING (user_id) JOIN pr USING (product_id)"""
