"""Order-feature jobs over a folder of raw tables (``baskets``, ``basket_lines``).

Each job takes ``(spark, data_dir)``, reads the raw all-text tables, cleans them once and returns
one feature table. The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import cleaning, features
from basketworks.sources.tables import read_table, table_overwrite


def raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "baskets"), read_table(spark, data_dir, "basket_lines")


def cleaned_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid orders, valid lines and their join."""
    baskets, lines = raw_tables(spark, data_dir)
    orders = cleaning.clean_baskets(baskets)
    valid_lines = cleaning.clean_basket_lines(lines)
    return orders, valid_lines, cleaning.join_order_lines(orders, valid_lines)


# Shared DuckDB definitions of the cleaned tables.
VALID_ORDERS_SQL = r"""
vo AS (
  SELECT order_id, user_id, eval_set, TRY_CAST(order_number AS INTEGER) AS order_number,
         order_dow, order_hour_of_day,
         CASE WHEN days_since_prior_order = '' THEN 0
              WHEN regexp_full_match(days_since_prior_order, '[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(days_since_prior_order, '^([0-9]+)', 1) AS INTEGER)
         END AS dspo,
         placed_at
  FROM baskets WHERE regexp_full_match(order_number, '[0-9]+'))"""

VALID_LINES_SQL = r"""
vl AS (
  SELECT order_id, product_id,
         CASE WHEN regexp_full_match(add_to_cart_order, '[0-9]+')
              THEN TRY_CAST(add_to_cart_order AS INTEGER) END AS add_to_cart_order,
         CASE WHEN regexp_full_match(reordered, '[0-9]+')
              THEN TRY_CAST(reordered AS INTEGER) END AS reordered
  FROM basket_lines WHERE regexp_full_match(product_id, '[0-9]+'))"""

JOINED_SQL = f"""{VALID_ORDERS_SQL},{VALID_LINES_SQL},
j AS (SELECT vo.*, vl.product_id, vl.add_to_cart_order, vl.reordered
      FROM vo JOIN vl USING (order_id))"""


def clean_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_baskets(read_table(spark, data_dir, "baskets"))


CLEAN_BASKETS_SQL = f"WITH {VALID_ORDERS_SQL} SELECT * FROM vo"


def clean_baskets_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_baskets(read_table(spark, data_dir, "baskets"), repair_whitespace=True)


CLEAN_BASKETS_REPAIRED_SQL = r"""
WITH r AS (SELECT *, regexp_replace(order_number, '\s', '', 'g') AS num FROM baskets)
SELECT order_id, user_id, eval_set, TRY_CAST(num AS INTEGER) AS order_number, order_dow,
       order_hour_of_day,
       CASE WHEN days_since_prior_order = '' THEN 0
            WHEN regexp_full_match(days_since_prior_order, '[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(days_since_prior_order, '^([0-9]+)', 1) AS INTEGER)
       END AS dspo, placed_at
FROM r WHERE regexp_full_match(num, '[0-9]+')"""


def clean_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_basket_lines(read_table(spark, data_dir, "basket_lines"))


CLEAN_BASKET_LINES_SQL = f"WITH {VALID_LINES_SQL} SELECT * FROM vl"


def order_lines_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_tables(spark, data_dir)[2]


ORDER_LINES_JOINED_SQL = f"WITH {JOINED_SQL} SELECT * FROM j"


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_sales(clean_basket_lines(spark, data_dir))


PRODUCT_SALES_SQL = f"""WITH {VALID_LINES_SQL}
SELECT product_id, count(*) AS prod_cnt FROM vl GROUP BY product_id"""


def product_reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_reorder_features(clean_basket_lines(spark, data_dir))


PRODUCT_REORDER_FEATURES_SQL = f"""WITH {VALID_LINES_SQL}
SELECT product_id, CAST(sum(reordered) AS BIGINT) AS prod_sum_rod, count(*) AS prod_cnt,
       avg(reordered) AS prod_rod_rate
FROM vl GROUP BY product_id"""


def user_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_order_features(clean_baskets(spark, data_dir))


USER_ORDER_FEATURES_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT user_id, avg(dspo) AS u_avg_day_gap, count(*) AS u_ord_cnt FROM vo GROUP BY user_id"""


def user_product_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_product_set(cleaned_tables(spark, data_dir)[2])


USER_PRODUCT_SET_SQL = f"""WITH {JOINED_SQL}
SELECT user_id, list_sort(list(DISTINCT product_id)) AS prod_records,
       CAST(count(DISTINCT product_id) AS INTEGER) AS prod_uni_size,
       CAST(count(*) AS FLOAT) AS prod_total_size
FROM j GROUP BY user_id"""


def user_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_product_list(cleaned_tables(spark, data_dir)[2])


USER_PRODUCT_LIST_SQL = f"""WITH {JOINED_SQL}
SELECT user_id, array_to_string(list_sort(list(DISTINCT product_id)), ',') AS product_ids,
       count(*) AS prod_count, count(DISTINCT product_id) AS prod_discount
FROM j GROUP BY user_id"""


def order_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.order_basket_size(clean_basket_lines(spark, data_dir))


ORDER_BASKET_SIZE_SQL = f"""WITH {VALID_LINES_SQL}
SELECT order_id, count(*) AS basket_size FROM vl GROUP BY order_id"""


def user_avg_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines, _ = cleaned_tables(spark, data_dir)
    return features.user_avg_basket_size(orders, lines)


USER_AVG_BASKET_SIZE_SQL = f"""WITH {VALID_ORDERS_SQL},{VALID_LINES_SQL},
s AS (SELECT order_id, count(*) AS basket_size FROM vl GROUP BY order_id)
SELECT user_id, avg(basket_size) AS u_avg_ord_prods FROM vo JOIN s USING (order_id)
GROUP BY user_id"""


def user_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_product_lines(cleaned_tables(spark, data_dir)[2])


USER_PRODUCT_LINES_SQL = f"""WITH {JOINED_SQL}
SELECT concat_ws('_', user_id, product_id) AS user_prod, order_number, order_id,
       order_hour_of_day, add_to_cart_order FROM j"""


def user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_product_stats(cleaned_tables(spark, data_dir)[2])


USER_PRODUCT_STATS_SQL = f"""WITH {JOINED_SQL}
SELECT user_id, product_id, count(DISTINCT order_id) AS orders_cnt,
       avg(add_to_cart_order) AS avg_pos_in_cart, CAST(count(*) AS FLOAT) AS prod_size
FROM j GROUP BY user_id, product_id"""

# The last order of a pair: greatest order number, then greatest numeric order id.
_LAST_ORDER_SQL = """
last AS (
  SELECT user_id, product_id, order_number AS max_ord_num, order_id AS last_order_id,
         order_hour_of_day AS last_order_hour
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                    ORDER BY order_number DESC, TRY_CAST(order_id AS DECIMAL(38,0)) DESC,
                             order_id DESC, order_hour_of_day DESC NULLS LAST) AS rn FROM j)
  WHERE rn = 1)"""


def user_product_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_product_last_order(cleaned_tables(spark, data_dir)[2])


USER_PRODUCT_LAST_ORDER_SQL = f"""WITH {JOINED_SQL},{_LAST_ORDER_SQL}
SELECT * FROM last"""


def user_product_cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_product_cross_features(cleaned_tables(spark, data_dir)[2])


USER_PRODUCT_CROSS_FEATURES_SQL = f"""WITH {JOINED_SQL},{_LAST_ORDER_SQL},
stats AS (SELECT user_id, product_id, count(DISTINCT order_id) AS orders_cnt,
                 avg(add_to_cart_order) AS avg_pos_in_cart, CAST(count(*) AS FLOAT) AS prod_size
          FROM j GROUP BY user_id, product_id)
SELECT user_id, product_id, orders_cnt, avg_pos_in_cart, prod_size, max_ord_num, last_order_id,
       last_order_hour
FROM stats JOIN last USING (user_id, product_id)"""


def user_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_product_share(cleaned_tables(spark, data_dir)[2])


USER_PRODUCT_SHARE_SQL = f"""WITH {JOINED_SQL},
p AS (SELECT user_id, product_id, count(*) AS n FROM j GROUP BY user_id, product_id)
SELECT user_id, product_id, CAST(n AS FLOAT) AS prod_size,
       CAST(sum(n) OVER (PARTITION BY user_id) AS FLOAT) AS prod_total_size,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY user_id) AS prod_rate
FROM p"""


def user_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_reorder_rate(cleaned_tables(spark, data_dir)[2])


USER_REORDER_RATE_SQL = f"""WITH {JOINED_SQL}
SELECT user_id, CAST(sum(reordered) AS BIGINT) AS u_reorder_cnt, avg(reordered) AS u_reorder_rate
FROM j GROUP BY user_id"""


def user_favorite_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_favorite_product(cleaned_tables(spark, data_dir)[2])


USER_FAVORITE_PRODUCT_SQL = f"""WITH {JOINED_SQL},
p AS (SELECT user_id, product_id, count(*) AS prod_size FROM j GROUP BY user_id, product_id)
SELECT user_id, max(product_id) FILTER (WHERE prod_size = best) AS favorite_product,
       max(best) AS prod_size
FROM (SELECT *, max(prod_size) OVER (PARTITION BY user_id) AS best FROM p) GROUP BY user_id"""


def product_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_buyer_counts(cleaned_tables(spark, data_dir)[2])


PRODUCT_BUYER_COUNTS_SQL = f"""WITH {JOINED_SQL}
SELECT product_id, count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS prod_orders
FROM j GROUP BY product_id"""


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines, _ = cleaned_tables(spark, data_dir)
    return features.order_hour_profile(orders, lines)


ORDER_HOUR_PROFILE_SQL = f"""WITH {VALID_ORDERS_SQL},{VALID_LINES_SQL},
s AS (SELECT order_id, count(*) AS basket_size FROM vl GROUP BY order_id)
SELECT CASE WHEN regexp_full_match(order_hour_of_day, '[0-9]+')
            THEN TRY_CAST(order_hour_of_day AS INTEGER) END AS order_hour,
       count(*) AS orders, CAST(coalesce(sum(basket_size), 0) AS BIGINT) AS lines
FROM vo LEFT JOIN s USING (order_id) GROUP BY 1"""


def user_last_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines, _ = cleaned_tables(spark, data_dir)
    return features.user_last_basket(orders, lines)


USER_LAST_BASKET_SQL = f"""WITH {VALID_ORDERS_SQL},{VALID_LINES_SQL},
s AS (SELECT order_id, count(*) AS basket_size FROM vl GROUP BY order_id),
l AS (SELECT user_id, order_id, order_number, eval_set,
             row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC,
                                TRY_CAST(order_id AS DECIMAL(38,0)) DESC, order_id DESC,
                                eval_set DESC NULLS LAST) AS rn FROM vo)
SELECT user_id, l.order_id AS last_order_id, order_number AS last_order_number,
       eval_set AS last_eval_set, coalesce(s.basket_size, 0) AS basket_size
FROM l LEFT JOIN s ON s.order_id = l.order_id WHERE rn = 1"""


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_feature_table(*cleaned_tables(spark, data_dir))


USER_FEATURE_TABLE_SQL = f"""WITH {JOINED_SQL},
s AS (SELECT order_id, count(*) AS basket_size FROM vl GROUP BY order_id),
u AS (SELECT user_id, count(*) AS u_ord_cnt, avg(dspo) AS u_avg_day_gap FROM vo GROUP BY user_id),
ps AS (SELECT user_id, CAST(count(DISTINCT product_id) AS INTEGER) AS prod_uni_size,
              count(*) AS prod_total_size FROM j GROUP BY user_id),
b AS (SELECT user_id, avg(basket_size) AS u_avg_ord_prods FROM vo JOIN s USING (order_id)
      GROUP BY user_id)
SELECT user_id, u_ord_cnt, u_avg_day_gap, prod_uni_size, prod_total_size, u_avg_ord_prods
FROM u LEFT JOIN ps USING (user_id) LEFT JOIN b USING (user_id)"""


def validate_integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.order_validity_flags(read_table(spark, data_dir, "baskets"))


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with their reason (not written; see ``reject_report``)."""
    return cleaning.rejected_rows(*raw_tables(spark, data_dir))


def reject_report(spark: SparkSession, data_dir: str, table: str = "rejected_rows",
                  table_dir: str | None = None) -> DataFrame:
    """Writes the rejected raw rows, with their reason, to a quarantine table and reads it back."""
    return table_overwrite(reject_rows(spark, data_dir), table, table_dir)


REJECT_REPORT_SQL = """
WITH vids AS (SELECT order_id FROM baskets WHERE regexp_full_match(order_number, '[0-9]+'))
SELECT 'baskets' AS source, order_id, 'bad_order_number' AS reason, order_number AS bad_value
FROM baskets WHERE NOT coalesce(regexp_full_match(order_number, '[0-9]+'), false)
UNION ALL
SELECT 'basket_lines', order_id, 'bad_product_id', product_id
FROM basket_lines WHERE NOT coalesce(regexp_full_match(product_id, '[0-9]+'), false)
UNION ALL
SELECT 'basket_lines', order_id, 'no_order', order_id
FROM basket_lines l WHERE regexp_full_match(product_id, '[0-9]+')
  AND NOT EXISTS (SELECT 1 FROM vids WHERE vids.order_id = l.order_id)"""


def user_product_repurchase_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long ago each product was last bought by each user, and how regularly it is bought again."""
    return features.repurchase_cycle(clean_baskets(spark, data_dir), clean_basket_lines(spark, data_dir))


USER_PRODUCT_REPURCHASE_CYCLE_SQL = f"""WITH {VALID_ORDERS_SQL},{VALID_LINES_SQL},
o AS (SELECT DISTINCT user_id, order_id, order_number AS num, coalesce(dspo, 0) AS gap FROM vo),
p AS (SELECT user_id, product_id, min(num) AS f, max(num) AS l, count(DISTINCT num) AS k
      FROM o JOIN vl USING (order_id) GROUP BY user_id, product_id)
SELECT user_id, product_id, count(*) FILTER (num > l) AS orders_since,
       coalesce(sum(gap) FILTER (num > l), 0)::BIGINT AS days_since,
       CASE WHEN k > 1 THEN (l - f)::DOUBLE / (k - 1) END AS order_cycle,
       CASE WHEN k > 1 THEN coalesce(sum(gap) FILTER (num > f AND num <= l), 0)::DOUBLE / (k - 1) END AS day_cycle
FROM p JOIN o USING (user_id) GROUP BY user_id, product_id, f, l, k"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the raw orders table, as stored."""
    return read_table(spark, data_dir, "baskets").limit(n)


def top_products(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Best-selling products by valid lines, with all products tied at the cut kept."""
    from basketworks.operators.topk import top_k_with_ties
    return top_k_with_ties(product_sales(spark, data_dir), "prod_cnt", k, "sales_rank")


TOP_PRODUCTS_SQL = f"""WITH {VALID_LINES_SQL},
c AS (SELECT product_id, count(*) AS prod_cnt FROM vl GROUP BY product_id),
r AS (SELECT product_id, prod_cnt,
             CAST(rank() OVER (ORDER BY prod_cnt DESC) AS INTEGER) AS sales_rank FROM c)
SELECT * FROM r WHERE sales_rank <= 100"""


def approx_user_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per user, from fixed-size sketches instead of product sets."""
    from basketworks.operators.sketches import approx_distinct_per_key
    joined = cleaned_tables(spark, data_dir)[2]
    return approx_distinct_per_key(joined, "user_id", "product_id", "prod_uni_size_est")


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    from basketworks.operators.sketches import approx_distinct_per_key
    joined = cleaned_tables(spark, data_dir)[2]
    return approx_distinct_per_key(joined, "product_id", "user_id", "buyers_est")


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of lines per order."""
    from basketworks.operators.sketches import approx_quantiles
    sizes = order_basket_size(spark, data_dir)
    return approx_quantiles(sizes, "basket_size", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least about 0.075% of valid lines, with their line counts."""
    from basketworks.operators.sketches import heavy_hitters
    return heavy_hitters(clean_basket_lines(spark, data_dir).select("product_id"), "product_id")
