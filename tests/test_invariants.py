"""Properties of the feature sets on generated order tables, and of their physical plans."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketworks.operators import cleaning, features
from basketworks.plans import orders
from tests.compare import spark_rows
from tests.conftest import sf_dir

ORDER_SCHEMA = ("order_id string, user_id string, eval_set string, order_number string, order_dow string, "
                "order_hour_of_day string, days_since_prior_order string")
LINE_SCHEMA = "order_id string, product_id string, add_to_cart_order string, reordered string"

digits = st.integers(min_value=0, max_value=30).map(str)
order_rows = st.lists(st.tuples(st.integers(1, 12).map(str), st.integers(1, 4).map(str), st.just("prior"),
                                st.one_of(digits, st.sampled_from(["", " 3", "x", "-1"])), st.just("1"),
                                st.integers(0, 23).map(str),
                                st.one_of(digits, st.sampled_from(["", "7.0", None]))),
                      min_size=1, max_size=25)
line_rows = st.lists(st.tuples(st.integers(1, 14).map(str), st.one_of(st.integers(1, 6).map(str), st.just("p")),
                               st.integers(1, 5).map(str), st.sampled_from(["0", "1", None])),
                     min_size=1, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def joined_of(spark, o, li):
    baskets = spark.createDataFrame(o, ORDER_SCHEMA)
    lines = spark.createDataFrame(li, LINE_SCHEMA)
    return cleaning.clean_baskets(baskets), cleaning.clean_basket_lines(lines), \
        cleaning.order_lines_joined(baskets, lines)


@SETTINGS
@given(order_rows, line_rows)
def test_pair_invariants(spark, o, li):
    _, _, joined = joined_of(spark, o, li)
    share = features.user_product_share(joined).groupBy("user_id").agg(F.sum("prod_rate").alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in share)
    stats = features.user_product_stats(joined)
    assert stats.where(F.col("orders_cnt") > F.col("prod_size")).count() == 0
    sets = features.user_product_set(joined)
    pairs = stats.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("prod_uni_size"))
    assert spark_rows(sets.select("user_id", "prod_uni_size")) == spark_rows(pairs)
    cross = features.user_product_cross_features(joined)
    apart = (stats.join(features.user_product_last_order(joined), features.PAIR_KEY)
             .select(*cross.columns))
    assert spark_rows(cross) == spark_rows(apart)


@SETTINGS
@given(order_rows, line_rows)
def test_partitioning_does_not_change_results(spark, o, li):
    baskets, lines, joined = joined_of(spark, o, li)
    spread = cleaning.join_order_lines(baskets.repartition(7), lines.repartition(3, "product_id"))
    assert spark_rows(features.user_product_cross_features(joined)) == \
        spark_rows(features.user_product_cross_features(spread))
    assert spark_rows(features.user_avg_basket_size(baskets, lines)) == \
        spark_rows(features.user_avg_basket_size(baskets.coalesce(1), lines.repartition(5)))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_stay_in_the_jvm(spark):
    d = sf_dir("sf0.001")
    for job in (orders.user_product_cross_features, orders.user_product_share, orders.user_feature_table,
                orders.product_reorder_features):
        plan = plan_text(job(spark, d))
        assert "EvalPython" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan, plan


def test_scans_are_pruned(spark):
    d = sf_dir("sf0.001")
    plan = plan_text(orders.product_sales(spark, d))
    assert "ReadSchema: struct<product_id:string>" in plan
    plan = plan_text(orders.user_order_features(spark, d))
    assert "eval_set" not in plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(order_number)" in plan


def test_cross_features_add_one_aggregation(spark):
    d = sf_dir("sf0.001")
    joined = orders.order_lines_joined(spark, d)
    base = plan_text(joined).count("Exchange")
    cross = plan_text(features.user_product_cross_features(joined))
    assert cross.count("Exchange") - base <= 2


def test_cross_features_shuffle_lines_once_and_sort_them_after_it(spark):
    rows = [("9", "a", 2, "8", "1", 1), ("10", "a", 2, "9", "1", 3), ("10", "a", 2, "9", "1", 3), ("7", "a", 1, "5", "01", None),
            ("x", None, None, None, "1", None)]
    joined = spark.createDataFrame(rows, "order_id string, user_id string, order_number int, order_hour_of_day string, "
                                         "product_id string, add_to_cart_order int")
    cross = features.user_product_cross_features(joined)
    above, *below = plan_text(cross).split("Exchange hashpartitioning")
    assert len(below) == 1 and "Aggregate" in above and "Aggregate" not in below[0] and "Sort" not in below[0]
    assert spark_rows(cross) == spark_rows(spark.createDataFrame(
        [("a", "1", 2, 7 / 3, 3.0, 2, "10", "9"), ("a", "01", 1, None, 1.0, 1, "7", "5"), (None, "1", 1, None, 1.0, None, "x", None)],
        cross.schema))


def test_matrix_joins_products_before_user_features(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # One order comes twice, one has no user, and the last line has no order.
    o = [("1", "a", "prior", "1", "0", "8", ""), *[("2", "a", "prior", "2", "0", "9", "7.0")] * 2, ("3", None, "prior", "1", "0", "9", "")]
    li = [("1", "5", "1", "0"), ("2", "5", "3", "1"), ("2", "6", "1", None), ("3", "5", "1", "0"), ("9", "6", "2", "1")]
    matrix = features.pair_feature_matrix(*joined_of(session, o, li))
    assert re.findall(r"(\w+)Join \[(\w+)#", plan_text(matrix))[:2] == [("SortMerge", "user_id"), ("ShuffledHash", "product_id")]
    user = (14 / 3, 3, 5 / 3)
    assert spark_rows(matrix) == spark_rows(session.createDataFrame(
        [("a", "5", 2, 7 / 3, 3.0, 2, "2", "9", 0.6, *user, 3, 1 / 3), ("a", "6", 1, 1.0, 2.0, 2, "2", "9", 0.4, *user, 2, 1.0)],
        matrix.schema))
