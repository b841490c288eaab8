"""Sizes of the partitions that order lines are joined in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketworks.plans import jobs, orders

SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def tables(spark):
    """One order with one line."""
    order = "'1' order_id, '2' user_id, 'prior' eval_set, '1' order_number, '8' order_hour_of_day, '' days_since_prior_order"
    line = "'1' order_id, '3' product_id, '1' add_to_cart_order, '0' reordered"
    return {"baskets": spark.sql(f"SELECT {order}"), "basket_lines": spark.sql(f"SELECT {line}")}


@pytest.mark.parametrize("job", [orders.user_product_stats, orders.product_buyer_counts, jobs.last_order_check_job
    ])
def test_order_lines_are_joined_in_small_partitions(spark, job):
    fresh, named = spark.newSession(), spark.newSession()
    named.conf.set(SIZE, "32m")
    for session in (fresh, named):
        job(session, tables(session))
    assert (fresh.conf.get(SIZE), named.conf.get(SIZE)) == ("16m", "32m")


def test_more_order_lines_are_joined_in_more_partitions(spark):
    session = spark.newSession()
    for key, value in {"spark.sql.shuffle.partitions": "2", SIZE: "32k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                       "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}.items():
        session.conf.set(key, value)
    baskets = session.range(40_000).selectExpr("string(id) order_id", "string(id % 100) user_id", "'1' order_number")
    lines = session.range(80_000).selectExpr("string(id % 40000) order_id", "string(id % 7) product_id")
    joined = orders.order_lines_joined(session, {"baskets": baskets, "basket_lines": lines})
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 80_000 and len(sizes) > 8
