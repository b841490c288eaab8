"""Saved tables across interrupted merges, new tables, sessions and kinds of input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketworks.plans import jobs, orders
from basketworks.sources.keyed import BUCKET, KeyedTable
from tests.compare import spark_rows
from tests.conftest import sf_dir


def amounts(spark, *values):
    return spark.createDataFrame([(f"k{n}", v) for n, v in enumerate(values)], "key string, amount long")


def added(rows):
    return rows.groupBy("key", BUCKET).agg(F.sum("amount").alias("amount"))


def test_interrupted_merge_is_finished_before_the_next(spark, scratch, monkeypatch):
    table = KeyedTable(spark, f"{scratch}/t", "key")
    table.create(amounts(spark, 100))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_finish", lambda self, batch_id: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.merge(amounts(spark, 1), added, "b1")
    table.merge(amounts(spark, 10), added, "b2")
    assert table.merge(amounts(spark, 1), added, "b1").first().amount == 111


def test_new_table_replaces_rows_and_ledger(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "key")
    table.create(amounts(spark, *range(100)))
    table.merge(amounts(spark, 1), added, "b1")
    assert table.create(amounts(spark, 5)).count() == 1
    assert table.merge(amounts(spark, 1), added, "b1").first().amount == 6


def test_rerun_in_another_session_leaves_one_copy(spark, scratch):
    def files():
        return [f for _, _, names in os.walk(f"{scratch}/tables") for f in names if f.endswith(".parquet")]
    first = jobs.feature_transform_job(spark, sf_dir("sf0.001"), table_dir=f"{scratch}/tables").count()
    before = len(files())
    again = jobs.feature_transform_job(spark.newSession(), sf_dir("sf0.001"), table_dir=f"{scratch}/tables")
    assert again.count() == first and len(files()) == before


def test_jobs_read_catalog_tables_and_frames(spark):
    baskets, lines = orders.raw_tables(spark, sf_dir("sf0.001"))
    baskets.createOrReplaceTempView("raw_baskets")
    found = orders.user_product_set(spark, {"baskets": "raw_baskets", "basket_lines": lines})
    assert spark_rows(found) == spark_rows(orders.user_product_set(spark, sf_dir("sf0.001")))
