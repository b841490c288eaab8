"""Merging order batches into saved per-user tables equals recomputing them from all orders."""

from __future__ import annotations

import pytest

from basketworks.operators import cleaning, features
from basketworks.plans import upserts
from basketworks.sources.keyed import KeyedTable
from tests.compare import spark_rows

ORDER_SCHEMA = "order_id string, user_id string, order_number string, days_since_prior_order string"
LINE_SCHEMA = "order_id string, product_id string"

# Small made-up orders: a repeated order row, a header row, blank and decimal gaps, a user only
# in the batch, and a line whose order arrives in the batch.
SAVED_ORDERS = [("1", "u1", "1", ""), ("2", "u1", "2", "7.0"), ("2", "u1", "2", "7.0"),
                ("3", "u2", "1", None), ("order_id", "user_id", "order_number", "days_since_prior_order")]
BATCH_ORDERS = [("4", "u1", "3", "10"), ("5", "u3", "1", ""), ("6", "u2", "x", "3")]
LINES = [("1", "10"), ("1", "11"), ("2", "10"), ("3", "12"), ("4", "13"), ("4", "10"), ("5", "10"),
         ("6", "14"), ("1", "bad")]


def frames(spark):
    saved = spark.createDataFrame(SAVED_ORDERS, ORDER_SCHEMA)
    batch = spark.createDataFrame(BATCH_ORDERS, ORDER_SCHEMA)
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    return saved, batch, lines


def full_product_set(saved, batch, lines):
    return features.user_product_set(cleaning.order_lines_joined(saved.unionByName(batch), lines))


def full_order_features(saved, batch):
    return features.user_order_features(cleaning.clean_baskets(saved.unionByName(batch)))


def test_merge_product_records(spark, scratch):
    saved, batch, lines = frames(spark)
    path = f"{scratch}/records"
    upserts.save_user_product_records(spark, saved, lines, path, buckets=4)
    got = upserts.merge_user_product_records(spark, batch, lines, path, "b1", buckets=4)
    want = spark_rows(full_product_set(saved, batch, lines))
    assert spark_rows(got) == want
    again = upserts.merge_user_product_records(spark, batch, lines, path, "b1", buckets=4)
    assert spark_rows(again) == want


def test_merge_order_features(spark, scratch):
    saved, batch, _ = frames(spark)
    path = f"{scratch}/features"
    upserts.save_user_order_features(spark, saved, path, buckets=4)
    got = upserts.merge_user_order_features(spark, batch, path, "b1", buckets=4)
    want = spark_rows(full_order_features(saved, batch))
    assert spark_rows(got) == want
    assert spark_rows(upserts.merge_user_order_features(spark, batch, path, "b1", buckets=4)) == want


def test_interrupted_merge_resumes(spark, scratch, monkeypatch):
    saved, batch, _ = frames(spark)
    path = f"{scratch}/features"
    upserts.save_user_order_features(spark, saved, path, buckets=4)
    real = KeyedTable._record

    def fail_on_done(self, batch_id, state):
        if state == "done":
            raise RuntimeError("stopped before the merge was recorded")
        real(self, batch_id, state)

    monkeypatch.setattr(KeyedTable, "_record", fail_on_done)
    with pytest.raises(RuntimeError):
        upserts.merge_user_order_features(spark, batch, path, "b1", buckets=4)
    monkeypatch.setattr(KeyedTable, "_record", real)
    got = upserts.merge_user_order_features(spark, batch, path, "b1", buckets=4)
    assert spark_rows(got) == spark_rows(full_order_features(saved, batch))
