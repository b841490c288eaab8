"""Number checks of raw text fields against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from basketworks.plans import jobs, orders
from tests.conftest import sf_dir


def is_int(text):
    return bool(text is not None and re.fullmatch(r"[+-]?\d+", text) and -2 ** 31 <= int(text) < 2 ** 31)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_integer_flags(spark, folder):
    rows = spark.read.parquet(sf_dir(folder) + "/baskets.parquet").select(
        "order_id", "order_number", "order_dow", "order_hour_of_day").collect()
    extra = [("x", "１２", "٣", "+7"), ("y", "2147483648", "-2147483648", "3\n"), ("z", " 3", "3.0", "")]
    baskets = spark.createDataFrame([*map(tuple, rows), *extra], "order_id string, order_number string, order_dow string, order_hour_of_day string")
    found = orders.validate_integer_fields(spark, {"baskets": baskets}).select("order_id", "order_number_ok", "order_dow_ok", "hour_ok")
    assert sorted(map(tuple, found.collect())) == sorted((r[0], *map(is_int, r[1:])) for r in [*map(tuple, rows), *extra])


@pytest.mark.parametrize("flag", ["reordered", "recorded"])
def test_lenient_flags_of_the_unfiltered_job(spark, scratch, flag):
    lines = spark.read.parquet(sf_dir("odd") + "/basket_lines.parquet")
    # Flags as other exports write them, made up for the test.
    more = spark.createDataFrame([("1", "p", "1", v) for v in ("1.0", "-3", "+2", "x", "", None, " 1")], lines.schema)
    lines = lines.union(more)
    tables = {"baskets": spark.read.parquet(sf_dir("odd") + "/baskets.parquet"), "basket_lines": lines.withColumnRenamed("reordered", flag)}
    jobs.unfiltered_feature_job(spark, tables, out_dir=scratch)
    flags = defaultdict(list)
    for row in lines.collect():
        number = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", row.reordered or "")
        flags[row.product_id].append(int(number[1]) if number else None)
    known = {p: [v for v in values if v is not None] for p, values in flags.items()}
    want = {p: (sum(known[p]) if known[p] else None, len(values)) for p, values in flags.items()}
    found = spark.read.parquet(f"{scratch}/product_features").collect()
    assert {r.product_id: (r.prod_sum_rod, r.prod_cnt) for r in found} == want and want["p"] == (0, 7)
