"""Profiles against counts in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from basketworks.operators.profiles import profile
from basketworks.plans.profiles import RAW_TABLES, table_profile_job
from tests.conftest import sf_dir


def plain_profile(values, is_text):
    counts = Counter(v for v in values if v is not None)
    figures = (len(values), values.count(None), len(counts), max(counts.values(), default=0))
    if not is_text:
        return (*figures, None, None, None, None)
    blank = sum(n for v, n in counts.items() if not v.strip(" \t\n\r"))
    return (*figures, blank, sum(n for v, n in counts.items() if v != v.strip(" \t\n\r")) - sum(n for v, n in counts.items() if v and not v.strip(" \t\n\r")),
            sum(n for v, n in counts.items() if re.fullmatch("[0-9]+", v)), max(map(len, counts), default=None))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raw_tables(spark, folder):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in table_profile_job(spark, sf_dir(folder)).collect()}
    want = {}
    for name in RAW_TABLES:
        table = pq.read_table(f"{sf_dir(folder)}/{name}.parquet")
        for column in table.schema:
            want[name, column.name] = plain_profile(table[column.name].to_pylist(), str(column.type) in ("string", "large_string"))
    assert found == want


def test_any_columns(spark):
    # Made-up values: long texts that differ at their end, nested columns, an awkward name.
    rows = [("x" * 99 + "a", [1, None], b"\xff", 1.5), ("x" * 99 + "b", [1], b"\xfe", 1.5), (" \n", None, None, None), ("7\n", [1], b"\xff", 2.0)]
    frame = spark.createDataFrame(rows, "`a.b``c` string, list array<int>, raw binary, number double")
    found = {r.column_name: tuple(r)[2:] for r in profile(frame, "t").collect()}
    assert found == {"a.b`c": (4, 0, 4, 1, 1, 1, 0, 100), "list": (4, 1, 2, 2, None, None, None, None),
                     "raw": (4, 1, 2, 2, None, None, None, None), "number": (4, 1, 2, 2, None, None, None, None)}
    empty = {r.column_name: tuple(r)[2:] for r in profile(frame.limit(0), "t").collect()}
    assert empty["a.b`c"] == (0, 0, 0, 0, 0, 0, 0, None) and empty["raw"] == (0, 0, 0, 0, None, None, None, None)
