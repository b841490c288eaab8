"""User segments: five groups, every user nearest to the own centre, most of the spread explained."""

from __future__ import annotations

import numpy as np
import pytest

from basketworks.plans import segments
from basketworks.plans.orders import USER_FEATURE_TABLE_SQL
from tests.compare import spark_rows
from tests.conftest import duck_views, sf_dir


def unit(columns: np.ndarray) -> np.ndarray:
    """Plain restatement of the scaling: gaps take the mean, then mean 0 and deviation 1."""
    filled = np.where(np.isnan(columns), np.nanmean(columns, axis=0), columns)
    sd = filled.std(axis=0)
    return np.where(sd > 1e-12, (filled - filled.mean(axis=0)) / np.where(sd > 1e-12, sd, 1), 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_segments(spark, folder):
    d = sf_dir(folder)
    users = duck_views(d).execute(USER_FEATURE_TABLE_SQL).df()
    saved = segments.user_segments(spark, d).toPandas()
    assert sorted(saved.user_id) == sorted(users.user_id)
    joined = users.merge(saved, on="user_id")
    points = unit(joined[segments.HABITS].astype(float).to_numpy())
    segment = joined.segment.to_numpy()
    assert set(segment) == set(range(5))
    centres = np.array([points[segment == s].mean(axis=0) for s in range(5)])
    far = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    own = far[np.arange(len(points)), segment]
    assert (own <= far.min(axis=1) + 1e-9).mean() >= 0.99
    assert own.sum() <= 0.45 * (points ** 2).sum()
    assert joined.groupby(segments.HABITS, dropna=False).segment.nunique().max() == 1


def test_scaled_columns(spark):
    rows = [("a", 1.0, 5, None), ("b", None, 5, None), ("c", 4.0, 5, None), ("d", 10.0, None, None)]
    df = spark.createDataFrame(rows, "id string, x double, same int, none double")
    got = {r[0]: r[1:] for r in segments.scaled(df, ["x", "same", "none"]).collect()}
    want = unit(np.array([[1.0], [np.nan], [4.0], [10.0]]))[:, 0]
    assert [got[r[0]][0] for r in rows] == pytest.approx(list(want))
    assert all(v[1:] == (0.0, 0.0) for v in got.values())


def test_few_or_no_rows(spark):
    schema = "id string, x double"
    assert segments.segmented(spark.createDataFrame([], schema), ["x"]).collect() == []
    same = segments.segmented(spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 3.0)], schema), ["x"])
    by_id = {r.id: r.segment for r in same.collect()}
    assert by_id["a"] == by_id["b"] != by_id["c"]
    assert len(spark_rows(same)) == 3
