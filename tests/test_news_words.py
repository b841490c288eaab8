"""Trending words, and segmentation with words found in the news, against plain Python."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pytest

from basketworks.plans import news
from tests.conftest import sf_dir
from tests.test_segmentation import HAN, costs_of, python_lexicon, python_tokens


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trending_words(spark, folder):
    rows = [(set(r.seg.split("/")), (r.day - datetime.timedelta(days=r.day.weekday())))
            for r in news.news_segmentation_job(spark, sf_dir(folder)).selectExpr("seg", "to_date(published_at) AS day").collect() if r.seg]
    n, in_week = len(rows), Counter(week for _, week in rows)
    holding, together = Counter(t for words, _ in rows for t in words), Counter((t, week) for words, week in rows for t in words)
    want = {}
    for (token, week), c in together.items():
        r, k = holding[token], in_week[week]
        cells = [(c, r, k), (r - c, r, n - k), (k - c, n - r, k), (n - r - k + c, n - r, n - k)]
        score = 2 * sum(x * math.log(x * n / (a * b)) for x, a, b in cells if x)
        if c * n > r * k and score >= 10.83:
            want[token, week] = (c, r * k / n, score)
    found = {(r.token, r.week): (r.news_cnt, r.expected, r.score) for r in news.news_trending_words(spark, sf_dir(folder)).collect()}
    assert found.keys() == want.keys() and all(found[key] == pytest.approx(want[key]) for key in want)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_segmentation_with_new_words(spark, scratch, folder):
    d = sf_dir(folder)
    new = {r.word: r.cnt for r in news.new_word_discovery(spark, d).collect()}
    kept = python_lexicon(spark.read.parquet(f"{d}/lexicon.parquet").select("word", "freq").toPandas().itertuples(index=False, name=None))
    assert not new.keys() & kept.keys()
    cost, unknown = costs_of({**kept, **new})
    cost = {w: c for w, c in cost.items() if HAN.fullmatch(w)}
    found = news.news_segmentation_with_new_words(spark, d, table_dir=scratch)
    source = spark.read.parquet(f"{d}/channel_news.parquet")
    assert found.drop("seg").exceptAll(source).count() == 0 and found.count() == source.count()
    for r in found.collect():
        tokens = python_tokens(r.sentence, cost, unknown)
        assert r.seg == (None if tokens is None else "/".join(t for t in tokens if len(t) > 1)), r.news_id
    assert {r.word: r.freq for r in spark.table("extended_lexicon").collect()} == {**kept, **new}
