"""Estimates within their bounds, and word counts and flags against plain Python."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketworks.plans import news, orders, text
from tests.conftest import sf_dir

FOLDER = "sf0.01"


@pytest.mark.parametrize("job,key,value", [(orders.approx_user_distinct_products, "user_id", "product_id"),
                                           (orders.approx_product_buyers, "product_id", "user_id")])
def test_distinct_counts_per_key(spark, job, key, value):
    joined = orders.order_lines_joined(spark, sf_dir(FOLDER))
    exact = dict(joined.groupBy(key).agg(F.count_distinct(value)).collect())
    found = dict(map(tuple, job(spark, sf_dir(FOLDER)).collect()))
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_words(spark):
    exact = dict(text.word_count(spark, sf_dir(FOLDER)).collect())
    assert text.approx_distinct_words(spark, sf_dir(FOLDER)).first()[0] == pytest.approx(len(exact), rel=0.02)
    total, top = sum(exact.values()), dict(map(tuple, text.approx_top_words(spark, sf_dir(FOLDER)).collect()))
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= top.keys()
    assert all(exact[w] >= 0.0005 * total and abs(n - exact[w]) <= 0.01 * exact[w] for w, n in top.items())
    lines = [r.value for r in text.corpus_lines(spark, sf_dir(FOLDER)).collect()]
    plain = Counter(w for line in lines for w in unicodedata.normalize("NFC", line).lower().split())
    assert dict(text.normalized_word_count(spark, sf_dir(FOLDER)).collect()) == plain


def test_products_and_basket_sizes(spark):
    sizes = sorted(r.basket_size for r in orders.order_basket_size(spark, sf_dir(FOLDER)).collect())
    found = orders.approx_basket_size_quantiles(spark, sf_dir(FOLDER)).first()
    for q, value in zip((0.5, 0.9, 0.99), found):
        assert value in sizes[max(0, int((q - 0.01) * len(sizes))):int((q + 0.01) * len(sizes)) + 1]
    exact = dict(orders.product_sales(spark, sf_dir(FOLDER)).collect())
    top = dict(map(tuple, orders.approx_top_products(spark, sf_dir(FOLDER)).collect()))
    assert {p for p, n in exact.items() if n >= 0.001 * sum(exact.values())} <= top.keys()
    assert all(exact[p] == n for p, n in top.items())


def test_preview_shows_given_rows(spark):
    baskets = orders.raw_tables(spark, sf_dir(FOLDER))[0]
    shown = orders.preview_rows(spark, sf_dir(FOLDER))
    assert shown.count() == 20 and shown.exceptAll(baskets).count() == 0


def test_search_index(spark):
    index = news.news_search_index(spark, sf_dir("sf0.001"))
    counts = dict(index.groupBy("token").agg(F.sum("cnt")).collect())
    assert counts == dict(news.news_token_counts(spark, sf_dir("sf0.001")).collect())
    assert index.where("score <= 0 OR score IS NULL").count() == 0
