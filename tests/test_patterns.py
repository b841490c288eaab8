"""Association rules against subset counts, and new words against their SQL."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketworks.plans import news
from tests.conftest import duck_views, sf_dir


def plain_rules(lines, support, confidence):
    """Every rule, from counts of all subsets of all baskets (``support`` and ``confidence`` as one in so many)."""
    baskets = defaultdict(set)
    for order, product in lines:
        if product and product.isascii() and product.isdigit():
            baskets[order].add(product)
    counts = Counter(s for b in baskets.values() for size in range(1, len(b) + 1) for s in combinations(sorted(b), size))
    total = len(baskets)
    rules = {}
    for whole, n in counts.items():
        for c in whole if len(whole) > 1 and support * n >= total else ():
            left = tuple(p for p in whole if p != c)
            if confidence * n >= counts[left]:
                rules[",".join(left), c] = (n, n / total, n / counts[left], n / counts[left] * total / counts[c,])
    return rules


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_new_words(spark, folder):
    found = {r.word: tuple(r)[1:] for r in news.new_word_discovery(spark, sf_dir(folder)).collect()}
    want = {r[0]: r[1:] for r in duck_views(sf_dir(folder)).execute(news.NEW_WORD_DISCOVERY_SQL).fetchall()}
    assert found.keys() == want.keys() and all(found[w] == pytest.approx(want[w]) for w in want)


def test_block_edges_count_as_a_character(spark):
    # Made-up sentences: 甲乙 fills most of its blocks and has two neighbours in others.
    texts = [f"甲乙。{i}" for i in range(4)] + ["丙甲乙丁", "戊甲乙己", "庚辛壬癸" * 100]
    frame = spark.createDataFrame([(t,) for t in texts], "sentence string")
    nothing = spark.createDataFrame([], "word string, freq long")
    found = {r.word: r.freedom for r in news.new_word_discovery(spark, {"channel_news": frame, "lexicon": nothing}).collect()}
    # Four edges, and two other characters once each.
    assert found == {"甲乙": pytest.approx(4 / 6 * 0.5849625 + 2 / 6 * 2.5849625)}
