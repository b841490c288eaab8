"""Source divergence against a plain computation over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketworks.llm.divergence import skyband, source_divergence
from tests.llm.samples import odd_documents, table

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, top):
    seen, groups = defaultdict(Counter), {}
    for lang, source, text in rows:
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in TERM.findall(text or "")]
        seen[lang or ""].update(set(words))
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
    found = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        mine = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // (total + len(kept)) for t in kept}
        p = {s: shares(c) for s, c in mine.items()}
        q = shares(sum(mine.values(), Counter()))
        for s in mine:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in mine if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if mine[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("source", ["made up", "table"])
def test_divergence(spark, source):
    if source == "table":
        docs, top = table(spark, "odd", "documents"), 200
    else:
        docs, top = odd_documents(spark).selectExpr("CASE WHEN doc_id % 3 > 0 THEN 'xx' END AS lang", "source", "text", "key AS n", "doc_id AS term"), 2
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, source_divergence(docs, top=top).collect())) == plain_divergence(rows, top)
    assert source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_what_few_points_dominate():
    draw = np.random.default_rng(4)
    high, low = draw.integers(0, 40, 1500), draw.integers(0, 40, 1500)
    place = draw.permutation(1500)
    above = [sum((high >= h) & (low <= w) & (place < p)) for h, w, p in zip(high, low, place)]
    assert sorted(skyband(high, low, place, 7)) == [i for i, n in enumerate(above) if n < 7]
