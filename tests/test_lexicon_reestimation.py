"""Lexicon re-estimation against a plain-Python run of the same rounds on small made-up text."""

from __future__ import annotations

import math

from basketworks.operators import segmentation
from tests.compare import spark_rows
from tests.test_segmentation import BLOCK, best_split, costs_of, python_lexicon

# Made-up dictionary and sentences: overlapping words, a repeated word, an unusable entry and
# text the dictionary does not cover.
LEXICON = [("中国", 50), ("国人", 40), ("中国人", 5), ("人民", 30), ("民", 10), ("中", 20), ("国", 20),
           ("人", 25), ("好", 15), ("中国", 60), ("", 9), ("坏", 0), ("abc", 7)]
SENTENCES = ["中国人民好", "中国人", "国人中国人民", "ABC中国 人民", None, "", "好好好", "中国人民中国人民"]


def python_rounds(prior_weight=1.0):
    base = python_lexicon(LEXICON)
    base_total = float(sum(base.values()))
    current, seen, rounds = dict(base), [], 0
    while True:
        rounds += 1
        cost, unknown = costs_of(current)
        han_cost = {w: c for w, c in cost.items() if all("一" <= ch <= "鿿" for ch in w)}
        counts = {}
        for text in SENTENCES:
            if text is None:
                continue
            for block in BLOCK.findall(text.lower()):
                if block.isascii():
                    pieces = [block]
                else:
                    pos, pieces = 0, []
                    for n in best_split(block, han_cost, unknown):
                        pieces.append(block[pos:pos + n])
                        pos += n
                for p in pieces:
                    if p in base:
                        counts[p] = counts.get(p, 0) + 1
        total_pieces = max(sum(counts.values()), 1)
        current = {w: f + (math.floor(prior_weight * float(counts[w]) * base_total / float(total_pieces) + 0.5)
                           if w in counts else 0) for w, f in base.items()}
        if counts in seen:
            break
        seen.append(counts)
    total = sum(current.values())
    return sorted((w, f, total, counts.get(w, 0), rounds) for w, f in current.items())


def test_reestimation_matches_python(spark, scratch):
    texts = spark.createDataFrame(list(enumerate(SENTENCES)), "id long, sentence string")
    lexicon = spark.createDataFrame(LEXICON, "word string, freq long")
    got = segmentation.reestimate_lexicon(texts, "sentence", "id", lexicon, f"{scratch}/lex")
    assert spark_rows(got) == sorted(python_rounds(), key=repr)
