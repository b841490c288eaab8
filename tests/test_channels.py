"""Channels of the news: held-out accuracy of the classifier, and dictionaries per channel against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketworks.operators.group_lexicons import group_lexicons
from basketworks.plans import channels
from tests.compare import spark_rows
from tests.conftest import sf_dir
from tests.test_lexicon_reestimation import LEXICON
from tests.test_segmentation import BLOCK, best_split, costs_of, python_lexicon


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_channels_of_unseen_sentences(spark, folder):
    d = sf_dir(folder)
    news = spark.read.parquet(f"{d}/channel_news.parquet")
    saved = channels.news_channel_classification(spark, d)
    assert spark_rows(saved.select("news_id", "channel")) == spark_rows(news.select("news_id", "channel"))
    rows = saved.join(news.select("news_id", "sentence"), "news_id").toPandas()
    assert set(rows.predicted_channel) <= set(rows.channel.dropna())
    assert rows.groupby("sentence", dropna=False).predicted_channel.nunique().max() == 1
    known = rows[rows.channel.notna()]
    assert (known.channel == known.predicted_channel).mean() >= 0.80


def test_channels_without_words_or_labels(spark, scratch):
    # Made-up news: one channel for nearly everything, text without words, and no known channel at all.
    rows = [(1, "中国人民", "a"), (2, "中国", "a"), (3, None, None), (4, "", None), (5, "！？", "b"), (6, "好", None)]
    news = spark.createDataFrame(rows, "news_id long, sentence string, channel string")
    lexicon = spark.createDataFrame(LEXICON, "word string, freq long")
    got = channels.classified_news(news, lexicon, f"{scratch}/some").collect()
    assert len(got) == 6 and all(r.predicted_channel in ("a", "b") for r in got)
    unknown = channels.classified_news(news.withColumn("channel", F.lit(None).cast("string")), lexicon, f"{scratch}/none")
    assert [r.predicted_channel for r in unknown.collect()] == [None] * 6
    assert channels.classified_news(news.limit(0), lexicon, f"{scratch}/empty").count() == 0


def python_splits(texts, freqs):
    cost, unknown = costs_of(freqs)
    cost = {w: c for w, c in cost.items() if all("一" <= ch <= "鿿" for ch in w)}
    splits = []
    for text in texts:
        pieces = []
        for block in BLOCK.findall((text or "").lower()):
            pos = 0
            for n in [len(block)] if block.isascii() else best_split(block, cost, unknown):
                pieces.append(block[pos:pos + n])
                pos += n
        splits.append(pieces)
    return splits


def python_group(texts):
    """Plain rounds over one group: (counts of the last round, rows split otherwise than at first)."""
    freqs, seen, first = python_lexicon(LEXICON), [], None
    words = list(freqs)
    while True:
        splits = python_splits(texts, freqs)
        first = first or splits
        counts = {w: sum(s.count(w) for s in splits) for w in words}
        if counts in seen:
            return counts, sum(a != b for a, b in zip(first, splits))
        seen.append(counts)
        freqs = {w: 1 + c for w, c in counts.items()}


def test_group_lexicons_against_python(spark, scratch):
    # Made-up sentences per channel: reposts, a channel without words, one of letters only, and NULL.
    texts = {"a": ["中国人民好", "中国人", "国人中国人民", "中国人民好", "中国人"], "b": ["！", None, ""], "c": ["ABC abc", "x1"],
             None: ["国人民", "国人", "国人民", "中 国人", "中国人民中国人民", "ABC中国 人民"], "": ["民人好坏", "国人"]}
    news = spark.createDataFrame([(c, t) for c, all_texts in texts.items() for t in all_texts], "channel string, t string")
    lexicon = spark.createDataFrame(LEXICON, "word string, freq long")
    got = group_lexicons(news, "channel", "t", lexicon, f"{scratch}/lexicons")
    want = []
    for channel, all_texts in texts.items():
        counts, changed = python_group(all_texts)
        want += [(channel, w, 1 + n, n, changed) for w, n in counts.items()]
    assert any(row[4] for row in want)
    assert spark_rows(got) == sorted(want, key=repr)
    none = group_lexicons(news.limit(0), "channel", "t", lexicon, f"{scratch}/none")
    assert none.columns == got.columns and none.count() == 0
