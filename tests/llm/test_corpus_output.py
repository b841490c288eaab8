"""Packing, mixing, preference pairs, the archive and the whole pipeline."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketworks.llm import mixing, packing, preferences, warc
from tests.llm.samples import folder, odd_documents, table


@pytest.mark.parametrize("source", ["made up", "table"])
def test_packing_round_trip(spark, source):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = odd_documents(spark) if source == "made up" else table(spark, "sf0.01", "documents")
    rows = packing.pack_documents(docs, keep_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.token_ids) // 4 and zlib.crc32(r.token_ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4"), r.doc_tokens))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 2048
    want = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        want[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    assert texts.keys() == want.keys()
    for doc_id, whole in want.items():
        if len(whole) == 1:
            pieces = sorted(texts[doc_id], key=lambda p: p[0])
            assert np.concatenate([p[1] for p in pieces]).tolist() == whole[0]
            assert {p[2] for p in pieces} == {len(whole[0])}
        else:
            assert sum(len(p[1]) for p in texts[doc_id]) == sum(map(len, whole))
    if source == "table":
        assert sum(r.length for r in rows) > 0.98 * 2048 * len(sequences)


def test_packing_no_rows(spark):
    assert packing.pack_documents(odd_documents(spark).limit(0)).count() == 0


def test_knapsack_prices_a_pattern_like_all_combinations():
    price = np.array([0.1, 0.35, 0.0, 0.72])
    best = max(a * .1 + b * .35 + d * .72 for a in range(11) for b in range(6) for d in range(3) if a + 2 * b + 4 * d <= 10)
    assert packing.best_pattern(price, 10) @ price == pytest.approx(best)


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "big").alias("source"))
    mixed = mixing.mix_sources(docs, {"small": 2.0, "big": 2.0})
    counts = dict(mixed.groupBy("source").count().collect())
    assert None not in counts
    assert counts["small"] == pytest.approx(20_000, rel=0.03) and counts["big"] == pytest.approx(20_000, rel=0.03)
    copies = Counter(r[0] for r in mixed.where("source = 'small'").groupBy("doc_id").count().select("count").collect())
    # With a mean of 5 copies, 17.5% of the documents have exactly 5.
    assert copies[5] / 4000 == pytest.approx(0.175, abs=0.025)
    again = mixing.mix_sources(docs.repartition(7), {"small": 2.0, "big": 2.0})
    assert mixed.exceptAll(again).count() == 0
    order = [r.doc_id for r in mixed.select("doc_id").limit(1000).collect()]
    assert order != sorted(order)


def test_mixing_odd_rows(spark):
    docs = odd_documents(spark)
    assert set(mixing.mix_sources(docs).columns) == {*docs.columns, "copy_no"}
    assert mixing.mix_sources(docs, {None: 1.0}).where("source IS NOT NULL").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert set(mixing.mix_sources(mixing.mix_sources(docs)).columns) == {*docs.columns, "copy_no"}


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns: pair 1 parts at its last turn, pair 2 does not part, pair 3 has odd rows.
    turns = [(1, True, 0, "user", "Hi"), (1, False, 0, "user", "Hi"), (1, True, 1, "assistant", "Yes"), (1, False, 1, "assistant", "No"),
             (1, True, 2, "user", "Bye"), (1, False, 2, "user", "Bye"),
             (2, True, 0, "user", "A"), (2, False, 0, "user", "A"), (3, True, None, None, None), (3, True, 1, "assistant", ""),
             (3, True, 1, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, chosen boolean, turn int, role string, text string")
    found = sorted((r.conv_id, r.part, r.turn, r.trained) for r in preferences.format_preferences(frame).collect())
    assert found == [(1, "chosen", 1, True), (1, "chosen", 2, False), (1, "prompt", 0, False), (1, "rejected", 1, True),
                     (1, "rejected", 2, False), (2, "prompt", 0, False), (3, "chosen", -1, False), (3, "chosen", 1, True)]
    assert preferences.format_preferences(frame.limit(0)).count() == 0


def test_archive_round_trip(spark, scratch):
    page = "<p>" + "x" * 200
    rows = [(3, "http://a/1", page), (1, "http://a/2\r\nX: y", page), (2, None, page), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
            (7, "u", "é" * 50), (8, "u", "é" * 50), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    archive = warc.read_archive(spark, warc.write_archive(pages, f"{scratch}/archive"))
    found = {r.page_id: r for r in archive.collect()}
    assert {i: r.payload.decode() for i, r in found.items()} == {i: html or "" for i, _, html in rows}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {2: 1, 3: 1, 8: 7, None: 1}
    record = {r.page_id: bytes(r.record) for r in warc.warc_records(archive).collect()}
    assert record[4].endswith(b"Content-Length: 5\r\n\r\nshort\r\n\r\n") and b"\r\nX: y" not in record[1]


def test_pipeline(spark):
    docs = table(spark, "sf0.01", "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, folder("sf0.01"))
        path = f"{corpus_pipeline.run_folder(spark, 'test')}/{name}"
        kept = corpus_pipeline.saved(kept, path)
        assert kept.count() > 0
        if name != "packing":
            assert kept.columns == docs.columns
            assert kept.select("doc_id").distinct().exceptAll(before.select("doc_id").distinct()).count() == 0
    assert kept.agg(F.count_distinct("doc_id")).first()[0] == before.agg(F.count_distinct("doc_id")).first()[0]
