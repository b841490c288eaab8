"""Segmentation against a plain-Python statement of the same rules, on small and odd inputs."""

from __future__ import annotations

import itertools
import math
import re

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from basketworks.operators import segmentation
from basketworks.plans import news
from tests.conftest import sf_dir

BLOCK = regex.compile(r"\p{Han}+|[a-z0-9]+")
HAN = regex.compile(r"\p{Han}+")


def python_lexicon(rows):
    kept = {}
    for word, freq in rows:
        if word is None or word == "" or freq is None or pd.isna(freq) or freq <= 0:
            continue
        kept[word] = max(kept.get(word, 0), int(freq))
    return kept


def costs_of(kept):
    total = sum(kept.values())
    cost = {w: int(math.floor(1000 * math.log(total / f) + 0.5)) for w, f in kept.items()}
    return cost, int(math.floor(1000 * math.log(total) + 0.5))


def best_split(block, cost, unknown):
    """Least-cost split; ties go to the lexicographically longest piece lengths."""
    memo = {len(block): (0, ())}
    for i in range(len(block) - 1, -1, -1):
        best = None
        for n in range(1, len(block) - i + 1):
            piece = block[i:i + n]
            c = cost.get(piece, unknown if n == 1 else None)
            if c is None:
                continue
            rest_c, rest_l = memo[i + n]
            cand = (c + rest_c, (n,) + rest_l)
            if best is None or cand[0] < best[0] or (cand[0] == best[0] and cand[1] > best[1]):
                best = cand
        memo[i] = best
    return memo[0][1]


def exhaustive_split(block, cost, unknown):
    best = None
    for cuts in itertools.product([0, 1], repeat=len(block) - 1):
        lens, run = [], 1
        for c in cuts:
            if c:
                lens.append(run)
                run = 1
            else:
                run += 1
        lens.append(run)
        total, pos, ok = 0, 0, True
        for n in lens:
            c = cost.get(block[pos:pos + n], unknown if n == 1 else None)
            if c is None:
                ok = False
                break
            total += c
            pos += n
        if ok and (best is None or total < best[0] or (total == best[0] and tuple(lens) > best[1])):
            best = (total, tuple(lens))
    return best[1]


def python_tokens(text, cost, unknown):
    if text is None:
        return None
    out = []
    for block in BLOCK.findall(text.lower()):
        if not re.match(r"[a-z0-9]", block):
            pos = 0
            for n in best_split(block, cost, unknown):
                piece = block[pos:pos + n]
                for size in (2, 3):
                    if size < n:
                        out += [piece[s:s + size] for s in range(n - size + 1) if piece[s:s + size] in cost]
                out.append(piece)
                pos += n
        else:
            out.append(block)
    return out


def test_fold_matches_exhaustive_search():
    # Made-up words with overlaps (ab / bc / abc) and equal costs, to exercise the tie rule.
    kept = {"甲乙": 10, "乙丙": 10, "甲乙丙": 5, "丙丁": 20, "丁": 20, "乙": 10, "甲": 10}
    cost, unknown = costs_of(kept)
    for block in ["甲乙丙丁", "乙丙丁甲乙", "甲乙丙甲乙丙丁丁", "戊甲乙己", "丁丁丁丁"]:
        assert best_split(block, cost, unknown) == exhaustive_split(block, cost, unknown)


def test_handmade_sentences(spark):
    # Made-up dictionary and sentences: overlaps, unknown characters, Latin runs, punctuation.
    lex = spark.createDataFrame(
        [("甲乙", 10), ("乙丙", 10), ("甲乙丙", 5), ("丙丁", 20), ("甲乙丙丁", 1), ("甲乙", 3),
         ("", 4), ("零", 0), ("空", None)], "word string, freq bigint")
    rows = [(1, "甲乙丙丁。"), (2, None), (3, ""), (4, "。。 \t"), (5, "Hello甲乙 World42丙丁！"),
            (6, "戊己甲乙丙"), (7, "甲乙丙丁"), (8, "ＡＢ１２甲乙")]
    df = spark.createDataFrame(rows, "news_id bigint, sentence string")
    got = {r.news_id: r.seg for r in segmentation.segment_text(df, "sentence", lex, key="news_id").collect()}
    kept = python_lexicon([("甲乙", 10), ("乙丙", 10), ("甲乙丙", 5), ("丙丁", 20), ("甲乙丙丁", 1),
                           ("甲乙", 3), ("", 4), ("零", 0), ("空", None)])
    cost, unknown = costs_of(kept)
    for key, text in rows:
        toks = python_tokens(text, cost, unknown)
        want = None if toks is None else "/".join(t for t in toks if len(t) > 1)
        assert got[key] == want, (key, got[key], want)
    assert got[2] is None and got[3] == "" and got[4] == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_news_jobs_match_python(spark, folder):
    d = sf_dir(folder)
    lex_pd = spark.read.parquet(f"{d}/lexicon.parquet").select("word", "freq").toPandas()
    cost_all, unknown = costs_of(python_lexicon(lex_pd.itertuples(index=False, name=None)))
    cost = {w: c for w, c in cost_all.items() if HAN.fullmatch(w)}
    src = spark.read.parquet(f"{d}/news_seg.parquet").toPandas()

    want_tokens = {r.news_id: python_tokens(r.sentence, cost, unknown) for r in src.itertuples()}
    seg = news.news_segmentation_job(spark, d)
    assert seg.columns == ["news_id", "sentence", "channel", "published_at", "seg"]
    got = {r.news_id: r.seg for r in seg.select("news_id", "seg").collect()}
    assert len(got) == len(src)
    for key, toks in want_tokens.items():
        want = None if toks is None else "/".join(t for t in toks if len(t) > 1)
        assert got[key] == want, (key, got[key], want)

    rows = news.news_token_rows(spark, d).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.news_id, []).append((r.pos, r.token))
    for key, toks in want_tokens.items():
        assert [t for _, t in sorted(by_id.get(key, []))] == (toks or [])

    counts = {r.token: r.cnt for r in news.news_token_counts(spark, d).collect()}
    expect = {}
    for toks in want_tokens.values():
        for t in toks or []:
            if len(t) > 1:
                expect[t] = expect.get(t, 0) + 1
    assert counts == expect

    per_channel = news.channel_word_counts(spark, d)
    summed = {r.token: r.total for r in per_channel.groupBy("token").agg(F.sum("cnt").alias("total")).collect()}
    assert summed == expect


def test_channel_top_words_ranks(spark):
    d = sf_dir("odd")
    counts = news.channel_word_counts(spark, d).toPandas()
    top = news.channel_top_words(spark, d).toPandas()
    want = []
    for channel, grp in counts.groupby("channel", dropna=False):
        for r in grp.itertuples():
            rank = 1 + int((grp.cnt > r.cnt).sum())
            if rank <= 20:
                want.append((channel if isinstance(channel, str) else None, r.token, r.cnt, rank))
    got = [(c if isinstance(c, str) else None, t, n, k)
           for c, t, n, k in top[["channel", "token", "cnt", "word_rank"]].itertuples(index=False)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
