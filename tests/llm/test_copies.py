"""Exact copies, near copies and connected components against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import pytest

from basketworks.llm import candidate_search, exact_dedup, minhash, ngram_join
from basketworks.llm.components import connected_components
from tests.llm.samples import WORD, folder, groups_of, odd_documents, table


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def rows_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


@pytest.mark.parametrize("capacity", [1, 1_000_000])
def test_exact_copies(spark, capacity):
    docs = odd_documents(spark)
    members = defaultdict(list)
    for doc_id, text in rows_of(docs):
        members[lower(text)].append(doc_id)
    found = exact_dedup.exact_duplicates(docs, capacity=capacity).collect()
    assert len(found) == docs.count()
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in members.items()}
    for digest, ids in by_digest.items():
        rows = [r for r in found if r.text_sha256 == digest]
        best = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in rows)
        assert {r.keep_id for r in rows} == {best} and {r.group_size for r in rows} == {len(ids)}
        assert [r.doc_id for r in rows if r.kept] == [best]


def test_directory_doubles_only_where_keys_crowd(spark):
    # Six keys share their first three bits, one key lies in the other half.
    keys = spark.createDataFrame([(k,) for k in range(6)] + [(-1,)], "key long").selectExpr("key << 58 AS key")
    directory = exact_dedup.key_directory(keys, capacity=2)
    assert len(directory) > 8 and len(set(directory)) < len(directory) and directory == sorted(directory)
    held = exact_dedup.with_bucket(keys, directory).groupBy("bucket").count().collect()
    assert len(held) > 3 and max(r["count"] for r in held) <= 2
    assert exact_dedup.key_directory(keys, capacity=7) == [0]


def test_exact_copies_of_a_table(spark):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder('sf0.01')}/documents.parquet')")
    want = sorted(con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.document_copies(spark, folder("sf0.01")).collect())) == want


def test_dropping_copies_keeps_columns_and_one_row_each(spark):
    docs = odd_documents(spark)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [lower(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({lower(t) for _, t in rows_of(docs)})
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def shingles(text):
    words = WORD.findall(lower(text))
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def expected_groups(rows, percent=75):
    sets = [(i, shingles(text)) for i, text in rows]
    edges = [(a, b) for (a, (_, s)), (b, (_, t)) in combinations(enumerate(sets), 2)
             if s and t and min(len(s), len(t)) * 100 >= percent * max(len(s), len(t)) and 100 * len(s & t) >= percent * len(s | t)]
    group = groups_of(edges, range(len(sets)))
    least = defaultdict(list)
    for n, (doc_id, _) in enumerate(sets):
        least[group[n]].append(doc_id)
    smallest = {g: min((i for i in ids if i is not None), default=None) for g, ids in least.items()}
    return sorted(((i, len(s), smallest[group[n]]) for n, (i, s) in enumerate(sets)), key=str)


def edited_copies(spark, rows=120):
    """Made-up texts that are linked to some others of their kind and not to all, after one another."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words)]
    while len(texts) < rows:
        copy = draw.choice(texts).split()
        for _ in range(draw.choice([0, 1, 1, 2])):
            copy[draw.randrange(60)] = f"x{draw.randrange(1000)}"
        texts.append(" ".join(copy))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("block, exact", [(1_000_000, True), (300, False)])
def test_near_copies(spark, monkeypatch, block, exact):
    monkeypatch.setattr(candidate_search, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(candidate_search, "PIVOTS", 2)
    docs = odd_documents(spark).select("doc_id", "text", "key").union(edited_copies(spark).selectExpr("doc_id + 100", "text", "1"))
    found = sorted(map(tuple, ngram_join.ngram_groups(docs, exact=exact).collect()), key=str)
    assert found == expected_groups(rows_of(docs))
    found = minhash.minhash_groups(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected_groups(rows_of(docs), 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_copies_of_a_table(spark):
    docs = table(spark, "sf0.01", "documents")
    found = sorted(map(tuple, ngram_join.ngram_groups(docs).collect()), key=str)
    assert found == expected_groups(rows_of(docs))
    found = sorted(map(tuple, minhash.minhash_groups(docs).drop("kept").collect()), key=str)
    assert found == expected_groups(rows_of(docs), 85)
    assert minhash.minhash_groups(docs.limit(0)).count() == 0


def test_linked_pairs_are_found_among_many_quotes(spark):
    """Made-up pairs of near copies, of which each passage of a few words is also a text of its own, several times over."""
    rows = []
    for k in range(40):
        words = [f"p{k}w{i}" for i in range(104)]
        rows += [" ".join(words), " ".join([*words[:-8], *(f"q{k}w{i}" for i in range(8))])]
        rows += [" ".join(words[i:i + n]) for n in (5, 6, 7) for i in range(98)]
    # In many parts, none of which holds a passage often.
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(30)
    found = {r.doc_id: r.component_id for r in ngram_join.ngram_groups(docs).collect()}
    assert found == {n: n - 1 if n % 296 == 1 else n for n in range(len(rows))}


def test_texts_that_only_share_passages_are_not_searched_together(spark, monkeypatch):
    """Made-up texts in a row, each with the last fifth of the one before."""
    words = [f"w{i}" for i in range(4100)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, 4000, 80)]
    searched, search = [], ngram_join.search_groups

    def counted(source, chosen, *rest):
        searched.append(chosen.count())
        return search(source, chosen, *rest)
    monkeypatch.setattr(ngram_join, "search_groups", counted)
    found = ngram_join.ngram_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert searched == [0] and all(r.doc_id == r.component_id for r in found)


def test_copies_of_one_text_are_not_paired_with_each_other(spark, monkeypatch):
    """Made-up copies of one text with a few words changed in each. Many are linked only through the original."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(words)]
    for n in range(300):
        copy = list(words)
        for place in draw.sample(range(150), draw.choice([1, 2, 3, 4])):
            copy[place] = f"x{n}y{place}"
        texts.append(" ".join(copy))
    draw.shuffle(texts)
    paired, pairs = [], ngram_join._pairs

    def counted(rows):
        paired.append(rows.count())
        return pairs(rows)
    monkeypatch.setattr(ngram_join, "_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(map(tuple, ngram_join.ngram_groups(docs).collect()), key=str)
    assert found == expected_groups(list(enumerate(texts)))
    assert paired[0] < 10 * len(texts)


def test_texts_just_below_a_link_are_not_paired_with_all_copies(spark, monkeypatch):
    """Made-up copies of one text with one word changed, and twins with so many changed that they are linked only to each other."""
    draw = random.Random(6)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(words)]
    for n in range(240):
        copy = list(words)
        if n < 60:
            for place in range(10, 60, 10):
                copy[place] = f"y{n // 2}y{place}"
        copy[draw.randrange(70, 140)] = f"x{n}"
        texts.append(" ".join(copy))
    draw.shuffle(texts)
    paired, pairs = [], ngram_join._pairs

    def counted(rows):
        paired.append(rows.count())
        return pairs(rows)
    monkeypatch.setattr(ngram_join, "_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(map(tuple, ngram_join.ngram_groups(docs).collect()), key=str)
    assert found == expected_groups(list(enumerate(texts)))
    assert paired[0] < len(texts)


def test_dropping_near_copies(spark):
    docs = odd_documents(spark)
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {g for _, size, g in expected_groups([(n, t) for n, (_, t) in enumerate(rows_of(docs))])}
    assert kept.count() == len(groups)
    assert ngram_join.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components(spark, scratch):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(400 + i, 401 + i) for i in range(60)]
    frame = spark.createDataFrame([*edges, (None, 5)], "a long, b long")
    found = dict(map(tuple, connected_components(frame, scratch).collect()))
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert found == {n: g for n, g in groups_of(edges, {n for e in edges for n in e}).items() if n in linked}
