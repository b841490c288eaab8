"""Personal data, quality rules, URL verdicts and toxicity against plain statements of their rules."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pytest

from basketworks.llm import pii, quality, toxicity, url_filter
from basketworks.llm.deobfuscation import Restorer, letter_counts
from tests.llm.samples import WORD, folder, odd_documents, table

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Made up for the tests; none belongs to anyone.
PRIVATE = ["a@b.co x.y@z c@d..e f@g.h.i@j.k", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.4 1.2.3", "4111 1111-1111 1111, 4111111111111112",
           "+1 (202) 555-0100 +12 +49.30.1234567890123 ++1 222 3333", "@@ a@ @b.c é@ü.de 😀 q@r.st", "4" * 40 + " 1.1.1." + "9" * 5000, "1.1.1." + "0" * 5000 + " 1.1.1." + "0" * 5000 + "7 1.2.3.0256",
           None, ""]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": lambda: True, "ip": lambda: all(len(p.lstrip("0")) < 4 and int(p[-9:]) <= 255 for p in found.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]()


def base_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m.group())]


@pytest.mark.parametrize("source", ["made up", "table"])
def test_personal_data(spark, source):
    docs = (table(spark, "sf0.01", "documents") if source == "table"
            else spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string"))
    texts = dict(docs.select("doc_id", "text").collect())
    found = pii.find_personal_data(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = base_spans(texts[row.doc_id])
        kinds = Counter(s.split(":")[0] for s in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(kinds[k] for k in PATTERNS), texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.split(",")[:len(spans)] == spans or not spans


def test_terms_that_reveal_an_identifier_are_removed(spark):
    # Made up: one name always stands beside the same address, other words stand everywhere.
    rows = [(i, "write to Quandry at q@example.org about lunch") for i in range(5)]
    rows += [(i, "write about lunch at noon to everyone") for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.join(pii.find_personal_data(docs), "doc_id")
    clean = {r[0] for r in found.select(pii.sanitised("text", "spans")).distinct().collect()}
    assert clean == {"write to  at <email> about lunch", "write about lunch at noon to everyone"}


@pytest.mark.parametrize("times", [1, 2])
def test_terms_that_reveal_a_rare_identifier_are_removed_everywhere(spark, times):
    # Made up: a short name, a user name and a customer number, far from an address that occurs once or twice.
    filler = "we had lunch at noon and talked about the weather " * 5
    # A plain word that happens to stand there alone stays.
    rows = [(i, f"Ng alias fox77 has number 480213 {filler} q@example.org {filler} so Ng left oddly") for i in range(times)]
    # The second time, the name also stands in a text without the address.
    rows += [(10, "lunch with Ng at noon")] * (times > 1)
    others = spark.range(20, 20_000).selectExpr("id", f"'alias has number so left with {filler[:50]}'")
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(others)
    found = docs.where("doc_id < 20").join(pii.find_personal_data(docs), "doc_id")
    clean = {r[0] for r in found.select(pii.sanitised("text", "spans")).collect()}
    assert clean == {f" alias  has number  {filler} <email> {filler} so  left oddly", *["lunch with  at noon"] * (times > 1)}


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("source", ["made up", "table"])
def test_quality_measurements(spark, source):
    docs = (odd_documents(spark) if source == "made up" else table(spark, "sf0.01", "documents")).select("doc_id", "text")
    found = quality.rule_ledger(docs)
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found.collect()
                 if r.doc_id is not None)
    assert got == sorted((r.doc_id, *measured(r.text)) for r in docs.collect() if r.doc_id is not None)


def test_policies_and_ablation_read_the_ledger(spark, scratch):
    ledger = quality.stored_ledger(odd_documents(spark), f"{scratch}/ledger")
    rows = ledger.collect()
    mask = quality.policy_mask(quality.POLICIES["v1"])
    assert ledger.where(quality.passes("v1")).count() == sum(not r.fail_bits & mask for r in rows)
    for row in quality.rule_ablation(ledger, "v1").collect():
        bit = quality.policy_mask([row.rule])
        assert row.failed == sum(bool(r.fail_bits & bit) for r in rows)
        assert row.only_this == sum(r.fail_bits & mask == bit for r in rows)


# Made-up addresses with the rule and verdict that they should get.
URLS = [("http://Example.COM/en/x?q", "example.com", "/en/x", "example.com/en/", "block"),
        ("http://www.example.com/en/x", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://x.net/es/porn", "x.net", "/es/porn", "net/es/", "block"), ("http://x.net/free-porn", "x.net", "/free-porn", None, "block"),
        ("http://sussex.org/pornic", "sussex.org", "/pornic", None, "allow"), ("http://x.org/casino/casino", "x.org", "/casino/casino", None, "allow"),
        ("http://x.org/casino?poker", "x.org", "/casino", None, "block"), ("http://x.com#a/b", "x.com", "", None, "allow"),
        (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("x.com/a", "", "", None, "allow"), ("http://", "", "", None, "allow")]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == [u[1:] for u in URLS]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_disguised_words_are_restored(spark):
    # Deliberately corrupted text, made up for the test.
    restorer = Restorer(letter_counts(spark.createDataFrame([("the stupid person told a terrible story " * 50,)], "text string")))
    assert [restorer.restore(w) for w in ("stup1d", "p3rs0n", "s.t.o.r.y", "terrrrible")] == ["stupid", "person", "story", "terrible"]


def test_words_of_spaced_runs_are_weighed(spark):
    # Insults spelled out letter by letter, made up for the test.
    restorer = Restorer(letter_counts(spark.createDataFrame([("you are a moron and you are an idiot or a bad sod " * 50,)], "text string")))
    weigh = toxicity.DocumentFeatures(restorer, {"moron ": 3.0, "idiot ": 3.0, "sod ": 3.0}).of
    for text in ("you are a m o r o n", "y o u i d i o t", "you s o d", "y o u a r e a m 0 r o n"):
        assert max(weigh(text)) == 3.0, text
    assert max(weigh("y o u a r e b a d")) < 3.0


def test_toxicity_of_held_out_documents(spark):
    labels = {r.doc_id: r.toxic for r in table(spark, "sf0.1", "labels").collect() if r.toxic is not None}
    scores = [r for r in toxicity.scored_documents(spark, folder("sf0.1")).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.score for r in scores if labels[r.doc_id]]
    clean = [r.score for r in scores if not labels[r.doc_id]]
    assert toxic and sum(s >= 0.5 for s in toxic) / len(toxic) > 0.8
    assert sum(s >= 0.5 for s in clean) / len(clean) < 0.05


def test_toxicity_without_labels_or_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert all(0 <= r[0] <= 1 for r in docs.select(model.score(docs.text)).collect())
    assert {r[0] for r in docs.select(model.score(docs.text)).collect()} == {0.0}
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()
    toxic = spark.createDataFrame([(i, 1) for i in range(1, 9)], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(docs, toxic).fixed == 1.0 and toxicity.drop_toxic(docs, toxic).count() == docs.count()


def test_very_long_words_are_read_in_one_pass():
    # Made-up words of a million characters.
    size = 1_000_000
    weigh = toxicity.DocumentFeatures(Restorer(np.ones(64 ** 3)), {"idiot ": 3.0}).of
    start = time.perf_counter()
    for word in ("ab" * (size // 2), "1" * size, "x" + "1" * size, "漢字" * (size // 2), "x" + "." * size):
        assert max(weigh(f"{word} idiot")) == 3.0
    assert max(weigh(" ".join("ab" * 20_000))[:-1]) < 3.0
    assert time.perf_counter() - start < 120
