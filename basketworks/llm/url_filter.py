"""URL filtering by site rules and a weighted vocabulary.

A rule names a host and a path; it applies to the host, its subdomains and every path that begins
with the rule's. Where no rule applies, an Aho-Corasick automaton finds all vocabulary terms in one
pass over the URL. Only terms that stand between non-alphanumeric characters count. One strict term
rejects a URL, and so do ``soft_limit`` different soft terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.sources.tables import read_table

# Terms that reject a URL on their own, and terms that do so together.
STRICT_TERMS = ["hardcore", "hentai", "porn", "porno", "pornography", "xxx"]
SOFT_TERMS = ["adult", "bet", "betting", "cam", "cams", "casino", "dating", "escort", "escorts", "gambling",
              "jackpot", "nude", "nudes", "poker", "sex", "sexy", "slots", "webcam"]
# Verdict and site of each rule: a host followed by a path.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]


class UrlJudge:
    def __init__(self, rules: list[tuple[str, str]], strict: list[str], soft: list[str], soft_limit: int):
        import ahocorasick
        self.soft_limit = soft_limit
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))
        self.terms = ahocorasick.Automaton()
        for term in [*soft, *strict]:
            self.terms.add_word(term, (term, term in strict))
        self.terms.make_automaton()

    @staticmethod
    def split(url: str | None) -> tuple[str, str]:
        """Host (A-Z lower-cased) and path; both empty without ``://``."""
        _, found, rest = (url or "").partition("://")
        if not found:
            return "", ""
        rest = rest.partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        return "".join(c.lower() if c.isascii() else c for c in host), slash + path

    def rule_for(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that applies, with its verdict."""
        best: tuple[str | None, str | None] = (None, None)
        while host:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start) and len(rule) > len(best[0] or ""):
                    best = rule, verdict
            host = host.partition(".")[2]
        return best

    def hits(self, url: str) -> tuple[int, int]:
        """Different strict and soft terms in a URL."""
        text = url.lower()
        found = set()
        for end, (term, strict) in self.terms.iter(text):
            before, after = text[end - len(term):end - len(term) + 1], text[end + 1:end + 2]
            if not (end >= len(term) and before.isalnum()) and not after.isalnum():
                found.add((term, strict))
        strict = sum(s for _, s in found)
        return strict, len(found) - strict

    def judge(self, url: str | None) -> tuple:
        host, path = self.split(url)
        rule, verdict = self.rule_for(host, path)
        strict, soft = self.hits(url or "")
        if verdict is None:
            verdict = "block" if strict or soft >= self.soft_limit else "allow"
        return host, path, rule, verdict, strict, soft


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None, strict: list[str] | None = None,
               soft: list[str] | None = None, soft_limit: int = 2, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, strict_terms, soft_terms``.

    A NULL URL has an empty host and path, no rule and no terms, and is allowed. Repeated rows are
    judged each for itself; other columns are not read.
    """
    settings = (SITE_RULES if rules is None else rules, STRICT_TERMS if strict is None else strict,
                SOFT_TERMS if soft is None else soft, soft_limit)
    columns = ["host", "path", "rule", "verdict", "strict_terms", "soft_terms"]

    @F.pandas_udf("host string, path string, rule string, verdict string, strict_terms int, soft_terms int")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = UrlJudge(*settings)
        for urls in batches:
            yield pd.DataFrame([judge.judge(u) for u in urls], columns=columns)
    return pages.select(F.col(id_column).alias("page_id"), judged(F.col(url_column)).alias("_j")).select(
        "page_id", "_j.*")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
