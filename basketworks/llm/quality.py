"""Quality rules as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed
rule, so a policy is a mask: a document passes when none of the mask's bits is set. Changing a policy
or asking what a rule costs reads the ledger, not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.llm.common import SPACES, saved, text_of
from basketworks.session import run_folder
from basketworks.sources.tables import read_table

SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Rule name and the condition under which a document fails it; a rule's bit is its place here, so
# new rules go to the end.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 10 AND 2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
]
BASE_RULES = ["few_words", "repeated_windows"]
# Policies by version: the rules that reject a document.
POLICIES: dict[str, list[str]] = {
    "base": BASE_RULES,
    "v1": [name for name, _ in RULES],
}


def policy_mask(rules: list[str]) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in rules)


def _covered_words() -> Column:
    """Words inside 3-word windows that occur at least twice, from ``_windows`` sorted by content."""
    def repeats(window: Column, k: Column) -> Column:
        before = F.get("_windows", k - 1)["h"] == window["h"]
        after = F.get("_windows", k + 1)["h"] == window["h"]
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))
    starts = F.array_sort(F.transform(F.filter("_windows", repeats), lambda w: w["i"]))

    def extend(state: Column, start: Column) -> Column:
        return F.struct((state["n"] + F.least(F.lit(3), start + 3 - state["end"])).alias("n"),
                        (start + 3).alias("end"))
    zero = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end"))
    return F.aggregate(starts, zero, extend, lambda state: state["n"])


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its measurements and ``fail_bits``.

    A NULL or text without words has no words and fails ``few_words``. Repeated rows are measured
    each for itself; other columns are not read.
    """
    text = F.col("_text")
    bare = F.btrim(text, F.lit(SPACES))
    words = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("_text")).select(
        "doc_id", "_text", F.when(bare != "", F.split(bare, SPACE_RUN)).otherwise(F.array().cast("array<string>"))
        .alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    measured = words.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), hashes.alias("_hashes"))

    def window(k: Column) -> Column:
        return F.xxhash64(F.get("_hashes", k), F.get("_hashes", k + 1), F.get("_hashes", k + 2))
    n = F.size("_hashes")
    windows = F.when(n > 2, F.transform(F.sequence(F.lit(0), n - 3), lambda k: F.struct(
        window(k).alias("h"), k.alias("i"))))
    windowed = measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_found"))
    distinct = F.size(F.array_distinct(F.col("_found.h"))) == F.size("_found")
    ordered = windowed.select("*", F.when(~distinct, F.sort_array("_found")).alias("_windows"))
    ledger = ordered.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                            F.coalesce(_covered_words(), F.lit(0)).cast("long").alias("n_repeat_words"))
    bits = F.lit(0)
    for place, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(fails), F.lit(1 << place)).otherwise(F.lit(0)))
    return ledger.withColumn("fail_bits", bits)


def stored_ledger(docs: DataFrame, path: str) -> DataFrame:
    """The ledger of ``docs``, written to ``path``: what policies and ablations should read.

    A filter on an unwritten ledger would evaluate the rules again for each use of their bits.
    """
    return saved(rule_ledger(docs), path)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted by their failure bits, so at most ``2 ** rules`` rows are looked at.
    """
    mask = policy_mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("docs"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(policy_mask([rule])).alias("bit"))
                      for rule in POLICIES[policy]])
    by_rule = counts.select("bits", "docs", F.explode(rules).alias("r")).select("bits", "docs", "r.*")
    failed = F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0))
    alone = F.sum(F.when(F.col("bits") == F.col("bit"), F.col("docs")).otherwise(0))
    return by_rule.groupBy("rule").agg(failed.alias("failed"), alone.alias("only_this"))


def judged_documents(spark: SparkSession, data_dir: str, policy: str = "v1") -> DataFrame:
    """Every document's measurements and whether it passes the policy.

    ``sole_failure_docs`` tells for a rejected document how many are rejected, like it, by its only failed rule: as
    many would come back if the policy dropped that rule. It is NULL for others.
    """
    ledger = stored_ledger(read_table(spark, data_dir, "documents"), f"{run_folder(spark, 'quality')}/ledger")
    # One row per rule of the policy.
    counts = {row.rule: row.only_this for row in rule_ablation(ledger, policy).collect()}
    failed = F.col("fail_bits").bitwiseAND(F.lit(policy_mask(POLICIES[policy])))
    alone = F.lit(None).cast("long")
    for rule, docs in counts.items():
        alone = F.when(failed == policy_mask([rule]), F.lit(docs)).otherwise(alone)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes(policy).alias("kept"), "fail_bits",
                         alone.alias("sole_failure_docs"))
