"""Finding words that a dictionary lacks, by how they stand in unspaced text.

A string of characters is a word if its characters stick together far more often than chance would have it, and if
what stands before and after it varies. Substrings are counted in one aggregate; only strings that stick together
are then looked up again for their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.columns import let
from basketworks.operators.joins import broadcast_if_small
from basketworks.session import run_folder
from basketworks.sources.tables import written

HAN_RUN = r"\p{IsHan}+"


def _han_blocks(texts: DataFrame, column: str) -> DataFrame:
    """Each run of Han characters as an array of characters, with the number of times it occurs."""
    runs = texts.select(F.explode(F.regexp_extract_all(column, F.lit(HAN_RUN), 0)).alias("run"))
    return runs.groupBy("run").agg(F.count(F.lit(1)).alias("times")).select(
        F.regexp_extract_all("run", F.lit("(?s)."), 0).alias("chars"), "times")


def _substrings(shortest: int, longest: int, neighbours: bool) -> Column:
    """All substrings of ``chars``, as structs with the characters around them if wanted ('' at an edge)."""
    def at(chars: Column, i: Column, size: Column) -> Column:
        word = F.array_join(F.slice(chars, i + 1, size), "").alias("word")
        if not neighbours:
            return F.struct(word)
        before = F.when(i > 0, F.get(chars, i - 1)).otherwise(F.lit("")).alias("before")
        return F.struct(word, before, F.coalesce(F.get(chars, i + size), F.lit("")).alias("after"))

    def of(chars: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(chars) - 1)
        return F.flatten(F.transform(starts, lambda i: F.filter(
            F.transform(F.sequence(F.lit(shortest), F.lit(longest)), lambda size: F.when(i + size <= F.size(chars), at(chars, i, size))),
            lambda found: found.isNotNull())))
    return let(F.col("chars"), of)


def _entropy(found: DataFrame, side: str) -> DataFrame:
    """Bits of surprise in the characters on one side of each word."""
    counts = found.groupBy("word", side).agg(F.sum("times").alias("n"))
    # With total n and parts k: log2(n) - sum(k * log2(k)) / n.
    return counts.groupBy("word").agg(
        (F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")).alias(f"{side}_bits"))


def discover_words(texts: DataFrame, column: str, known: DataFrame, longest: int = 4, min_count: int = 5,
                   min_cohesion: float = 50.0, min_freedom: float = 1.1) -> DataFrame:
    """Strings of 2 to ``longest`` Han characters that are words and not among the ``known`` ones.

    Every distinct text counts once. ``cohesion`` is how much more often a string occurs than its two parts would by
    chance, at the cut where that is least; ``freedom`` is the smaller entropy of the characters before and after it, where the edge
    of a run of Han characters is a character too. Columns: ``word, cnt, cohesion, freedom``.
    """
    folder = run_folder(texts.sparkSession, "new_words")
    blocks = written(_han_blocks(texts.where(F.col(column).isNotNull()).select(column).distinct(), column), f"{folder}/blocks")
    counts = (blocks.select("times", F.inline(_substrings(1, longest, False))).groupBy("word").agg(F.sum("times").alias("n")))
    # Parts of a string are at least as frequent as the string.
    counts = written(counts.where(F.col("n") >= min_count), f"{folder}/counts")
    total = blocks.agg(F.sum(F.size("chars") * F.col("times"))).first()[0] or 0
    candidates = (counts.where(F.length("word") > 1).join(known.select("word").distinct(), "word", "left_anti")
                  .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length("word") - 1))))
    part = F.col("word").substr(F.lit(1), F.col("cut"))
    rest = F.col("word").substr(F.col("cut") + 1, F.length("word"))
    parts = counts.select(F.col("word").alias("first"), F.col("n").alias("first_n"))
    rests = counts.select(F.col("word").alias("second"), F.col("n").alias("second_n"))
    by_chance = F.col("n") * F.lit(float(total)) / (F.col("first_n") * F.col("second_n"))
    firm = (candidates.select("word", "n", part.alias("first"), rest.alias("second")).join(parts, "first").join(rests, "second")
            .groupBy("word").agg(F.first("n").alias("cnt"), F.min(by_chance).alias("cohesion")).where(F.col("cohesion") >= min_cohesion))
    firm = broadcast_if_small(written(firm, f"{folder}/firm"), max_rows=1_000_000, max_bytes=64 * 1024 * 1024)

    found = (blocks.select("times", F.inline(_substrings(2, longest, True))).join(firm.select("word"), "word", "left_semi")
             .groupBy("word", "before", "after").agg(F.sum("times").alias("times")))
    freedom = F.least("before_bits", "after_bits")
    return (firm.join(_entropy(found, "before"), "word").join(_entropy(found, "after"), "word")
            .select("word", "cnt", "cohesion", freedom.alias("freedom")).where(F.col("freedom") >= min_freedom))
