"""Word counts and token tables over lines of text.

A line is cut at every single space, as ``String.split(" ")`` does on the JVM: empty pieces are
tokens except at the end of the line. Counting is a ``groupBy`` on the token, so a very frequent
word is summed map-side before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworks.functions.columns import space_tokens


def line_tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per space-separated token of every line: ``word``."""
    return lines.select(F.explode(space_tokens(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences per token: ``word, cnt``. Case, punctuation, tabs and Unicode form are kept."""
    return line_tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def corpus_tokens(lines: DataFrame, keys: list[str], column: str = "value") -> DataFrame:
    """One row per token with the line's key columns and its 0-based position ``pos``."""
    return lines.select(*keys, F.posexplode(space_tokens(column)).alias("pos", "word"))


def word_file_frequency(lines: DataFrame, file_column: str = "file_name",
                        column: str = "value") -> DataFrame:
    """Per token: the number of distinct files holding it and its total count.

    Counts per (token, file) first, so the second aggregation reads one row per file a token
    occurs in.
    """
    per_file = (lines.select(file_column, F.explode(space_tokens(column)).alias("word"))
                .groupBy("word", file_column).agg(F.count(F.lit(1)).alias("_n")))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("_n").alias("cnt"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def normalized_tokens(values: pd.Series) -> pd.Series:
    """NFC form, full Unicode lower case, then cut at runs of any white space; no empty pieces.

    Spark has no Unicode normalisation function, so this one step runs in Python, batched
    through Arrow.
    """
    def cut(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v).lower().split()
    return values.map(cut)


def normalized_word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Word count in which case, Unicode form and spacing do not split a word."""
    # Normalising does not reach across white space, so each distinct piece goes through Python once.
    pieces = (lines.select(F.explode(F.split(F.col(column), r"\s+")).alias("piece"))
              .groupBy("piece").agg(F.count(F.lit(1)).alias("_n")))
    return (pieces.select(F.explode(normalized_tokens(F.col("piece"))).alias("word"), "_n")
            .groupBy("word").agg(F.sum("_n").alias("cnt")))


# Letter runs: Unicode general category L, which includes Han characters.
LETTER_RUN = r"\p{L}+"


def build_lexicon(lines: DataFrame, column: str = "value", min_len: int = 2,
                  max_len: int = 6) -> DataFrame:
    """A ``(word, freq)`` dictionary from a corpus: lower-cased letter runs of ``min_len`` to
    ``max_len`` code points, with their number of occurrences. No cap on the number of words.
    """
    runs = lines.select(F.explode(F.regexp_extract_all(F.lower(F.col(column)),
                                                       F.lit(LETTER_RUN), 0)).alias("word"))
    return (runs.where(F.length("word").between(min_len, max_len))
            .groupBy("word").agg(F.count(F.lit(1)).alias("freq")))
