"""Word-count jobs over lines of text files (``corpus_lines``: file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.operators import sketches, text, topk
from basketworks.sources.tables import read_table, table_overwrite, text_scan


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts every space-separated token over all lines of a folder of text files."""
    return text.word_count(text_scan(spark, folder))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count over the ``value`` column of ``corpus_lines``."""
    return text.word_count(corpus_lines(spark, data_dir))


# DuckDB: cut at single spaces, drop trailing empty pieces ('' stays one token).
_TOKENS_SQL = """
t AS (
  SELECT file_name, line_no,
         CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM corpus_lines),
w AS (SELECT file_name, line_no, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos
      FROM t)"""

WORD_COUNT_SQL = f"WITH {_TOKENS_SQL} SELECT word, count(*) AS cnt FROM w GROUP BY word"


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return (text.corpus_tokens(corpus_lines(spark, data_dir), ["file_name", "line_no"])
            .select("file_name", "line_no", F.col("pos").cast("int").alias("pos"), "word"))


CORPUS_TOKENS_SQL = f"""WITH {_TOKENS_SQL}
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, word FROM w"""


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_file_frequency(corpus_lines(spark, data_dir))


WORD_FILE_FREQUENCY_SQL = f"""WITH {_TOKENS_SQL}
SELECT word, count(DISTINCT file_name) AS files, count(*) AS cnt FROM w GROUP BY word"""


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Tokens ranked by count, with all tokens tied at the cut kept."""
    return topk.top_k_with_ties(word_count(spark, data_dir), "cnt", k, "word_rank")


TOP_WORDS_SQL = f"""WITH {_TOKENS_SQL},
c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word),
r AS (SELECT word, cnt, CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS word_rank FROM c)
SELECT * FROM r WHERE word_rank <= 100"""


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.normalized_word_count(corpus_lines(spark, data_dir))


def build_lexicon(spark: SparkSession, data_dir: str, table: str = "corpus_lexicon",
                  table_dir: str | None = None) -> DataFrame:
    """Builds a (word, freq) dictionary from the corpus and saves it as a catalog table."""
    lexicon = text.build_lexicon(corpus_lines(spark, data_dir))
    return table_overwrite(lexicon, table, table_dir)


BUILD_LEXICON_SQL = r"""
WITH r AS (SELECT unnest(regexp_extract_all(lower(value), '\p{L}+')) AS word FROM corpus_lines)
SELECT word, count(*) AS freq FROM r WHERE length(word) BETWEEN 2 AND 6 GROUP BY word"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(text.line_tokens(corpus_lines(spark, data_dir)), "word",
                                    "distinct_words_est")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(text.line_tokens(corpus_lines(spark, data_dir)), "word")
