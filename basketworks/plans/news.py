"""Segmentation jobs over news sentences (``news_seg``) and a word list (``lexicon``).

Every job cleans the dictionary by the same rules, so all split text with the same frequencies;
``clean_lexicon`` saves the cleaned dictionary as a table for other readers. The token counts
aggregate per (channel, token) before any shuffle, so the hot channel adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.functions.columns import utc_week
from basketworks.operators import new_words, segmentation, topk, trends
from basketworks.session import run_folder
from basketworks.sources.tables import read_table, table_overwrite, table_scan, written


def news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_seg")


def clean_lexicon(spark: SparkSession, data_dir: str, table: str = "seg_lexicon",
                  table_dir: str | None = None) -> DataFrame:
    """The cleaned dictionary (``word, freq, total_freq``), saved as a table and read back."""
    cleaned = segmentation.clean_lexicon(read_table(spark, data_dir, "lexicon"))
    return table_overwrite(cleaned, table, table_dir)


CLEAN_LEXICON_SQL = """
WITH k AS (SELECT word, max(freq)::BIGINT AS freq FROM lexicon
           WHERE word IS NOT NULL AND word <> '' AND freq IS NOT NULL AND freq > 0 GROUP BY word)
SELECT word, freq, (SELECT sum(freq) FROM k)::BIGINT AS total_freq FROM k"""


def _lexicon(spark: SparkSession, data_dir: str) -> segmentation.Lexicon:
    return segmentation.Lexicon(read_table(spark, data_dir, "lexicon"))


def news_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news row with ``seg``: its index-mode words longer than one character, '/'-joined."""
    return segmentation.segment_text(news(spark, data_dir), "sentence", _lexicon(spark, data_dir),
                                     key="news_id")


def _news_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = news(spark, data_dir).select("news_id", "channel", "sentence")
    return segmentation.segment_tokens(rows, "sentence", "news_id", _lexicon(spark, data_dir))


def news_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each sentence, single characters included, with its 0-based place."""
    return (_news_tokens(spark, data_dir)
            .select("news_id", F.posexplode("tokens").alias("pos", "token"))
            .select("news_id", F.col("pos").cast("int").alias("pos"), "token"))


def _seg_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(channel, token) for every word of more than one character that ``seg`` holds."""
    toks = _news_tokens(spark, data_dir)
    return toks.select("channel", F.explode(F.filter("tokens", lambda t: F.length(t) > 1)).alias("token"))


def news_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each segmented word over all sentences, reposts included."""
    return _seg_words(spark, data_dir).groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))


def channel_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each segmented word per channel; a NULL channel is a group of its own."""
    return (_seg_words(spark, data_dir).groupBy("channel", "token")
            .agg(F.count(F.lit(1)).alias("cnt")))


def text_column_segmentation(spark: SparkSession, table: str, column: str, lexicon: DataFrame) -> DataFrame:
    """All rows of a catalog table, with the segmented words of its text column as ``seg``."""
    return segmentation.segment_text(table_scan(spark, table), column, lexicon)


def news_search_index(spark: SparkSession, data_dir: str, table: str = "news_search_index",
                      table_dir: str | None = None) -> DataFrame:
    """The search index of the news, saved as a table: ``token, news_id, cnt, news_cnt, score``.

    ``score`` is the BM25 weight of a word in a sentence. Words are counted per sentence once and
    written; their numbers of sentences and the mean length are read from that.
    """
    words = F.filter("tokens", lambda t: F.length(t) > 1)
    rows = _news_tokens(spark, data_dir).select("news_id", words.alias("w"), F.size(words).alias("len"))
    path = f"{run_folder(spark, 'news_search_index')}/postings"
    (rows.select("news_id", "len", F.explode("w").alias("token")).groupBy("token", "news_id")
     .agg(F.count(F.lit(1)).alias("cnt"), F.first("len").alias("len")).write.parquet(path))
    postings = spark.read.parquet(path)
    spread = postings.groupBy("token").agg(F.count(F.lit(1)).alias("news_cnt"))
    # One row: sentences with words, and their mean length.
    size = postings.groupBy("news_id").agg(F.first("len").alias("len")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("len").alias("mean")).first()
    rarity = F.log(1 + (F.lit(size.n) - F.col("news_cnt") + 0.5) / (F.col("news_cnt") + 0.5))
    length = F.lit(1.2) * (F.lit(0.25) + F.lit(0.75) * F.col("len") / F.lit(size.mean or 1.0))
    index = postings.join(spread, "token").select(
        "token", "news_id", "cnt", "news_cnt", (rarity * 2.2 * F.col("cnt") / (F.col("cnt") + length)).alias("score"))
    return table_overwrite(index, table, table_dir)


def new_word_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the channel news that the dictionary lacks: ``word, cnt, cohesion, freedom``."""
    known = read_table(spark, data_dir, "lexicon").where("freq > 0")
    return new_words.discover_words(read_table(spark, data_dir, "channel_news"), "sentence", known)


NEW_WORD_DISCOVERY_SQL = r"""
WITH b AS (SELECT unnest(regexp_extract_all(sentence, '\p{Han}+')) AS run
           FROM (SELECT DISTINCT sentence FROM channel_news WHERE sentence IS NOT NULL)),
p AS (SELECT run, unnest(range(1, length(run) + 1)) AS i FROM b),
g AS (SELECT substring(run, i, k) AS w, CASE WHEN i > 1 THEN substring(run, i - 1, 1) ELSE '' END AS l,
             substring(run, i + k, 1) AS r
      FROM p, range(1, 5) t(k) WHERE i + k - 1 <= length(run)),
n AS (SELECT w, count(*) AS n FROM g GROUP BY w),
t AS (SELECT sum(n)::DOUBLE AS total FROM n WHERE length(w) = 1),
c AS (SELECT w, n FROM n WHERE length(w) > 1 AND n >= 5 AND w NOT IN (SELECT word FROM lexicon WHERE freq > 0)),
h AS (SELECT c.w, min(c.n * total / (x.n * y.n)) AS cohesion
      FROM c CROSS JOIN t CROSS JOIN range(1, 4) s(k) JOIN n x ON x.w = substring(c.w, 1, k) JOIN n y ON y.w = substring(c.w, k + 1)
      WHERE k < length(c.w) GROUP BY c.w),
le AS (SELECT w, -sum(m / a * log2(m / a)) AS bits FROM (SELECT w, l, count(*)::DOUBLE AS m, sum(count(*)) OVER (PARTITION BY w) AS a
       FROM g GROUP BY w, l) GROUP BY w),
re AS (SELECT w, -sum(m / a * log2(m / a)) AS bits FROM (SELECT w, r, count(*)::DOUBLE AS m, sum(count(*)) OVER (PARTITION BY w) AS a
       FROM g GROUP BY w, r) GROUP BY w)
SELECT c.w AS word, c.n AS cnt, cohesion, least(le.bits, re.bits) AS freedom
FROM c JOIN h ON h.w = c.w JOIN le ON le.w = c.w JOIN re ON re.w = c.w
WHERE cohesion >= 50 AND least(le.bits, re.bits) >= 1.1"""


def news_segmentation_with_new_words(spark: SparkSession, data_dir: str, table: str = "news_with_new_words",
                                     lexicon_table: str = "extended_lexicon", table_dir: str | None = None) -> DataFrame:
    """The channel news segmented with a dictionary that also has the words found in that news.

    A new word's frequency is the number of times it occurs. The extended dictionary (``word, freq, total_freq``) and the
    segmented news are saved as tables.
    """
    known = segmentation.clean_lexicon(read_table(spark, data_dir, "lexicon")).select("word", "freq")
    found = new_word_discovery(spark, data_dir).select("word", F.col("cnt").alias("freq"))
    extended = table_overwrite(segmentation.clean_lexicon(written(
        known.unionByName(found), f"{run_folder(spark, 'extended_lexicon')}/words")), lexicon_table, table_dir)
    segmented = segmentation.segment_text(read_table(spark, data_dir, "channel_news"), "sentence",
                                          segmentation.Lexicon(extended, cleaned=True), key="news_id")
    return table_overwrite(segmented, table, table_dir)


def news_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the news of a week uses clearly more than their usual share: ``token, week, news_cnt, expected, score``.

    News without a segmented word is left out; reposts count.
    """
    words = F.array_distinct(F.filter("tokens", lambda t: F.length(t) > 1))
    rows = segmentation.segment_tokens(news(spark, data_dir).select("news_id", "sentence", "published_at"), "sentence", "news_id",
                                       _lexicon(spark, data_dir))
    texts = written(rows.select(utc_week("published_at").alias("week"), words.alias("words")).where(F.size("words") > 0),
                    f"{run_folder(spark, 'news_trending_words')}/words")
    return trends.trending_words(texts)


def lexicon_reestimation(spark: SparkSession, data_dir: str, table: str = "news_lexicon",
                         table_dir: str | None = None) -> DataFrame:
    """The dictionary with frequencies re-estimated from the news sentences, saved as a table.

    Columns: ``word, freq, total_freq, corpus_cnt, rounds``; see ``reestimate_lexicon``.
    """
    folder = run_folder(spark, "lexicon_reestimation")
    refined = segmentation.reestimate_lexicon(news(spark, data_dir), "sentence", "news_id",
                                              read_table(spark, data_dir, "lexicon"), folder)
    return table_overwrite(refined, table, table_dir)


def channel_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each channel with their rank, ties at the cut kept."""
    counts = channel_word_counts(spark, data_dir)
    return topk.top_k_with_ties(counts, "cnt", k, "word_rank", partition_by=["channel"])
