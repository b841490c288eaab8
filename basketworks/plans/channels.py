"""Jobs on the channels of the news: which channel a sentence belongs to, and which words each one uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.operators import group_lexicons, segmentation, text_classes
from basketworks.session import run_folder
from basketworks.sources.tables import read_table, table_overwrite, written

FOLDS = 10


def classified_news(news: DataFrame, lexicon: DataFrame, folder: str) -> DataFrame:
    """Every news row with the channel that its words suggest: ``news_id, channel, predicted_channel``.

    A sentence is judged by the sentences of other folds, never by itself or its reposts, so equal
    sentences get equal channels. A sentence whose words tell nothing, or without any, gets the
    commonest channel. Without a single known channel ``predicted_channel`` is NULL.
    """
    fold = F.pmod(F.xxhash64("sentence"), F.lit(FOLDS)).cast("int").alias("fold")
    texts = written(news.groupBy("sentence").agg(F.min("news_id").alias("id"), F.collect_set("channel").alias("labels"))
                    .select("id", "sentence", fold, "labels"), f"{folder}/texts")
    tokens = segmentation.segment_tokens(texts.select("id", "fold", "sentence"), "sentence", "id",
                                         segmentation.Lexicon(lexicon))
    words = written(tokens.select("id", "fold", F.explode("tokens").alias("word")).groupBy("id", "fold", "word")
                    .agg(F.count(F.lit(1)).alias("cnt")), f"{folder}/words")
    labels = texts.select("id", "fold", F.explode("labels").alias("label"))
    label = F.coalesce("label", text_classes.commonest(labels, FOLDS))
    judged = (texts.join(text_classes.classified(words, labels, FOLDS), "id", "left")
              .select(F.col("sentence").alias("_text"), label.alias("predicted_channel")))
    return (news.join(judged, F.col("sentence").eqNullSafe(F.col("_text")))
            .select("news_id", "channel", "predicted_channel"))


def news_channel_classification(spark: SparkSession, data_dir: str, table: str = "news_channels",
                                table_dir: str | None = None) -> DataFrame:
    """The suggested channel of every news row, with or without a channel of its own; saved as a table."""
    judged = classified_news(read_table(spark, data_dir, "channel_news"), read_table(spark, data_dir, "lexicon"),
                             run_folder(spark, "news_channels"))
    return table_overwrite(judged, table, table_dir)


def news_channel_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary's frequencies as each channel's own news suggest them, and how many of its rows they split anew."""
    return group_lexicons.group_lexicons(read_table(spark, data_dir, "channel_news"), "channel", "sentence",
                                         read_table(spark, data_dir, "lexicon"), run_folder(spark, "channel_lexicons"))
