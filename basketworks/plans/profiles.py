"""Jobs that profile raw input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators.profiles import profile
from basketworks.sources.tables import read_table

RAW_TABLES = ("baskets", "basket_lines", "train_lines", "news_seg", "channel_news", "lexicon", "corpus_lines", "books")


def table_profile_job(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Missing, blank, padded and numeric values, distinct values and skew of every column of the given tables."""
    return reduce(DataFrame.unionByName, [profile(read_table(spark, data_dir, name), name) for name in tables])
