"""Words that texts suddenly use more than before."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _surprise(cell: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the log-likelihood ratio; an empty cell adds nothing."""
    return F.when(cell > 0, cell * F.log(cell * total / (row * column))).otherwise(F.lit(0.0))


def trending_words(texts: DataFrame, min_score: float = 10.83) -> DataFrame:
    """Words in clearly more texts of a week than their share of all texts: ``token, week, news_cnt, expected, score``.

    ``texts`` has one row per text, with its ``week`` and its distinct ``words``. ``score`` is the log-likelihood ratio of
    the word and the week; 10.83 is passed by chance once in a thousand. Texts are counted per word and week before any
    shuffle, so the commonest words weigh no more than others.
    """
    # One row per week of the calendar.
    weeks = texts.groupBy("week").agg(F.count(F.lit(1)).alias("in_week"))
    total = F.lit(float(weeks.agg(F.sum("in_week")).first()[0] or 0))
    counts = (texts.select("week", F.explode("words").alias("token")).groupBy("token", "week").agg(F.count(F.lit(1)).alias("news_cnt"))
              .withColumn("with_word", F.sum("news_cnt").over(Window.partitionBy("token"))).join(F.broadcast(weeks), "week"))
    c, r, k = (F.col(name).cast("double") for name in ("news_cnt", "with_word", "in_week"))
    cells = [(c, r, k), (r - c, r, total - k), (k - c, total - r, k), (total - r - k + c, total - r, total - k)]
    score = 2 * reduce(add, [_surprise(*cell, total) for cell in cells])
    return (counts.select("token", "week", "news_cnt", (r * k / total).alias("expected"), score.alias("score"))
            .where((F.col("news_cnt") > F.col("expected")) & (F.col("score") >= min_score)))
