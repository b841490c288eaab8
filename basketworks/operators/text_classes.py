"""A text classifier made of word counts: multinomial naive Bayes as grouped aggregates and joins.

Texts are split into folds by their content and each fold is judged by the counts of the others, so a
text never helps to judge itself or a copy of it. The counts of all folds are gathered in one pass:
what the other folds saw is the total less the fold's own count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.operators.joins import broadcast_if_small

# Every word counts as seen this often in every class.
SMOOTHING = 0.1


def _outside(amount: Column, folds: int) -> Column:
    """Per fold, the sum of ``amount`` over the rows of all other folds."""
    return F.array(*[F.sum(F.when(F.col("fold") != k, amount).otherwise(0)) for k in range(folds)])


def classified(words: DataFrame, labels: DataFrame, folds: int, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """The likeliest class of every text that shares a word with a class: ``id, label``.

    ``words`` has ``id, fold, word, cnt``, one row per text and word; ``labels`` has ``id, fold, label``,
    one row per text and class it belongs to. Texts of one ``fold`` are judged by all other folds.
    Equal likelihoods go to the greatest label.
    """
    seen = (words.join(labels.select("id", "label"), "id").groupBy("label", "word")
            .agg(_outside(F.col("cnt"), folds).alias("seen")))
    vocabulary = words.agg(F.count_distinct("word")).first()[0]
    sizes = seen.groupBy("label").agg(
        F.array(*[F.sum(F.get("seen", F.lit(k))) for k in range(folds)]).alias("total"))
    classes = labels.groupBy("label").agg(_outside(F.lit(1), folds).alias("texts")).join(sizes, "label")

    # A class starts from what it would give if it had seen none of the text's words.
    in_fold = F.get("seen", F.col("fold"))
    gain = F.sum(F.col("cnt") * F.log((in_fold + SMOOTHING) / SMOOTHING))
    lengths = words.groupBy("id").agg(F.sum("cnt").alias("length"))
    gains = (words.join(broadcast_if_small(seen, max_broadcast_rows), "word").where(in_fold > 0)
             .groupBy("id", "fold", "label").agg(gain.alias("gain")).join(lengths, "id")
             .join(broadcast_if_small(classes, max_broadcast_rows), "label"))
    unseen = F.log(SMOOTHING / (F.get("total", F.col("fold")) + SMOOTHING * vocabulary))
    score = F.log(F.get("texts", F.col("fold"))) + F.col("length") * unseen + F.col("gain")
    return gains.groupBy("id").agg(F.max(F.struct(F.round(score, 9), "label"))["label"].alias("label"))


def commonest(labels: DataFrame, folds: int) -> Column:
    """The commonest label outside the fold named by the column ``fold``; NULL where there are no labels."""
    texts = labels.groupBy("label").agg(_outside(F.lit(1), folds).alias("texts"))
    best = texts.agg(*[F.max(F.struct(F.get("texts", F.lit(k)), "label"))["label"] for k in range(folds)]).first()
    return F.get(F.array(*[F.lit(label).cast("string") for label in best]), F.col("fold"))
