"""Toxicity scores from restored text.

Disguised words are first restored (see ``deobfuscation``). A word's weight is how much more often
words with its beginning occur in toxic than in other documents, on a logarithmic scale, so an
inflected form counts like its stem. A document's score comes from a logistic regression over how many
of its words reach which weight and over its length.

The models are fitted on labelled rows, at most ``max_labelled`` of them, chosen by a hash of their id;
part of the rows gives the word weights and the rest the regression. The language model and the scores
cover all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.llm.common import use_text_batches
from basketworks.llm.deobfuscation import DISGUISED, SPACED, Restorer, letter_counts
from basketworks.sources.tables import read_table

MARKS = ".,;:!?\"'()[]{}<>*#$%&|~_-+=/\\"
STEM_LENGTHS = range(3, 10)
LEVELS = (1.0, 2.0, 3.0, 4.0)
# Words that a task remembers, and the longest of them.
CACHED_WORDS, LONGEST_CACHED = 100_000, 60


class Words(dict):
    """Value of each word as written, worked out once per word; emptied when it is full."""

    def __init__(self, restorer: Restorer, value):
        super().__init__()
        self.restorer = restorer
        self.value = value

    def restored(self, word: str) -> str:
        bare = word.strip(MARKS)
        # Look-alikes at the ends are letters only if they are single: 'word$$$' is just decorated.
        whole = word.strip(".,;:\"'")
        if len(whole) - len(bare) in (1, 2) and whole[:2] != whole[:1] * 2 and whole[-2:] != whole[-1:] * 2:
            bare = whole
        return self.restorer.restore(bare) if bare and DISGUISED.search(bare) else bare

    def __missing__(self, word: str):
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self.value(self.restored(word))
        if len(word) <= LONGEST_CACHED:
            self[word] = found
        return found

    def of(self, text: str) -> list:
        text = text.lower()
        found = list(map(self.__getitem__, text.split()))
        for run in SPACED.finditer(text):
            found += map(self.value, self.restorer.restore_spaced(run.group()))
        return found


def stems(word: str) -> list[str]:
    """The beginnings of a word, and the word as a whole."""
    return [word[:n] for n in STEM_LENGTHS if n < len(word)] + [word + " "]


def _count_stems(batches: Iterator[pa.RecordBatch], restorer: Restorer) -> Iterator[pa.RecordBatch]:
    words = Words(restorer, lambda w: w)
    counts: tuple[Counter, Counter] = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        rows: dict[str, list[int]] = {}
        for toxic in (0, 1):
            for word, n in counts[toxic].items():
                for stem in stems(word):
                    rows.setdefault(stem, [0, 0])[toxic] += n
            counts[toxic].clear()
        clean, toxic = zip(*rows.values()) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.string()), pa.array(clean, pa.int64()),
                                           pa.array(toxic, pa.int64())], ["stem", "clean", "toxic"])
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            counts[toxic.as_py()].update(set(words.of(text.as_py() or "")))
        if len(counts[0]) + len(counts[1]) > 100_000:
            yield flush()
    yield flush()


def stem_weights(labelled: DataFrame, restorer: Restorer, least: int = 5) -> dict[str, float]:
    """Weight of every stem that occurs in ``least`` toxic documents and clearly more there."""
    counts = labelled.select("text", "toxic").mapInArrow(
        lambda batches: _count_stems(batches, restorer), "stem string, clean long, toxic long")
    summed = counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    kept = summed.where(F.col("toxic") >= least)
    whole = summed.where(F.substring("stem", -1, 1) == " ").agg(F.sum("clean"), F.sum("toxic")).first()
    odds = (whole[0] or 1) / (whole[1] or 1)
    weight = F.log(F.lit(odds) * F.col("toxic") / (F.col("clean") + 1))
    rows = kept.select("stem", weight.alias("w")).where(F.col("w") >= LEVELS[0]).collect()
    return {row.stem: row.w for row in rows}


class DocumentFeatures:
    """What the regression sees of a text: words per weight level, greatest weight and length."""

    width = len(LEVELS) + 2

    def __init__(self, restorer: Restorer, weights: dict[str, float]):
        self.words = Words(restorer, lambda w: max((weights.get(s, 0.0) for s in stems(w)), default=0.0))

    def of(self, text: str | None) -> list[float]:
        found = self.words.of(text or "")
        high = [w for w in found if w]
        levels = [math.log1p(sum(w >= level for w in high)) for level in LEVELS]
        return [*levels, max(high, default=0.0), math.log1p(len(found))]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 40) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression (the last one is the constant)."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


class ToxicityModel:
    """Fitted models; ``score`` applies them to any documents.

    Where labels of one kind are missing there is nothing to learn, and every document has the score ``fixed``.
    """

    def __init__(self, restorer: Restorer, weights: dict[str, float], beta: np.ndarray, fixed: float | None = None):
        self.restorer, self.weights, self.beta, self.fixed = restorer, weights, beta, fixed

    def score(self, text: Column) -> Column:
        """A score from 0 to 1. A NULL text scores like an empty one."""
        if self.fixed is not None:
            return F.lit(self.fixed)
        restorer, weights, beta = self.restorer, self.weights, self.beta

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            features = DocumentFeatures(restorer, weights)
            for texts in batches:
                x = np.array([[*features.of(text), 1.0] for text in texts]).reshape(len(texts), -1)
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ beta, -30, 30))) if len(x) else [], dtype=float)
        return scored(text)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 30_000) -> ToxicityModel:
    """Fits the models. Labels that are NULL, held out or without a document are left out.

    Where an id is labelled twice, toxic wins. Without toxic or without other labels, every document
    gets the share of toxic labels as its score, and 0 if there are no labels.
    """
    use_text_batches(docs.sparkSession)
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    kinds = dict(labelled.groupBy("toxic").count().collect())
    restorer = Restorer(letter_counts(docs))
    if len(kinds) < 2:
        return ToxicityModel(restorer, {}, np.zeros(0), fixed=float(next(iter(kinds), 0)))
    # A checksum apart from the held-out one splits the rows between the two models.
    for_words = F.pmod(F.xxhash64(F.lit(3), F.col("doc_id")), F.lit(10)) < 6
    weights = stem_weights(labelled.where(for_words), restorer)

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = DocumentFeatures(restorer, weights)
        for rows in batches:
            yield pd.DataFrame({"x": [features.of(text) for text in rows.text], "toxic": rows.toxic})
    rows = labelled.where(~for_words).select("text", "toxic").mapInPandas(examples, "x array<double>, toxic int").collect()
    x = np.array([r.x for r in rows]).reshape(len(rows), DocumentFeatures.width)
    return ToxicityModel(restorer, weights, fit_logistic(x, np.array([r.toxic for r in rows], float)))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scores = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scores.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.

    Where there are no labels of both kinds, nothing tells toxic documents apart and all rows stay.
    """
    model = fit_toxicity(docs, labels)
    return docs if model.fixed is not None else docs.where(model.score(F.col("text")) < threshold)
