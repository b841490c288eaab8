"""Mixing of sources to target weights by Poisson replication.

A source that should make up more of the corpus than it does has its documents repeated, one that
should make up less has some left out. With a mean of ``rate`` copies per document, each document
draws its number of copies from a Poisson distribution by inverting it at a uniform number hashed
from the seed and the document, so the draw is the same on every run and in every task. The copies
are then shuffled over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.llm.common import text_of
from basketworks.operators.joins import broadcast_if_small
from basketworks.sources.tables import read_table

# A mean above this is drawn as a sum of several draws, so that exp(-mean) stays a normal double.
MAX_MEAN = 64.0


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts alone."""
    return F.xxhash64(*parts).bitwiseAND(F.lit(2 ** 53 - 1)).cast("double") / F.lit(float(2 ** 53))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                     source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Mean copies per document for each source: ``mix_source, share, target, rate``.

    A source's share is its part of all characters. ``weights`` gives target parts by source (they
    are scaled to add up to 1; a source not named gets none). Without it, targets are the shares
    raised to ``temperature``, which lifts small sources.
    """
    size = F.greatest(F.length(text_of(text_column)), F.lit(1))
    sizes = docs.groupBy(F.col(source_column).alias("mix_source")).agg(F.sum(size).cast("double").alias("chars"))
    if weights is None:
        wanted = F.pow("chars", F.lit(temperature))
    else:
        wanted = F.lit(0.0)
        for name, weight in weights.items():
            wanted = F.when(F.col("mix_source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(wanted)
    sizes = sizes.withColumn("wanted", wanted)
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("wanted").alias("all_wanted"))
    share = F.col("chars") / F.col("all_chars")
    target = F.coalesce(F.try_divide("wanted", "all_wanted"), F.lit(0.0))
    # ``total`` is one row.
    return sizes.join(F.broadcast(total), F.lit(True)).select(
        "mix_source", share.alias("share"), target.alias("target"), (target / share).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... copies, up to where doubles reach 1."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))
    last = F.ceil(mean + F.lit(12.0) * F.sqrt(mean) + F.lit(24.0)).cast("int")

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p))
                        .alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["sums"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 17,
                temperature: float = 0.7, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text") -> DataFrame:
    """``docs`` with each row repeated as often as drawn, in random order, and ``copy_no`` from 1.

    A ``copy_no`` of an earlier mixing is replaced.

    A NULL source is a source of its own, a NULL or empty text counts as one character, and rows
    that repeat an id and text are drawn alike. No rows give no rows.
    """
    docs = docs.drop("copy_no")
    rates = repetition_rates(docs, weights, temperature, source_column, text_column)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / F.lit(MAX_MEAN))).cast("int")
    tables = rates.select(F.col("mix_source").alias("_mix_source"), draws.alias("_draws"),
                          _cumulative(F.col("rate") / draws).alias("_sums"))
    tables = broadcast_if_small(tables, max_rows=100_000)
    identity = F.xxhash64(F.col(id_column), text_of(text_column))

    def drawn(k: Column) -> Column:
        return F.size(F.filter("_sums", lambda s: s <= uniform(F.lit(seed), F.col("_identity"), k)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, k: n + drawn(k))
    repeated = (docs.withColumn("_identity", identity)
                .join(tables, F.col(source_column).eqNullSafe(F.col("_mix_source")))
                .withColumn("_copies", copies).where("_copies > 0")
                .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    # A random partition and a random order inside it make a random order of the whole.
    place = F.xxhash64(F.lit(seed + 1), F.col("_identity"), F.col("copy_no"))
    return (repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
            .select(*docs.columns, "copy_no"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by source, larger sources toned down."""
    return mix_sources(read_table(spark, data_dir, "documents"))
