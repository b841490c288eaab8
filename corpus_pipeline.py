"""From raw documents to training sequences.

Toxic documents go, exact copies and near copies are reduced to one document each, sources are mixed,
and what remains is packed into sequences. Each stage reads the Parquet table that the one before it
wrote, so a stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from basketworks.llm.common import saved
from basketworks.session import run_folder
from basketworks.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces with their token ids and their places in the training sequences."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [("toxicity", remove_toxic), ("exact_copies", remove_exact_copies), ("near_copies", remove_near_copies),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the packed sequences."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
