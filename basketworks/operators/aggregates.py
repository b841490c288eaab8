"""Arg-max, arg-min and set summaries, as aggregates Spark can combine before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.functions.columns import trim_white_space


def group_arg_max(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` columns (compared in turn).

    Uses ``max(struct(order..., values...))``: a record with a NULL ordering value loses, and
    among full ties the greatest values win. Partial maxima are combined map-side.
    """
    packed = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in values])).alias("_best")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_best.{c}") for c in values])


def group_set_summary(df: DataFrame, key: str, value: str, sep: str = ",") -> DataFrame:
    """Per key: the distinct non-NULL values (sorted, joined by ``sep``), their number and the
    number of non-NULL values."""
    return (df.groupBy(key)
            .agg(F.array_sort(F.collect_set(value)).alias("_set"), F.count(value).alias("total"))
            .select(key, F.array_join("_set", sep).alias("values"),
                    F.size("_set").cast("bigint").alias("distinct"), "total"))


def table_arg_max(df: DataFrame, by: str, tie: str | None = None) -> DataFrame:
    """The row with the greatest ``by`` (NULLs ignored; no row if all are NULL).

    A distributed top-1: each task keeps its best row and the driver merges one row per task.
    Ties go to the greatest ``tie`` value.
    """
    order = [F.col(by).desc()] + ([F.col(tie).desc_nulls_last()] if tie else [])
    return df.where(F.col(by).isNotNull()).orderBy(*order).limit(1)


def table_arg_min(df: DataFrame, by: str, tie: str | None = None) -> DataFrame:
    """The row with the least ``by`` (NULLs ignored). Ties go to the least ``tie`` value."""
    order = [F.col(by).asc()] + ([F.col(tie).asc_nulls_last()] if tie else [])
    return df.where(F.col(by).isNotNull()).orderBy(*order).limit(1)


def longest_edition_per_title(books: DataFrame) -> DataFrame:
    """Per trimmed title: the greatest page count and the number of editions with pages."""
    return (books.select(trim_white_space("title").alias("title"), "pages")
            .where(F.col("title").isNotNull() & F.col("pages").isNotNull())
            .groupBy("title").agg(F.max("pages").alias("pages"),
                                  F.count(F.lit(1)).alias("editions")))
