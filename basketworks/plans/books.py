"""Book-list jobs: the longest and shortest book and the longest edition per title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import aggregates
from basketworks.sources.tables import read_table


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


def longest_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.table_arg_max(books(spark, data_dir), "pages", tie="title").select("title", "pages")


def shortest_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.table_arg_min(books(spark, data_dir), "pages", tie="title").select("title", "pages")


LONGEST_BOOK_SQL = """
SELECT title, pages FROM books WHERE pages IS NOT NULL
ORDER BY pages DESC, title DESC NULLS LAST LIMIT 1"""

SHORTEST_BOOK_SQL = """
SELECT title, pages FROM books WHERE pages IS NOT NULL
ORDER BY pages ASC, title ASC NULLS LAST LIMIT 1"""


def longest_edition_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.longest_edition_per_title(books(spark, data_dir))


LONGEST_EDITION_PER_TITLE_SQL = r"""
WITH b AS (SELECT regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, pages FROM books)
SELECT title, max(pages) AS pages, count(*) AS editions FROM b
WHERE title IS NOT NULL AND pages IS NOT NULL GROUP BY title"""
