"""Reading tables and text folders, and writing catalog tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source: str | Mapping[str, str | DataFrame], name: str) -> DataFrame:
    """The input table ``name`` of a job.

    ``source`` is a data folder laid out as ``<dir>/<name>.parquet``, or a mapping from the names a
    job asks for to catalog tables (by name) or DataFrames.
    """
    if isinstance(source, Mapping):
        table = source[name]
        return table_scan(spark, table) if isinstance(table, str) else table
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Reads a catalog table by its (optionally database-qualified) name."""
    return spark.table(name)


def written(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the new folder ``path`` and returns it as read back, so that it is worked out once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_scan(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Reads a text file or a folder of them, one row per line, as ``value``.

    With ``with_file`` a ``file_name`` column names the file each line came from.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    if with_file:
        from pyspark.sql import functions as F
        lines = lines.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return lines


def table_overwrite(df: DataFrame, name: str, table_dir: str | None = None,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Creates or replaces the catalog table ``name``, stored as Parquet in a folder of its name.

    The folder lies in ``table_dir``, by default the catalog's warehouse folder, so a later run in
    any session replaces the same files. Returns the table as read back from the catalog.
    """
    folder = (table_dir or df.sparkSession.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    writer = (df.write.mode("overwrite").format("parquet").option("path", f"{folder}/{name.replace('.', '/')}")
              .option("partitionOverwriteMode", "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_text(df: DataFrame, path: str, column: str = "value", partition_by: list[str] | None = None) -> None:
    """Writes one string column as text files, one line per row, in a folder per partition value."""
    cols = [column, *(partition_by or [])]
    writer = df.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
