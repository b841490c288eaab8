"""Profiles of tables: what each column holds, before a job relies on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworks.functions.columns import DIGITS

BLANK = r"\A[ \t\n\r]*\z"
PADDED = r"\A[ \t\n\r]|[ \t\n\r]\z"
# Longer values are told apart by their digest, so whole texts need not be shuffled.
LONGEST_KEY = 64


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _value(field: T.StructField) -> Column:
    """What the profile needs to know of one value: a text that equals only that of equal values, and its form."""
    c = _quoted(field.name)
    is_text = isinstance(field.dataType, T.StringType)
    if isinstance(field.dataType, T.BinaryType):
        text = F.hex(c)
    elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        text = F.when(c.isNotNull(), F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"}))
    else:
        text = c.cast("string")
    key = F.when(F.length(text) <= LONGEST_KEY, F.concat(F.lit("="), text)).otherwise(F.sha2(text, 256))
    form = [c.rlike(BLANK), ~c.rlike(BLANK) & c.rlike(PADDED), c.rlike(DIGITS), F.length(c)] if is_text else [
        *[F.lit(None).cast("boolean")] * 3, F.lit(None).cast("int")]
    names = ["blank", "padded", "digits", "len"]
    return F.struct(F.lit(field.name).alias("column_name"), key.alias("key"), *[f.alias(n) for f, n in zip(form, names)])


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of any table, an empty one too.

    Columns: ``table_name, column_name, row_cnt, null_cnt, distinct_cnt, top_cnt`` and, for text columns alone, ``blank_cnt,
    padded_cnt, digits_cnt, max_len``. ``top_cnt`` counts the most frequent value. All figures come from one count per column and
    value, which is combined before it is shuffled, so a value that fills the table is no burden.
    """
    spark, fields = df.sparkSession, df.schema.fields
    columns = F.broadcast(spark.createDataFrame(
        [(f.name, isinstance(f.dataType, T.StringType)) for f in fields], "column_name string, is_text boolean"))
    values = (df.select(F.inline(F.array(*[_value(f) for f in fields])))
              .groupBy("column_name", "key", "blank", "padded", "digits", "len").agg(F.count(F.lit(1)).alias("n")))
    there = F.col("key").isNotNull()

    def rows(condition: Column | str) -> Column:
        return F.sum(F.when(F.col(condition) if isinstance(condition, str) else condition, F.col("n")))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_cnt"), rows(~there).alias("null_cnt"), F.count("key").alias("distinct_cnt"),
        F.max(F.when(there, F.col("n"))).alias("top_cnt"), rows("blank").alias("blank_cnt"), rows("padded").alias("padded_cnt"),
        rows("digits").alias("digits_cnt"), F.max("len").alias("max_len"))

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("bigint"))
    return columns.join(found, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[count(c).alias(c) for c in ("row_cnt", "null_cnt", "distinct_cnt", "top_cnt")],
        *[F.when(F.col("is_text"), count(c)).alias(c) for c in ("blank_cnt", "padded_cnt", "digits_cnt")], "max_len")
