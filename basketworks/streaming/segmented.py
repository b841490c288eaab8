"""Word counts over news that another stream has segmented already.

``stream_news_segmentation`` writes each of its micro-batches to a folder of its own, and a batch that is replayed
after a stop gets new files. The jobs here read that table as a stream while it grows, but take from the new files
only which batches they belong to. Those batches are counted whole, and the counts are written under the same
batch number. So a replayed or half-seen batch is counted anew in its place and never twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworks.streaming.counts import hour_start
from basketworks.streaming.pipelines import segmented_log, stream_news_segmentation
from basketworks.streaming.sinks import BATCH, BatchLog, run_to_end, stream_folder

TOKEN_SCHEMA = T.StructType([T.StructField("token", T.StringType()), T.StructField("cnt", T.LongType())])


def segmented_words(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """``keys`` and ``token`` for every word in ``seg``; NULL and empty texts have none."""
    return rows.where("seg != ''").select(*keys, F.explode(F.split("seg", "/")).alias("token"))


def count_segmented_batches(spark: SparkSession, segmented_dir: str, folder: str, keys: dict[str, Column],
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads the segmented table in ``segmented_dir`` as a stream and returns the words counted so far by ``keys``.

    A rerun with the same ``folder`` resumes where the last one stopped.
    """
    source = segmented_log(segmented_dir)
    reader = spark.readStream.schema(source.batches(spark).schema).option("ignoreMissingFiles", "true").option("basePath", source.path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = f"{folder}/counts"

    def count(batch: DataFrame, _: int) -> None:
        # Only the partition value is read of the new files.
        touched = [row[0] for row in batch.select(BATCH).distinct().collect()]
        if touched:
            whole = source.batches(spark).where(F.col(BATCH).isin(touched))
            words = segmented_words(whole, BATCH, *[key.alias(name) for name, key in keys.items()])
            (words.groupBy(BATCH, *keys, "token").agg(F.count(F.lit(1)).alias("cnt"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(counts))
    run_to_end(reader.parquet(f"{source.path}/{BATCH}=*").writeStream.foreachBatch(count)
               .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    hours = [T.StructField(name, T.TimestampType()) for name in keys]
    rows = BatchLog(counts, T.StructType([*hours, *TOKEN_SCHEMA.fields])).rows(spark)
    return rows.groupBy(*keys, "token").agg(F.sum("cnt").alias("cnt"))


def stream_segmented_news_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Occurrences of each word of the news, counted from the segmented stream: ``token, cnt``.

    Runs both jobs until the news present has passed through them. Either can be stopped and run again.
    """
    folder = stream_folder(spark, "stream_segmented_news_word_counts", out_dir)
    stream_news_segmentation(spark, data_dir, f"{folder}/news", max_files_per_trigger)
    return count_segmented_batches(spark, f"{folder}/news", f"{folder}/words", {}, max_files_per_trigger)


def segmented_hourly_word_counts(spark: SparkSession, segmented_dir: str, folder: str) -> DataFrame:
    """Words per hour of publication from the same segmented rows: ``hour_start, token, cnt``."""
    return count_segmented_batches(spark, segmented_dir, folder, {"hour_start": hour_start(F.col("published_at"))})
