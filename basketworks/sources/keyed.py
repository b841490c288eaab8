"""A Parquet table keyed by one column that batches of changes are merged into in place.

Rows are stored in folders by a hash bucket of the key, so a merge rewrites only the buckets its
batch touches (dynamic partition overwrite) and every key lives in exactly one bucket. A merge is
applied once per batch id:

1. the merged rows of the touched buckets are written to a staging folder, then the batch id is
   recorded as staged;
2. the staged buckets replace the table's buckets;
3. the batch id is recorded as done.

A repeated batch id that is done changes nothing. A merge that stopped after step 1 is finished from
its staged rows before any other begins, so a merge interrupted at any point is neither lost nor
applied twice. Merges into one table must not run at the same time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


class KeyedTable:
    """``buckets`` applies to a table that is created; an existing table keeps its own number."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    def bucket_of(self, key: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/ledger")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _record(self, batch_id: str, state: str, mode: str = "append") -> None:
        row = self.spark.createDataFrame([(batch_id, state, self.buckets)],
                                         "batch_id string, state string, buckets int")
        row.coalesce(1).write.mode(mode).parquet(f"{self.path}/ledger")

    def _write(self, rows: DataFrame, overwrite: str) -> None:
        """Writes bucketed rows, one file per bucket unless adaptive execution splits a large one."""
        (rows.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", overwrite)
         .partitionBy(BUCKET).parquet(self.data_path))

    def create(self, rows: DataFrame, batch_id: str = "initial") -> DataFrame:
        """Replaces the whole table with ``rows`` and starts a new ledger with ``batch_id`` applied."""
        self._write(rows.withColumn(BUCKET, self.bucket_of(F.col(self.key))), "static")
        self._record(batch_id, "done", mode="overwrite")
        return self.read()

    def _finish(self, batch_id: str) -> None:
        """Replaces the table's buckets with those that a batch has staged."""
        self._write(self.spark.read.parquet(f"{self.path}/staging/{batch_id}"), "dynamic")
        self._record(batch_id, "done")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.data_path).drop(BUCKET)

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: str) -> DataFrame:
        """Merges ``changes`` (rows in the table's schema, any number per key) into the table.

        ``combine`` receives the table rows of the touched buckets together with the changes,
        with the bucket column among the columns, and must return one row per key and bucket.
        Returns the table afterwards.
        """
        ledger = self._ledger()
        if ledger is not None:
            self.buckets = ledger.agg(F.max("buckets")).first()[0]
            # Batches that stopped half-way: never more than one, as each merge first finishes them.
            pending = (ledger.groupBy("batch_id").agg(F.bool_or(F.col("state") == "done").alias("done"))
                       .where("NOT done").collect())
            for row in pending:
                self._finish(row.batch_id)
            applied = ledger.where(F.col("batch_id") == batch_id).limit(1).count()
            if applied:
                return self.read()
        staging = f"{self.path}/staging/{batch_id}"
        # The batch is computed once and kept, so the steps below read files, not its lineage.
        (changes.withColumn(BUCKET, self.bucket_of(F.col(self.key)))
         .write.mode("overwrite").parquet(f"{staging}-changes"))
        changed = self.spark.read.parquet(f"{staging}-changes")
        # At most ``buckets`` small integers: the folders this batch rewrites.
        touched = [r[0] for r in changed.select(BUCKET).distinct().collect()]
        if not touched:
            self._record(batch_id, "done")
            return self.read()
        current = self.spark.read.parquet(self.data_path).where(F.col(BUCKET).isin(touched))
        merged = combine(current.unionByName(changed.select(*current.columns)))
        merged.write.mode("overwrite").parquet(staging)
        self._record(batch_id, "staged")
        self._finish(batch_id)
        return self.read()
