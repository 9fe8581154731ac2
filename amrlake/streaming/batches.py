"""Exactly-once outputs for ``foreachBatch`` jobs, without deleting anything.

Structured Streaming may run a micro-batch again after a failure. Each run of
a batch writes its output under a fresh attempt folder and, only when all of
its writes are done, appends one commit row. Readers keep the committed
attempts, one per batch id, so a half-written or repeated attempt is never
seen twice and nothing ever has to be removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchOutputs:
    """Tables written batch by batch under ``root``, read back through the commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    def write(self, df: DataFrame, name: str, batch_id: int, attempt: str) -> None:
        path = f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)

    def commit(self, batch_id: int, attempt: str) -> None:
        row = self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    @staticmethod
    def _only_if_missing(error: AnalysisException) -> None:
        """A folder that no batch has written yet is an empty table; any other error is one."""
        if error.getCondition() != "PATH_NOT_FOUND":
            raise error

    def committed(self) -> DataFrame:
        """One committed attempt per batch id (the smallest, if a batch committed twice)."""
        try:
            commits = self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException as error:
            self._only_if_missing(error)
            return self.spark.createDataFrame([], "batch_id long, attempt string")
        return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Committed rows of ``name`` (optionally only of batches before ``before``)."""
        committed = self.committed()
        if before is not None:
            committed = committed.where(F.col("batch_id") < before)
        try:
            rows = self.spark.read.schema(
                f"{schema}, batch_id long, attempt string"
            ).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            self._only_if_missing(error)
            return self.spark.createDataFrame([], f"{schema}, batch_id long")
        kept = rows.join(committed, ["batch_id", "attempt"], "left_semi")
        return kept.drop("attempt")
