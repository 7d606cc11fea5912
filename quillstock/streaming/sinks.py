"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes its rows under ``batch_id=<id>/attempt=<uuid>`` and
then records ``(batch_id, attempt)`` in a commit table. A replayed batch that
already committed is skipped; readers only see committed attempts, so a batch
that failed half-way leaves nothing visible and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema("batch_id bigint, attempt string").parquet(self._commits_path())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "batch_id bigint, attempt string")

    def committed(self, batch_id: int) -> bool:
        return self.commits().filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def begin(self) -> str:
        return uuid.uuid4().hex

    def write(self, table: str, df: DataFrame, batch_id: int, attempt: str) -> None:
        df.write.mode("append").parquet(f"{self.root}/{table}/batch_id={batch_id}/attempt={attempt}")

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
        marker.write.mode("append").parquet(self._commits_path())

    def read(self, table: str, schema: str) -> DataFrame:
        """Committed rows of ``table``, with their ``batch_id``."""
        try:
            rows = self.spark.read.schema(f"{schema}, batch_id bigint, attempt string").parquet(f"{self.root}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint, attempt string")
        return rows.join(self.commits(), ["batch_id", "attempt"], "left_semi")
