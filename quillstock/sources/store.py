"""A folder of stored Parquet tables for the order desk.

A store made by a job in its own run may replace its tables. A store opened
from an existing folder only ever gains rows: replacing is refused, so a job
never removes data it did not write itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quillstock.session import run_folder


class Store:
    def __init__(self, spark: SparkSession, root: str, owned: bool):
        self.spark = spark
        self.root = root.rstrip("/")
        self.owned = owned

    @classmethod
    def create(cls, spark: SparkSession, label: str = "desk") -> "Store":
        """A new, empty store in the shared folder named by ``spark.checkpoint.dir``."""
        return cls(spark, run_folder(spark, label), owned=True)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        """An existing store; its tables can be read and appended to."""
        return cls(spark, root, owned=False)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace table ``name`` with ``df``; only in a store made by this run."""
        if not self.owned:
            raise PermissionError("tables of a store opened from an existing folder are append-only")
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def append_new(self, name: str, df: DataFrame, key: str) -> None:
        """Append the rows whose ``key`` the table doesn't hold yet, so that a repeated batch adds none."""
        self.append(name, df.join(self.read(name).select(key), key, "left_anti") if self.exists(name) else df)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        r = self.spark.read
        if schema:
            r = r.schema(schema)
        return r.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False
