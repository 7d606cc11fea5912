"""CSV files in and out, keeping multi-line quoted text intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.operators.prefix import running_totals

REQUEST_CSV_SCHEMA = (
    "mood string, job string, need_size string, event string, request_text string, request_date string"
)


def read_csv_records(spark: SparkSession, path: str, schema: str = REQUEST_CSV_SCHEMA) -> DataFrame:
    """CSV files with a header and multi-line quoted fields, numbered from 1 in file order.

    Numbering continues across files in file-name order. A multi-line CSV file
    is read whole by one task, so rows keep their order inside a file; per-file
    counts then give each file's offset.
    """
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    fields = raw.columns
    rows = raw.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    rows = rows.withColumn("_one", F.lit(1).cast("bigint"))
    numbered = running_totals(rows, "_file", ["_pos"], F.lit(0), ["_one"])
    return numbered.select(F.col("cum__one").cast("bigint").alias("record_no"), *fields)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header; text with commas, quotes or newlines is quoted, quotes doubled."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
