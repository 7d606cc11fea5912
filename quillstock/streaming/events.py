"""Tailing event-log files with Structured Streaming.

New log files are picked up as they arrive; the checkpoint records which
files were read and the Parquet file sink records which outputs were
committed, so every valid line reaches the sink exactly once across stops
and restarts. Offsets are assigned when the delivered events are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstock.operators.prefix import running_totals
from quillstock.operators.replies import valid_event_lines

LINE_SCHEMA = "log_name string, line_no bigint, line string"
DELIVERED = (
    "log_name", "line_no", "timestamp", "sessionId", "agent", "state", "type", "content", "tool_name", "step"
)


def event_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, with_mark: bool = False
) -> DataFrame:
    """Valid events of log-line files under ``source`` (JSON lines of log_name, line_no, line), as a stream.

    ``with_mark`` adds ``mark``, a hash of the whole line.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.json(source)
    mark = [F.xxhash64("line").alias("mark")] if with_mark else []
    return valid_event_lines(lines).select("log_name", "line_no", *[F.col(f"ev.{c}").alias(c) for c in DELIVERED[2:]], *mark)


def start_tail(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    live: bool = False,
    files_per_trigger: int | None = None,
    interval: str = "1 second",
) -> StreamingQuery:
    """Start delivering events to a Parquet sink: live (polling) or as a replay of what is there."""
    writer = (
        event_stream(spark, source, files_per_trigger)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=interval) if live else writer.trigger(availableNow=True)
    return writer.start()


def delivered_events(spark: SparkSession, sink: str, bucket_width: int = 4096) -> DataFrame:
    """Events in the sink with offsets 0, 1, 2... in (log_name, line_no) order."""
    ev = spark.read.parquet(sink).withColumn("_one", F.lit(1).cast("bigint"))
    numbered = running_totals(ev, "log_name", ["line_no"], F.expr(f"line_no div {bucket_width}"), ["_one"])
    return numbered.select((F.col("cum__one") - 1).cast("bigint").alias("offset"), *DELIVERED)
