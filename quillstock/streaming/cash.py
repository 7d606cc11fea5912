"""Daily cash flow maintained over the ledger read as a stream.

Every movement counts once, however late it or a copy of it arrives, so the
state keeps the id of each movement; use the RocksDB state store for ledgers
whose ids exceed an executor's memory. Late rows (dated weeks before they are
recorded) simply update the day they are dated on. The per-day totals are a
table bounded by the calendar; each micro-batch snapshots it and the closing
balance is a running sum over days on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstock.functions.dates import iso_date
from quillstock.streaming.sinks import BatchSink

LEDGER_SCHEMA = (
    "entry_id string, item_name string, transaction_type string, units bigint, price decimal(18,2), "
    "transaction_date string, recorded_at timestamp, request_id bigint, seq bigint"
)
DAILY_SCHEMA = "day date, cash_in decimal(28,2), cash_out decimal(28,2)"


def daily_cash_stream(spark: SparkSession, source: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source).dropDuplicates(["entry_id"])
    t = F.col("transaction_type")
    m = rows.select(iso_date("transaction_date").alias("day"), t, "price").filter(
        F.col("day").isNotNull() & t.isin("sales", "stock_orders")
    )
    return m.groupBy("day").agg(
        F.coalesce(F.sum(F.when(t == "sales", F.col("price"))), F.lit(0)).cast("decimal(28,2)").alias("cash_in"),
        F.coalesce(F.sum(F.when(t == "stock_orders", F.col("price"))), F.lit(0)).cast("decimal(28,2)").alias("cash_out"),
    )


def snapshot_batch(sink: BatchSink):
    def run(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id):
            return
        attempt = sink.begin()
        sink.write("daily", batch, batch_id, attempt)
        sink.commit(batch_id, attempt)

    return run


def start_cash_flow(
    spark: SparkSession,
    source: str,
    sink_root: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Maintain per-day cash totals over ledger files arriving under ``source``, draining what is there."""
    sink = BatchSink(spark, sink_root)
    return (
        daily_cash_stream(spark, source, files_per_trigger)
        .writeStream.outputMode("complete")
        .foreachBatch(snapshot_batch(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def cash_flow(spark: SparkSession, sink_root: str) -> DataFrame:
    """The latest committed per-day totals with the closing balance of each day."""
    daily = BatchSink(spark, sink_root).read("daily", DAILY_SCHEMA)
    latest = daily.agg(F.max("batch_id")).scalar()
    snap = daily.filter(F.col("batch_id") == latest)
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return snap.select(
        "day", "cash_in", "cash_out",
        F.sum(F.col("cash_in") - F.col("cash_out")).over(w).cast("decimal(28,2)").alias("closing"),
    )
