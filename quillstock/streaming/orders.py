"""Admitting order lines as they arrive, with stock carried from one micro-batch to the next.

Each micro-batch runs the batch admission job on its new lines: lines already
decided are skipped (resent copies never sell twice), and every item starts
from the units it sold in earlier committed batches. Decisions are final once
made, so lines are decided per item in arrival (seq) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstock.operators.admission import fulfil_detail, sales_rows
from quillstock.operators.ledger import daily_item_deltas
from quillstock.session import materialize
from quillstock.streaming.sinks import BatchSink

ORDER_LINE_SCHEMA = (
    "seq bigint, request_id bigint, line_no int, kind string, description string, quantity bigint, "
    "unit string, as_of_date date"
)
OUTCOME_SCHEMA = (
    "seq bigint, request_id bigint, item_name string, quantity bigint, as_of_date date, status string, "
    "reason string, total decimal(18,2)"
)
CARRY_SCHEMA = "item_name string, used bigint"


def admit_batch(sink: BatchSink, catalog: DataFrame, ledger: DataFrame, deltas: DataFrame):
    """The ``foreachBatch`` function deciding one micro-batch of order lines."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id):
            return
        attempt = sink.begin()
        decided = sink.read("outcomes", OUTCOME_SCHEMA).select("seq")
        lines = batch.dropDuplicates(["seq"]).join(decided, "seq", "left_anti")
        carried = sink.read("carry", CARRY_SCHEMA).groupBy("item_name").agg(F.sum("used").alias("used"))
        detail = fulfil_detail(lines, catalog, ledger, order=("seq",), carried=carried, deltas=deltas)
        outcomes = detail.select(
            "seq", "request_id", "item_name", "quantity", "as_of_date", "status", "reason", "total"
        )
        sink.write("outcomes", outcomes, batch_id, attempt)
        written = sink.spark.read.parquet(f"{sink.root}/outcomes/batch_id={batch_id}/attempt={attempt}")
        sold = written.filter(F.col("status") == "fulfilled")
        sink.write("carry", sold.groupBy("item_name").agg(F.sum("quantity").cast("bigint").alias("used")), batch_id, attempt)
        sink.write("sales", sales_rows(sold), batch_id, attempt)
        sink.commit(batch_id, attempt)

    return run


def start_fulfilment(
    spark: SparkSession,
    source: str,
    sink_root: str,
    checkpoint: str,
    catalog: DataFrame,
    ledger: DataFrame,
    files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Admit order lines arriving as Parquet files under ``source``, draining what is there."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    sink = BatchSink(spark, sink_root)
    # The committed ledger does not change during the run: aggregate it once, not per micro-batch.
    deltas = materialize(daily_item_deltas(ledger), "stock-deltas")
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(admit_batch(sink, catalog, ledger, deltas))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def fulfilment_outcomes(spark: SparkSession, sink_root: str) -> DataFrame:
    """Committed outcomes of the stream, one row per decided line."""
    return BatchSink(spark, sink_root).read("outcomes", OUTCOME_SCHEMA).select(
        "seq", "request_id", "item_name", "status", "reason", "total"
    )
