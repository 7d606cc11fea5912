"""Cleaning raw feeds into stored tables, with a quarantine for rows that cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstock.functions.dates import iso_date, utc_date
from quillstock.functions.text import strip_unicode

TYPES = ("stock_orders", "sales")
LEDGER_COLUMNS = (
    "entry_id", "seq", "item_name", "transaction_type", "units", "price", "transaction_date", "recorded_at",
    "late_days", "nonpositive",
)


def ingest_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of a raw ledger feed, one row per entry_id in each.

    A row is clean when its type is exactly 'stock_orders' or 'sales', its
    date reads, and it has units (the itemless opening-cash row may lack both
    item and units). Otherwise it is quarantined with the first failing check.
    """
    rows = raw.dropDuplicates(["entry_id"]).withColumn("_date", iso_date("transaction_date"))
    reason = (
        F.when(~F.coalesce(F.col("transaction_type").isin(*TYPES), F.lit(False)), "bad_type")
        .when(F.col("_date").isNull(), "bad_date")
        .when(F.col("units").isNull() & F.col("item_name").isNotNull(), "no_units")
    )
    rows = rows.withColumn("reason", reason)
    clean = rows.filter(F.col("reason").isNull()).select(
        "entry_id",
        "seq",
        "item_name",
        "transaction_type",
        "units",
        F.col("price").cast("decimal(18,2)").alias("price"),
        F.col("_date").alias("transaction_date"),
        "recorded_at",
        F.greatest(F.datediff(utc_date("recorded_at"), F.col("_date")), F.lit(0)).cast("int").alias("late_days"),
        F.coalesce(F.col("units") <= 0, F.lit(False)).alias("nonpositive"),
    )
    quarantine = rows.filter(F.col("reason").isNotNull()).drop("_date")
    return clean, quarantine


def with_month(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    return df.withColumn("month", F.trunc(F.col(date_col), "month"))


def new_entries(batch: DataFrame, stored: DataFrame, key: str = "entry_id") -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet; both sides carry ``month``.

    An entry's month never changes, so only the months of the batch are read:
    their list, one value for each calendar month, becomes a partition filter of
    the stored side. ``batch`` is read twice.
    """
    months = [row.month for row in batch.select("month").distinct().collect()]
    return batch.join(stored.where(F.col("month").isin(months)).select(key), key, "left_anti")


def ingest_order_lines(lines: DataFrame, bucket_width: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of arriving order lines, one row per seq, with a ``late`` flag.

    A line is late when an earlier-arriving line has a later date. The running
    maximum of dates in seq order is taken per bucket of seq numbers plus the
    maxima of earlier buckets, so no single task sees every line.
    """
    d = lines.dropDuplicates(["seq"]).withColumn("_bucket", F.expr(f"seq div {bucket_width}"))
    bucket_max = d.groupBy("_bucket").agg(F.max("as_of_date").alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_prior = bucket_max.select("_bucket", F.max("_bmax").over(before).alias("_prior_buckets"))
    inside = Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_prior_in", F.max("as_of_date").over(inside)).join(bucket_prior, "_bucket", "left")
    prior = F.greatest(F.col("_prior_in"), F.col("_prior_buckets"))
    d = d.withColumn("late", F.coalesce(prior > F.col("as_of_date"), F.lit(False)))
    reason = (
        F.when(F.coalesce(strip_unicode("description"), F.lit("")) == "", "no_description")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("as_of_date").isNull(), "no_date")
    )
    d = d.withColumn("reason", reason)
    cols = ["seq", "request_id", "line_no", "kind", "description", "quantity", "unit", "as_of_date"]
    clean = d.filter(F.col("reason").isNull()).select(*cols, "late")
    quarantine = d.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    return clean, quarantine


def transactions_to_append(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) movements of a batch, accepted ones with a stable 64-bit id and month."""
    rows = batch.dropDuplicates().withColumn("_date", iso_date("transaction_date"))
    reason = F.when(~F.coalesce(F.col("transaction_type").isin(*TYPES), F.lit(False)), "bad_type").when(
        F.col("_date").isNull(), "bad_date"
    )
    rows = rows.withColumn("reason", reason)
    accepted = rows.filter(F.col("reason").isNull()).dropDuplicates(["entry_id"]).select(
        F.xxhash64("entry_id").alias("id"),
        "entry_id",
        "item_name",
        "transaction_type",
        "units",
        F.col("price").cast("decimal(18,2)").alias("price"),
        F.col("_date").alias("transaction_date"),
        F.trunc(F.col("_date"), "month").alias("month"),
    )
    rejected = rows.filter(F.col("reason").isNotNull()).drop("_date")
    return accepted, rejected
