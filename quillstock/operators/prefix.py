"""Running totals in a global order without moving all rows to one task.

Rows are ordered by a coarse key with a bounded number of values (a day),
then by a fine order inside it. The total of every coarse key is computed on a
small aggregate; inside a coarse key, rows are cut into buckets of the fine
order so that one hot day is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstock.session import materialize


def running_totals(
    df: DataFrame,
    coarse: str,
    fine: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    out_prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows up to and including each row.

    Order is ``(coarse, bucket, *fine)``; ``bucket`` must be non-decreasing in
    the fine order within a coarse key.
    """
    b = "_bucket"
    base = df.withColumn(b, bucket)
    coarse_tot = base.groupBy(coarse).agg(*[F.sum(v).alias(v) for v in values])
    w_coarse = Window.orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    coarse_tot = coarse_tot.select(
        coarse, *[F.coalesce(F.sum(v).over(w_coarse), F.lit(0)).alias(f"_c_{v}") for v in values]
    )
    bucket_tot = base.groupBy(coarse, b).agg(*[F.sum(v).alias(v) for v in values])
    w_bucket = Window.partitionBy(coarse).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    bucket_tot = bucket_tot.select(
        coarse, b, *[F.coalesce(F.sum(v).over(w_bucket), F.lit(0)).alias(f"_b_{v}") for v in values]
    )
    w_row = Window.partitionBy(coarse, b).orderBy(*fine).rowsBetween(Window.unboundedPreceding, 0)
    rows = base.select("*", *[F.sum(v).over(w_row).alias(f"_r_{v}") for v in values])
    out = rows.join(coarse_tot, coarse, "left").join(bucket_tot, [coarse, b], "left")
    for v in values:
        out = out.withColumn(f"{out_prefix}{v}", F.col(f"_c_{v}") + F.col(f"_b_{v}") + F.col(f"_r_{v}"))
    drop = [b] + [f"_{k}_{v}" for k in "cbr" for v in values]
    return out.drop(*drop)


def prior_max(df: DataFrame, group: str, order: str, value: str, bucket: Column, out: str = "prior_max") -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows (by ``order``) of the same ``group``.

    Rows of a group are cut into buckets of the order; each bucket's maximum is
    computed on a small aggregate, so one very large group is still spread over
    many tasks.
    """
    b = "_bucket"
    base = df.withColumn(b, bucket)
    tops = base.groupBy(group, b).agg(F.max(value).alias("_top"))
    w_bucket = Window.partitionBy(group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(group, b, F.max("_top").over(w_bucket).alias("_before"))
    w_row = Window.partitionBy(group, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("_inside", F.max(value).over(w_row))
    joined = rows.join(tops, [group, b], "left")
    return joined.withColumn(out, F.greatest(F.col("_inside"), F.col("_before"))).drop(b, "_inside", "_before")


def prior_sums_by_key(df: DataFrame, key: str, order: Sequence[str], value: str, bucket_width: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same ``key``, in ``order``.

    The last column of ``order`` is a dense whole number unique per row within
    a key (a sequence or turn number). Rows of a key are cut into buckets of
    the order's leading columns and that number div ``bucket_width``; a window
    runs inside each bucket and another over the small table of bucket totals,
    so one very large key is spread over many tasks.
    """
    if not order:
        raise ValueError("order needs at least one column")
    fine = order[-1]
    buckets = [*order[:-1], "_bucket"]
    base = df.withColumn("_bucket", F.floor(F.col(fine) / F.lit(bucket_width)))
    totals = base.groupBy(key, *buckets).agg(F.sum(value).alias("_total"))
    w_bucket = Window.partitionBy(key).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, *buckets, F.coalesce(F.sum("_total").over(w_bucket), F.lit(0)).alias("_before"))
    w_row = Window.partitionBy(key, *buckets).orderBy(fine).rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("_inside", F.coalesce(F.sum(value).over(w_row), F.lit(0)))
    joined = rows.join(totals, [key, *buckets], "left")
    return joined.withColumn(out, (F.col("_before") + F.col("_inside")).cast("bigint")).drop(
        "_bucket", "_before", "_inside"
    )


def prior_sums(df: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same ``key``, in ``order``, which has no ties.

    Rows are dealt to parts by ranges of the order and written to the shared
    folder once. A window runs inside each part of a key and another over the
    parts' totals, so one very large key is spread over many tasks.
    """
    dealt = materialize(df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()), "running-sum")
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(key, "_part").agg(F.sum(value).alias("_total"))
    totals = totals.select(key, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(totals, [key, "_part"])
    return rows.withColumn(out, F.col("_before") + F.col("_inside")).drop("_part", "_before", "_inside")
