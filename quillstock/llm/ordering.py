"""Neighbours in a global order without moving all rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstock.session import materialize


def with_next(rows: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``next``, a struct of the following row's ``columns``; the first row follows the last.

    Rows are dealt to parts by ranges of the order and written to the shared
    folder. Inside a part a window finds the next row; the first rows of all
    parts, one for each, are linked by another.
    """
    dealt = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    dealt = materialize(dealt, "ordered")
    inside = Window.partitionBy("_part").orderBy(*order)
    value = F.struct(*columns)
    numbered = dealt.withColumns({"_next": F.lead(value).over(inside), "_place": F.row_number().over(inside)})
    firsts = numbered.where("_place = 1").select("_part", value.alias("_first"))
    parts = Window.orderBy("_part")
    # One row for each part.
    firsts = firsts.select("_part", F.coalesce(
        F.lead("_first").over(parts), F.first("_first").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).alias("_later"))
    return numbered.join(firsts, "_part").withColumn("next", F.coalesce("_next", "_later")).drop("_part", "_next", "_place", "_later")
