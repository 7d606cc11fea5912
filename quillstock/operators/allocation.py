"""Matching units wanted with units offered, first come, first served.

Both sides are numbered by running totals: the first sale of 30 units takes units
0 to 29 of its item, and so on. What overlaps belongs together. Overlaps are found
by an equi-join on blocks of unit numbers, so that an item with very many rows is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstock.operators.ledger import BIG_MONEY, PURCHASE, SALES, movements
from quillstock.operators.matching import distinct_lines, resolve_lines
from quillstock.operators.prefix import prior_sums
from quillstock.session import materialize

# Rows of an item that share a block of unit numbers, on average.
ROWS_PER_BLOCK = 64


def match_units(wanted: DataFrame, offered: DataFrame, key: str) -> DataFrame:
    """Pairs of rows whose unit numbers overlap, with the shared ``units``; a pair may come in several parts.

    Both sides have ``key``, ``first`` and ``units`` (above 0), and else no column
    in common. Units beyond all those wanted are left out.
    """
    end = F.col("first") + F.col("units")
    sides = wanted.select(key, end.alias("end"), F.lit(True).alias("is_wanted")).unionByName(
        offered.select(key, end.alias("end"), F.lit(False).alias("is_wanted"))
    )
    widths = sides.groupBy(key).agg(
        F.max(F.when(F.col("is_wanted"), F.col("end"))).alias("_total"), F.count("*").alias("_rows")
    )
    widths = widths.where("_total is not null").select(key, "_total", F.expr(f"_total * {ROWS_PER_BLOCK} div _rows + 1").alias("_width"))

    def in_blocks(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.join(widths, key).where(F.col("first") < F.col("_total")).withColumn("_end", F.least(end, "_total"))
        blocks = F.sequence(F.expr("first div _width"), F.expr("(_end - 1) div _width"))
        rows = rows.withColumn("_block", F.explode(blocks))
        bounds = F.struct(
            F.greatest("first", F.col("_block") * F.col("_width")).alias("start"),
            F.least("_end", (F.col("_block") + 1) * F.col("_width")).alias("end"),
        )
        return rows.withColumn(name, bounds).drop("first", "units", "_end", "_total", "_width")

    pairs = in_blocks(wanted, "_a").join(in_blocks(offered, "_b"), [key, "_block"])
    shared = F.least("_a.end", "_b.end") - F.greatest("_a.start", "_b.start")
    return pairs.withColumn("units", shared).where("units > 0").drop("_block", "_a", "_b")


def backorder_plan(lines: DataFrame, receipts: DataFrame, catalog: DataFrame) -> DataFrame:
    """When the units of each order line ship, if deliveries serve the lines of an item in (date, arrival) order.

    The only stock is what ``receipts`` deliver. A unit ships on the later of the
    line's date and its delivery's. Lines without an item, a positive quantity or a
    date have no row.
    """
    wanted = resolve_lines(distinct_lines(lines.where("kind = 'order'")), catalog)
    wanted = wanted.where("item_name is not null and quantity > 0 and as_of_date is not null")
    wanted = wanted.select("seq", "item_name", "as_of_date", F.col("quantity").alias("units"))
    wanted = materialize(prior_sums(wanted, "item_name", ["as_of_date", "seq"], "units", "first"), "wanted-units")
    delivered = movements(receipts).where((F.col("transaction_type") == PURCHASE) & (F.col("units") > 0) & F.col("item_name").isNotNull())
    # One row for each item and day: few enough for a window over an item.
    delivered = delivered.groupBy("item_name", "txn_date").agg(F.sum("units").alias("units"))
    before = Window.partitionBy("item_name").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    delivered = delivered.withColumn("first", F.coalesce(F.sum("units").over(before), F.lit(0)))

    shipped = match_units(wanted, delivered, "item_name").withColumn("ships_on", F.greatest("as_of_date", "txn_date"))
    shipped = shipped.groupBy("seq", "ships_on").agg(F.sum("units").alias("units"), F.first("as_of_date").alias("_date"))
    now = F.col("ships_on") == F.col("_date")
    shipped = shipped.groupBy("seq").agg(
        F.sum(F.when(now, F.col("units")).otherwise(0)).alias("now"), F.sum("units").alias("all"),
        F.count("*").alias("shipments"), F.max("ships_on").alias("last"),
    )
    covered, at_once = F.coalesce("all", F.lit(0)), F.coalesce("now", F.lit(0))
    return wanted.join(shipped, "seq", "left").select(
        "seq", "item_name", F.col("units").cast("bigint").alias("quantity"),
        at_once.cast("bigint").alias("ship_now"),
        (covered - at_once).cast("bigint").alias("ship_later"),
        (F.col("units") - covered).cast("bigint").alias("unfilled"),
        F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
        F.when(covered == F.col("units"), F.col("last")).alias("complete_date"),
    )


def cost_of_goods(ledger: DataFrame) -> DataFrame:
    """Units sold, revenue and what the units had cost per item and month, oldest purchases used up first.

    The k-th unit sold costs what the k-th unit bought did, even if that was bought
    later. Units sold beyond all that were bought are uncovered and cost nothing.
    """
    m = movements(ledger, extra=("seq",)).where("item_name is not null and units > 0")
    # Sales go by date, so those of a month take consecutive units: one row for each item and month.
    sold = m.where(F.col("transaction_type") == SALES).groupBy("item_name", F.trunc("txn_date", "month").alias("month")).agg(
        F.sum("units").alias("units"), F.sum("price").alias("revenue")
    )
    before = Window.partitionBy("item_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sold = materialize(sold.withColumn("first", F.coalesce(F.sum("units").over(before), F.lit(0))), "units-sold")
    bought = m.where(F.col("transaction_type") == PURCHASE).select(
        "item_name", "txn_date", "seq", "entry_id", "units", (F.col("price").cast("double") / F.col("units")).alias("unit_cost")
    )
    bought = prior_sums(bought, "item_name", ["txn_date", "seq", "entry_id"], "units", "first")
    covered = match_units(sold.drop("revenue"), bought.select("item_name", "first", "units", "unit_cost"), "item_name")
    covered = covered.groupBy("item_name", "month").agg(
        F.sum("units").alias("covered"), F.sum(F.col("units") * F.coalesce("unit_cost", F.lit(0.0))).alias("cost")
    )
    return sold.join(covered, ["item_name", "month"], "left").select(
        "item_name", "month", F.col("units").cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(BIG_MONEY).alias("revenue"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (F.col("units") - F.coalesce("covered", F.lit(0))).cast("bigint").alias("uncovered_units"),
    )
