"""Reports on how stock moves: turnover, what to buy next, what restocking rules would do, and figures restated by late rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstock.functions.dates import delivery_date, lead_days_of, utc_date
from quillstock.operators.ledger import BIG_MONEY, DEFAULT_AS_OF, SALES, _date, month_ends, movements
from quillstock.operators.matching import distinct_lines, resolve_lines
from quillstock.operators.prefix import prior_sums
from quillstock.operators.pricing import price_resolved

REPLAYED = ["item_name", "served", "lost", "short_days", "orders", "ordered", "closing"]


def stock_turnover(ledger: DataFrame) -> DataFrame:
    """Units sold over the average stock on hand, per item and month.

    Stock changes only on days with movements and at the start of months, so each
    level is weighted by the days it lasts. Items have a row for every month from
    their first movement to the ledger's last one.
    """
    m = movements(ledger).where("item_name is not null")
    month = F.trunc("txn_date", "month")
    sold = F.sum(F.when(F.col("transaction_type") == SALES, F.col("units")))
    moves = F.col("transaction_type").isin(SALES, "stock_orders")
    last = movements(ledger).where(moves).agg(F.max(month)).scalar()
    days = m.where(moves).groupBy("item_name", F.col("txn_date").alias("day")).agg(
        F.sum("unit_delta").alias("delta"), F.coalesce(sold, F.lit(0)).alias("sold")
    )
    starts = days.groupBy("item_name").agg(F.trunc(F.min("day"), "month").alias("first"))
    starts = starts.select(
        "item_name", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("day"),
        F.lit(0).cast("bigint").alias("delta"), F.lit(0).cast("bigint").alias("sold"),
    )
    steps = days.unionByName(starts).groupBy("item_name", "day").agg(F.sum("delta").alias("delta"), F.sum("sold").alias("sold"))
    of_item = Window.partitionBy("item_name").orderBy("day")
    until = F.coalesce(F.lead("day").over(of_item), F.date_add(F.last_day("day"), 1))
    steps = steps.select(
        "item_name", F.trunc("day", "month").alias("month"), "sold", F.datediff(until, "day").alias("days"),
        F.greatest(F.sum("delta").over(of_item.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("stock"),
    )
    out = steps.groupBy("item_name", "month").agg(
        F.sum("sold").cast("bigint").alias("units_sold"), (F.sum(F.col("stock") * F.col("days")) / F.sum("days")).cast("double").alias("avg_stock")
    )
    return out.withColumn("turnover", F.when(F.col("avg_stock") > 0, F.col("units_sold") / F.col("avg_stock")))


def restock_suggestions(ledger: DataFrame, stock_levels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The least quantity to buy of each stocked item so that a month's expected sales leave more than its minimum.

    Expected sales are the monthly average since the ledger's first movement.
    """
    m = movements(ledger, as_of).where(F.col("transaction_type").isin(SALES, "stock_orders"))
    day = _date(as_of)
    months = m.agg((F.months_between(F.trunc(day, "month"), F.trunc(F.min("txn_date"), "month")) + 1).cast("bigint")).scalar()
    items = m.groupBy("item_name").agg(
        F.sum("unit_delta").alias("stock"), F.greatest(F.sum(F.when(F.col("transaction_type") == SALES, F.col("units"))), F.lit(0)).alias("sold")
    )
    out = stock_levels.select("item_name", "min_stock_level", "unit_price").join(items, "item_name", "left").fillna(0, ["stock", "sold"])
    out = out.withColumn("_months", F.coalesce(months, F.lit(1)))
    # In whole numbers: missing > 0 where stock has to grow by more than missing / months.
    missing = (F.col("min_stock_level") - F.col("stock")) * F.col("_months") + F.col("sold")
    out = out.withColumn("_missing", missing).withColumn("quantity", F.expr("if(_missing < 0, 0L, _missing div _months + 1)"))
    return out.select(
        "item_name", F.col("stock").cast("bigint").alias("stock"), "min_stock_level",
        (F.col("sold") / F.col("_months")).cast("double").alias("expected_sales"), "quantity",
        (F.col("quantity") * F.col("unit_price")).cast(BIG_MONEY).alias("cost"),
        delivery_date(day, F.col("quantity")).alias("delivery_date"),
    )


def restated_balances(ledger: DataFrame, stock_levels: DataFrame, year: int = 2025) -> DataFrame:
    """Cash and stock value at each month end as the ledger showed them then, and as known now.

    A movement counts from the month end after its date on, and was shown from the
    month end after its recording on, too. Sums per pair of these two month ends,
    at most a few hundred, answer all questions.
    """
    ends = month_ends(year)
    m = movements(ledger, ends[-1], extra=("recorded_at",)).where(F.col("transaction_type").isin(SALES, "stock_orders"))
    counts = F.greatest(F.last_day("txn_date"), F.lit(ends[0]))
    # What was recorded after the last month end was shown at none of them.
    shown = F.greatest(counts, F.last_day(F.coalesce(utc_date("recorded_at"), F.lit("9999-12-31").cast("date"))))
    prices = stock_levels.select("item_name", "unit_price")
    sums = m.groupBy("item_name", counts.alias("counts"), shown.alias("shown")).agg(
        F.sum("cash_delta").alias("cash"), F.sum("unit_delta").alias("units"), F.count("*").alias("n")
    )
    sums = sums.join(prices, "item_name", "left").groupBy("counts", "shown").agg(
        F.sum("cash").alias("cash"), F.sum(F.col("units") * F.col("unit_price")).alias("value"), F.sum("n").alias("n")
    )
    grid = ledger.sparkSession.createDataFrame([(end,) for end in ends], "as_of_date date")
    known = grid.join(sums, F.col("counts") <= F.col("as_of_date"), "left")
    then = F.col("shown") <= F.col("as_of_date")

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(BIG_MONEY)

    return known.groupBy("as_of_date").agg(
        total(F.when(then, F.col("cash"))).alias("reported_cash"), total(F.col("cash")).alias("restated_cash"),
        total(F.when(then, F.col("value"))).alias("reported_inventory_value"), total(F.col("value")).alias("restated_inventory_value"),
        F.coalesce(F.sum(F.when(~then, F.col("n"))), F.lit(0)).cast("bigint").alias("late_movements"),
    )


def restock_before_sale(lines: DataFrame, catalog: DataFrame, stock_levels: DataFrame, opening_cash: str = "50000.00") -> DataFrame:
    """Day by day: what selling every order line in full costs and earns if missing units are bought just before.

    An item has to be bought once its sales exceed the opening stock, so a running
    sum of its units tells how many of a line's were missing. Lines without an
    item, a positive quantity or a date are ignored.
    """
    orders = distinct_lines(lines).where("kind = 'order' and quantity > 0 and as_of_date is not null")
    sold = price_resolved(resolve_lines(orders, catalog), catalog)
    sold = prior_sums(sold, "item_name", ["as_of_date", "seq"], "quantity", "earlier")
    sold = sold.join(stock_levels.select("item_name", "current_stock"), "item_name", "left").fillna(0, ["current_stock"])
    missing = F.greatest(F.lit(0), F.least(F.col("quantity"), F.col("earlier") + F.col("quantity") - F.col("current_stock")))
    sold = sold.withColumn("missing", missing)
    # One row per calendar day from here on.
    days = sold.groupBy(F.col("as_of_date").alias("day")).agg(
        F.count("*").alias("lines"), F.count_if(F.col("missing") > 0).alias("restocked"),
        F.sum(F.col("missing") * F.col("unit_price")).cast(BIG_MONEY).alias("purchases"),
        F.sum("total").cast(BIG_MONEY).alias("revenue"), F.sum("discount").cast(BIG_MONEY).alias("discount"),
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    value = F.coalesce(F.sum(F.col("current_stock") * F.col("unit_price")), F.lit(0)).cast(BIG_MONEY)
    opening = stock_levels.agg(value).scalar()
    earned = F.sum(F.col("revenue") - F.col("purchases")).over(so_far)
    left = F.sum(F.col("purchases") - F.col("revenue") - F.col("discount")).over(so_far)
    days = days.withColumns({"_opening": opening, "_earned": earned, "_left": left})
    return days.select(
        "day", "lines", "restocked", "purchases", "revenue", "discount",
        (F.lit(opening_cash).cast(BIG_MONEY) - F.col("_opening") + F.col("_earned")).cast(BIG_MONEY).alias("closing_cash"),
        (F.col("_opening") + F.col("_left")).cast(BIG_MONEY).alias("stock_value"),
    )


def _replay(item: pd.DataFrame) -> pd.DataFrame:
    """One item's days under the restock rule; ``item`` has a row per day with demand, or one with day -1."""
    first = item.iloc[0]
    target, least = int(first["current_stock"]), int(first["min_stock_level"])
    demand = dict(zip(item["day"].tolist(), item["units"].tolist(), strict=True))
    due: dict[int, int] = {}
    stock, served, lost, short_days, orders, ordered = target, 0, 0, 0, 0, 0
    for day in range(int(first["days"])):
        stock += due.pop(day, 0)
        missing = target - stock - sum(due.values())
        if target - missing <= least and missing > 0:
            orders, ordered = orders + 1, ordered + missing
            wait = lead_days_of(missing)
            if wait:
                due[day + wait] = due.get(day + wait, 0) + missing
            else:
                stock += missing
        wanted = demand.get(day, 0)
        sold = min(stock, wanted)
        stock, served, lost, short_days = stock - sold, served + sold, lost + wanted - sold, short_days + (sold < wanted)
    return pd.DataFrame([(first["item_name"], served, lost, short_days, orders, ordered, stock)], columns=REPLAYED)


def restock_simulation(ledger: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """What each stocked item would have served, lost and ordered had it been restocked by rule.

    Every day, due deliveries arrive first. If stock and open orders are then at or
    below the minimum, the units missing to the opening stock are ordered. Sales
    are added up per item and day before items are replayed, so a task holds at
    most one number per calendar day of an item.
    """
    m = movements(ledger).where(F.col("transaction_type").isin(SALES, "stock_orders"))
    span = m.agg(F.min("txn_date").alias("start"), (F.datediff(F.max("txn_date"), F.min("txn_date")) + 1).alias("days"))
    daily = m.where((F.col("transaction_type") == SALES) & (F.col("units") > 0)).groupBy("item_name", "txn_date").agg(F.sum("units").alias("units"))
    # ``span`` is one row.
    items = stock_levels.select("item_name", "current_stock", "min_stock_level").join(daily, "item_name", "left").join(F.broadcast(span))
    items = items.select(
        "item_name", "current_stock", "min_stock_level", F.coalesce("days", F.lit(0)).alias("days"),
        F.coalesce(F.datediff("txn_date", "start"), F.lit(-1)).alias("day"), F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )
    schema = "item_name string, " + ", ".join(f"{name} bigint" for name in REPLAYED[1:])
    replayed = items.groupBy("item_name").applyInPandas(_replay, schema)
    cost = (F.col("ordered") * F.col("unit_price")).cast(BIG_MONEY).alias("cost")
    return replayed.join(stock_levels.select("item_name", "unit_price"), "item_name").select(*REPLAYED[:-1], cost, "closing")
