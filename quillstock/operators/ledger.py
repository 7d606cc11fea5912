"""Point-in-time stock, cash and valuation from the append-only movement ledger.

The ledger holds one row per stock or cash movement: ``stock_orders`` add
units and spend cash, ``sales`` remove units and bring cash. ``price`` is the
line total. Rows that share an ``entry_id`` are resent copies of one movement
and count once. A movement's date is the first ten characters of
``transaction_date`` read as an ISO date; movements whose date does not read
are ignored. Any other transaction type, other case and white space included,
moves nothing.

Every job here pre-aggregates per item (or per item and day) before any window,
so a hot item or a hot day never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstock.functions.dates import iso_date, mdy_date, utc_date
from quillstock.operators.prefix import running_totals

DEFAULT_AS_OF = dt.date(2025, 6, 30)
SALES = "sales"
PURCHASE = "stock_orders"
MONEY = "decimal(18,2)"
BIG_MONEY = "decimal(28,2)"
LONG_MIN = -(2**63)


def _date(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def movements(ledger: DataFrame, as_of=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per movement with ``txn_date``, signed ``unit_delta`` and ``cash_delta``.

    Filters run before the de-duplication shuffle, and only the needed columns
    cross it.
    """
    cols = ["entry_id", "item_name", "transaction_type", "units", "price", *extra]
    if as_of is not None and not isinstance(as_of, F.Column):
        day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        after = dt.date(day.year, day.month, day.day) + dt.timedelta(days=1)
        # Text starting with a valid yyyy-MM-dd sorts like its date, so this keeps every
        # movement up to ``as_of`` and lets the scan skip row groups by their statistics.
        ledger = ledger.filter(F.col("transaction_date") < F.lit(after.isoformat()))
    m = ledger.select(*cols, iso_date("transaction_date").alias("txn_date")).filter(F.col("txn_date").isNotNull())
    if as_of is not None:
        m = m.filter(F.col("txn_date") <= _date(as_of))
    # Rows sharing an entry_id are whole copies, so a distinct over the projected columns
    # leaves one per movement; it runs as a hash aggregate with a map-side combine.
    m = m.distinct()
    t = F.col("transaction_type")
    units = F.coalesce(F.col("units"), F.lit(0))
    return m.select(
        "*",
        F.when(t == PURCHASE, units).when(t == SALES, -units).otherwise(F.lit(0)).cast("bigint").alias("unit_delta"),
        F.when(t == SALES, F.col("price"))
        .when(t == PURCHASE, -F.col("price"))
        .otherwise(F.lit(0))
        .cast(MONEY)
        .alias("cash_delta"),
    )


def net_stock(ledger: DataFrame, as_of=None) -> DataFrame:
    """Net units per non-null item up to ``as_of`` (all dates when None)."""
    m = movements(ledger, as_of).filter(F.col("item_name").isNotNull())
    return m.groupBy("item_name").agg(F.sum("unit_delta").cast("bigint").alias("stock"))


def inventory_snapshot(ledger: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Items with positive net units on hand as of ``as_of`` (inclusive), by name."""
    return net_stock(ledger, as_of).filter(F.col("stock") > 0).orderBy("item_name")


def cash_balance(ledger: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: sale revenue minus purchase cost over movements up to ``as_of``; 0.00 with none."""
    m = movements(ledger, as_of)
    return m.agg(
        _date(as_of).alias("as_of_date"),
        F.coalesce(F.sum("cash_delta"), F.lit(0)).cast(MONEY).alias("cash_balance"),
    )


def daily_item_deltas(ledger: DataFrame, as_of=None) -> DataFrame:
    """Net unit change per (item, day): the small table every as-of stock lookup starts from."""
    m = movements(ledger, as_of).filter(F.col("item_name").isNotNull())
    return m.groupBy("item_name", F.col("txn_date").alias("day")).agg(F.sum("unit_delta").alias("delta"))


def stock_at(
    probes: DataFrame,
    ledger: DataFrame | None,
    item_col: str = "item_name",
    date_col: str = "as_of_date",
    deltas: DataFrame | None = None,
) -> DataFrame:
    """As-of join: net stock of each probe's item as of its date, 0 without history.

    Distinct probe keys are merged with daily deltas and summed per item in
    date order; rows per item are bounded by the number of distinct days, so a
    hot item with many probes does not grow its window. Returns the probes with
    a ``stock`` column. ``deltas`` may hold :func:`daily_item_deltas` computed
    once for many lookups.
    """
    keys = probes.select(F.col(item_col).alias("item_name"), F.col(date_col).alias("day")).filter(
        F.col("day").isNotNull()
    ).distinct()
    deltas = (daily_item_deltas(ledger) if deltas is None else deltas).withColumn("is_probe", F.lit(0))
    merged = deltas.unionByName(keys.select("item_name", "day", F.lit(0).cast("bigint").alias("delta"), F.lit(1).alias("is_probe")))
    w = Window.partitionBy("item_name").orderBy("day", "is_probe").rowsBetween(Window.unboundedPreceding, 0)
    levels = (
        merged.select("item_name", "day", "is_probe", F.sum("delta").over(w).alias("stock"))
        .filter(F.col("is_probe") == 1)
        .select(F.col("item_name").alias("_p_item"), F.col("day").alias("_p_day"), "stock")
    )
    out = probes.join(
        levels,
        (probes[item_col] == levels["_p_item"]) & (probes[date_col] == levels["_p_day"]),
        "left",
    )
    return out.drop("_p_item", "_p_day").withColumn(
        "stock", F.when(F.col(date_col).isNotNull(), F.coalesce(F.col("stock"), F.lit(0))).cast("bigint")
    )


def month_ends(year: int) -> list[dt.date]:
    """The last day of each month of ``year``."""
    ends = []
    for month in range(1, 13):
        first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
        ends.append(first_next - dt.timedelta(days=1))
    return ends


def stock_as_of(ledger: DataFrame, catalog: DataFrame, year: int = 2025) -> DataFrame:
    """Net stock of every catalog item at every month end of ``year``, zero and negative kept."""
    ends = month_ends(year)
    deltas = daily_item_deltas(ledger, ends[-1])
    bucketed = deltas.groupBy(
        "item_name", F.greatest(F.last_day("day"), F.lit(ends[0])).alias("as_of_date")
    ).agg(F.sum("delta").alias("delta"))
    grid = catalog.select("item_name", F.explode(F.array(*[F.lit(d) for d in ends])).alias("as_of_date"))
    w = Window.partitionBy("item_name").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(bucketed, ["item_name", "as_of_date"], "left").select(
        "item_name",
        "as_of_date",
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w).cast("bigint").alias("stock"),
    )


def reorder_status(ledger: DataFrame, catalog: DataFrame, stock_levels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every catalog item's stock as of ``as_of`` against its minimum (0 when not stocked)."""
    stock = net_stock(ledger, as_of)
    mins = stock_levels.select("item_name", "min_stock_level")
    out = catalog.select("item_name").join(stock, "item_name", "left").join(mins, "item_name", "left")
    stock_c = F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")
    min_c = F.coalesce(F.col("min_stock_level"), F.lit(0)).cast("bigint")
    return out.select(
        "item_name",
        stock_c.alias("stock"),
        min_c.alias("min_stock_level"),
        (stock_c <= min_c).alias("needs_reorder"),
    )


def inventory_valuation(ledger: DataFrame, stock_levels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stock × unit price for every stocked item as of ``as_of``, zero and negative stock included."""
    stock = net_stock(ledger, as_of)
    out = stock_levels.select("item_name", "unit_price").join(stock, "item_name", "left")
    stock_c = F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")
    return out.select(
        "item_name",
        stock_c.alias("stock"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        (stock_c * F.col("unit_price")).cast(MONEY).alias("value"),
    )


def top_sellers(ledger: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` sales groups with the highest revenue up to ``as_of``; a null item is a group."""
    m = movements(ledger, as_of).filter(F.col("transaction_type") == SALES)
    totals = m.groupBy("item_name").agg(
        F.sum("units").cast("bigint").alias("total_units"),
        F.sum("price").cast(MONEY).alias("total_revenue"),
    )
    order = [F.col("total_revenue").desc(), F.col("item_name").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "item_name",
        "total_units",
        "total_revenue",
    )


def financial_report(ledger: DataFrame, stock_levels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: cash, inventory value, total assets, per-item breakdown and top five sellers."""
    cash = cash_balance(ledger, as_of)
    valuation = inventory_valuation(ledger, stock_levels, as_of)
    summary = valuation.agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("inventory_value"),
        F.sort_array(F.collect_list(F.struct("item_name", "stock", "unit_price", "value"))).alias("inventory_summary"),
    )
    top = top_sellers(ledger, as_of, 5).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "item_name", "total_units", "total_revenue"))),
            lambda s: F.struct(
                s["item_name"].alias("item_name"),
                s["total_units"].alias("total_units"),
                s["total_revenue"].alias("total_revenue"),
            ),
        ).alias("top")
    )
    inv_value = summary.select("inventory_value").scalar()
    return cash.select(
        "as_of_date",
        "cash_balance",
        inv_value.alias("inventory_value"),
        (F.col("cash_balance") + inv_value).cast(MONEY).alias("total_assets"),
        summary.select("inventory_summary").scalar().alias("inventory_summary"),
        F.coalesce(top.select("top").scalar(), F.array()).alias("top_selling_products"),
    )


def _valued_movements(ledger: DataFrame, stock_levels: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Movements with ``value_delta``: their change to the value of stocked items."""
    prices = stock_levels.select("item_name", F.col("unit_price").alias("_unit_price"))
    m = movements(ledger, extra=extra).join(prices, "item_name", "left")
    return m.withColumn(
        "value_delta", F.coalesce(F.col("unit_delta") * F.col("_unit_price"), F.lit(0)).cast(MONEY)
    ).drop("_unit_price")


def period_summary(requests: DataFrame, ledger: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Opening and closing cash and stock value over the date span of a request batch."""
    dates = requests.select(mdy_date("request_date").alias("d")).filter(F.col("d").isNotNull())
    bounds = dates.agg(F.min("d").alias("start_date"), F.max("d").alias("end_date"))
    start = bounds.select("start_date").scalar()
    end = bounds.select("end_date").scalar()
    m = _valued_movements(ledger, stock_levels)
    before = F.col("txn_date") <= F.date_sub(start, 1)
    upto = F.col("txn_date") <= end

    def total(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast(MONEY)

    sums = m.agg(
        total(before, "cash_delta").alias("opening_cash"),
        total(before, "value_delta").alias("opening_inventory_value"),
        total(upto, "cash_delta").alias("closing_cash"),
        total(upto, "value_delta").alias("closing_inventory_value"),
    )
    return sums.select(
        start.alias("start_date"),
        end.alias("end_date"),
        "opening_cash",
        "opening_inventory_value",
        "closing_cash",
        "closing_inventory_value",
        (F.col("closing_cash") - F.col("opening_cash")).cast(MONEY).alias("net_cash_change"),
    ).filter(F.col("start_date").isNotNull())


def running_balances(requests: DataFrame, ledger: DataFrame, stock_levels: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Cash and stock value after each dated request in (request_date, request_id) order.

    A movement counts for request r dated d when it is dated before d, or on d
    with no request or a request id up to r's: later requests of the same day
    are unseen. Both balances are sums of per-movement deltas, so one ordered
    running total over movements and requests gives every balance at once.
    """
    m = _valued_movements(ledger, stock_levels, extra=("request_id",))
    key = F.coalesce(F.col("request_id"), F.lit(LONG_MIN))
    moves = m.groupBy(F.col("txn_date").alias("day"), key.alias("k")).agg(
        F.sum("cash_delta").alias("c"), F.sum("value_delta").alias("v")
    ).withColumn("tag", F.lit(0))
    reqs = requests.select(
        mdy_date("request_date").alias("day"), F.col("request_id").alias("k")
    ).filter(F.col("day").isNotNull())
    events = moves.unionByName(
        reqs.select("day", "k", F.lit(0).cast(BIG_MONEY).alias("c"), F.lit(0).cast(BIG_MONEY).alias("v"), F.lit(1).alias("tag"))
    )
    totals = running_totals(events, "day", ["k", "tag"], F.expr(f"k div {bucket_width}"), ["c", "v"])
    return totals.filter(F.col("tag") == 1).select(
        F.col("k").alias("request_id"),
        F.col("day").alias("request_date"),
        F.col("cum_c").cast(MONEY).alias("cash_balance"),
        F.col("cum_v").cast(MONEY).alias("inventory_value"),
    )


def opening_ledger(stock_levels: DataFrame, opening_cash: str = "50000.00", date=dt.date(2025, 1, 1)) -> DataFrame:
    """The opening rows: one itemless cash sale, then one purchase of each stocked item's opening stock."""
    d = _date(date)
    purchases = stock_levels.select(
        "item_name",
        F.lit(PURCHASE).alias("transaction_type"),
        F.col("current_stock").cast("bigint").alias("units"),
        (F.col("current_stock") * F.col("unit_price")).cast(MONEY).alias("price"),
        d.alias("transaction_date"),
    )
    cash = stock_levels.agg(
        F.lit(None).cast("string").alias("item_name"),
        F.lit(SALES).alias("transaction_type"),
        F.lit(None).cast("bigint").alias("units"),
        F.lit(opening_cash).cast(MONEY).alias("price"),
        d.alias("transaction_date"),
    )
    return cash.unionByName(purchases)


def daily_cash_flow(ledger: DataFrame) -> DataFrame:
    """Cash in, cash out and closing balance for each day with a movement of either type."""
    m = movements(ledger).filter(F.col("transaction_type").isin(SALES, PURCHASE))
    t = F.col("transaction_type")
    daily = m.groupBy(F.col("txn_date").alias("day")).agg(
        F.coalesce(F.sum(F.when(t == SALES, F.col("price"))), F.lit(0)).cast(BIG_MONEY).alias("cash_in"),
        F.coalesce(F.sum(F.when(t == PURCHASE, F.col("price"))), F.lit(0)).cast(BIG_MONEY).alias("cash_out"),
    )
    # One row per calendar day: the window runs over a table bounded by the calendar.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day", "cash_in", "cash_out", F.sum(F.col("cash_in") - F.col("cash_out")).over(w).cast(BIG_MONEY).alias("closing")
    )


def monthly_sales(ledger: DataFrame) -> DataFrame:
    """Sale count, units and revenue per item and calendar month."""
    m = movements(ledger).filter((F.col("transaction_type") == SALES) & F.col("item_name").isNotNull())
    return m.groupBy("item_name", F.trunc("txn_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("price").cast(BIG_MONEY).alias("revenue"),
    )


def low_stock_days(ledger: DataFrame, stock_levels: DataFrame, start=dt.date(2025, 1, 1)) -> DataFrame:
    """Days from ``start`` to the ledger's last movement day when a stocked item closed at or below its minimum.

    The daily stock curve of each item is a step function; each step is
    expanded into days only when it is low, and ``first_day`` marks the start
    of each run of low days.
    """
    s = _date(start)
    m = movements(ledger).filter(F.col("transaction_type").isin(SALES, PURCHASE))
    last_day = m.agg(F.max("txn_date")).scalar()
    items = stock_levels.select("item_name", "min_stock_level")
    deltas = (
        m.join(items.select("item_name"), "item_name", "left_semi")
        .groupBy("item_name", F.greatest(F.col("txn_date"), s).alias("day"))
        .agg(F.sum("unit_delta").alias("delta"))
        .unionByName(items.select("item_name", s.alias("day"), F.lit(0).cast("bigint").alias("delta")))
        .groupBy("item_name", "day")
        .agg(F.sum("delta").alias("delta"))
        .filter(F.col("day") <= last_day)
    )
    w = Window.partitionBy("item_name").orderBy("day")
    steps = deltas.join(items, "item_name").select(
        "item_name",
        "min_stock_level",
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("closing"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day).alias("until"),
    )
    steps = steps.withColumn("low", F.col("closing") <= F.col("min_stock_level"))
    steps = steps.withColumn("prev_low", F.coalesce(F.lag("low").over(w), F.lit(False)))
    low = steps.filter("low")
    days = low.select(
        "item_name",
        "min_stock_level",
        "closing",
        "prev_low",
        F.col("day").alias("step_day"),
        F.explode(F.sequence("day", "until")).alias("day"),
    )
    return days.select(
        "item_name",
        "day",
        F.col("closing").cast("bigint").alias("closing"),
        F.col("min_stock_level").cast("bigint").alias("min_stock_level"),
        ((F.col("day") == F.col("step_day")) & ~F.col("prev_low")).alias("first_day"),
    )


def late_ledger_report(ledger: DataFrame) -> DataFrame:
    """Per month of transaction: movements, late ones, the largest lag in days and resent entry ids."""
    rows = ledger.select(
        "entry_id", "transaction_type", "recorded_at", iso_date("transaction_date").alias("txn_date")
    ).filter(F.col("txn_date").isNotNull() & F.col("transaction_type").isin(SALES, PURCHASE))
    per_entry = rows.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("txn_date").alias("txn_date"),
        F.min("recorded_at").alias("recorded_at"),
    )
    lag = F.datediff(utc_date("recorded_at"), F.col("txn_date"))
    per_entry = per_entry.withColumn("lag", lag)
    return per_entry.groupBy(F.trunc("txn_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.count(F.when(F.col("lag") >= 1, True)).alias("late"),
        F.coalesce(F.max(F.when(F.col("lag") >= 1, F.col("lag"))), F.lit(0)).cast("int").alias("max_lag"),
        F.count(F.when(F.col("copies") > 1, True)).alias("resent"),
    )


def sample_inventory(catalog: DataFrame, coverage: float = 0.4, seed: int = 137) -> DataFrame:
    """A repeatable sample of exactly floor(N × coverage) catalog items with opening stock and minimum.

    Items are ranked by a seeded hash of their name (ties by name); levels come
    from further seeded hashes, opening stock in [200, 800) and minimum in
    [50, 150). The rank is a two-level prefix count over ranges of the hash,
    so no single task sees the whole catalog.
    """
    h = F.xxhash64(F.lit(seed), F.col("item_name"))
    keyed = catalog.select(
        "item_name", "category", "unit_price", h.alias("_h"), F.floor(h / F.lit(2.0**52)).alias("_range"),
        F.lit(1).cast("bigint").alias("_one"),
    )
    ranked = running_totals(keyed, "_range", ["_h", "item_name"], F.floor(F.col("_h") / F.lit(2.0**40)), ["_one"])
    keep = F.col("cum__one") <= F.lit(int(catalog.count() * coverage))
    return ranked.filter(keep).select(
        "item_name",
        "category",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        (F.lit(200) + F.pmod(F.xxhash64(F.lit(seed), F.lit("stock"), F.col("item_name")), F.lit(600))).cast("bigint").alias("current_stock"),
        (F.lit(50) + F.pmod(F.xxhash64(F.lit(seed), F.lit("minimum"), F.col("item_name")), F.lit(100))).cast("bigint").alias("min_stock_level"),
    )


def approx_sale_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of units per sale, per item, with an exact count.

    ``approx_percentile`` keeps a mergeable sketch per item, so the hot item is
    combined map-side like any other.
    """
    m = movements(ledger).filter(
        (F.col("transaction_type") == SALES) & F.col("item_name").isNotNull() & F.col("units").isNotNull()
    )
    q = F.percentile_approx("units", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = m.groupBy("item_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "item_name",
        "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def cash_at(probes: DataFrame, ledger: DataFrame, date_col: str = "as_of_date") -> DataFrame:
    """As-of join for the one cash account: ledger cash as of each probe's date, 0.00 without history.

    Daily cash changes and distinct probe dates are merged and summed in date
    order; the merged table has one row per calendar day at most.
    """
    m = movements(ledger)
    daily = m.groupBy(F.col("txn_date").alias("day")).agg(F.sum("cash_delta").alias("delta")).withColumn(
        "is_probe", F.lit(0)
    )
    keys = probes.select(F.col(date_col).alias("day")).filter(F.col("day").isNotNull()).distinct()
    merged = daily.unionByName(keys.select("day", F.lit(0).cast(BIG_MONEY).alias("delta"), F.lit(1).alias("is_probe")))
    w = Window.orderBy("day", "is_probe").rowsBetween(Window.unboundedPreceding, 0)
    levels = (
        merged.select("day", "is_probe", F.sum("delta").over(w).alias("cash"))
        .filter(F.col("is_probe") == 1)
        .select(F.col("day").alias("_c_day"), "cash")
    )
    out = probes.join(levels, probes[date_col] == levels["_c_day"], "left").drop("_c_day")
    return out.withColumn(
        "cash", F.when(F.col(date_col).isNotNull(), F.coalesce(F.col("cash"), F.lit(0))).cast(MONEY)
    )
