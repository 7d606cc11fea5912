"""Ledger jobs over a folder of input tables, with reference SQL for DuckDB.

Each job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet``
per input table, and returns a DataFrame. The SQL constants state the same
results over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstock.operators import ledger as L
from quillstock.sources.tables import read_table

# Movements as DuckDB reads them: one row per entry_id, ISO date from the
# first ten characters, exact transaction types only for signed deltas.
MOVEMENTS_CTE = """
mv AS (
  SELECT entry_id, item_name, transaction_type, units, price, request_id, recorded_at,
         CASE WHEN regexp_matches(substr(transaction_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END AS txn_date
  FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY seq) AS rn FROM ledger_entries)
  WHERE rn = 1
),
m AS (
  SELECT *,
    CASE transaction_type WHEN 'stock_orders' THEN coalesce(units, 0)
                          WHEN 'sales' THEN -coalesce(units, 0) ELSE 0 END AS unit_delta,
    CASE transaction_type WHEN 'sales' THEN price
                          WHEN 'stock_orders' THEN -price ELSE 0 END AS cash_delta
  FROM mv WHERE txn_date IS NOT NULL
)
"""

INVENTORY_SNAPSHOT_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT item_name, CAST(sum(unit_delta) AS BIGINT) AS stock
FROM m WHERE txn_date <= DATE '2025-06-30' AND item_name IS NOT NULL
GROUP BY item_name HAVING sum(unit_delta) > 0
"""

CASH_BALANCE_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT DATE '2025-06-30' AS as_of_date,
       CAST(coalesce(sum(cash_delta), 0) AS DECIMAL(18,2)) AS cash_balance
FROM m WHERE txn_date <= DATE '2025-06-30'
"""

STOCK_AS_OF_SQL = f"""
WITH {MOVEMENTS_CTE},
probes AS (
  SELECT c.item_name, CAST(last_day(make_date(2025, mo, 1)) AS DATE) AS as_of_date
  FROM catalog_items c, range(1, 13) r(mo)
)
SELECT p.item_name, p.as_of_date,
       CAST(coalesce((SELECT sum(unit_delta) FROM m
                       WHERE m.item_name = p.item_name AND m.txn_date <= p.as_of_date), 0) AS BIGINT) AS stock
FROM probes p
"""

REORDER_STATUS_SQL = f"""
WITH {MOVEMENTS_CTE},
s AS (SELECT item_name, sum(unit_delta) AS stock FROM m WHERE txn_date <= DATE '2025-06-30' GROUP BY item_name)
SELECT c.item_name, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       CAST(coalesce(l.min_stock_level, 0) AS BIGINT) AS min_stock_level,
       coalesce(s.stock, 0) <= coalesce(l.min_stock_level, 0) AS needs_reorder
FROM catalog_items c LEFT JOIN s USING (item_name) LEFT JOIN stock_levels l USING (item_name)
"""

INVENTORY_VALUATION_SQL = f"""
WITH {MOVEMENTS_CTE},
s AS (SELECT item_name, sum(unit_delta) AS stock FROM m WHERE txn_date <= DATE '2025-06-30' GROUP BY item_name)
SELECT l.item_name, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       CAST(l.unit_price AS DECIMAL(12,2)) AS unit_price,
       CAST(coalesce(s.stock, 0) * l.unit_price AS DECIMAL(18,2)) AS value
FROM stock_levels l LEFT JOIN s USING (item_name)
"""

TOP_SELLERS_SQL = f"""
WITH {MOVEMENTS_CTE},
t AS (SELECT item_name, CAST(sum(units) AS BIGINT) AS total_units,
             CAST(sum(price) AS DECIMAL(18,2)) AS total_revenue
      FROM m WHERE txn_date <= DATE '2025-06-30' AND transaction_type = 'sales' GROUP BY item_name)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, item_name ASC NULLS LAST) AS INTEGER) AS rank, *
  FROM t) WHERE rank <= 5
"""

DAILY_CASH_FLOW_SQL = f"""
WITH {MOVEMENTS_CTE},
d AS (SELECT txn_date AS day,
        CAST(coalesce(sum(CASE WHEN transaction_type = 'sales' THEN price END), 0) AS DECIMAL(28,2)) AS cash_in,
        CAST(coalesce(sum(CASE WHEN transaction_type = 'stock_orders' THEN price END), 0) AS DECIMAL(28,2)) AS cash_out
      FROM m WHERE transaction_type IN ('sales', 'stock_orders') GROUP BY txn_date)
SELECT day, cash_in, cash_out,
       CAST(sum(cash_in - cash_out) OVER (ORDER BY day) AS DECIMAL(28,2)) AS closing
FROM d
"""

MONTHLY_SALES_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT item_name, CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS sales,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM m WHERE transaction_type = 'sales' AND item_name IS NOT NULL
GROUP BY ALL
"""

LATE_LEDGER_REPORT_SQL = """
WITH e AS (
  SELECT entry_id, count(*) AS copies, min(recorded_at) AS recorded_at,
         min(CASE WHEN regexp_matches(substr(transaction_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END) AS txn_date,
         min(transaction_type) AS transaction_type
  FROM ledger_entries GROUP BY entry_id
), l AS (
  SELECT *, date_diff('day', txn_date, CAST(timezone('UTC', recorded_at) AS DATE)) AS lag FROM e
  WHERE txn_date IS NOT NULL AND transaction_type IN ('sales', 'stock_orders')
)
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS movements,
       count(*) FILTER (WHERE lag >= 1) AS late,
       CAST(coalesce(max(lag) FILTER (WHERE lag >= 1), 0) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE copies > 1) AS resent
FROM l GROUP BY 1
"""

OPENING_LEDGER_SQL = """
SELECT NULL::VARCHAR AS item_name, 'sales' AS transaction_type, NULL::BIGINT AS units,
       CAST(50000.00 AS DECIMAL(18,2)) AS price, DATE '2025-01-01' AS transaction_date
UNION ALL
SELECT item_name, 'stock_orders', current_stock, CAST(current_stock * unit_price AS DECIMAL(18,2)), DATE '2025-01-01'
FROM stock_levels
"""

_PARSED_REQUESTS = """
req AS (
  SELECT request_id,
         CASE WHEN regexp_matches(request_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$')
              THEN try_strptime(request_date, '%m/%d/%y')::DATE END AS d
  FROM customer_requests
)
"""

PERIOD_SUMMARY_SQL = f"""
WITH {MOVEMENTS_CTE}, {_PARSED_REQUESTS},
b AS (SELECT min(d) AS s, max(d) AS e FROM req WHERE d IS NOT NULL),
v AS (SELECT m.*, coalesce(m.unit_delta * l.unit_price, 0) AS value_delta
      FROM m LEFT JOIN stock_levels l USING (item_name)),
x AS (SELECT b.s, b.e,
        CAST(coalesce(sum(cash_delta) FILTER (WHERE txn_date <= b.s - 1), 0) AS DECIMAL(18,2)) AS oc,
        CAST(coalesce(sum(value_delta) FILTER (WHERE txn_date <= b.s - 1), 0) AS DECIMAL(18,2)) AS ov,
        CAST(coalesce(sum(cash_delta) FILTER (WHERE txn_date <= b.e), 0) AS DECIMAL(18,2)) AS cc,
        CAST(coalesce(sum(value_delta) FILTER (WHERE txn_date <= b.e), 0) AS DECIMAL(18,2)) AS cv
      FROM b, v GROUP BY b.s, b.e)
SELECT s AS start_date, e AS end_date, oc AS opening_cash, ov AS opening_inventory_value,
       cc AS closing_cash, cv AS closing_inventory_value, CAST(cc - oc AS DECIMAL(18,2)) AS net_cash_change
FROM x WHERE s IS NOT NULL
"""

RUNNING_BALANCES_SQL = f"""
WITH {MOVEMENTS_CTE}, {_PARSED_REQUESTS},
v AS (SELECT m.txn_date, m.request_id, m.cash_delta, coalesce(m.unit_delta * l.unit_price, 0) AS value_delta
      FROM m LEFT JOIN stock_levels l USING (item_name))
SELECT r.request_id, r.d AS request_date,
  CAST(coalesce(sum(v.cash_delta), 0) AS DECIMAL(18,2)) AS cash_balance,
  CAST(coalesce(sum(v.value_delta), 0) AS DECIMAL(18,2)) AS inventory_value
FROM req r LEFT JOIN v
  ON v.txn_date < r.d OR (v.txn_date = r.d AND (v.request_id IS NULL OR v.request_id <= r.request_id))
WHERE r.d IS NOT NULL
GROUP BY r.request_id, r.d
"""

LOW_STOCK_DAYS_SQL = f"""
WITH {MOVEMENTS_CTE},
mm AS (SELECT * FROM m WHERE transaction_type IN ('sales', 'stock_orders')),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', (SELECT max(txn_date) FROM mm), INTERVAL 1 DAY)) AS DATE) AS day),
grid AS (SELECT l.item_name, l.min_stock_level, d.day FROM stock_levels l, days d),
daily AS (SELECT item_name, txn_date, sum(unit_delta) AS delta FROM mm GROUP BY ALL),
c AS (SELECT g.item_name, g.day, g.min_stock_level,
        coalesce((SELECT sum(delta) FROM daily WHERE daily.item_name = g.item_name AND daily.txn_date <= g.day), 0) AS closing
      FROM grid g),
low AS (SELECT *, closing <= min_stock_level AS is_low FROM c)
SELECT item_name, day, CAST(closing AS BIGINT) AS closing, CAST(min_stock_level AS BIGINT) AS min_stock_level,
  coalesce(NOT lag(is_low) OVER (PARTITION BY item_name ORDER BY day), true) AS first_day
FROM low QUALIFY is_low
"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Net units on hand per item as of 2025-06-30, positive stock only."""
    return L.inventory_snapshot(_t(spark, root, "ledger_entries"))


def cash_balance(spark: SparkSession, root: str) -> DataFrame:
    """Cash on hand as of 2025-06-30."""
    return L.cash_balance(_t(spark, root, "ledger_entries"))


def stock_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Stock of every catalog item at each month end of 2025."""
    return L.stock_as_of(_t(spark, root, "ledger_entries"), _t(spark, root, "catalog_items"))


def reorder_status(spark: SparkSession, root: str) -> DataFrame:
    """Reorder flags for every catalog item as of 2025-06-30."""
    return L.reorder_status(
        _t(spark, root, "ledger_entries"), _t(spark, root, "catalog_items"), _t(spark, root, "stock_levels")
    )


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Value of each stocked item as of 2025-06-30."""
    return L.inventory_valuation(_t(spark, root, "ledger_entries"), _t(spark, root, "stock_levels"))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Five best-selling groups by revenue up to 2025-06-30."""
    return L.top_sellers(_t(spark, root, "ledger_entries"))


def financial_report(spark: SparkSession, root: str) -> DataFrame:
    """The financial report as of 2025-06-30."""
    return L.financial_report(_t(spark, root, "ledger_entries"), _t(spark, root, "stock_levels"))


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Balances over the span of the request batch."""
    return L.period_summary(
        _t(spark, root, "customer_requests"), _t(spark, root, "ledger_entries"), _t(spark, root, "stock_levels")
    )


def running_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balances after each dated request in processing order."""
    return L.running_balances(
        _t(spark, root, "customer_requests"), _t(spark, root, "ledger_entries"), _t(spark, root, "stock_levels")
    )


def opening_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Opening cash and opening stock purchases."""
    return L.opening_ledger(_t(spark, root, "stock_levels"))


def sample_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 40% sample of the catalog with opening stock and minimum levels."""
    return L.sample_inventory(_t(spark, root, "catalog_items"))


def daily_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Cash in, out and closing balance per day."""
    return L.daily_cash_flow(_t(spark, root, "ledger_entries"))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per item and month."""
    return L.monthly_sales(_t(spark, root, "ledger_entries"))


def low_stock_days(spark: SparkSession, root: str) -> DataFrame:
    """Days each stocked item spent at or below its minimum."""
    return L.low_stock_days(_t(spark, root, "ledger_entries"), _t(spark, root, "stock_levels"))


def late_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    """Late and resent movements per transaction month."""
    return L.late_ledger_report(_t(spark, root, "ledger_entries"))


def approx_sale_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate sale-size quantiles per item."""
    return L.approx_sale_quantiles(_t(spark, root, "ledger_entries"))
