"""Reports on stock, margins, quotes, claims and agents, with reference SQL for DuckDB.

The reference SQL follows units and days one by one or compares all pairs, so it
suits small tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstock.operators import allocation, claims, events, quotes, stock_reports
from quillstock.plans.orders import RESOLVED_CTE
from quillstock.sources.tables import read_table


def _movements(table: str) -> str:
    return f"""
m AS (SELECT DISTINCT entry_id, seq, item_name, transaction_type AS t, units, price, recorded_at,
             try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE AS d
      FROM {table} WHERE regexp_matches(substr(transaction_date, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
        AND transaction_type IN ('sales', 'stock_orders')),
mv AS (SELECT *, CASE t WHEN 'sales' THEN -coalesce(units, 0) ELSE coalesce(units, 0) END AS du,
              CASE t WHEN 'sales' THEN price ELSE -price END AS dc FROM m WHERE d IS NOT NULL)
"""


STOCK_TURNOVER_SQL = f"""
WITH {_movements("ledger_entries")},
days AS (SELECT i.item_name, unnest(generate_series(date_trunc('month', i.f), (SELECT last_day(max(d)) FROM mv), INTERVAL 1 DAY))::DATE AS day
         FROM (SELECT item_name, min(d) AS f FROM mv WHERE item_name IS NOT NULL GROUP BY 1) i),
daily AS (SELECT item_name, d AS day, sum(du) AS du, sum(units) FILTER (t = 'sales') AS sold FROM mv GROUP BY 1, 2),
level AS (SELECT item_name, day, coalesce(sold, 0) AS sold, greatest(0, sum(coalesce(du, 0)) OVER (PARTITION BY item_name ORDER BY day)) AS stock
          FROM days LEFT JOIN daily USING (item_name, day))
SELECT item_name, date_trunc('month', day)::DATE AS month, sum(sold)::BIGINT AS units_sold, avg(stock) AS avg_stock,
       CASE WHEN avg(stock) > 0 THEN sum(sold) / avg(stock) END AS turnover
FROM level GROUP BY 1, 2
"""

RESTOCK_SUGGESTIONS_SQL = f"""
WITH {_movements("ledger_entries")},
past AS (SELECT * FROM mv WHERE d <= DATE '2025-06-30'),
n AS (SELECT date_diff('month', min(d), DATE '2025-06-30') + 1 AS months FROM past),
i AS (SELECT item_name, sum(du) AS stock, greatest(coalesce(sum(units) FILTER (t = 'sales'), 0), 0) AS sold FROM past GROUP BY 1),
s AS (SELECT l.*, coalesce(stock, 0) AS stock, coalesce(sold, 0) / months AS expected FROM stock_levels l LEFT JOIN i USING (item_name), n),
q AS (SELECT *, greatest(0, floor(min_stock_level - stock + expected + 1e-9) + 1)::BIGINT AS quantity FROM s)
SELECT item_name, stock::BIGINT AS stock, min_stock_level, expected AS expected_sales, quantity, quantity * unit_price AS cost,
       CASE WHEN quantity > 0 THEN DATE '2025-06-30' + CASE WHEN quantity <= 10 THEN 0 WHEN quantity <= 100 THEN 1 WHEN quantity <= 1000 THEN 4 ELSE 7 END END AS delivery_date
FROM q
"""

RESTATED_BALANCES_SQL = f"""
WITH {_movements("ledger_entries")},
ends AS (SELECT last_day(make_date(2025, n::INT, 1)) AS e FROM range(1, 13) r(n)),
k AS (SELECT e, mv.*, unit_price, timezone('UTC', recorded_at)::DATE <= e AS shown FROM ends LEFT JOIN mv ON d <= e LEFT JOIN stock_levels USING (item_name))
SELECT e AS as_of_date, coalesce(sum(dc) FILTER (shown), 0) AS reported_cash, coalesce(sum(dc), 0) AS restated_cash,
       coalesce(sum(du * unit_price) FILTER (shown), 0) AS reported_inventory_value, coalesce(sum(du * unit_price), 0) AS restated_inventory_value,
       count(*) FILTER (NOT shown) AS late_movements
FROM k GROUP BY e
"""

COST_OF_GOODS_SQL = f"""
WITH {_movements("ledger_entries")},
r AS (SELECT *, sum(units) OVER (PARTITION BY item_name, t ORDER BY d, seq, entry_id) AS hi FROM mv WHERE item_name IS NOT NULL AND units > 0),
pairs AS (SELECT s.entry_id, sum(least(s.hi, b.hi) - greatest(s.hi - s.units, b.hi - b.units)) AS n,
                 sum((least(s.hi, b.hi) - greatest(s.hi - s.units, b.hi - b.units)) * b.price / b.units) AS cost
          FROM r s JOIN r b ON s.item_name = b.item_name AND s.t = 'sales' AND b.t = 'stock_orders' AND s.hi > b.hi - b.units AND b.hi > s.hi - s.units
          GROUP BY 1)
SELECT item_name, date_trunc('month', d)::DATE AS month, sum(units)::BIGINT AS units, coalesce(sum(price), 0) AS revenue,
       coalesce(sum(cost), 0)::DOUBLE AS cost, sum(units - coalesce(n, 0))::BIGINT AS uncovered_units
FROM r LEFT JOIN pairs USING (entry_id) WHERE t = 'sales' GROUP BY 1, 2
"""

_SEASON_CTE = RESOLVED_CTE.replace("FROM order_lines)", "FROM season_lines)")
BACKORDER_PLAN_SQL = f"""
WITH {_movements("season_receipts")}, {_SEASON_CTE},
w AS (SELECT seq, item_name_m AS item_name, quantity, as_of_date, sum(quantity) OVER (PARTITION BY item_name_m ORDER BY as_of_date, seq) AS hi
      FROM resolved WHERE kind = 'order' AND item_name_m IS NOT NULL AND quantity > 0 AND as_of_date IS NOT NULL),
b AS (SELECT item_name, d, units, sum(units) OVER (PARTITION BY item_name ORDER BY d, entry_id) AS hi FROM mv WHERE t = 'stock_orders' AND units > 0),
p AS (SELECT seq, greatest(as_of_date, d) AS day, greatest(as_of_date, d) = as_of_date AS now,
             least(w.hi, b.hi) - greatest(w.hi - quantity, b.hi - units) AS n
      FROM w JOIN b ON w.item_name = b.item_name AND w.hi > b.hi - b.units AND b.hi > w.hi - quantity),
s AS (SELECT seq, sum(n) AS n, coalesce(sum(n) FILTER (now), 0) AS now, count(DISTINCT day) AS days, max(day) AS last FROM p GROUP BY 1)
SELECT seq, item_name, quantity, coalesce(now, 0)::BIGINT AS ship_now, (coalesce(n, 0) - coalesce(now, 0))::BIGINT AS ship_later,
       (quantity - coalesce(n, 0))::BIGINT AS unfilled, coalesce(days, 0) AS shipments, CASE WHEN n = quantity THEN last END AS complete_date
FROM w LEFT JOIN s USING (seq)
"""

QUOTE_CONVERSION_SQL = """
WITH o AS (SELECT DISTINCT seq, as_of_date FROM order_lines),
q AS (SELECT l.*, seq, as_of_date, row_number() OVER (PARTITION BY seq ORDER BY quoted_on DESC, quote_line_id DESC) AS rn
      FROM quoted_lines l LEFT JOIN o ON order_seq = seq),
s AS (SELECT *, seq IS NOT NULL AND rn = 1 AS ordered, seq IS NOT NULL AND rn > 1 AS revised FROM q)
SELECT discount_pct, count(*) AS quoted, count(*) FILTER (revised) AS revised, count(*) FILTER (ordered) AS ordered,
       count(*) FILTER (ordered) / nullif(count(*) FILTER (NOT revised), 0) AS conversion,
       coalesce(sum(total) FILTER (NOT revised), 0) AS quoted_total, coalesce(sum(total) FILTER (ordered), 0) AS ordered_total,
       avg(date_diff('day', quoted_on, as_of_date)) FILTER (ordered) AS avg_days
FROM s GROUP BY 1
"""

AGENT_RUNS_SQL = """
WITH s AS (SELECT *, coalesce(step_number > lag(step_number) OVER w, false) AS goes_on FROM agent_steps WINDOW w AS (PARTITION BY session_id, agent ORDER BY seq)),
r AS (SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY session_id, agent ORDER BY seq) AS run FROM s)
SELECT min(seq) AS first_seq, session_id, agent, count(*) AS steps, coalesce(sum(len(tool_calls)), 0)::BIGINT AS tool_calls,
       min(ts) AS started_at, max(ts) AS ended_at,
       CASE WHEN bool_or(coalesce(is_final_answer, false) OR coalesce(list_contains([c.name FOR c IN tool_calls], 'final_answer'), false)) THEN 'answered'
            WHEN max(step_number) >= CASE agent WHEN 'orchestrator' THEN 15 WHEN 'customer' THEN 4 ELSE 8 END THEN 'out_of_steps'
            ELSE 'broken_off' END AS outcome
FROM r GROUP BY session_id, agent, run
"""


RESTOCK_BEFORE_SALE_SQL = f"""
WITH {RESOLVED_CTE.replace("order_lines", "season_lines")},
o AS (SELECT p.*, coalesce(l.current_stock, 0) AS held,
             sum(quantity) OVER (PARTITION BY item_name_m ORDER BY as_of_date, seq) AS needed
      FROM priced3 p LEFT JOIN stock_levels l ON l.item_name = p.item_name_m WHERE kind = 'order' AND as_of_date IS NOT NULL),
b AS (SELECT *, greatest(needed, held) - greatest(needed - quantity, held) AS missing FROM o),
d AS (SELECT as_of_date AS day, count(*) AS lines, count(*) FILTER (WHERE missing > 0) AS restocked, sum(missing * unit_price) AS purchases,
             sum(subtotal - discount) AS revenue, sum(discount) AS discount, sum(subtotal) AS subtotal FROM b GROUP BY 1),
v AS (SELECT coalesce(sum(current_stock * unit_price), 0) AS value FROM stock_levels)
SELECT day, lines, restocked, CAST(purchases AS DECIMAL(28,2)) AS purchases, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(discount AS DECIMAL(28,2)) AS discount,
       CAST(50000 - value + sum(revenue - purchases) OVER (ORDER BY day) AS DECIMAL(28,2)) AS closing_cash,
       CAST(value + sum(purchases - subtotal) OVER (ORDER BY day) AS DECIMAL(28,2)) AS stock_value
FROM d, v
"""

# Open orders arrive in 1 to 7 days: a1 to a7 before a day's order, b1 to b7 after it.
RESTOCK_SIMULATION_SQL = f"""
WITH RECURSIVE {_movements("ledger_entries")},
span AS (SELECT min(d) AS s, max(d) AS e FROM mv),
wanted AS (SELECT item_name, d, CAST(sum(units) AS BIGINT) AS u FROM mv WHERE t = 'sales' AND units > 0 GROUP BY 1, 2),
sim AS (
  SELECT item_name, current_stock::BIGINT AS target, min_stock_level::BIGINT AS least_stock, s - 1 AS day, current_stock::BIGINT AS stock,
         0::BIGINT AS a1, 0::BIGINT AS a2, 0::BIGINT AS a3, 0::BIGINT AS a4, 0::BIGINT AS a5, 0::BIGINT AS a6, 0::BIGINT AS a7,
         0::BIGINT AS served, 0::BIGINT AS lost, 0::BIGINT AS short_days, 0::BIGINT AS orders, 0::BIGINT AS ordered
  FROM stock_levels, span
  UNION ALL
  SELECT item_name, target, least_stock, day, stock - least(stock, u), b1, a3, a4, b4, a6, a7, b7,
         served + least(stock, u), lost + u - least(stock, u), short_days + (u > stock)::BIGINT, orders + (q > 0)::BIGINT, ordered + q
  FROM (
    SELECT x.* EXCLUDE (stock), stock + CASE WHEN q <= 10 THEN q ELSE 0 END AS stock, coalesce(w.u, 0) AS u,
           a2 + CASE WHEN q > 10 AND q <= 100 THEN q ELSE 0 END AS b1, a5 + CASE WHEN q > 100 AND q <= 1000 THEN q ELSE 0 END AS b4,
           CASE WHEN q > 1000 THEN q ELSE 0 END AS b7
    FROM (SELECT * EXCLUDE (day, stock), day + 1 AS day, stock + a1 AS stock,
                 CASE WHEN stock + a1 + a2 + a3 + a4 + a5 + a6 + a7 <= least_stock
                      THEN greatest(target - (stock + a1 + a2 + a3 + a4 + a5 + a6 + a7), 0) ELSE 0 END AS q
          FROM sim WHERE day < (SELECT e FROM span)) x
    LEFT JOIN wanted w ON w.item_name = x.item_name AND w.d = x.day))
SELECT item_name, served, lost, short_days, orders, ordered, CAST(ordered * unit_price AS DECIMAL(28,2)) AS cost, stock AS closing
FROM sim JOIN stock_levels USING (item_name) WHERE day = (SELECT e FROM span)
"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over average stock, per item and month."""
    return stock_reports.stock_turnover(_t(spark, root, "ledger_entries"))


def restock_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """What to buy of each stocked item for a month's expected sales."""
    return stock_reports.restock_suggestions(_t(spark, root, "ledger_entries"), _t(spark, root, "stock_levels"))


def restated_balances(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balances as shown then and as known now."""
    return stock_reports.restated_balances(_t(spark, root, "ledger_entries"), _t(spark, root, "stock_levels"))


def cost_of_goods(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and cost of the units sold, per item and month."""
    return allocation.cost_of_goods(_t(spark, root, "ledger_entries"))


def backorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """When the units of each peak-season order line ship."""
    return allocation.backorder_plan(_t(spark, root, "season_lines"), _t(spark, root, "season_receipts"), _t(spark, root, "catalog_items"))


def quote_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How many quoted lines became orders, per discount."""
    return quotes.quote_conversion(_t(spark, root, "quoted_lines"), _t(spark, root, "order_lines"))


def agent_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every agent's runs and how they ended."""
    return events.agent_runs(_t(spark, root, "agent_steps"))


def audit_order_claims(spark: SparkSession, root: str) -> DataFrame:
    """What customers were told was sold, against the ledger."""
    return claims.audit_order_claims(_t(spark, root, "model_outputs"), _t(spark, root, "ledger_entries"))


def restock_before_sale(spark: SparkSession, root: str) -> DataFrame:
    """What buying missing stock just before every peak-season sale would cost and earn, day by day."""
    return stock_reports.restock_before_sale(_t(spark, root, "season_lines"), _t(spark, root, "catalog_items"), _t(spark, root, "stock_levels"))


def restock_simulation(spark: SparkSession, root: str) -> DataFrame:
    """What each stocked item would have served, lost and ordered under a standing restock rule."""
    return stock_reports.restock_simulation(_t(spark, root, "ledger_entries"), _t(spark, root, "stock_levels"))
