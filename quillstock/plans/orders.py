"""Order-line jobs: matching, validation, pricing, delivery, admission and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstock.operators import admission as A
from quillstock.operators import matching as M
from quillstock.operators import pricing as P
from quillstock.sources.store import Store
from quillstock.sources.tables import read_table

# Unicode white space for DuckDB's regular expressions.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"
_GENERIC = ", ".join(f"'{t}'" for t in M.GENERIC_TOKENS)

# Staged matching of order lines to catalog items, in DuckDB.
RESOLVED_CTE = f"""
lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM order_lines) WHERE rn = 1),
lt AS (SELECT *, lower(regexp_replace(description, '^{_WS}+|{_WS}+$', '', 'g')) AS t FROM lines),
cat AS (SELECT item_pos, item_name, lower(item_name) AS ln, unit_price FROM catalog_items),
dt AS (SELECT DISTINCT t FROM lt WHERE t IS NOT NULL AND t <> ''),
toks AS (SELECT DISTINCT t, tok FROM (SELECT t, unnest(regexp_split_to_array(t, '{_WS}+')) AS tok FROM dt)
         WHERE tok <> '' AND tok NOT IN ({_GENERIC})),
ntoks AS (SELECT DISTINCT item_pos, tok FROM (SELECT item_pos, unnest(regexp_split_to_array(ln, '{_WS}+')) AS tok FROM cat)
          WHERE tok <> '' AND tok NOT IN ({_GENERIC})),
ex AS (SELECT t, min(item_pos) AS p FROM dt JOIN cat ON t = ln GROUP BY t),
ct AS (SELECT t, min(item_pos) AS p FROM (SELECT DISTINCT t FROM toks) d JOIN cat
       ON contains(ln, t) OR contains(t, ln) GROUP BY t),
tc AS (SELECT t, item_pos, count(*) AS n FROM toks JOIN ntoks USING (tok) GROUP BY t, item_pos),
tb AS (SELECT t, min(item_pos) AS p FROM (SELECT *, max(n) OVER (PARTITION BY t) AS mx FROM tc)
       WHERE n = mx GROUP BY t HAVING count(*) = 1),
staged AS (SELECT dt.t, coalesce(ex.p, ct.p, tb.p) AS p,
             CASE WHEN ex.p IS NOT NULL THEN 'exact' WHEN ct.p IS NOT NULL THEN 'contains'
                  WHEN tb.p IS NOT NULL THEN 'tokens' END AS match_stage
           FROM dt LEFT JOIN ex USING (t) LEFT JOIN ct USING (t) LEFT JOIN tb USING (t)),
resolved AS (SELECT lt.*, cat.item_name AS item_name_m, staged.match_stage, cat.unit_price
             FROM lt LEFT JOIN staged USING (t) LEFT JOIN cat ON cat.item_pos = staged.p),
priced AS (SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS subtotal FROM resolved
           WHERE item_name_m IS NOT NULL AND quantity > 0),
priced2 AS (SELECT *, CAST(CASE WHEN subtotal > 1000 THEN 0.10 WHEN subtotal > 500 THEN 0.05 ELSE 0.00 END AS DECIMAL(3,2)) AS rate
            FROM priced),
priced3 AS (SELECT *, CAST(round(subtotal * rate, 2) AS DECIMAL(18,2)) AS discount FROM priced2)
"""

RESOLVE_ITEMS_SQL = f"""
WITH {RESOLVED_CTE}
SELECT seq, item_name_m AS item_name, match_stage FROM resolved
"""

VALIDATE_LINES_SQL = f"""
WITH {RESOLVED_CTE}
SELECT seq, request_id, item_name_m AS item_name,
       CASE WHEN item_name_m IS NULL THEN 'not_in_catalog'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity' END AS reason,
       item_name_m IS NOT NULL AND quantity IS NOT NULL AND quantity > 0 AS valid
FROM resolved
"""

PRICE_LINES_SQL = f"""
WITH {RESOLVED_CTE}
SELECT seq, item_name_m AS item_name, quantity, CAST(unit_price AS DECIMAL(12,2)) AS unit_price, subtotal,
       rate AS discount_rate, discount, CAST(subtotal - discount AS DECIMAL(18,2)) AS total
FROM priced3
"""

DISCOUNT_TIER_SUMMARY_SQL = f"""
WITH {RESOLVED_CTE}
SELECT rate, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(subtotal) AS DECIMAL(28,2)) AS subtotal, CAST(sum(discount) AS DECIMAL(28,2)) AS discount,
       CAST(sum(subtotal - discount) AS DECIMAL(28,2)) AS total
FROM priced3 GROUP BY rate
"""

DELIVERY_ESTIMATES_SQL = """
WITH lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM order_lines) WHERE rn = 1),
l AS (SELECT seq, as_of_date, CASE WHEN quantity IS NULL OR quantity <= 0 OR as_of_date IS NULL THEN NULL
        WHEN quantity <= 10 THEN 0 WHEN quantity <= 100 THEN 1 WHEN quantity <= 1000 THEN 4 ELSE 7 END AS lead_days
      FROM lines)
SELECT seq, CAST(lead_days AS INTEGER) AS lead_days, CAST(as_of_date + lead_days AS DATE) AS delivery_date FROM l
"""

UNMATCHED_DESCRIPTIONS_SQL = f"""
WITH {RESOLVED_CTE}
SELECT coalesce(t, '') AS norm, count(*) AS lines, count(DISTINCT request_id) AS requests,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS quantity, min(seq) AS first_seq
FROM resolved WHERE item_name_m IS NULL GROUP BY 1
"""

QUOTE_VS_PRICE_SQL = f"""
WITH {RESOLVED_CTE},
o AS (SELECT r.seq, r.request_id, p.subtotal - p.discount AS total FROM resolved r
      LEFT JOIN priced3 p USING (seq) WHERE r.kind = 'order'),
g AS (SELECT request_id, count(*) AS lines, count(total) AS priced, sum(total) AS priced_total FROM o GROUP BY request_id)
SELECT q.request_id, coalesce(g.lines, 0) AS lines, coalesce(g.priced, 0) AS priced,
       CAST(coalesce(g.priced_total, 0) AS DECIMAL(28,2)) AS priced_total,
       CAST(q.total_amount AS DECIMAL(18,2)) AS quoted,
       CAST(q.total_amount - coalesce(g.priced_total, 0) AS DECIMAL(29,2)) AS diff,
       CASE WHEN coalesce(g.priced_total, 0) <> 0 THEN CAST(q.total_amount AS DOUBLE) / CAST(g.priced_total AS DOUBLE) END AS ratio
FROM past_quotes q LEFT JOIN g USING (request_id)
"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def resolve_items(spark: SparkSession, root: str) -> DataFrame:
    """Catalog match of every order line."""
    return M.resolve_items(_t(spark, root, "order_lines"), _t(spark, root, "catalog_items"))


def validate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that cannot be processed, and why."""
    return M.validate_lines(_t(spark, root, "order_lines"), _t(spark, root, "catalog_items"))


def unmatched_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions that match no catalog item."""
    return M.unmatched_descriptions(_t(spark, root, "order_lines"), _t(spark, root, "catalog_items"))


def approx_top_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent unmatched descriptions."""
    return M.approx_top_descriptions(_t(spark, root, "order_lines"), _t(spark, root, "catalog_items"))


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Prices with bulk discounts for every valid line."""
    return P.price_lines(_t(spark, root, "order_lines"), _t(spark, root, "catalog_items"))


def delivery_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Lead time and delivery date per line."""
    return P.delivery_estimates(_t(spark, root, "order_lines"))


def concession_offers(spark: SparkSession, root: str) -> DataFrame:
    """Next-tier quantities and ship-now/later splits per priced line."""
    return P.concession_offers(
        _t(spark, root, "order_lines"), _t(spark, root, "catalog_items"), _t(spark, root, "ledger_entries")
    )


def discount_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals per bulk-discount tier."""
    return P.discount_tier_summary(_t(spark, root, "order_lines"), _t(spark, root, "catalog_items"))


def quote_vs_price(spark: SparkSession, root: str) -> DataFrame:
    """Past quotes against the desk's own line prices."""
    return P.quote_vs_price(
        _t(spark, root, "past_quotes"), _t(spark, root, "order_lines"), _t(spark, root, "catalog_items")
    )


def fulfil_orders(spark: SparkSession, root: str) -> DataFrame:
    """Sale admission outcome of every order line; the sales are booked in a new store."""
    return A.fulfil_orders(
        _t(spark, root, "order_lines"), _t(spark, root, "catalog_items"), _t(spark, root, "ledger_entries"), Store.create(spark, "sales")
    )


def approve_restocks(spark: SparkSession, root: str) -> DataFrame:
    """Restock approval against the shared cash account; the purchases are booked in a new store."""
    return A.approve_restocks(
        _t(spark, root, "order_lines"), _t(spark, root, "catalog_items"), _t(spark, root, "ledger_entries"), Store.create(spark, "restocks")
    )


def order_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Nested order result per request."""
    return A.order_outcomes(
        _t(spark, root, "order_lines"), _t(spark, root, "catalog_items"), _t(spark, root, "ledger_entries")
    )


def restock_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Approved restock units and cost due per delivery date and item."""
    return A.restock_deliveries(
        _t(spark, root, "order_lines"), _t(spark, root, "catalog_items"), _t(spark, root, "ledger_entries")
    )


def fill_rate_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate per catalog item."""
    return A.fill_rate_by_item(
        _t(spark, root, "order_lines"), _t(spark, root, "catalog_items"), _t(spark, root, "ledger_entries")
    )
