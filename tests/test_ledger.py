import pytest

from quillstock.plans import ledger
from tests.compare import assert_same, duck

ORACLES = [
    "inventory_snapshot",
    "cash_balance",
    "stock_as_of",
    "reorder_status",
    "inventory_valuation",
    "top_sellers",
    "period_summary",
    "running_balances",
    "opening_ledger",
    "daily_cash_flow",
    "monthly_sales",
    "low_stock_days",
    "late_ledger_report",
]


@pytest.mark.parametrize("name", ORACLES)
def test_matches_reference_sql(spark, data_root, name):
    assert_same(getattr(ledger, name)(spark, data_root), data_root, getattr(ledger, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ORACLES)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    assert_same(getattr(ledger, name)(spark, odd_root), odd_root, getattr(ledger, name.upper() + "_SQL"))


def test_financial_report_parts_agree(spark, data_root):
    report = ledger.financial_report(spark, data_root).collect()
    assert len(report) == 1
    r = report[0]
    cash = ledger.cash_balance(spark, data_root).collect()[0]["cash_balance"]
    assert r["cash_balance"] == cash
    assert r["inventory_value"] == sum(x["value"] for x in r["inventory_summary"])
    assert r["total_assets"] == r["cash_balance"] + r["inventory_value"]
    top = ledger.top_sellers(spark, data_root).orderBy("rank").collect()
    assert [x["item_name"] for x in r["top_selling_products"]] == [x["item_name"] for x in top]
    names = [x["item_name"] for x in r["inventory_summary"]]
    assert names == sorted(names)


def test_sample_inventory_is_exact_size_and_repeatable(spark, data_root):
    a = ledger.sample_inventory(spark, data_root).toPandas()
    b = ledger.sample_inventory(spark, data_root).toPandas()
    n = duck(data_root, "SELECT count(*) AS n FROM catalog_items")["n"][0]
    assert len(a) == int(n * 0.4)
    assert a.sort_values("item_name").equals(b.sort_values("item_name"))
    assert a["item_name"].is_unique
    assert a["current_stock"].between(200, 799).all()
    assert a["min_stock_level"].between(50, 149).all()


def test_opening_ledger_law(spark, data_root):
    from pyspark.sql import functions as F

    from quillstock.operators import ledger as L

    stock_levels = spark.read.parquet(f"{data_root}/stock_levels.parquet")
    rows = L.opening_ledger(stock_levels).withColumn("entry_id", F.monotonically_increasing_id().cast("string"))
    rows = rows.withColumn("transaction_date", F.col("transaction_date").cast("string"))
    cash = L.cash_balance(rows, "2025-01-01").collect()[0]["cash_balance"]
    value = stock_levels.select(F.sum(F.col("current_stock") * F.col("unit_price"))).collect()[0][0]
    assert cash == 50000 - value


def test_quantiles_hit_exact_ranks(spark, data_root):
    import math

    got = ledger.approx_sale_quantiles(spark, data_root).toPandas().set_index("item_name")
    sales = duck(
        data_root,
        """SELECT item_name, units FROM (SELECT *, row_number() OVER (PARTITION BY entry_id) AS rn FROM ledger_entries)
           WHERE rn = 1 AND transaction_type = 'sales' AND item_name IS NOT NULL AND units IS NOT NULL
             AND try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') IS NOT NULL""",
    )
    for item, grp in sales.groupby("item_name"):
        values = sorted(grp["units"])
        n = len(values)
        assert got.loc[item, "n"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            target = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            allowed = set(values[max(0, target - 1 - slack) : target + slack])
            assert got.loc[item, col] in allowed
