import pandas as pd
import pytest

from quillstock.plans import orders
from tests.compare import assert_same, duck

ORACLES = [
    "resolve_items",
    "validate_lines",
    "price_lines",
    "discount_tier_summary",
    "delivery_estimates",
    "unmatched_descriptions",
    "quote_vs_price",
]


@pytest.mark.parametrize("name", ORACLES)
def test_matches_reference_sql(spark, data_root, name):
    assert_same(getattr(orders, name)(spark, data_root), data_root, getattr(orders, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ORACLES)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    assert_same(getattr(orders, name)(spark, odd_root), odd_root, getattr(orders, name.upper() + "_SQL"))


def test_staged_rule_on_hand_built_catalog(spark):
    from quillstock.operators.matching import resolve_items

    names = [
        "A4 paper", "Cardstock", "Glossy paper", "Poster paper", "Kraft paper", "Decorative paper",
        "Standard copy paper", "Paper cups", "Paper napkins", "Disposable cups", "Table covers", "Envelopes",
        "Decorative adhesive tape (washi tape)", "100 lb cover stock", "250 gsm cardstock",
    ]
    catalog = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "item_pos long, item_name string")
    cases = {
        " CARDSTOCK ": "Cardstock",
        "250 gsm cardstock": "250 gsm cardstock",
        "paper": None,
        "sheets of paper": None,
        "": None,
        None: None,
        "A4": "A4 paper",
        "A4 glossy paper": "Glossy paper",
        "cups": "Paper cups",
        "kraft paper envelopes": "Kraft paper",
        "standard printer paper": "Standard copy paper",
        "decorative washi tape": "Decorative adhesive tape (washi tape)",
        "card stock": "100 lb cover stock",
        "table napkins": None,
        "A3 paper": None,
        "posters": None,
        "balloons": None,
        " Envelopes ": "Envelopes",
    }
    lines = spark.createDataFrame(
        [(i, d) for i, d in enumerate(cases)], "seq long, description string"
    )
    got = {r["seq"]: r["item_name"] for r in resolve_items(lines, catalog).collect()}
    for i, (desc, want) in enumerate(cases.items()):
        assert got[i] == want, (desc, got[i], want)


def _fold(lines, key_cols, need, cap):
    used, out = {}, {}
    for r in lines.itertuples(index=False):
        key = tuple(getattr(r, k) for k in key_cols)
        avail = getattr(r, cap) - used.get(key, 0)
        ok = getattr(r, need) <= avail
        if ok:
            used[key] = used.get(key, 0) + getattr(r, need)
        out[r.seq] = (avail, ok)
    return out


def _stock_as_of(root):
    return duck(
        root,
        """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id) AS rn FROM ledger_entries) WHERE rn = 1
           AND try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d') IS NOT NULL
           AND regexp_matches(substr(transaction_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')""",
    ).assign(day=lambda d: pd.to_datetime(d["transaction_date"].str[:10]).dt.date)


@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_fulfil_orders_equals_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = orders.fulfil_orders(spark, root).toPandas().set_index("seq")
    resolved = orders.resolve_items(spark, root).toPandas().set_index("seq")
    lines = duck(root, "SELECT DISTINCT * FROM order_lines WHERE kind = 'order'").drop_duplicates("seq")
    lines["as_of_date"] = pd.to_datetime(lines["as_of_date"]).dt.date
    lines["item_name"] = lines["seq"].map(resolved["item_name"])
    ledger = _stock_as_of(root)
    sign = ledger["transaction_type"].map({"stock_orders": 1, "sales": -1}).fillna(0)
    ledger["delta"] = sign * ledger["units"].fillna(0)
    valid = lines[lines["item_name"].notna() & (lines["quantity"] > 0) & lines["as_of_date"].notna()].copy()
    valid["stock"] = [
        ledger[(ledger["item_name"] == r.item_name) & (ledger["day"] <= r.as_of_date)]["delta"].sum()
        for r in valid.itertuples()
    ]
    valid = valid.sort_values(["item_name", "as_of_date", "seq"])
    want = _fold(valid, ["item_name"], "quantity", "stock")
    assert len(got) == len(lines)
    for seq, row in got.iterrows():
        if seq in want:
            avail, ok = want[seq]
            assert row["available"] == avail, seq
            assert (row["status"] == "fulfilled") == ok, seq
            if not ok:
                assert row["reason"] == ("out_of_stock" if avail <= 0 else "insufficient_stock")
        else:
            assert row["status"] == "rejected"
            assert row["reason"] in ("not_in_catalog", "invalid_quantity")


@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_approve_restocks_equals_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = orders.approve_restocks(spark, root).toPandas().set_index("seq")
    lines = got[got["cost"].notna()].copy()
    dates = duck(root, "SELECT DISTINCT seq, as_of_date FROM order_lines").drop_duplicates("seq").set_index("seq")
    lines["as_of_date"] = [pd.Timestamp(dates.loc[s, "as_of_date"]).date() for s in lines.index]
    ledger = _stock_as_of(root)
    sign = ledger["transaction_type"].map({"sales": 1, "stock_orders": -1}).fillna(0)
    ledger["cash"] = sign * ledger["price"].astype(float)
    lines["cash"] = [round(ledger[ledger["day"] <= d]["cash"].sum(), 2) for d in lines["as_of_date"]]
    lines["cost_f"] = lines["cost"].astype(float)
    lines = lines.reset_index().sort_values(["as_of_date", "seq"])
    lines["k"] = 0
    lines["cost_c"] = (lines["cost_f"] * 100).round().astype("int64")
    lines["cash_c"] = (lines["cash"] * 100).round().astype("int64")
    want = _fold(lines, ["k"], "cost_c", "cash_c")
    for seq, (avail, ok) in want.items():
        assert bool(got.loc[seq, "approved"]) == ok, seq
        assert round(float(got.loc[seq, "cash_available"]) * 100) == avail, seq
    assert not got[got["cost"].isna()]["approved"].any()
