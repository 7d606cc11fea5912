import datetime as dt
from decimal import Decimal

from quillstock.operators.deals import close_deals
from quillstock.plans import conversations
from quillstock.sources.store import Store


def test_offers_hold_within_the_desks_authority(spark):
    # Invented talks: (conv_id, request_id, offer, decision).
    talks = [
        (1, 10, "We can offer 7% off if you take 60 units.", "ACCEPT"),
        (2, 10, "We can offer 3% off.", "ACCEPT"),
        (3, 20, "We can offer 4% off if you take 600 units.", "ACCEPT"),
        (4, 30, "Fine, 3 % or 2% off then.", "ACCEPT"),
        (5, 40, "We can offer 5% off.", "WALK"),
        (6, None, "We can offer 5% off.", "ACCEPT"),
        (7, 50, "No discount.", "ACCEPT"),
    ]
    negotiations = spark.createDataFrame([(c, r, "calm", "clerk", "fair", "small") for c, r, _, _ in talks], "conv_id long, request_id long, mood string, job string, event string, need_size string")
    turns = [(c, n, role, text) for c, _, offer, end in talks for n, role, text in [(0, "customer", "Please quote."), (1, "company", offer), (2, "customer", f"DECISION: {end}")]]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    day = dt.date(2025, 3, 1)
    lines = [(1, 10, "order", 50), (2, 10, "order", 10), (2, 10, "order", 10), (3, 20, "order", 30), (4, 30, "order", 300), (5, 40, "order", 5), (6, 50, "order", 700), (7, 50, "restock", 5)]
    lines = spark.createDataFrame([(s, r, 1, k, "Blue card", q, day) for s, r, k, q in lines], "seq long, request_id long, line_no int, kind string, description string, quantity long, as_of_date date")
    catalog = spark.createDataFrame([(1, "Blue card", Decimal("2.01"))], "item_pos long, item_name string, unit_price decimal(12,2)")
    ledger = spark.createDataFrame(
        [("a", -1, dt.datetime(2025, 1, 1), "Blue card", "stock_orders", 1000, Decimal("20.00"), None, "2025-01-01")],
        "entry_id string, seq long, recorded_at timestamp, item_name string, transaction_type string, units long, price decimal(18,2), request_id long, transaction_date string",
    )
    # 7% is above the 5 points allowed; 600 units were not ordered; 603.00 earns 5% anyway; 700 more exceed the stock.
    expected = [
        (1, 10, 1, 50, 7, 5, Decimal("95.47")), (2, 10, 1, 10, 7, 5, Decimal("19.09")),
        (3, 20, 3, 30, 4, 0, Decimal("60.30")), (4, 30, 4, 300, 2, 5, Decimal("572.85")),
    ]
    store = Store.create(spark, "test-deals")
    for _ in range(2):
        found = close_deals(negotiations, turns, lines, catalog, ledger, store).orderBy("seq").collect()
        assert [(r.seq, r.request_id, r.conv_id, r.quantity, r.offered_pct, r.discount_pct, r.price) for r in found] == expected
        assert sorted((r.entry_id, r.price) for r in store.read("ledger").collect()) == [(f"sale-{row[0]}", row[-1]) for row in expected]


def test_every_table_may_be_odd(spark, odd_root):
    rows = conversations.close_deals(spark, odd_root).collect()
    assert len(rows) == len({r.seq for r in rows}) > 0
    assert all(0 <= r.discount_pct <= 15 and r.price is not None for r in rows)
