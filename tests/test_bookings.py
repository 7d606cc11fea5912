"""Booking accepted lines: decisions worked out by hand, and repeated or interrupted runs."""

import datetime as dt
from decimal import Decimal

import pytest

from quillstock.operators.desk import book_orders
from quillstock.sources.store import Store

LINES = "seq bigint, request_id bigint, line_no int, kind string, description string, quantity bigint, as_of_date date"
LEDGER = (
    "entry_id string, seq bigint, recorded_at timestamp, item_name string, transaction_type string, units bigint, "
    "price decimal(18,2), request_id bigint, transaction_date string"
)
DAY = dt.date(2025, 3, 1)


def _lines(spark, *rows):
    return spark.createDataFrame([(seq, seq * 10, 1, kind, "Blue card", n, DAY) for seq, kind, n in rows], LINES)


@pytest.fixture
def desk(spark):
    """A store with 10 cards and 100.00 in cash, and a catalog that sells cards for 2.00."""
    store = Store.create(spark, "test-bookings")
    then = dt.datetime(2025, 1, 1)
    opening = [
        ("cash", -2, then, None, "sales", None, Decimal("120.00"), None, "2025-01-01"),
        ("cards", -1, then, "Blue card", "stock_orders", 10, Decimal("20.00"), None, "2025-01-01"),
    ]
    store.append("ledger", spark.createDataFrame(opening, LEDGER))
    catalog = spark.createDataFrame([(1, "Blue card", Decimal("2.00"))], "item_pos bigint, item_name string, unit_price decimal(12,2)")
    return store, catalog


def _booked(df):
    return sorted((r.seq, r.request_id, r.transaction_type, r.units, r.price, r.transaction_date) for r in df.collect())


# 40.00 of 100.00 buys 20 cards; 31 more don't fit the cash. Of 30 cards 25 are sold, then 5, but not 10.
BATCH = [(1, "order", 25), (2, "order", 10), (3, "order", 5), (3, "order", 5), (4, "restock", 20), (5, "restock", 31), (6, "order", 0)]
EXPECTED = [
    (1, 10, "sales", 25, Decimal("50.00"), DAY),
    (3, 30, "sales", 5, Decimal("10.00"), DAY),
    (4, 40, "stock_orders", 20, Decimal("40.00"), DAY),
]


def test_accepted_lines_are_booked_once(spark, desk):
    store, catalog = desk
    batch = _lines(spark, *BATCH)
    assert _booked(book_orders(store, batch, catalog)) == EXPECTED
    assert store.read("ledger").count() == 5
    # Later cards would let the refused order pass, but it was decided already.
    assert len(_booked(book_orders(store, _lines(spark, (7, "restock", 15)), catalog))) == 1
    assert _booked(book_orders(store, batch, catalog)) == EXPECTED
    assert store.read("ledger").count() == 6


def test_an_interrupted_run_is_completed(spark, desk, monkeypatch):
    store, catalog = desk
    batch = _lines(spark, *BATCH)
    append = Store.append

    def fail_after_ledger(self, name, df, partition_by=None):
        if name == "decided_lines":
            raise OSError("storage is away")
        append(self, name, df, partition_by)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "append", fail_after_ledger)
        with pytest.raises(OSError):
            book_orders(store, batch, catalog)
    assert _booked(book_orders(store, batch, catalog)) == EXPECTED
    assert store.read("ledger").count() == 5
