import pytest

from quillstock.plans import reports
from tests.compare import assert_same

NAMES = [
    "stock_turnover", "restock_suggestions", "restated_balances", "cost_of_goods", "backorder_plan", "quote_conversion", "agent_runs",
    "restock_before_sale", "restock_simulation",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_matches_reference_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    assert_same(getattr(reports, name)(spark, root), root, getattr(reports, name.upper() + "_SQL"))


def test_claims_by_hand(spark):
    from decimal import Decimal

    from quillstock.operators.claims import audit_order_claims

    # Invented model outputs: amounts as numbers, texts and neither.
    outputs = spark.createDataFrame([
        (1, 1, '{"items":[{"status":"Fulfilled","line_total":"10.005"},{"status":"fulfilled","line_total":true},{"status":"rejected","line_total":9},3]}'),
        (2, 1, '{"items":[{"status":"fulfilled","line_total":5}],"order_total":"7.50"}'),
        (3, 1, '{"items":[{"status":"fulfilled","line_total":5}],"order_total":"$7"}'),
        (4, 1, '{"items":[{"status":"fulfilled","line_total":"1,000"}],"order_total":""}'),
        (5, 1, "nothing here"),
        (6, 1, '{"items":[{"status":"fulfilled","line_total":2.5}],"order_total":null}'),
    ], "request_id long, attempt int, text string")
    ledger = spark.createDataFrame(
        [("a", 2, "sales", Decimal("7.50")), ("a", 2, "sales", Decimal("7.50")), ("b", 4, "sales", Decimal("1.00")), ("c", 6, "sales", Decimal("1.00")),
         ("d", 6, "Sales", Decimal("1.50"))], "entry_id string, request_id long, transaction_type string, price decimal(18,2)")
    found = {r.request_id: tuple(None if v is None else str(v) for v in r[1:]) for r in audit_order_claims(outputs, ledger).collect()}
    assert found == {
        1: ("2", "10.01", "10.01", "0", "0.00", "unbooked"),
        2: ("1", "5.00", "7.50", "1", "7.50", "agree"),
        3: ("1", "5.00", None, "0", "0.00", "agree"),
        4: ("1", "0.00", None, "1", "1.00", "untold"),
        5: ("0", "0.00", None, "0", "0.00", "agree"),
        6: ("1", "2.50", "2.50", "1", "1.00", "differ"),
    }
