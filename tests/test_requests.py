import pytest

from quillstock.plans import conversations, requests
from tests.compare import assert_same

REQUEST_ORACLES = [
    "effective_dates",
    "request_date_mismatch",
    "load_dated_requests",
    "first_per_key",
    "search_quotes",
    "similar_quotes",
]


@pytest.mark.parametrize("name", REQUEST_ORACLES)
@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_requests_match_reference_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    assert_same(getattr(requests, name)(spark, root), root, getattr(requests, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["tag_decisions", "render_conversations"])
@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_conversations_match_reference_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    assert_same(getattr(conversations, name)(spark, root), root, getattr(conversations, name.upper() + "_SQL"))


def test_negotiation_outcomes_by_hand(spark):
    from quillstock.operators.conversations import negotiation_outcomes

    # Invented negotiation turns for the test.
    turns = [
        (1, 0, "customer", "Please quote."), (1, 1, "company", "A"), (1, 2, "customer", "DECISION: COUNTER"),
        (1, 3, "company", "B"), (1, 4, "customer", "ok decision:accepted"),
        (2, 0, "customer", "Hi"), (2, 1, "company", "A"), (2, 2, "customer", "DECISION: COUNTER"),
        (2, 3, "company", "B"), (2, 4, "customer", "no tag"), (2, 5, "company", "C"),
        (2, 6, "customer", "DECISION: counter"), (2, 7, "company", "D"),
        (3, 0, "customer", "Hi"), (3, 1, "company", "A"),
        (4, 0, "customer", "Hi"), (4, 1, "company", "A"), (4, 2, "customer", "DECISION :WALK"),
        (5, 0, "customer", "Hi"), (5, 1, "company", "A"), (5, 2, "customer", "DECISION: WALK"),
    ]
    t = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    n = spark.createDataFrame(
        [(i, "m", "j", "e", "s") for i in range(1, 7)], "conv_id long, mood string, job string, event string, need_size string"
    )
    got = {r["conv_id"]: r for r in negotiation_outcomes(n, t).collect()}
    assert (got[1]["outcome"], got[1]["rounds_used"], got[1]["final_company_message"]) == ("accepted", 2, "B")
    assert (got[2]["outcome"], got[2]["rounds_used"], got[2]["final_company_message"]) == ("no_agreement", 3, "D")
    assert (got[3]["outcome"], got[3]["rounds_used"], got[3]["final_company_message"]) == ("open", 0, "A")
    assert (got[4]["outcome"], got[4]["rounds_used"]) == ("open", 1)
    assert (got[5]["outcome"], got[5]["rounds_used"], got[5]["final_company_message"]) == ("walked", 1, "A")
    assert (got[6]["outcome"], got[6]["rounds_used"], got[6]["final_company_message"]) == ("open", 0, None)


def test_decisions_are_predicted_better_than_by_the_most_common_one(spark, data_root_mid):
    from quillstock.operators.conversations import decision_examples, decision_model

    turns = spark.read.parquet(f"{data_root_mid}/haggle_turns.parquet")
    known = {(r.conv_id, r.turn): r.decision for r in decision_examples(turns).collect()}
    found = decision_model(turns).collect()
    right = sum(known[r.conv_id, r.turn] == r.predicted for r in found) / len(found)
    trained = [decision for (conv_id, _), decision in known.items() if conv_id % 5]
    common = max(set(trained), key=trained.count)
    assert right > sum(known[r.conv_id, r.turn] == common for r in found) / len(found)
