"""Negotiation jobs on a conversation longer than one bucket of turns."""

from quillstock.operators.conversations import TURN_BUCKET, decision_examples, negotiation_outcomes


def test_long_negotiation_rounds_and_company_messages(spark):
    n_turns = 2 * TURN_BUCKET + 10
    # Made-up negotiation: the company speaks on even turns, the customer on odd turns,
    # and the customer always counters; turn 7 is resent.
    rows = []
    for turn in range(n_turns):
        if turn % 2 == 0:
            rows.append((1, turn, "company", f"offer {turn}"))
        else:
            rows.append((1, turn, "customer", "DECISION: COUNTER"))
    rows.append((1, 7, "customer", "DECISION: COUNTER"))
    rows += [(2, 0, "customer", "opening"), (2, 1, "company", "offer"), (2, 2, "customer", "DECISION: ACCEPT")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    negotiations = spark.createDataFrame(
        [(1, 10, "calm", "teacher", "party", "small"), (2, 11, None, "chef", "wedding", "large")],
        "conv_id long, request_id long, mood string, job string, event string, need_size string",
    )
    ex = {r["turn"]: r for r in decision_examples(turns.join(negotiations, "conv_id")).filter("conv_id = 1").collect()}
    customer_turns = [t for t in range(n_turns) if t % 2 == 1]
    # The first customer turn is the opening (round 0); every later one is an example.
    assert sorted(ex) == customer_turns[1:]
    for t in customer_turns[1:]:
        assert ex[t]["company_text"] == f"offer {t - 1}", t
        assert ex[t]["decision"] == "COUNTER"
    out = {r["conv_id"]: r for r in negotiation_outcomes(negotiations, turns).collect()}
    assert out[1]["outcome"] == "no_agreement" and out[1]["rounds_used"] == 3
    assert out[2]["outcome"] == "accepted" and out[2]["rounds_used"] == 1
