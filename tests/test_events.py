import json

import pandas as pd
import pytest

from quillstock.plans import events
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["session_durations", "tool_usage", "out_of_order_steps"])
@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_matches_reference_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    assert_same(getattr(events, name)(spark, root), root, getattr(events, name.upper() + "_SQL"))


def _py_events(root):
    steps = pd.read_parquet(f"{root}/agent_steps.parquet")
    markers = pd.read_parquet(f"{root}/run_markers.parquet")
    out = []
    for r in markers.itertuples():
        out.append((r.seq, 0, r.session_id, r.agent, r.state, r.content if isinstance(r.content, str) else "", None, None))
    for r in steps.itertuples():
        evs = []
        if isinstance(r.model_output, str) and r.model_output:
            evs.append(("thinking", r.model_output, None))
        calls = list(r.tool_calls) if r.tool_calls is not None else []
        final_call = False
        for c in calls:
            if c["name"] == "final_answer":
                final_call = True
                content = c["arguments"] if c["arguments"] is not None else (r.action_output if r.action_output is not None else "")
                evs.append(("done", content, "final_answer"))
            else:
                evs.append(("tool_use", c["arguments"] if c["arguments"] is not None else "", c["name"]))
        if isinstance(r.observations, str) and r.observations:
            evs.append(("tool_result", r.observations, None))
        if r.is_final_answer and not final_call:
            evs.append(("done", r.action_output if r.action_output is not None else "", None))
        for pos, (state, content, tool) in enumerate(evs):
            out.append((r.seq, pos, r.session_id, r.agent, state, content, tool, r.step_number))
    return sorted(out, key=lambda e: (e[0], e[1]))


@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_steps_to_events_equals_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = _py_events(root)
    got = events.steps_to_events(spark, root).orderBy("seq", "pos").collect()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g["seq"], g["pos"], g["session_id"], g["agent"], g["state"], g["content"], g["tool_name"]) == w[:7]
        typ = "user" if g["state"] in ("start", "tool_result") else "result" if g["state"] == "done" else "assistant"
        assert g["type"] == typ
        assert g["role"] == ("assistant" if g["state"] == "done" else typ)


@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_status_and_handoffs_equal_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    evs = _py_events(root)
    status, seen, edges = {}, set(), set()
    for seq, pos, session, agent, state, content, tool, _ in evs:
        st = status.setdefault((session, agent), {"status": None, "thought": None, "tool": None, "events": 0})
        st["events"] += 1
        if state in ("thinking", "tool_use", "done"):
            st["status"] = state
        if state == "thinking":
            st["thought"] = content[:16]
        elif state == "done":
            st["thought"] = "✓"
        if state == "tool_use":
            st["tool"] = tool[:18] if tool is not None else None
        if agent == "orchestrator":
            if state == "start":
                edges.add((seq, pos, "customer", "orchestrator", "task"))
            elif state == "done":
                edges.add((seq, pos, "orchestrator", "customer", "result"))
        else:
            if state != "done" and (session, agent) not in seen:
                seen.add((session, agent))
                edges.add((seq, pos, "orchestrator", agent, "task"))
            if state == "done":
                edges.add((seq, pos, agent, "orchestrator", "result"))
    got = {(r["session_id"], r["agent"]): r for r in events.agent_status(spark, root).collect()}
    assert set(got) == set(status)
    for k, st in status.items():
        assert (got[k]["status"], got[k]["thought"], got[k]["tool"], got[k]["events"]) == (
            st["status"], st["thought"], st["tool"], st["events"]
        ), k
    got_edges = {(r["seq"], r["pos"], r["from_agent"], r["to_agent"], r["kind"]) for r in events.handoffs(spark, root).collect()}
    assert got_edges == edges


def _valid_lines(root):
    lines = pd.read_parquet(f"{root}/transcript_lines.parquet").sort_values(["log_name", "line_no"])
    out = []
    for r in lines.itertuples():
        t = r.line.strip()
        if not t:
            continue
        try:
            obj = json.loads(t)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append((r.log_name, r.line_no, obj))
    return out


@pytest.mark.parametrize("root_name", ["data_root", "odd_root"])
def test_read_event_log_offsets(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = _valid_lines(root)
    got = events.read_event_log(spark, root).orderBy("offset").collect()
    assert len(got) == len(want)
    for i, (g, (log, line_no, obj)) in enumerate(zip(got, want)):
        assert (g["offset"], g["log_name"], g["line_no"], g["total"]) == (i, log, line_no, len(want))
        assert g["content"] == obj.get("content")
        assert g["sessionId"] == obj.get("sessionId")


def test_activity_feed_is_newest_first(spark, data_root):
    feed = events.activity_feed(spark, data_root).collect()
    keys = [(r["seq"], r["pos"]) for r in feed]
    assert keys == sorted(keys, reverse=True)
    assert [r["rank"] for r in feed] == list(range(1, len(feed) + 1))
    assert all(len(r["snippet"]) <= 90 for r in feed)


def test_write_event_log_round_trip(spark, data_root):
    back = events.write_event_log(spark, data_root).orderBy("seq", "uuid").collect()
    ev = events.steps_to_events(spark, data_root).orderBy("seq", "pos").collect()
    assert len(back) == len(ev)
    assert sorted((r["seq"], r["content"]) for r in back) == sorted((r["seq"], r["content"]) for r in ev)
    assert all(r["timestamp"].endswith("Z") for r in back)


def test_approx_daily_sessions_within_error(spark, data_root_mid):
    got = events.approx_daily_sessions(spark, data_root_mid).toPandas().set_index("day")
    exact = duck(
        data_root_mid,
        """SELECT CAST(try_cast(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) AS DATE) AS day,
                  count(DISTINCT json_extract_string(line, '$.sessionId')) AS s
           FROM transcript_lines WHERE json_valid(trim(line)) AND trim(line) LIKE '{%' GROUP BY 1""",
    ).dropna().set_index("day")
    for day, row in exact.iterrows():
        est = got.loc[pd.Timestamp(day).date(), "sessions"]
        assert abs(est - row["s"]) <= 0.1 * row["s"]
