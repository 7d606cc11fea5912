import json

import pytest

from quillstock.streaming import agents

# Made-up log lines: (log, events); None stands for a resent copy of the line before, a text for a broken line.
LOGS = [
    ("a.log", [
        ("s1", "orchestrator", "start", "go", None), ("s1", "orchestrator", "thinking", "a long thought about stock", None), None, None,
        ("s1", "stock", "start", "", None), ("s1", "stock", "tool_use", "", "a_tool_with_a_very_long_name"), "{broken", ("s1", "stock", "done", "x", None), None,
        ("s2", None, "thinking", None, None), (None, "stock", "done", "x", None), (None, "stock", None, "x", None),
    ]),
    ("b.log", [("s1", "stock", "thinking", None, None), ("s1", "stock", "done", "y", None), ("s1", "orchestrator", "done", "end", None)]),
    ("c.log", [(None, "stock", "tool_use", "", ""), ("s1", "stock", "start", "", None), ("s2", "orchestrator", "other", "", None)]),
]
BOARD = {
    ("s1", "orchestrator", "done", "✓", None, 5), ("s1", "stock", "done", "✓", "a_tool_with_a_very", 7),
    ("s2", None, "thinking", "", None, 1), (None, "stock", "tool_use", "✓", "tool", 3), ("s2", "orchestrator", None, None, None, 1),
}
HANDOFFS = {
    ("a.log", 0, "s1", "customer", "orchestrator", "task"), ("a.log", 4, "s1", "orchestrator", "stock", "task"),
    ("a.log", 7, "s1", "stock", "orchestrator", "result"), ("a.log", 10, None, "stock", "orchestrator", "result"),
    ("a.log", 11, None, "orchestrator", "stock", "task"), ("b.log", 1, "s1", "stock", "orchestrator", "result"),
    ("b.log", 2, "s1", "orchestrator", "customer", "result"),
}


def write(folder, log, events):
    lines = []
    for event in events:
        if isinstance(event, tuple):
            fields = zip(("sessionId", "agent", "state", "content", "tool_name"), event)
            event = json.dumps({name: value for name, value in fields if value is not None})
        lines.append(lines[-1] if event is None else event)
    rows = [json.dumps({"log_name": log, "line_no": i, "line": line}) for i, line in enumerate(lines)]
    (folder / f"{log}.json").write_text("\n".join(rows))


# The logs that have arrived when each run starts.
@pytest.mark.parametrize("runs", [(3,), (1, 3), (1, 2, 3)])
def test_views_do_not_depend_on_batches_and_restarts(spark, tmp_path, runs):
    source = tmp_path / "source"
    source.mkdir()
    there = 0
    for n in runs:
        for log, events in LOGS[there:n]:
            write(source, log, events)
        there = n
        agents.start_status_board(spark, str(source), str(tmp_path / "board"), str(tmp_path / "c1")).awaitTermination()
        agents.start_handoffs(spark, str(source), str(tmp_path / "edges"), str(tmp_path / "c2")).awaitTermination()
    assert {tuple(row) for row in agents.status_board(spark, str(tmp_path / "board")).collect()} == BOARD
    edges = [tuple(row) for row in spark.read.parquet(str(tmp_path / "edges")).collect()]
    assert set(edges) == HANDOFFS and len(edges) == len(HANDOFFS)
