import json

from quillstock.operators.replies import humanize_content, parse_results


def test_parse_results_by_hand(spark):
    # Made-up model outputs: text, and the number of items if it parses.
    cases = [
        ('{"items": []}', 0), ('Sure!\n```json\n{"items": [{"name": "cups"}, 3]}\n``` Bye {', 2), ('So: {"items": [null]} is it.', 1),
        ('{"items":[]},{"x":1}', None), ('{"items":[]}{"x":1}', None), ('{"items":[]} x }', None), ('{"items": {}}', None),
        ('{"items": [1', None), ('no braces', None), ("", None), (None, None), ('{"a": 1, "a": 2, "items": [1]}', 1), ("{'items': []}", None),
    ]
    rows = [(i, 1, t) for i, (t, _) in enumerate(cases)] + [(3, 2, '{"items": [1, 2]}'), (0, 2, '{"items": [1, 2, 3]}')]
    got = {r.request_id: r for r in parse_results(spark.createDataFrame(rows, "request_id long, attempt int, text string")).collect()}
    want = {i: (1, n) if n is not None else (None, None) for i, (_, n) in enumerate(cases)} | {3: (2, 2)}
    assert {i: (r.attempt, r.item_count) for i, r in got.items()} == want
    assert got[1].result == '{"items": [{"name": "cups"}, 3]}'


def test_redact_by_hand(spark):
    from quillstock.operators.replies import redact_internal

    # Invented reply text for the test.
    src = "Thanks! Our cash balance is fine. We ship Monday.\n- restock soon\n1. monitor levels\nAll good.   \n\n\n\nBye"
    df = spark.createDataFrame([(src,), (None,)], "text string")
    got = [r["text"] for r in redact_internal(df).collect()]
    assert got[0] == "Thanks! We ship Monday.\n\n\nAll good.\n\nBye".replace("\n\n\n", "\n\n")
    assert got[1] is None


def test_strip_scaffolding_by_hand(spark):
    from quillstock.operators.replies import strip_scaffolding

    # Invented templated agent answers for the test.
    a = "pre\n### 1. Task outcome (short version):\nshort one\n### 2. Task outcome (extremely detailed version):\nlong one\n### 3. Additional context (if relevant):\nctx."
    b = "## 1. Task outcome (short version):\nfirst\n## 1. Task outcome (short version):\nsecond\n## 2. Additional context:\nNone."
    c = "# Title\n## 2. Notes\nplain"
    d = "### 1. Task outcome (detailed version):\n\n### 2. Other:\nx"
    df = spark.createDataFrame([(1, a), (2, b), (3, c), (4, d)], "id int, text string")
    got = {r["id"]: r["text"] for r in strip_scaffolding(df).collect()}
    assert got[1] == "long one\n\nctx."
    assert got[2] == "second"
    assert got[3] == "Title\nNotes\nplain"
    assert got[4] == "Task outcome (detailed version):\n\nOther:\nx"


def test_snippets_by_hand(spark):
    # Made-up event contents and the snippets that they become.
    cases = {
        '{"a": "x ", "b": [1, null, true], "c": {"d": " "}}': "x — 1 — true",
        '{"a":1}{"b":2}': "a :1 b :2", "[]": "", '["p", {"q": "r"}]': "p — r",
        "Date of request: 2025-04-01. - Please send 5 boxes": "Please send 5 boxes",
        "### 1. Task outcome (short version):\nDone ## 2. Additional context (if any): none": "Done none",
        "Here is the final answer from your agent: yes": "Here is the final answer from your agent: yes",
        "w" * 91: "w" * 89 + "…", "w" * 90: "w" * 90,
    }
    rows = [("log", i, json.dumps({"content": content})) for i, content in enumerate(cases)]
    rows += [("log", 100, "\u00a0" + json.dumps({"content": "after a space"})), ("log", 101, '{"content": "a"}, {"b": 1}'), ("log", 102, " ")]
    got = {r.line_no: r.snippet for r in humanize_content(spark.createDataFrame(rows, "log_name string, line_no long, line string")).collect()}
    assert got == dict(enumerate(cases.values())) | {100: "after a space"}


def test_trimming_takes_white_space_of_every_kind_from_both_ends(spark):
    from quillstock.functions.text import strip_unicode

    texts = {"a b": "a b", " a": "a", "a\n": "a", "　a  b \n": "a  b", "a ": "a", " ": "", "": "", "😀 x ": "😀 x", None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_unicode("t").alias("s")).collect()
    assert {r.t: r.s for r in rows} == texts
