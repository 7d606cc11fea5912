"""Agent activity: step records to events, status, hand-offs, feeds and log reading.

An agent step expands into zero or more events in a fixed order; run markers
add ``start`` and ``done`` events. Events are ordered by the record's log
sequence number ``seq`` and their position ``pos`` inside the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstock.functions.dates import utc_date
from quillstock.functions.json import is_single_object
from quillstock.operators.prefix import prior_max, running_totals
from quillstock.operators.replies import humanize, strip, valid_event_lines

EVENT = "struct<state:string,content:string,tool_name:string>"


def _ev(state, content, tool) -> F.Column:
    return F.struct(
        F.lit(state).alias("state") if isinstance(state, str) else state.alias("state"),
        content.cast("string").alias("content"),
        (F.lit(tool) if tool is None or isinstance(tool, str) else tool).cast("string").alias("tool_name"),
    )


def _nonempty(c: F.Column) -> F.Column:
    return c.isNotNull() & (c != "")


def _typed(events: DataFrame) -> DataFrame:
    state = F.col("state")
    typ = F.when(state.isin("start", "tool_result"), "user").when(state == "done", "result").otherwise("assistant")
    role = F.when(state == "done", "assistant").otherwise(typ)
    return events.withColumn("type", typ).withColumn("role", role)


def steps_to_events(steps: DataFrame, markers: DataFrame) -> DataFrame:
    """The ordered event stream of agent steps and run markers."""
    calls = F.coalesce(F.col("tool_calls"), F.array())
    has_final_call = F.exists(calls, lambda c: F.coalesce(c["name"] == "final_answer", F.lit(False)))
    empty = F.array().cast(f"array<{EVENT}>")
    per_call = F.transform(
        calls,
        lambda c: F.when(
            c["name"] == "final_answer",
            _ev(F.lit("done"), F.coalesce(c["arguments"], F.col("action_output"), F.lit("")), F.lit("final_answer")),
        ).otherwise(_ev(F.lit("tool_use"), F.coalesce(c["arguments"], F.lit("")), c["name"])),
    )
    parts = F.concat(
        F.when(_nonempty(F.col("model_output")), F.array(_ev("thinking", F.col("model_output"), None))).otherwise(empty),
        per_call.cast(f"array<{EVENT}>"),
        F.when(_nonempty(F.col("observations")), F.array(_ev("tool_result", F.col("observations"), None))).otherwise(empty),
        F.when(
            F.col("is_final_answer") & ~has_final_call,
            F.array(_ev("done", F.coalesce(F.col("action_output"), F.lit("")), None)),
        ).otherwise(empty),
    )
    from_steps = steps.select(
        "session_id", "seq", "ts", "agent", F.col("step_number").cast("int").alias("step"), F.posexplode(parts).alias("pos", "e")
    ).select(
        "session_id", "seq", F.col("pos").cast("int").alias("pos"), "ts", "agent",
        "e.state", F.coalesce("e.content", F.lit("")).alias("content"), "e.tool_name", "step",
    )
    from_markers = markers.select(
        "session_id", "seq", F.lit(0).alias("pos"), "ts", "agent", "state",
        F.coalesce("content", F.lit("")).alias("content"),
        F.lit(None).cast("string").alias("tool_name"), F.lit(None).cast("int").alias("step"),
    )
    events = _typed(from_steps.unionByName(from_markers))
    return events.select(
        "session_id", "seq", "pos", "ts", "agent", "state", "type", "role", "content", "tool_name", "step"
    )


def _key() -> F.Column:
    return F.struct("seq", "pos")


def agent_status(events: DataFrame, order: tuple[str, ...] = ("seq", "pos")) -> DataFrame:
    """Current status, last thought and last tool per (session, agent), by the newest events in ``order``.

    Every part is a max over structs that begin with the order, so it is a plain
    aggregation that also runs on a stream in update mode.
    """
    state = F.col("state")
    thought = F.when(state == "thinking", F.substring("content", 1, 16)).when(state == "done", F.lit("✓"))
    g = events.groupBy("session_id", "agent").agg(
        F.max(F.when(state.isin("thinking", "tool_use", "done"), F.struct(*order, "state"))).alias("s"),
        F.max(F.when(state.isin("thinking", "done"), F.struct(*order, thought.alias("v")))).alias("t"),
        F.max(F.when(state == "tool_use", F.struct(*order, F.substring("tool_name", 1, 18).alias("v")))).alias("u"),
        F.count(F.lit(1)).alias("events"),
    )
    return g.select(
        "session_id", "agent", F.col("s.state").alias("status"), F.col("t.v").alias("thought"),
        F.col("u.v").alias("tool"), "events",
    )


def handoffs(events: DataFrame, orchestrator: str = "orchestrator") -> DataFrame:
    """Task and result edges between customer, orchestrator and workers."""
    e = events.select("session_id", "seq", "pos", "agent", "state")
    orch = F.col("agent") == orchestrator
    fixed = e.filter(
        (orch & F.col("state").isin("start", "done")) | (~orch & (F.col("state") == "done"))
    ).select(
        "session_id", "seq", "pos",
        F.when(orch & (F.col("state") == "start"), "customer").when(orch, orchestrator).otherwise(F.col("agent")).alias("from_agent"),
        F.when(orch & (F.col("state") == "start"), F.lit(orchestrator)).when(orch, "customer").otherwise(F.lit(orchestrator)).alias("to_agent"),
        F.when(orch & (F.col("state") == "start"), "task").otherwise("result").alias("kind"),
    )
    first = (
        e.filter(~orch & (F.col("state") != "done"))
        .groupBy("session_id", "agent")
        .agg(F.min(_key()).alias("k"))
        .select(
            "session_id", F.col("k.seq").alias("seq"), F.col("k.pos").alias("pos"),
            F.lit(orchestrator).alias("from_agent"), F.col("agent").alias("to_agent"), F.lit("task").alias("kind"),
        )
    )
    return fixed.unionByName(first)


# Display names of the order desk's agents in the activity feed.
DISPLAY_NAMES = {
    "orchestrator": "Orchestrator",
    "quote_worker": "Quote",
    "inventory_worker": "Inventory",
    "sales_worker": "Sales",
    "finance_worker": "Finance",
}


def activity_feed(events: DataFrame, n: int = 250, width: int = 90, names=None) -> DataFrame:
    """The latest ``n`` events, newest first, as who, what and a cleaned snippet."""
    names = DISPLAY_NAMES if names is None else names
    order = [F.col("seq").desc(), F.col("pos").desc()]
    latest = events.orderBy(*order).limit(n)
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return latest.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "seq",
        "pos",
        F.coalesce(F.try_element_at(lookup, F.col("agent")), F.col("agent"), F.lit("system")).alias("who"),
        F.when(F.col("state") == "tool_use", F.col("tool_name")).otherwise(F.col("state")).alias("what"),
        humanize(F.col("content"), width).alias("snippet"),
    )


def session_durations(steps: DataFrame, markers: DataFrame) -> DataFrame:
    """Per session: agents, steps, final steps, start and finish times and duration."""
    s = steps.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("steps"), F.count(F.when(F.col("is_final_answer"), True)).alias("final_steps")
    )
    m = markers.groupBy("session_id").agg(
        F.min(F.when(F.col("state") == "start", F.col("ts"))).alias("started_at"),
        F.max(F.when(F.col("state") == "done", F.col("ts"))).alias("finished_at"),
    )
    a = (
        steps.select("session_id", "agent")
        .unionByName(markers.select("session_id", "agent"))
        .groupBy("session_id")
        .agg(F.countDistinct("agent").alias("agents"))
    )
    j = a.join(s, "session_id", "left").join(m, "session_id", "left")
    return j.select(
        "session_id",
        "agents",
        F.coalesce("steps", F.lit(0)).cast("bigint").alias("steps"),
        F.coalesce("final_steps", F.lit(0)).cast("bigint").alias("final_steps"),
        "started_at",
        "finished_at",
        F.col("finished_at").isNotNull().alias("finished"),
        ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)).cast("double").alias("duration_s"),
    )


def tool_usage(steps: DataFrame) -> DataFrame:
    """Calls per (agent, tool name) with sessions touched, malformed arguments and final answers."""
    calls = steps.select("agent", "session_id", F.explode("tool_calls").alias("c"))
    bad = ~is_single_object(strip(F.col("c.arguments")))
    return calls.groupBy("agent", F.col("c.name").alias("tool")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.when(bad, True)).alias("bad_args"),
        F.count(F.when(F.col("c.name") == "final_answer", True)).alias("finals"),
    )


def out_of_order_steps(steps: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Steps stamped earlier than a step logged before them in the same session."""
    s = prior_max(
        steps.select("seq", "session_id", "agent", "ts"), "session_id", "seq", "ts", F.expr(f"seq div {bucket_width}")
    )
    late = s.filter(F.col("ts") < F.col("prior_max")).select("seq", "session_id", "agent", "ts", "prior_max")
    return late.withColumn(
        "behind_ms", F.floor((F.unix_micros("prior_max") - F.unix_micros("ts")) / F.lit(1000)).cast("bigint")
    )


def read_event_log(lines: DataFrame, since: int = 0, bucket_width: int = 4096) -> DataFrame:
    """Valid event-log lines from offset ``since`` on, with the total count of valid lines.

    Offsets number valid lines 0, 1, 2... in (log_name, line_no) order: a
    running count per log file plus the counts of earlier files.
    """
    v = valid_event_lines(lines).withColumn("_one", F.lit(1).cast("bigint"))
    numbered = running_totals(v, "log_name", ["line_no"], F.expr(f"line_no div {bucket_width}"), ["_one"])
    total = v.agg(F.count(F.lit(1))).scalar()
    out = numbered.select(
        (F.col("cum__one") - 1).cast("bigint").alias("offset"),
        "log_name",
        "line_no",
        "ev.timestamp",
        "ev.sessionId",
        "ev.agent",
        "ev.state",
        "ev.type",
        "ev.content",
        "ev.tool_name",
        "ev.step",
        total.cast("bigint").alias("total"),
    )
    return out.filter(F.col("offset") >= max(since, 0))


def ingest_transcripts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine): blank lines dropped, broken lines quarantined, resent copies dropped.

    A resent copy is a line equal to the previous physical line of its log; the
    previous line is found by an equi-join on (log_name, line_no - 1), so a
    long log never has to sit in one window partition.
    """
    t = strip(F.col("line"))
    nonblank = lines.filter(t != "")
    parsed = nonblank.withColumn(
        "_ok", is_single_object(t)
    )
    quarantine = parsed.filter(~F.col("_ok")).select("log_name", "line_no", "line")
    prev = lines.select(
        F.col("log_name").alias("_pl"), (F.col("line_no") + 1).alias("_pn"), F.col("line").alias("_prev")
    )
    good = parsed.filter("_ok").join(
        prev, (F.col("log_name") == F.col("_pl")) & (F.col("line_no") == F.col("_pn")), "left"
    ).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("line")))
    ev = good.withColumn("ev", F.from_json(t, "struct<timestamp:string,sessionId:string,uuid:string,agent:string,state:string,type:string,content:string,tool_name:string,step:bigint>"))
    events = ev.select(
        F.concat_ws(":", "log_name", F.col("line_no").cast("string")).alias("event_id"),
        "log_name",
        "line_no",
        F.try_to_timestamp(F.col("ev.timestamp")).alias("ts"),
        "ev.sessionId",
        "ev.uuid",
        "ev.agent",
        "ev.state",
        "ev.type",
        "ev.content",
        "ev.tool_name",
        "ev.step",
    )
    return events, quarantine


def approx_daily_sessions(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact event count and approximate distinct sessions and (session, agent) pairs."""
    events, _ = ingest_transcripts(lines)
    e = events.filter(F.col("ts").isNotNull())
    return e.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("sessionId", rsd).alias("sessions"),
        F.approx_count_distinct(F.concat_ws("\u0001", "sessionId", "agent"), rsd).alias("agent_sessions"),
    )


def event_log_records(events: DataFrame) -> DataFrame:
    """Events shaped as log objects: absent fields are null, and JSON writers leave nulls out."""
    return events.select(
        "seq",
        F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        F.col("session_id").alias("sessionId"),
        F.concat(F.substring(F.md5(F.concat_ws("/", "session_id", "seq", "pos")), 1, 16), F.lit("-"),
                 F.lpad(F.col("pos").cast("string"), 2, "0")).alias("uuid"),
        "agent",
        "state",
        "type",
        "content",
        F.struct(
            F.col("role").alias("role"),
            F.array(F.struct(F.lit("text").alias("type"), F.col("content").alias("text"))).alias("content"),
        ).alias("message"),
        F.when(F.col("tool_name").isNotNull(), F.col("tool_name")).alias("tool_name"),
        F.col("step").cast("bigint").alias("step"),
    )


LOG_SCHEMA = (
    "seq bigint, timestamp string, sessionId string, uuid string, agent string, state string, type string, "
    "content string, message struct<role:string,content:array<struct<type:string,text:string>>>, "
    "tool_name string, step bigint"
)


def write_event_log(events: DataFrame, store, name: str = "event_log", mode: str = "fresh") -> None:
    """Write events as JSON lines into table ``name`` of ``store``.

    'fresh' replaces the log (a store made in this run only), 'append' adds to it.
    """
    if mode not in ("fresh", "append"):
        raise ValueError("mode must be 'fresh' or 'append'")
    if mode == "fresh" and not store.owned:
        raise PermissionError("a fresh log needs a store made in this run")
    records = event_log_records(events)
    writer = records.write.mode("overwrite" if mode == "fresh" else "append").option("ignoreNullFields", "true")
    writer.json(store.path(name))


def read_written_log(store, name: str = "event_log") -> DataFrame:
    """The JSON-lines log read back with its declared schema."""
    return store.spark.read.schema(LOG_SCHEMA).json(store.path(name))


# Steps after which an agent has to stop; other agents have the default.
STEP_LIMITS = {"orchestrator": 15, "customer": 4}
DEFAULT_STEP_LIMIT = 8


def agent_runs(steps: DataFrame) -> DataFrame:
    """Each agent's runs within a session, and how they ended: answered, out of steps, or broken off.

    A run begins where the step number doesn't grow.
    """
    of_agent = Window.partitionBy("session_id", "agent").orderBy("seq")
    calls = F.coalesce("tool_calls", F.array())
    final = F.exists(calls, lambda c: F.coalesce(c["name"] == "final_answer", F.lit(False)))
    begins = F.coalesce(F.col("step_number") > F.lag("step_number").over(of_agent), F.lit(False))
    rows = steps.select(
        "session_id", "agent", "seq", "ts", "step_number", F.size(calls).alias("calls"),
        (F.coalesce("is_final_answer", F.lit(False)) | final).alias("answers"), (~begins).cast("int").alias("begins"),
    ).withColumn("run", F.sum("begins").over(of_agent))
    limit = F.lit(DEFAULT_STEP_LIMIT)
    for agent, most in STEP_LIMITS.items():
        limit = F.when(F.col("agent") == agent, most).otherwise(limit)
    runs = rows.groupBy("session_id", "agent", "run").agg(
        F.min("seq").alias("first_seq"), F.count("*").alias("steps"), F.sum("calls").cast("bigint").alias("tool_calls"),
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.max("step_number").alias("last_step"), F.max("answers").alias("answered"),
    )
    outcome = F.when(F.col("answered"), "answered").when(F.col("last_step") >= limit, "out_of_steps").otherwise("broken_off")
    return runs.select("first_seq", "session_id", "agent", "steps", "tool_calls", "started_at", "ended_at", outcome.alias("outcome"))
