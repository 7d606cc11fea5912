"""Jobs over agent steps, run markers and raw event-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.operators import events as E
from quillstock.sources.store import Store
from quillstock.sources.tables import read_table

SESSION_DURATIONS_SQL = """
WITH s AS (SELECT session_id, count(*) AS steps, count(*) FILTER (WHERE is_final_answer) AS final_steps
           FROM agent_steps GROUP BY 1),
m AS (SELECT session_id, min(ts) FILTER (WHERE state = 'start') AS started_at,
             max(ts) FILTER (WHERE state = 'done') AS finished_at FROM run_markers GROUP BY 1),
a AS (SELECT session_id, count(DISTINCT agent) AS agents FROM
        (SELECT session_id, agent FROM agent_steps UNION ALL SELECT session_id, agent FROM run_markers) GROUP BY 1)
SELECT a.session_id, a.agents, coalesce(s.steps, 0) AS steps, coalesce(s.final_steps, 0) AS final_steps,
       m.started_at, m.finished_at, m.finished_at IS NOT NULL AS finished,
       (epoch_us(m.finished_at) - epoch_us(m.started_at)) / 1e6 AS duration_s
FROM a LEFT JOIN s USING (session_id) LEFT JOIN m USING (session_id)
"""

TOOL_USAGE_SQL = """
WITH c AS (SELECT agent, session_id, unnest(tool_calls) AS c FROM agent_steps)
SELECT agent, c.name AS tool, count(*) AS calls, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE c.arguments IS NULL OR json_type(try_cast(c.arguments AS JSON)) IS DISTINCT FROM 'OBJECT') AS bad_args,
       count(*) FILTER (WHERE c.name = 'final_answer') AS finals
FROM c GROUP BY ALL
"""

OUT_OF_ORDER_STEPS_SQL = """
WITH s AS (SELECT seq, session_id, agent, ts,
                  max(ts) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
           FROM agent_steps)
SELECT seq, session_id, agent, ts, prior_max,
       CAST(floor((epoch_us(prior_max) - epoch_us(ts)) / 1000) AS BIGINT) AS behind_ms
FROM s WHERE ts < prior_max
"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return E.steps_to_events(_t(spark, root, "agent_steps"), _t(spark, root, "run_markers"))


def steps_to_events(spark: SparkSession, root: str) -> DataFrame:
    """Ordered events of all agent steps and run markers."""
    return _events(spark, root)


def agent_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status per session and agent."""
    return E.agent_status(_events(spark, root))


def handoffs(spark: SparkSession, root: str) -> DataFrame:
    """Task and result hand-offs."""
    return E.handoffs(_events(spark, root))


def activity_feed(spark: SparkSession, root: str) -> DataFrame:
    """The 250 latest events as a readable feed."""
    return E.activity_feed(_events(spark, root))


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """Duration and size of every agent session."""
    return E.session_durations(_t(spark, root, "agent_steps"), _t(spark, root, "run_markers"))


def tool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Tool calls per agent and tool."""
    return E.tool_usage(_t(spark, root, "agent_steps"))


def out_of_order_steps(spark: SparkSession, root: str) -> DataFrame:
    """Steps stamped earlier than steps logged before them."""
    return E.out_of_order_steps(_t(spark, root, "agent_steps"))


def read_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw log lines with offsets from 0 and the total."""
    return E.read_event_log(_t(spark, root, "transcript_lines"))


def approx_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sessions and agents per day."""
    return E.approx_daily_sessions(_t(spark, root, "transcript_lines"))


def ingest_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean event table and the quarantine of broken lines; return the stored events."""
    events, quarantine = E.ingest_transcripts(_t(spark, root, "transcript_lines"))
    store = Store.create(spark, "transcripts")
    store.replace("events", events)
    store.replace("quarantine", quarantine)
    return store.read("events")


def write_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the event log fresh, append nothing, and read it back."""
    store = Store.create(spark, "event-log")
    E.write_event_log(_events(spark, root), store, "event_log", "fresh")
    log = E.read_written_log(store, "event_log")
    return log.select(
        "seq", "timestamp", "sessionId", "uuid", "agent", "state", "type", "content", "tool_name", "step"
    )
