"""Live views of agents while their event-log files arrive: a status board and hand-offs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quillstock.operators.events import agent_status
from quillstock.streaming.events import event_stream
from quillstock.streaming.sinks import BatchSink

BOARD_SCHEMA = "session_id string, agent string, status string, thought string, tool string, events bigint"
HANDOFF_SCHEMA = "log_name string, line_no bigint, session_id string, from_agent string, to_agent string, kind string"


def start_status_board(
    spark: SparkSession, source: str, sink_root: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep each agent's status, last thought and last tool over log files arriving under ``source``, draining what is there.

    Each micro-batch writes the rows that changed. The newest event by log name
    and line number decides, so the board doesn't depend on how files fall into
    batches.
    """
    no_name = F.coalesce("tool_name", F.lit("")) == ""
    events = event_stream(spark, source, files_per_trigger).select(
        F.col("sessionId").alias("session_id"), "agent", "state", "log_name", "line_no",
        F.coalesce("content", F.lit("")).alias("content"),
        F.when(no_name, F.lit("tool")).otherwise(F.col("tool_name")).alias("tool_name"),
    )
    sink = BatchSink(spark, sink_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not sink.committed(batch_id):
            attempt = sink.begin()
            sink.write("board", batch, batch_id, attempt)
            sink.commit(batch_id, attempt)

    return (
        agent_status(events, order=("log_name", "line_no"))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def status_board(spark: SparkSession, sink_root: str) -> DataFrame:
    """The board as it stands: the newest row of each session and agent."""
    rows = BatchSink(spark, sink_root).read("board", BOARD_SCHEMA)
    newest = rows.groupBy("session_id", "agent").agg(F.max_by(F.struct("status", "thought", "tool", "events"), "batch_id").alias("r"))
    return newest.select("session_id", "agent", "r.*")


def _follow(orchestrator: str):
    """The hand-offs of one agent in one session; the state holds whether it has got its task, and its last line."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        session, agent = (None if pd.isna(part) else part for part in key)
        has_task, log, line_no, mark = state.get if state.exists else (False, "", -1, 0)
        found = []
        rows = pd.concat(batches).sort_values(["log_name", "line_no"])
        for row in rows.itertuples(index=False):
            copy = (row.log_name, row.line_no - 1, row.mark) == (log, line_no, mark)
            log, line_no, mark = row.log_name, row.line_no, row.mark
            if copy:
                continue
            edge = None
            if agent == orchestrator:
                edge = {"start": ("customer", agent, "task"), "done": (agent, "customer", "result")}.get(row.state)
            elif row.state == "done":
                edge = (agent, orchestrator, "result")
            elif not has_task:
                has_task, edge = True, (orchestrator, agent, "task")
            if edge:
                found.append((log, line_no, session, *edge))
        state.update((has_task, log, int(line_no), int(mark)))
        yield pd.DataFrame(found, columns=["log_name", "line_no", "session_id", "from_agent", "to_agent", "kind"])

    return run


def start_handoffs(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    orchestrator: str = "orchestrator",
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Deliver each hand-off once to a Parquet sink while log files arrive under ``source`` in order, draining what is there.

    A line equal to the one before it in its log is a resent copy. Copies have
    the session and agent of the first, so each pair's own state suffices to
    tell them, and to know whether a worker has got its task already.
    """
    events = event_stream(spark, source, files_per_trigger, with_mark=True).where("agent is not null")
    events = events.select("sessionId", "agent", "log_name", "line_no", F.coalesce("state", F.lit("")).alias("state"), "mark")
    edges = events.groupBy("sessionId", "agent").applyInPandasWithState(
        _follow(orchestrator), HANDOFF_SCHEMA, "has_task boolean, log_name string, line_no bigint, mark bigint", "append", GroupStateTimeout.NoTimeout
    )
    return (
        edges.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
