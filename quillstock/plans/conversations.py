"""Jobs over recorded negotiations, with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstock.operators import conversations as C
from quillstock.operators import deals
from quillstock.sources.store import Store
from quillstock.sources.tables import read_table

_TURNS = "(SELECT DISTINCT ON (conv_id, turn) * FROM negotiation_turns)"

TAG_DECISIONS_SQL = f"""
WITH c AS (SELECT conv_id, turn, upper(nullif(regexp_extract(text, '(?i)DECISION:\\s*(ACCEPT|COUNTER|WALK)', 1), '')) AS d
           FROM {_TURNS} WHERE role = 'customer')
SELECT conv_id, turn, coalesce(d, 'COUNTER') AS decision, d IS NOT NULL AS tagged FROM c
"""

RENDER_CONVERSATIONS_SQL = f"""
SELECT conv_id, CAST(count(*) AS INTEGER) AS turns,
       string_agg(upper(role) || ': ' || coalesce(text, ''), chr(10) || chr(10) ORDER BY turn) AS text
FROM {_TURNS} GROUP BY conv_id
"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def tag_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decision tag of every customer turn."""
    return C.tag_decisions(_t(spark, root, "negotiation_turns"))


def negotiation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every recorded negotiation."""
    return C.negotiation_outcomes(_t(spark, root, "negotiations"), _t(spark, root, "negotiation_turns"))


def render_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every negotiation as plain text."""
    return C.render_conversations(_t(spark, root, "negotiation_turns"))


def persona_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per persona."""
    return C.persona_outcomes(_t(spark, root, "negotiations"), _t(spark, root, "negotiation_turns"))


def decision_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out decision predictions."""
    return C.decision_model(_t(spark, root, "haggle_turns"))


def close_deals(spark: SparkSession, root: str) -> DataFrame:
    """Order lines sold by accepted negotiations, at the agreed discount; the sales are booked in a new store."""
    names = ["negotiations", "negotiation_turns", "order_lines", "catalog_items", "ledger_entries"]
    return deals.close_deals(*[_t(spark, root, name) for name in names], Store.create(spark, "deals"))
