"""Request and quote jobs, with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstock.operators import quotes as Q
from quillstock.operators import requests as R
from quillstock.sources.tables import read_table

_MDY = """CASE WHEN regexp_matches(request_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$')
              THEN try_strptime(request_date, '%m/%d/%y')::DATE END"""
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"

EFFECTIVE_DATES_SQL = f"""
WITH r AS (
  SELECT request_id,
    try_strptime(nullif(regexp_extract(request_text, 'Date of request:{_WS}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), ''), '%Y-%m-%d')::DATE AS tag,
    {_MDY} AS given
  FROM customer_requests)
SELECT request_id, coalesce(tag, given) AS effective_date,
       CASE WHEN tag IS NOT NULL THEN 'tag' WHEN given IS NOT NULL THEN 'request_date' END AS date_source
FROM r
"""

REQUEST_DATE_MISMATCH_SQL = f"""
WITH r AS (
  SELECT request_id,
    try_strptime(nullif(regexp_extract(request_text, '\\(Date of request:{_WS}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\)', 1), ''), '%Y-%m-%d')::DATE AS tag_date,
    {_MDY} AS given_date
  FROM customer_requests)
SELECT request_id, tag_date, given_date,
       CASE WHEN tag_date IS NULL THEN 'no_tag' WHEN given_date IS NULL THEN 'no_date' ELSE 'differ' END AS kind,
       CAST(tag_date - given_date AS INTEGER) AS days
FROM r WHERE (tag_date IS NOT NULL OR given_date IS NOT NULL) AND tag_date IS DISTINCT FROM given_date
"""

LOAD_DATED_REQUESTS_SQL = f"""
WITH r AS (SELECT *, {_MDY} AS d FROM customer_requests)
SELECT row_number() OVER (ORDER BY d, request_id) AS ord, request_id, d AS request_date,
       mood, job, need_size, event, request_text
FROM r WHERE d IS NOT NULL
"""

FIRST_PER_KEY_SQL = f"""
WITH k AS (SELECT lower(regexp_replace(mood, '^{_WS}+|{_WS}+$', '', 'g')) AS mood_key, request_id, job, event
           FROM customer_requests),
f AS (SELECT mood_key, arg_min(request_id, request_id) AS request_id FROM k
      WHERE mood_key IS NOT NULL AND mood_key <> '' GROUP BY mood_key)
SELECT f.mood_key, f.request_id, k.job, k.event FROM f JOIN k USING (mood_key, request_id)
ORDER BY request_id LIMIT 5
"""

SEARCH_QUOTES_SQL = """
WITH c AS (SELECT q.request_id, q.total_amount, q.quote_explanation,
                  lower(r.request_text) AS rt, lower(q.quote_explanation) AS qt
           FROM past_quotes q JOIN customer_requests r USING (request_id))
SELECT CAST(row_number() OVER (ORDER BY request_id) AS INTEGER) AS rank, request_id,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount, quote_explanation
FROM c
WHERE (rt LIKE '%copier%' OR qt LIKE '%copier%') AND (rt LIKE '%festival%' OR qt LIKE '%festival%')
ORDER BY request_id LIMIT 5
"""

SIMILAR_QUOTES_SQL = f"""
WITH s AS (SELECT request_id, coalesce(lower(regexp_replace(event, '^{_WS}+|{_WS}+$', '', 'g')), '') AS term
           FROM customer_requests),
c AS (SELECT q.request_id, q.total_amount, lower(r.request_text) AS rt, lower(q.quote_explanation) AS qt
      FROM past_quotes q JOIN customer_requests r USING (request_id)),
m AS (SELECT s.request_id, c.request_id AS quote_request_id, c.total_amount,
             row_number() OVER (PARTITION BY s.request_id ORDER BY c.request_id) AS rank
      FROM s JOIN c ON s.term = '' OR c.rt LIKE '%' || s.term || '%' OR c.qt LIKE '%' || s.term || '%')
SELECT request_id, CAST(rank AS INTEGER) AS rank, quote_request_id, CAST(total_amount AS DECIMAL(18,2)) AS total_amount
FROM m WHERE rank <= 3
"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def effective_dates(spark: SparkSession, root: str) -> DataFrame:
    """Processing date of every request."""
    return R.effective_dates(_t(spark, root, "customer_requests"))


def request_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose date tag and supplied date disagree."""
    return R.request_date_mismatch(_t(spark, root, "customer_requests"))


def load_dated_requests(spark: SparkSession, root: str) -> DataFrame:
    """Dated requests in processing order."""
    return R.load_dated_requests(_t(spark, root, "customer_requests"))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """First five representatives of distinct moods."""
    return R.first_per_key(_t(spark, root, "customer_requests"))


def extract_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines read from request text."""
    return R.extract_order_lines(_t(spark, root, "customer_requests"))


def quote_stats_by_job(spark: SparkSession, root: str) -> DataFrame:
    """Quote statistics per job and event type."""
    return Q.quote_stats_by_job(_t(spark, root, "past_quotes"))


def search_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes mentioning 'copier' and 'festival'."""
    return Q.search_quotes(_t(spark, root, "past_quotes"), _t(spark, root, "customer_requests"))


def similar_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Three earliest quotes matching each request's event."""
    return Q.similar_quotes(_t(spark, root, "customer_requests"), _t(spark, root, "past_quotes"))
