"""Model outputs and customer-facing text: recover order results, render replies, clean text.

Everything here is column expressions (regular expressions, variant and
higher-order array functions), so it runs inside the JVM over any number of
rows with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstock.functions.dates import mdy_date
from quillstock.functions.json import STRICT, is_single_object
from quillstock.functions.text import strip_unicode

FENCE = r"(?s)```(?:json)?(.*?)```"
BRACED = r"(?s)(\{.*\})"


def _result_span(text: F.Column) -> F.Column:
    """The fence content when there is a fenced block, else the text; cut from the first '{' to the last '}'."""
    fenced = F.regexp_extract(text, FENCE, 1)
    has_fence = text.rlike(FENCE)
    s = F.when(has_fence, fenced).otherwise(text)
    return F.nullif(F.regexp_extract(s, BRACED, 1), F.lit(""))


def _items(v: F.Column) -> F.Column:
    return F.try_variant_get(v, "$.items", "array<variant>")


def parse_attempts(outputs: DataFrame) -> DataFrame:
    """Each logged attempt with ``span``, ``ok`` (one object whose items is a list) and ``item_count``."""
    span = _result_span(F.col("text"))
    items = F.from_json(span, "items array<string>", STRICT)["items"]
    ok = items.isNotNull() & is_single_object(span)
    return outputs.select(
        "request_id",
        "attempt",
        F.when(ok, span).alias("span"),
        ok.alias("ok"),
        F.when(ok, F.size(items)).cast("int").alias("item_count"),
    )


def parse_results(outputs: DataFrame) -> DataFrame:
    """Per request: the first attempt whose output parses (attempt 1, else 2), or a failure."""
    a = parse_attempts(outputs)
    best = a.groupBy("request_id").agg(
        F.min(F.when(F.col("ok"), F.struct("attempt", "span", "item_count"))).alias("b")
    )
    return best.select(
        "request_id",
        F.col("b").isNotNull().alias("ok"),
        F.col("b.attempt").cast("int").alias("attempt"),
        F.col("b.span").alias("result"),
        F.col("b.item_count").cast("int").alias("item_count"),
    )


def parse_failure_summary(outputs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request month: outputs parsed first time, on retry, not at all, and with empty items."""
    p = parse_results(outputs)
    months = requests.select("request_id", F.trunc(mdy_date("request_date"), "month").alias("month"))
    j = p.join(months, "request_id", "left")
    return j.groupBy("month").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("attempt") == 1, True)).alias("first_ok"),
        F.count(F.when(F.col("attempt") == 2, True)).alias("retry_ok"),
        F.count(F.when(~F.col("ok"), True)).alias("failed"),
        F.count(F.when(F.col("ok") & (F.col("item_count") == 0), True)).alias("empty_items"),
    )


# Internal stock and finance terms that must not reach a customer.
INTERNAL_TERMS = (
    "cash balance",
    "inventory value",
    "total assets",
    "profit margin",
    "stock level",
    "current stock",
    "minimum stock",
    "reorder",
    "restock",
    "replenish",
    "monitor",
)
LIST_LINE = r"^\s*(?:[-*\x{2022}]|\d+\.\s)"
SENTENCE_BREAK = r"(?<=[.!?])\s+(?=[A-Z(])"


def redact(text: F.Column, terms=INTERNAL_TERMS) -> F.Column:
    """Drop list lines and sentences that mention an internal term, then tidy spacing."""
    import re

    any_term = "(?i)(?:" + "|".join(re.escape(t) for t in terms) + ")"
    lines = F.split(text, "\n", -1)

    def clean(line):
        sentences = F.filter(F.split(line, SENTENCE_BREAK, -1), lambda s: ~s.rlike(any_term))
        return F.when(~line.rlike(any_term), line).when(line.rlike(LIST_LINE), F.lit("")).otherwise(
            F.array_join(sentences, " ")
        )

    joined = F.array_join(F.transform(lines, clean), "\n")
    joined = F.regexp_replace(joined, r"(?m)[ \t\x0B\f\r]+$", "")
    joined = F.regexp_replace(joined, r"\n{3,}", "\n\n")
    return F.regexp_replace(joined, r"(?U)^\s+|\s+$", "")


def redact_internal(df: DataFrame, text_col: str = "text", terms=INTERNAL_TERMS) -> DataFrame:
    """Replace ``text_col`` with its redacted form; null stays null."""
    return df.withColumn(text_col, redact(F.col(text_col), terms))


HEADING = r"(?m)^#{2,4}[ \t]*\d+\.[ \t]*(.*)$"
HEADING_LINE = r"(?m)^#{2,4}[ \t]*\d+\.[ \t]*.*$"


def flatten_headings(text: F.Column) -> F.Column:
    """Remove leading '#' marks and their numbering from every line."""
    return F.regexp_replace(text, r"(?m)^[ \t]*#+[ \t]*(?:\d+\.[ \t]*)?", "")


def strip(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def strip_scaffolding_text(text: F.Column) -> F.Column:
    """Keep the most detailed section of a templated answer, plus any useful extra context."""
    titles = F.transform(F.regexp_extract_all(text, F.lit(HEADING), 1), lambda t: strip(t))
    parts = F.split(text, HEADING_LINE, -1)
    bodies = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))), lambda b: strip(b))
    sections = F.arrays_zip(titles.alias("title"), bodies.alias("body"))

    def first_title(cond):
        return F.try_element_at(F.filter(titles, cond), F.lit(1))

    def last_body(title):
        matching = F.filter(sections, lambda s: s["title"] == title)
        return F.when(F.size(matching) > 0, F.try_element_at(matching, F.lit(-1))["body"])

    chosen = F.coalesce(
        first_title(lambda t: F.lower(t).contains("detailed version")),
        first_title(lambda t: F.lower(t).contains("short version") | F.lower(t).contains("task outcome")),
    )
    body = last_body(chosen)
    extra = last_body(first_title(lambda t: F.lower(t).contains("additional context")))
    extra_norm = F.lower(F.regexp_replace(strip(F.coalesce(extra, F.lit(""))), r"\.$", ""))
    useful = (extra_norm != "") & ~extra_norm.isin("none", "n/a")
    picked = F.when(useful, F.concat(body, F.lit("\n\n"), extra)).otherwise(body)
    return strip(F.when(F.coalesce(body, F.lit("")) == "", flatten_headings(text)).otherwise(picked))


def strip_scaffolding(df: DataFrame, text_col: str = "text") -> DataFrame:
    return df.withColumn(text_col, strip_scaffolding_text(F.col(text_col)))


# Leaf values of a JSON document in text order: a string (group 1) not
# followed by ':' (group 2, which marks a key), or a number or boolean (group 3).
JSON_LEAF = r'"((?:[^"\\]|\\.)*)"(\s*:)?|(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false)'

def _without_boilerplate(s: F.Column) -> F.Column:
    """Text without its leading date tag, heading marks, section titles of templates, brackets and double quotes."""
    s = F.regexp_replace(s, r"(?i)^date of request:\s*\d{4}-\d\d-\d\d[\s\x{A0}.,\x{2013}-]*", "")
    s = F.regexp_replace(s, r"#+(?:\s*\d+\.)?", "")
    s = F.regexp_replace(s, r"(?i)task outcome \([^)]*\)(?:\s*:)?|additional context[^:]*:", "")
    return strip(F.regexp_replace(F.translate(s, '{}[]"', "     "), r"(?U)\s+", " "))


def json_leaves(s: F.Column) -> F.Column:
    """Scalar leaf values of JSON text in document order, keys and nulls skipped, strings trimmed."""
    strings = F.regexp_extract_all(s, F.lit(JSON_LEAF), 1)
    colons = F.regexp_extract_all(s, F.lit(JSON_LEAF), 2)
    scalars = F.regexp_extract_all(s, F.lit(JSON_LEAF), 3)
    z = F.arrays_zip(strings.alias("s"), colons.alias("c"), scalars.alias("n"))

    def value(e):
        decoded = F.from_json(F.concat(F.lit('["'), e["s"], F.lit('"]')), "array<string>")[0]
        return F.when(e["n"] != "", e["n"]).when(e["c"] == "", strip(decoded))

    return F.filter(F.transform(z, value), lambda v: v.isNotNull() & (v != ""))


def humanize(content: F.Column, width: int = 90) -> F.Column:
    """A short readable snippet: JSON reduced to its values, boilerplate removed, truncated to ``width``."""
    s = strip(F.coalesce(content, F.lit("")))
    looks_json = (s.startswith("{") & s.endswith("}")) | (s.startswith("[") & s.endswith("]"))
    # An array is valid if it makes one object as the value of a key.
    valid = is_single_object(F.when(s.startswith("{"), s).otherwise(F.concat(F.lit('{"a":'), s, F.lit("}"))))
    leaves = json_leaves(s)
    base = F.when(looks_json & valid & (F.size(leaves) > 0), F.array_join(leaves, " — ")).otherwise(s)
    base = _without_boilerplate(base)
    return F.when(F.length(base) > width, F.concat(F.substring(base, 1, width - 1), F.lit("…"))).otherwise(base)


EVENT_FIELDS = (
    "struct<timestamp:string,sessionId:string,uuid:string,agent:string,state:string,type:string,"
    "content:string,tool_name:string,step:bigint>"
)


def valid_event_lines(lines: DataFrame) -> DataFrame:
    """Raw log lines that are non-blank and parse as one JSON object, with their fields."""
    t = strip_unicode("line")
    return lines.filter(is_single_object(t)).withColumn("ev", F.from_json(t, EVENT_FIELDS))


def humanize_content(lines: DataFrame, width: int = 90) -> DataFrame:
    """Snippet of the content of every valid logged event."""
    v = valid_event_lines(lines)
    return v.select("log_name", "line_no", humanize(F.col("ev.content"), width).alias("snippet"))


def _money(c: F.Column) -> F.Column:
    return F.concat(F.lit("$"), F.format_number(F.round(c, 2), 2))


# Reply wording. Reason codes map to customer phrases; unknown codes get the generic one.
REASON_PHRASES = {
    "not_in_catalog": "our catalog has no such product",
    "out_of_stock": "sold out for now",
    "insufficient_stock": "fewer are left than you asked for",
    "invalid_quantity": "please tell us how many you need",
}
GENERIC_REASON = "not on offer at the moment"
FALLBACK_REPLY = (
    "Thank you for your request. We could not prepare a confirmed quote this time; "
    "our team will follow up with you shortly."
)


def render_reply(result: F.Column) -> F.Column:
    """The customer reply for an order result (JSON text), or the fixed fallback."""
    v = F.try_parse_json(result)
    items = F.filter(F.coalesce(_items(v), F.array()), lambda x: F.schema_of_variant(x).startswith("OBJECT"))

    def field(x, name, typ="string"):
        return F.try_variant_get(x, f"$.{name}", typ)

    def line(x):
        name = F.coalesce(field(x, "name"), F.lit("item"))
        fulfilled = F.lower(F.coalesce(field(x, "status"), F.lit(""))) == "fulfilled"
        qty = field(x, "quantity")
        price = field(x, "unit_price", "decimal(18,2)")
        total = field(x, "line_total", "decimal(18,2)")
        discount = field(x, "discount")
        date = field(x, "delivery_date")
        reason = F.lower(F.coalesce(field(x, "reason"), F.lit("")))
        phrase = F.coalesce(
            F.try_element_at(F.create_map(*[F.lit(p) for kv in REASON_PHRASES.items() for p in kv]), reason),
            F.lit(GENERIC_REASON),
        )
        show_discount = discount.isNotNull() & ~F.lower(strip(discount)).isin("none", "null", "n/a", "")
        ok_text = F.concat_ws(
            "",
            F.lit("- "),
            name,
            F.lit(": confirmed"),
            F.when(qty.isNotNull(), F.concat(F.lit(", quantity "), qty)),
            F.when(price.isNotNull(), F.concat(F.lit(", "), _money(price), F.lit(" each"))),
            F.when(total.isNotNull(), F.concat(F.lit(", line total "), _money(total))),
            F.when(show_discount, F.concat(F.lit(", discount "), discount)),
            F.when(date.isNotNull(), F.concat(F.lit(", delivery by "), date)),
        )
        no_text = F.concat_ws(
            "",
            F.lit("- "),
            name,
            F.lit(": unavailable, "),
            phrase,
            F.when(date.isNotNull(), F.concat(F.lit(" (expected "), date, F.lit(")"))),
        )
        return F.struct(F.when(fulfilled, ok_text).otherwise(no_text).alias("text"), fulfilled.alias("ok"),
                        F.when(fulfilled, total).alias("total"))

    rendered = F.transform(items, line)
    any_ok = F.exists(rendered, lambda r: r["ok"])
    supplied = F.try_variant_get(v, "$.order_total", "decimal(18,2)")
    line_sum = F.aggregate(rendered, F.lit(0).cast("decimal(28,2)"), lambda acc, r: (acc + F.coalesce(r["total"], F.lit(0))).cast("decimal(28,2)"))
    order_total = F.coalesce(supplied, line_sum)
    body = F.concat_ws(
        "\n",
        F.lit("Thank you for your order. Here is where each item stands:"),
        F.array_join(F.transform(rendered, lambda r: r["text"]), "\n"),
        F.when(any_ok, F.concat(F.lit("Order total: "), _money(order_total))),
    )
    return F.when(F.size(items) > 0, body).otherwise(F.lit(FALLBACK_REPLY))


def render_replies(outputs: DataFrame) -> DataFrame:
    """One reply per request from its parsed order result; internal terms removed."""
    p = parse_results(outputs)
    reply = F.when(F.col("ok"), render_reply(F.col("result"))).otherwise(F.lit(FALLBACK_REPLY))
    out = p.select("request_id", "ok", reply.alias("reply"))
    out = out.withColumn("fallback", F.col("reply") == F.lit(FALLBACK_REPLY))
    return redact_internal(out, "reply")
