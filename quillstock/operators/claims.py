"""What customers were told was sold, against what the ledger holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstock.operators.ledger import BIG_MONEY, SALES
from quillstock.operators.replies import parse_results

PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
NUMBER_TYPE = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def amount(v: F.Column, path: str) -> F.Column:
    """The amount at ``path``, rounded to cents: a number, or a text that holds one plain decimal number; else null."""
    text = F.try_variant_get(v, path, "string")
    is_number = F.schema_of_variant(F.try_variant_get(v, path, "variant")).rlike(NUMBER_TYPE)
    value = F.when(is_number | text.rlike(PLAIN_NUMBER), text.try_cast("decimal(38,10)"))
    return F.round(value, 2).try_cast(BIG_MONEY)


def audit_order_claims(outputs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per request: the lines and total its reply claimed were sold, the sales booked for it, and whether they agree."""
    told = parse_results(outputs).select("request_id", F.try_parse_json("result").alias("v"))
    items = F.coalesce(F.try_variant_get("v", "$.items", "array<variant>"), F.array())
    sold = F.filter(items, lambda x: F.schema_of_variant(x).startswith("OBJECT") & (F.lower(F.try_variant_get(x, "$.status", "string")) == "fulfilled"))
    totals = F.filter(F.transform(sold, lambda x: amount(x, "$.line_total")), lambda t: t.isNotNull())
    told = told.select("request_id", "v", F.size(sold).cast("bigint").alias("claimed_lines"), totals.alias("totals"))
    line_sum = F.aggregate("totals", F.lit(0).cast(BIG_MONEY), lambda a, t: (a + t).cast(BIG_MONEY))
    supplied = F.try_variant_get("v", "$.order_total", "string")
    told_total = F.when(F.coalesce(supplied, F.lit("")) != "", amount(F.col("v"), "$.order_total")).when(F.size("totals") > 0, line_sum)
    told = told.select(
        "request_id", "claimed_lines", line_sum.alias("line_sum"), F.when(F.col("claimed_lines") > 0, told_total).alias("told_total")
    )
    booked = ledger.where((F.col("transaction_type") == SALES) & F.col("request_id").isNotNull()).select("entry_id", "request_id", "price").distinct()
    booked = booked.groupBy("request_id").agg(F.count("*").alias("booked_lines"), F.sum("price").alias("booked_total"))
    out = told.join(booked, "request_id", "left").withColumns({
        "booked_lines": F.coalesce("booked_lines", F.lit(0)), "booked_total": F.coalesce("booked_total", F.lit(0)).cast(BIG_MONEY),
    })
    verdict = (
        F.when(F.coalesce("told_total", F.lit(0)) == F.col("booked_total"), "agree")
        .when(F.col("booked_lines") == 0, "unbooked")
        .when(F.col("told_total").isNull(), "untold")
        .otherwise("differ")
    )
    return out.withColumn("verdict", verdict)
