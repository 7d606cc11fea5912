"""Book the orders behind accepted negotiations at the discount that was agreed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstock.operators.admission import MONEY, fulfil_detail, sales_rows
from quillstock.operators.conversations import negotiation_outcomes
from quillstock.operators.matching import distinct_lines
from quillstock.operators.pricing import price_resolved
from quillstock.session import materialize
from quillstock.sources.store import Store

MAX_EXTRA_PCT = 5
"""How many points the desk may go above the bulk discount of a line."""


def _number_before(text: str, sign: str) -> Column:
    """The first run of digits directly followed by ``sign``, or null."""
    return F.regexp_extract(text, f"([0-9]+){sign}", 1).try_cast("decimal(38,0)")


def accepted_offers(negotiations: DataFrame, turns: DataFrame) -> DataFrame:
    """``request_id, conv_id, offered_pct, least_units``: the first accepted negotiation of each request."""
    accepted = negotiation_outcomes(negotiations, turns).where("outcome = 'accepted'").select("conv_id", "final_company_message")
    deals = negotiations.select("conv_id", "request_id").where("request_id is not null").join(accepted, "conv_id")
    deals = deals.groupBy("request_id").agg(F.min_by("final_company_message", "conv_id").alias("message"), F.min("conv_id").alias("conv_id"))
    offered = F.coalesce(_number_before("message", "%").try_cast("int"), F.lit(0))
    return deals.select("request_id", "conv_id", offered.alias("offered_pct"), _number_before("message", " units").alias("least_units"))


def close_deals(
    negotiations: DataFrame, turns: DataFrame, order_lines: DataFrame, catalog: DataFrame, ledger: DataFrame, store: Store | None = None
) -> DataFrame:
    """Each order line that an accepted negotiation sells, with its agreed discount and price.

    Stock is given to the lines of these requests alone, in order of date and
    ``seq``. An offer that names a number of units holds only if the request
    orders as many. It never lowers a line's bulk discount and adds at most
    ``MAX_EXTRA_PCT`` points to it. With a ``store``, its table ``ledger`` gets
    one sale for each line, also if the job is run again.
    """
    offers = materialize(accepted_offers(negotiations, turns), "offers")
    lines = order_lines.where("kind = 'order'").join(offers.select("request_id"), "request_id", "left_semi")
    units = distinct_lines(lines).groupBy("request_id").agg(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("units"))
    holds = F.col("least_units").isNull() | (F.coalesce("units", F.lit(0)) >= F.col("least_units"))
    offers = offers.join(units, "request_id").select("request_id", "conv_id", "offered_pct", holds.alias("holds"))
    sold = fulfil_detail(lines, catalog, ledger).where("status = 'fulfilled'")
    sold = price_resolved(sold.select("seq", "request_id", "item_name", "quantity", "as_of_date", "status"), catalog).join(offers, "request_id")
    bulk = (F.col("discount_rate") * 100).cast("int")
    agreed = F.least(F.greatest(F.col("offered_pct"), bulk), bulk + MAX_EXTRA_PCT)
    sold = sold.withColumn("discount_pct", F.when(F.col("holds"), agreed).otherwise(bulk))
    off = F.round(F.col("subtotal") * F.col("discount_pct") / 100, 2)
    sold = sold.withColumn("total", (F.col("subtotal") - off).cast(MONEY))
    if store is not None:
        sold = materialize(sold, "deals")
        store.append_new("ledger", sales_rows(sold), "entry_id")
    return sold.select("seq", "request_id", "conv_id", "item_name", "quantity", "offered_pct", "discount_pct", F.col("total").alias("price"))
