"""Whole-batch order desk runs and their reports, composed from the other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstock.operators import admission as A
from quillstock.operators import ledger as L
from quillstock.operators.conversations import negotiation_outcomes, render_conversations
from quillstock.operators.replies import FALLBACK_REPLY, redact, render_reply
from quillstock.operators.requests import effective_dates, extract_order_lines, first_per_key
from quillstock.functions.text import norm_key
from quillstock.session import materialize
from quillstock.sources.store import Store


def as_movements(bookings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Booked rows in the ledger's columns; what a booking doesn't state is null."""
    return bookings.select(
        *[
            F.col(c) if c in bookings.columns else F.lit(None).cast(ledger.schema[c].dataType).alias(c)
            for c in ledger.columns
        ]
    )


def with_bookings(ledger: DataFrame, bookings: DataFrame) -> DataFrame:
    """The ledger plus booked rows, padded to the ledger's columns."""
    return ledger.unionByName(as_movements(bookings, ledger))


def book_orders(store: Store, order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decide a batch of lines against the ``ledger`` table of ``store`` and append a movement per accepted line.

    Restocks are decided first, against cash; orders follow, against stock that
    includes the approved restocks. Each line is decided once: its number goes
    to ``decided_lines`` after its movement is stored, so repeating a batch adds
    nothing, even after later batches. If a run stops between the two writes,
    the next one leaves the movements of undecided lines out of account, decides
    as before and appends only what is missing. Returns all movements of the
    batch's lines, stored now or earlier.
    """
    ledger = store.read("ledger")
    prefix = F.when(F.col("kind") == "restock", "restock-").when(F.col("kind") == "order", "sale-")
    entry_id = F.concat(prefix, F.col("seq").cast("string")).alias("entry_id")
    undecided = order_lines
    if store.exists("decided_lines"):
        undecided = order_lines.join(store.read("decided_lines"), "seq", "left_anti")
    # The writes below must all see the same lines, whatever the first of them changes.
    undecided = materialize(undecided, "undecided-lines")
    before = ledger.join(undecided.select(entry_id), "entry_id", "left_anti")
    purchases = materialize(A.purchase_rows(A.restock_detail(undecided, catalog, before)), "purchases")
    sales = A.sales_rows(A.fulfil_detail(undecided, catalog, with_bookings(before, purchases)))
    missing = purchases.unionByName(sales).join(ledger.select("entry_id"), "entry_id", "left_anti")
    store.append("ledger", as_movements(missing.withColumn("recorded_at", F.current_timestamp()), ledger))
    store.append("decided_lines", undecided.select("seq").distinct())
    lines = order_lines.select(F.col("seq").alias("line"), entry_id).distinct()
    return (
        store.read("ledger")
        .join(lines, "entry_id")
        .select(
            F.col("line").alias("seq"),
            "request_id",
            "item_name",
            "transaction_type",
            "units",
            F.col("price").cast("decimal(18,2)").alias("price"),
            F.to_date("transaction_date").alias("transaction_date"),
        )
    )


# Numbers for the lines of one request; a text has fewer.
LINES_PER_REQUEST = 1 << 20


def lines_from_requests(requests: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order lines read from the requests' texts, dated by the requests' effective dates and numbered by request and line.

    Lines that the desk has recorded as restocks of its own, under the same
    request and line number, are left out.
    """
    restocks = order_lines.where("kind = 'restock'").select("request_id", "line_no")
    return (
        extract_order_lines(requests)
        .where("has_lines")
        .join(restocks, ["request_id", "line_no"], "left_anti")
        .join(effective_dates(requests), "request_id")
        .select(
            (F.col("request_id") * LINES_PER_REQUEST + F.col("line_no")).alias("seq"), "request_id", "line_no",
            F.lit("order").alias("kind"), "description", "quantity", "unit", F.col("effective_date").alias("as_of_date"),
        )
    )


def process_requests(
    requests: DataFrame, catalog: DataFrame, stock_levels: DataFrame, ledger: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Run a batch of requests: restocks against cash, then sales against stock, replies and balances.

    Order lines are read from the requests' texts. The restock lines among
    ``order_lines`` are admitted against the committed ledger first and booked;
    order lines are then admitted against the ledger including those
    purchases. Each request gets its nested order result, a customer reply
    built from it (internal terms removed), and cash and stock value after it.
    """
    restocks = A.restock_detail(order_lines, catalog, ledger)
    # Reading the texts is costly, and matching reads the lines several times: keep them in the shared folder, once.
    order_lines = materialize(lines_from_requests(requests, order_lines), "request-lines")
    after_restocks = with_bookings(ledger, A.purchase_rows(restocks))
    # Outcomes and bookings both read the admission result: keep it in the shared folder, once.
    detail = materialize(A.fulfil_detail(order_lines, catalog, after_restocks), "order-detail")
    booked = with_bookings(after_restocks, A.sales_rows(detail))
    outcomes = A.outcomes_from_detail(detail)
    replies = outcomes.select(
        "request_id",
        "items",
        "order_total",
        redact(render_reply(F.to_json(F.struct("items", "order_total")))).alias("reply"),
    )
    balances = L.running_balances(requests, booked, stock_levels)
    dates = effective_dates(requests)
    out = (
        requests.select("request_id")
        .join(dates, "request_id", "left")
        .join(replies, "request_id", "left")
        .join(balances.drop("request_date"), "request_id", "left")
    )
    return out.select(
        "request_id",
        "effective_date",
        "date_source",
        "items",
        F.coalesce("order_total", F.lit(0).cast("decimal(18,2)")).alias("order_total"),
        F.coalesce("reply", F.lit(FALLBACK_REPLY)).alias("reply"),
        "cash_balance",
        "inventory_value",
    )


def request_batch_report(requests: DataFrame, ledger: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Each dated request with a reply from its booked sales and the balances after it."""
    m = L.movements(ledger, extra=("request_id",)).filter(
        (F.col("transaction_type") == "sales") & F.col("request_id").isNotNull() & F.col("item_name").isNotNull()
    )
    line = F.format_string("- %s: %d units, $%s", F.col("item_name"), F.col("units"), F.format_number(F.col("price"), 2))
    per_request = m.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("item_name", line.alias("line")))).alias("ls"),
        F.sum("price").alias("total"),
    )
    reply = F.concat_ws(
        "\n",
        F.lit("Thank you for your order. We have confirmed:"),
        F.array_join(F.transform("ls", lambda x: x["line"]), "\n"),
        F.concat(F.lit("Order total: $"), F.format_number(F.col("total"), 2)),
    )
    balances = L.running_balances(requests, ledger, stock_levels)
    return balances.join(per_request, "request_id", "left").select(
        "request_id",
        "request_date",
        "cash_balance",
        "inventory_value",
        F.when(F.col("ls").isNotNull(), reply).otherwise(F.lit(FALLBACK_REPLY)).alias("response"),
    )


def negotiation_batch(requests: DataFrame, negotiations: DataFrame, turns: DataFrame, n: int = 5) -> DataFrame:
    """Distinct customer personas (one per mood) with the outcome of their recorded negotiation.

    Personas are the first ``n`` distinct normalised moods among requests; each
    takes the earliest recorded negotiation started from its request, else the
    earliest negotiation with the same mood.
    """
    personas = first_per_key(requests, "mood", n)
    outcomes = negotiation_outcomes(negotiations, turns)
    texts = render_conversations(turns)
    talks = negotiations.select("conv_id", F.col("request_id").alias("from_request"), norm_key("mood").alias("mood_key"))
    by_request = personas.join(talks, personas["request_id"] == talks["from_request"]).groupBy(
        personas["mood_key"]
    ).agg(F.min("conv_id").alias("by_request"))
    by_mood = personas.join(talks, "mood_key").groupBy("mood_key").agg(F.min("conv_id").alias("by_mood"))
    chosen = (
        personas.join(by_request, "mood_key", "left")
        .join(by_mood, "mood_key", "left")
        .withColumn("conv_id", F.coalesce("by_request", "by_mood"))
    )
    return chosen.join(outcomes.select("conv_id", "outcome", "rounds_used", "final_company_message"), "conv_id", "left").join(
        texts.select("conv_id", F.col("text").alias("transcript")), "conv_id", "left"
    ).select(
        "mood_key", "request_id", "job", "event", "conv_id", "outcome", "rounds_used", "final_company_message", "transcript"
    )


def render_summaries(
    ledger: DataFrame, stock_levels: DataFrame, order_lines: DataFrame, catalog: DataFrame, past_quotes: DataFrame, as_of=L.DEFAULT_AS_OF
) -> DataFrame:
    """A readable one-line summary for every stock, snapshot, restock, history, quote, sale, delivery and finance result."""
    from quillstock.operators.pricing import delivery_estimates, price_lines


    def money(c):
        return F.concat(F.lit("$"), F.format_number(c, 2))

    stock = L.reorder_status(ledger, catalog, stock_levels, as_of).select(
        F.lit("stock").alias("kind"), F.col("item_name").alias("key"),
        F.format_string("%s: %d units in stock (minimum %d)%s", "item_name", "stock", "min_stock_level",
                        F.when(F.col("needs_reorder"), F.lit(", reorder needed")).otherwise(F.lit(""))).alias("summary"),
    )
    snapshot = L.inventory_snapshot(ledger, as_of).agg(
        F.lit("snapshot").alias("kind"), F.lit(str(as_of)).alias("key"),
        F.concat(F.lit(f"Inventory as of {as_of}: "), F.coalesce(F.array_join(F.sort_array(F.collect_list(
            F.format_string("%s %d", "item_name", "stock"))), "; "), F.lit("nothing in stock"))).alias("summary"),
    )
    restock = A.approve_restocks(order_lines, catalog, ledger).filter(F.col("cost").isNotNull()).select(
        F.lit("restock").alias("kind"), F.col("seq").cast("string").alias("key"),
        F.concat(F.when(F.col("approved"), F.lit("Ordered ")).otherwise(F.lit("Could not order ")),
                 F.col("quantity").cast("string"), F.lit(" of "), F.col("item_name"), F.lit(" for "), money(F.col("cost")),
                 F.when(F.col("approved"), F.concat(F.lit(", arriving "), F.col("delivery_date").cast("string"))).otherwise(F.lit(""))).alias("summary"),
    )
    history = past_quotes.select(
        F.lit("history").alias("kind"), F.col("request_id").cast("string").alias("key"),
        F.concat(F.lit("Past quote for request "), F.col("request_id").cast("string"), F.lit(": "),
                 F.coalesce(money(F.col("total_amount")), F.lit("no total")), F.lit(" — "), F.col("quote_explanation")).alias("summary"),
    )
    quote = price_lines(order_lines, catalog).select(
        F.lit("quote").alias("kind"), F.col("seq").cast("string").alias("key"),
        F.concat(F.col("quantity").cast("string"), F.lit(" × "), F.col("item_name"), F.lit(" at "), money(F.col("unit_price")),
                 F.lit(": subtotal "), money(F.col("subtotal")), F.lit(", discount "), money(F.col("discount")),
                 F.lit(", total "), money(F.col("total"))).alias("summary"),
    )
    sale = A.fulfil_orders(order_lines, catalog, ledger).select(
        F.lit("sale").alias("kind"), F.col("seq").cast("string").alias("key"),
        F.when(F.col("status") == "fulfilled", F.concat(F.lit("Sold "), F.col("quantity").cast("string"), F.lit(" of "),
               F.col("item_name"), F.lit(" for "), money(F.col("total"))))
        .otherwise(F.concat(F.lit("Not sold: "), F.col("reason"))).alias("summary"),
    )
    delivery = delivery_estimates(order_lines).filter(F.col("delivery_date").isNotNull()).select(
        F.lit("delivery").alias("kind"), F.col("seq").cast("string").alias("key"),
        F.format_string("Delivery in %d days, by %s", "lead_days", F.col("delivery_date").cast("string")).alias("summary"),
    )
    finance = L.financial_report(ledger, stock_levels, as_of).select(
        F.lit("finance").alias("kind"), F.col("as_of_date").cast("string").alias("key"),
        F.concat(F.lit("As of "), F.col("as_of_date").cast("string"), F.lit(": cash "), money(F.col("cash_balance")),
                 F.lit(", inventory "), money(F.col("inventory_value")), F.lit(", total assets "), money(F.col("total_assets")),
                 F.lit(". Best sellers: "),
                 F.array_join(F.transform("top_selling_products", lambda t: F.coalesce(t["item_name"], F.lit("opening cash"))), ", ")).alias("summary"),
    )
    out = stock
    for part in (snapshot, restock, history, quote, sale, delivery, finance):
        out = out.unionByName(part)
    return out


def quote_estimator(past_quotes: DataFrame, requests: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Estimate quote totals from request text and quote metadata; score held-out quotes.

    A linear model on log totals, over hashed request words, one-hot metadata
    and the log of the quantities asked for in the text, trained with Spark ML
    on requests whose id is not a multiple of ``holdout_mod``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from quillstock.operators.quotes import load_quotes
    from quillstock.operators.requests import extract_order_lines

    q = load_quotes(past_quotes).filter(F.col("total_amount").isNotNull())
    qty = extract_order_lines(requests).groupBy("request_id").agg(
        F.log1p(F.coalesce(F.sum("quantity"), F.lit(0))).alias("log_qty"), F.count("quantity").alias("n_lines")
    )
    data = (
        q.join(requests.select("request_id", F.coalesce("request_text", F.lit("")).alias("text")), "request_id")
        .join(qty, "request_id", "left")
        .select(
            "request_id", "total_amount", "text",
            *[F.coalesce(F.nullif(norm_key(c), F.lit("")), F.lit("(none)")).alias(c) for c in ("job_type", "order_size", "event_type")],
            F.coalesce("log_qty", F.lit(0.0)).alias("log_qty"),
            F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
            F.log1p(F.col("total_amount").cast("double")).alias("label"),
        )
    )
    # Every pipeline stage fits on, and scoring reads, the same rows: build them once.
    data = materialize(data, "quote-features")
    held = (F.col("request_id") % holdout_mod) == 0
    meta = ["job_type", "order_size", "event_type"]
    stages = [
        StringIndexer(inputCols=meta, outputCols=[f"{c}_ix" for c in meta], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in meta], outputCols=[f"{c}_oh" for c in meta], handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=[f"{c}_oh" for c in meta] + ["tf", "log_qty", "n_lines"], outputCol="features"),
        LinearRegression(regParam=0.1, elasticNetParam=0.0, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(data.filter(~held))
    scored = model.transform(data.filter(held))
    estimate = F.round(F.expm1(F.col("prediction")), 2).cast("decimal(18,2)")
    return scored.select(
        "request_id",
        F.col("total_amount").cast("decimal(18,2)").alias("total_amount"),
        estimate.alias("estimate"),
        F.abs(F.col("total_amount") - estimate).cast("decimal(18,2)").alias("abs_error"),
    )
