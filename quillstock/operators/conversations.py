"""Recorded negotiations: decision tags, outcomes, rendered text and a decision model.

A negotiation is an ordered list of turns. The customer's first turn opens it
and is not a round; each later customer turn is a round and carries a decision
tag (ACCEPT, COUNTER or WALK). The first ACCEPT or WALK within the allowed
rounds ends the talk; that many COUNTERs end it without agreement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstock.functions.text import norm_key
from quillstock.operators.prefix import prior_max, prior_sums_by_key

DECISION_TAG = r"(?i)DECISION:\s*(ACCEPT|COUNTER|WALK)"
DECISIONS = ("ACCEPT", "COUNTER", "WALK")


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn): resent copies are identical, so a hash distinct suffices."""
    return turns.distinct()


def decision_of(text: F.Column) -> F.Column:
    """The first decision tag's word in upper case, or null when there is none."""
    word = F.regexp_extract(text, DECISION_TAG, 1)
    return F.when(word != "", F.upper(word))


def tag_decisions(turns: DataFrame) -> DataFrame:
    """ACCEPT, COUNTER or WALK for every customer turn; untagged turns count as COUNTER."""
    c = distinct_turns(turns).filter(F.col("role") == "customer")
    d = decision_of(F.col("text"))
    return c.select("conv_id", "turn", F.coalesce(d, F.lit("COUNTER")).alias("decision"), d.isNotNull().alias("tagged"))


# Turn-number span of the buckets that spread one long negotiation over many tasks.
TURN_BUCKET = 4096


def _rounds(turns: DataFrame) -> DataFrame:
    """Customer turns numbered: 0 for the opening, then rounds 1, 2, ...

    A turn's round is the count of earlier customer turns of its negotiation,
    a two-level prefix count, so one very long negotiation is not one task.
    """
    c = distinct_turns(turns).filter(F.col("role") == "customer").withColumn("_one", F.lit(1).cast("bigint"))
    numbered = prior_sums_by_key(c, "conv_id", ["turn"], "_one", TURN_BUCKET, "round")
    return numbered.select(
        "conv_id",
        "turn",
        "round",
        F.coalesce(decision_of(F.col("text")), F.lit("COUNTER")).alias("decision"),
    )


def negotiation_outcomes(negotiations: DataFrame, turns: DataFrame, max_rounds: int = 3) -> DataFrame:
    """Outcome, rounds used and the final company message of every recorded negotiation."""
    r = _rounds(turns)
    counted = (F.col("round") >= 1) & (F.col("round") <= max_rounds)
    ends = counted & F.col("decision").isin("ACCEPT", "WALK")
    summary = r.groupBy("conv_id").agg(
        F.min(F.when(ends, F.struct("round", "turn", "decision"))).alias("close"),
        F.max(F.when(counted | (F.col("round") == 0), F.struct("round", "turn"))).alias("last"),
        F.count(F.when(F.col("round") >= 1, True)).alias("rounds"),
    )
    outcome = (
        F.when(F.col("close").isNotNull(), F.when(F.col("close.decision") == "ACCEPT", "accepted").otherwise("walked"))
        .when(F.col("rounds") >= max_rounds, "no_agreement")
        .otherwise("open")
    )
    used = (
        F.when(F.col("close").isNotNull(), F.col("close.round"))
        .when(F.col("rounds") >= max_rounds, F.lit(max_rounds))
        .otherwise(F.coalesce(F.col("rounds"), F.lit(0)))
    )
    summary = summary.select("conv_id", outcome.alias("outcome"), used.cast("int").alias("rounds_used"), "close", "last")
    company = distinct_turns(turns).filter(F.col("role") == "company").select(
        "conv_id", F.col("turn").alias("cturn"), F.col("text").alias("ctext")
    )
    j = summary.join(company, "conv_id", "left")
    before_close = F.col("close").isNotNull() & (F.col("cturn") < F.col("close.turn"))
    after_last = F.col("close").isNull() & (F.col("cturn") > F.col("last.turn"))
    message = j.groupBy("conv_id").agg(
        F.max_by(F.when(before_close, F.col("ctext")), F.when(before_close, F.col("cturn"))).alias("m_close"),
        F.min_by(F.when(after_last, F.col("ctext")), F.when(after_last, F.col("cturn"))).alias("m_after"),
    )
    out = summary.join(message, "conv_id", "left").select(
        "conv_id", "outcome", "rounds_used", F.coalesce("m_close", "m_after").alias("final_company_message")
    )
    return negotiations.select("conv_id", "mood", "job", "event", "need_size").join(out, "conv_id", "left").select(
        "conv_id",
        "mood",
        "job",
        "event",
        "need_size",
        F.coalesce("outcome", F.lit("open")).alias("outcome"),
        F.coalesce("rounds_used", F.lit(0)).cast("int").alias("rounds_used"),
        "final_company_message",
    )


def render_conversations(turns: DataFrame) -> DataFrame:
    """Each negotiation as plain text: 'ROLE: message' per turn, blank lines between turns."""
    t = distinct_turns(turns)
    line = F.concat(F.upper("role"), F.lit(": "), F.coalesce(F.col("text"), F.lit("")))
    g = t.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", line.alias("line")))).alias("ls"))
    return g.select(
        "conv_id",
        F.size("ls").cast("int").alias("turns"),
        F.array_join(F.transform("ls", lambda s: s["line"]), "\n\n").alias("text"),
    )


def persona_outcomes(negotiations: DataFrame, turns: DataFrame, max_rounds: int = 3) -> DataFrame:
    """Outcome counts and mean rounds per normalised (mood, job)."""
    o = negotiation_outcomes(negotiations, turns, max_rounds)
    return o.groupBy(
        F.coalesce(norm_key("mood"), F.lit("")).alias("mood"), F.coalesce(norm_key("job"), F.lit("")).alias("job")
    ).agg(
        F.count(F.lit(1)).alias("talks"),
        *[F.count(F.when(F.col("outcome") == k, True)).alias(k) for k in ("accepted", "walked", "no_agreement", "open")],
        F.avg("rounds_used").cast("double").alias("avg_rounds"),
    )


def decision_examples(turns: DataFrame) -> DataFrame:
    """Tagged customer rounds with the persona stated on them and the company message just before each."""
    t = distinct_turns(turns)
    # The company message before a turn is the latest earlier company turn: the greatest
    # (turn, text) among earlier company turns, found per bucket of turns.
    company = F.when(F.col("role") == "company", F.struct("turn", "text"))
    prev = prior_max(
        t.withColumn("_company", company), "conv_id", "turn", "_company",
        F.floor(F.col("turn") / F.lit(TURN_BUCKET)), "_prior_company",
    ).withColumn("company_text", F.col("_prior_company.text"))
    r = _rounds(turns).filter(F.col("round") >= 1)
    tagged = r.join(prev.select("conv_id", "turn", "text", "company_text"), ["conv_id", "turn"]).filter(
        decision_of(F.col("text")).isNotNull()
    )
    # Missing persona values become one explicit level of their own.
    persona = t.select(
        "conv_id", "turn",
        *[F.coalesce(F.nullif(norm_key(c), F.lit("")), F.lit("(none)")).alias(c) for c in ("mood", "job", "event", "need_size")],
    )
    return tagged.join(persona, ["conv_id", "turn"]).select(
        "conv_id", "turn", "decision", "mood", "job", "event", "need_size",
        F.coalesce(F.col("company_text"), F.lit("")).alias("company_text"),
    )


def decision_model(turns: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predict held-out customers' decisions from persona and the company's preceding message.

    A multinomial logistic regression over hashed words of the company message
    and one-hot persona fields, trained with Spark ML on negotiations whose
    ``conv_id`` is not a multiple of ``holdout_mod`` and scored on those that are.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    ex = decision_examples(turns).withColumn(
        "label", F.when(F.col("decision") == "ACCEPT", 0.0).when(F.col("decision") == "COUNTER", 1.0).otherwise(2.0)
    )
    held = (F.col("conv_id") % holdout_mod) == 0
    train, test = ex.filter(~held), ex.filter(held)
    persona = ["mood", "job", "event", "need_size"]
    stages = [
        StringIndexer(inputCols=persona, outputCols=[f"{c}_ix" for c in persona], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in persona], outputCols=[f"{c}_oh" for c in persona], handleInvalid="keep"),
        RegexTokenizer(inputCol="company_text", outputCol="words", pattern=r"[^\p{L}\p{N}%]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=[f"{c}_oh" for c in persona] + ["tf"], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.05, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability"))

    def prob(i):
        return F.when(F.size("p") > i, F.col("p")[i]).otherwise(F.lit(0.0))

    return scored.select(
        "conv_id",
        "turn",
        F.try_element_at(F.array(*[F.lit(d) for d in DECISIONS]), F.col("prediction").cast("int") + 1).alias("predicted"),
        prob(0).alias("p_accept"),
        prob(1).alias("p_counter"),
        prob(2).alias("p_walk"),
    )
