"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the running total of its source's words divided by the
source's target, so all queues reach time 1 when each has given its target. A
source whose target exceeds its size starts over and gives further copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstock.session import materialize
from quillstock.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5, 2, 1)
ORDER_BUCKET_BITS = 12


def cyclic_weights(sizes: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """``source, weight``: the cycle's weights dealt to the sources by name, a null source last.

    The window runs over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.select("source", F.get(weights, place % len(cycle)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = 3, budget: int | None = None) -> DataFrame:
    """``source, source_size, target``: the budget shared by weight, no source above ``max_copies`` times its size.

    What a full source cannot use is shared among the others by weight. Sources
    are sorted by the level at which they fill up; the common level is the one
    at which the rest of the budget just suffices for the rest of the sources.
    The windows run over one row per source. Without ``budget`` the targets
    add up to the size of all sources.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("fills_at", "weight", F.col("source").asc_nulls_first())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(max_copies))
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(everything).cast("double")
    named = weights.withColumnRenamed("source", "named")
    rows = (
        sizes.join(named, F.col("source").eqNullSafe(F.col("named")))
        .select("source", "source_size", "weight", cap.alias("cap"), (cap / F.col("weight")).alias("fills_at"))
        .withColumn("level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    )
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    share = F.coalesce(level * F.col("weight"), F.col("cap"))
    return rows.select("source", "source_size", F.least("cap", share).alias("target"))


def schedule(
    docs: DataFrame, weights: DataFrame | None = None, max_copies: int = 3, budget: int | None = None, seed: int = 7
) -> DataFrame:
    """One row per document: how many copies the mix takes and when the first one finishes.

    Columns: ``doc_id, source, text_hash, size, source_size, target, copies,
    finish``. ``size`` counts words; a null or blank text has none and is never
    taken. A null source is a source of its own. Rows that agree in id and text
    are separate documents. The last copy of a source is taken if at least half
    of it fits its target. Each source's queue is cut into buckets of the
    shuffled order, whose totals are added up first, so one source may hold
    most of the rows. The same input and seed give the same schedule.
    """
    text_hash = F.xxhash64("text")
    sized = docs.select(
        "doc_id", "source", text_hash.alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    ).withColumn("place", F.xxhash64("doc_id", "text_hash", F.lit(seed)))
    sized = materialize(sized.withColumn("bucket", F.shiftright("place", 64 - ORDER_BUCKET_BITS)), "mix-sizes")
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, cyclic_weights(sizes) if weights is None else weights, max_copies, budget)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("bucket").alias("in_bucket"), "start", "source_size", "target")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = sized.withColumn("inside", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket"))
    )
    total = F.col("start") + F.col("inside")
    room = (F.col("target") - total + F.col("size") / 2) / F.col("source_size")
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_copies), F.floor(room) + 1))).otherwise(0)
    return rows.select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", copies.cast("int").alias("copies"),
        F.when(F.col("target") > 0, total / F.col("target")).alias("finish"),
    )


def mix(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = 3, budget: int | None = None, seed: int = 7) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row per taken copy, sorted by virtual finish time.

    The order interleaves the sources in the ratio of their targets throughout.
    Documents that the mix doesn't reach are absent. Rows that agree in id,
    source and text are taken equally often. See ``schedule``.
    """
    plan = (
        schedule(docs, weights, max_copies, budget, seed)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"))
        .agg(F.min("finish").alias("_finish"), F.max("copies").alias("_copies"), F.max(F.col("source_size") / F.col("target")).alias("_lap"))
    )
    # Documents travel as one column, so that none of theirs can clash with those of the plan.
    same = F.col("doc.doc_id").eqNullSafe(F.col("_id")) & F.col("doc.source").eqNullSafe(F.col("_source"))
    finishes = F.expr("transform(sequence(0, _copies - 1), lap -> _finish + lap * _lap)")
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(plan, same & (F.xxhash64("doc.text") == F.col("_hash")))
        .withColumn("_time", F.explode(finishes))
        .sort("_time", "_id")
        .select("doc.*")
    )


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken`` and its finish time."""
    plan = schedule(read_table(spark, root, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "copies", "finish")
