"""Score documents for toxicity with boosted trees over a few dense features.

The features are rates, so they mean the same in short and in long texts: how
much of the text is abusive words, how near those are to words that address the
reader, capitals, exclamation, and letters replaced by signs. The abusive word
stems are learned from labelled documents, in any language. Scores are
calibrated, so that of documents scored 0.8 about 80% are toxic.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.session import materialize
from quillstock.sources.tables import read_table

TRAINING_ROWS = 20_000
"""Labelled documents that the lexicon, the trees and the calibration learn from, at most."""
LEXICON_SIZE = 400
MIN_TOXIC_TEXTS = 3
"""Toxic texts that a stem must occur in to be learned."""
MIN_APART = 20
"""Toxic texts needed on either side to calibrate on other texts than the trees learn from."""
STEM_CHARS = (4, 5, 6)
NEAR_CHARS = 60
ADDRESS = "you your yours yourself tu te toi ton tes vous votre usted tú ti du dich dir dein ihr euch Sie"
FEATURES = ["abuse", "abuse_weight", "abuse_kinds", "addressed", "capitals", "exclamation", "disguised"]

_DISGUISED = regex.compile(r"\p{L}[0-9@$*#]+\p{L}")
_ADDRESS = regex.compile(rf"\b(?:{'|'.join(ADDRESS.lower().split())})\b")


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Word stems that set toxic texts apart, with the logarithm of how much likelier they are there.

    ``sample`` has ``text`` and ``toxic``; a stem counts once in a document.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})")))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.left(w, F.lit(n)) for n in STEM_CHARS]))))
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    if not toxic or not clean:
        return {}
    counts = sample.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    best = counts.withColumn("weight", odds).where((F.col("weight") > math.log(8)) & (F.col("t") >= MIN_TOXIC_TEXTS))
    return {row.stem: row.weight for row in best.orderBy(F.desc(F.col("weight") * F.col("t")), "stem").limit(size).collect()}


def features(text: str | None, stems: ahocorasick.Automaton) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a whole text; zeros for a null or empty one."""
    if not text:
        return (0.0,) * len(FEATURES)
    lower = text.lower()
    hits: dict[int, tuple[float, str]] = {}
    if len(stems):
        for end, (weight, stem) in stems.iter(lower):
            start = end - len(stem) + 1
            if start == 0 or not lower[start - 1].isalpha():
                hits[start] = max(hits.get(start, (0.0, "")), (weight, stem))
    near = 0
    if hits:
        address = [match.start() for match in _ADDRESS.finditer(lower)]
        for start in hits:
            at = bisect_left(address, start - NEAR_CHARS)
            near += at < len(address) and address[at] <= start + NEAR_CHARS
    words = lower.count(" ") + lower.count("\n") + 1
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    capitals = np.count_nonzero((raw >= 65) & (raw <= 90)) / len(raw)
    return (
        len(hits) / words, sum(weight for weight, _ in hits.values()) / words, float(len({stem for _, stem in hits.values()})),
        near / words, capitals, (text.count("!") + text.count("?")) / words, len(_DISGUISED.findall(lower)) / words,
    )


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = ahocorasick.Automaton()
        for stem, weight in lexicon.items():
            stems.add_word(stem, (weight, stem))
        if lexicon:
            stems.make_automaton()
        for batch in batches:
            rows = [features(text.as_py(), stems) for text in batch.column("text")]
            values = np.array(rows, np.float64).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(column) for column in values.T.copy()]], ["doc_id", *FEATURES])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{name} double" for name in FEATURES))


def held_out() -> Column:
    """A fifth of the documents, by their ids, that nothing is learned from; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1; of several labels for a
    document the highest counts. At most ``training_rows`` of them, chosen by a
    hash of the id, train the model. ``predicted`` is 1 from a score of 0.5. If
    there are no labelled documents of both kinds, every score is the share of
    toxic ones, or 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    chosen = F.broadcast(materialize(chosen, "toxicity-labels"))  # at most training_rows ids
    sample = materialize(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    rows = materialize(with_features(docs, lexicon), "toxicity-features")
    if not lexicon:
        share = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        found = rows.select("doc_id", F.lit(float(share)).alias("score"))
    else:
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
        known = assemble.transform(rows.join(chosen, "doc_id")).select("features", "toxic", (F.xxhash64("doc_id", F.lit(3)) % 4 == 0).alias("calibrates"))
        known = known.coalesce(4).cache()
        trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, maxBins=64, seed=7, cacheNodeIds=False)
        # Few labels serve both purposes.
        apart = known.agg(F.sum(F.expr("toxic * int(calibrates)")), F.sum(F.expr("toxic * int(not calibrates)"))).first()
        learns, calibrates = ("not calibrates", "calibrates") if min(apart) >= MIN_APART else ("true", "true")
        trees = trees.fit(known.where(learns))
        raw = vector_to_array("probability")[1].alias("raw")
        curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score")
        curve = curve.fit(trees.transform(known.where(calibrates)).select(raw, "toxic"))
        known.unpersist()
        found = curve.transform(trees.transform(assemble.transform(rows)).select("doc_id", raw))
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score"))
    return found.select("doc_id", held_out().alias("held_out"), bounded.alias("score"), (bounded >= 0.5).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are more likely toxic than not; rows with a null id stay."""
    toxic = score(docs, labels).where("predicted = 1 and doc_id is not null").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    return score(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
