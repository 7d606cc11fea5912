"""Remove lines that repeat an earlier line, exactly or but for one word.

Two lines are a word apart if one becomes the other by putting in, taking out
or replacing a word. They then agree once that word is left out, so lines are
joined on hashes of what remains without each of their words. Half of either
line stays untouched by such an edit: only lines that share a half with another
one get as far as that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstock.session import materialize
from quillstock.sources.tables import read_table

MIN_NEAR_WORDS = 8
"""Shorter lines count as repeated only if they are equal: one word may change what they say."""

WORD_BORDER = r" |(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF\x{20000}-\x{3FFFF}])(?!\z)"
"""Words end at a space. In scripts without spaces every character is one."""

PLACE = ["doc_id", "text_hash", "line_no"]
LINE = ["line", "check"]
"""Two independent hashes that stand for a line's text."""
HALVES = ["half_0", "half_1", "half_2", "half_3"]


def _words(line: Column) -> Column:
    """The words of a line; plain ASCII needs no search for scripts without spaces."""
    return F.when(F.octet_length(line) == F.length(line), F.split(line, " ", -1)).otherwise(F.split(line, WORD_BORDER, -1))


def _halves(words: Column) -> list[Column]:
    """Keys of which any two lines that are a word apart share one.

    Of the shorter line's words, either the first half or the rest stand in both
    lines. Every line can be the shorter one or, with a word more, the longer.
    """
    keys = []
    for shorter in (F.size(words), F.size(words) - 1):
        half = F.shiftright(shorter, 1)
        rest = shorter - half
        keys.append(F.xxhash64(F.lit(0), shorter, F.slice(words, 1, half)))
        keys.append(F.xxhash64(F.lit(1), shorter, F.slice(words, F.size(words) - rest + 1, rest)))
    return [F.when(F.size(words) >= MIN_NEAR_WORDS, key).alias(name) for key, name in zip(keys, HALVES, strict=True)]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank with its place and hashes."""
    text_hash = F.xxhash64("text").alias("text_hash")
    lines = docs.select("doc_id", text_hash, F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line_text"))
    hashes = [F.xxhash64("line_text").alias("line"), F.xxhash64(F.lit(1), "line_text").alias("check")]
    return lines.where(F.btrim("line_text", F.lit(" \t\r")) != "").select(*PLACE, *hashes, "line_text")


def _combined(words: str, shift: int) -> Column:
    """One hash of all words and their places, each moved up by ``shift``."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(i - shift, word))
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, x: total.bitwiseXOR(x))


def _texts(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``LINE, first, words`` of all lines that share a half with another one, and their hashes ``whole`` and ``moved``."""
    keyed = distinct.where("half_0 is not null").select("line", F.explode(F.array(*HALVES)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select("key")
    paired = keyed.join(shared, "key", "left_semi").select("line").distinct()
    # Fetch the texts of these lines, by document.
    wanted = distinct.select(*LINE, "first").join(paired, "line", "left_semi").groupBy("first.doc_id", "first.text_hash").agg(
        F.collect_list(F.struct(*LINE, "first")).alias("lines")
    ).toDF("_id", "_hash", "lines")
    found = docs.select("doc_id", "text").join(
        wanted.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    )
    found = found.select(F.split("text", "\n", -1).alias("all"), F.explode("lines").alias("l"))
    words = _words(F.get("all", F.col("l.first.line_no"))).alias("words")
    texts = found.select("l.*", words).dropDuplicates(LINE)
    return materialize(texts.select("*", _combined("words", 0).alias("whole"), _combined("words", 1).alias("moved")), "line-texts")


def _variants(texts: DataFrame) -> DataFrame:
    """``line, size, place, rest``: what remains of each line without the word at each place, as a hash.

    A text's hash combines those of its words and their places. Behind a word
    that is left out all others move up by one, so running combinations of both
    give every variant in one pass, however long the line.
    """
    rows = texts.select("line", "check", F.size("words").alias("size"), "moved", F.posexplode("words").alias("place", "word"))
    rows = rows.withColumns({"here": F.xxhash64("place", "word"), "up": F.xxhash64(F.col("place") - 1, "word")}).drop("word")
    so_far = Window.partitionBy(*LINE).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here"))
    after = F.bit_xor("up").over(so_far).bitwiseXOR(F.col("moved"))
    return rows.select("line", "size", "place", before.bitwiseXOR(after).alias("rest"))


def _near(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``LINE`` of lines that are a word away from an earlier one."""
    texts = _texts(docs, distinct)
    variants = materialize(_variants(texts), "line-variants")
    # Lines that agree but for the word at one place are all a word apart: the earliest stands for all earlier ones.
    same_place = ["size", "place", "rest"]
    shared = variants.groupBy(*same_place).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    order = texts.select("line", F.struct("first", "line").alias("at"))
    replaced = materialize(variants.join(shared, same_place).join(order, "line"), "line-replaced")
    earliest = replaced.groupBy(*same_place).agg(F.min("at").alias("other"))
    replaced = replaced.join(earliest, same_place).where(F.col("other") < F.col("at"))
    # A line without one of its words is a shorter line.
    shorter = texts.select(F.col("line").alias("_short"), (F.size("words") + 1).alias("size"), F.col("whole").alias("rest"))
    removed = variants.join(shorter, ["size", "rest"]).select("line", F.col("_short"), "place")
    pairs = replaced.select("line", F.col("other.line").alias("_other"), "place").unionByName(
        removed.select("line", F.col("_short").alias("_other"), "place")
    )

    def without(words: Column) -> Column:
        return F.concat(F.slice(words, F.lit(1), F.col("place")), F.slice(words, F.col("place") + 2, F.size(words)))

    mine = texts.select("line", F.struct("first", *LINE).alias("mine"), "words")
    theirs = texts.select(F.col("line").alias("_other"), F.struct("first", *LINE).alias("theirs"), F.col("words").alias("other_words"))
    same_size = F.size("words") == F.size("other_words")
    close = without(F.col("words")) == F.when(same_size, without(F.col("other_words"))).otherwise(F.col("other_words"))
    later = pairs.join(mine, "line").join(theirs, "_other").where(close).select(F.greatest("mine", "theirs").alias("later"))
    return later.select("later.line", "later.check").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The places of all lines that repeat an earlier one: ``doc_id, text_hash, line_no, near``.

    A line repeats another if they are equal or one word apart (``near``), put in,
    taken out or replaced, where the shorter has at least ``MIN_NEAR_WORDS``
    words. Lines are in order of ``doc_id``, null first, and of their number from
    0; all are judged on the input, not on what is left. Blank lines never count
    as repeated. A null text has no lines. Rows that agree in id and text are one
    document.
    """
    lines = _lines(docs)
    cut = lines.select(*LINE, F.struct(*PLACE).alias("place"), _words(F.col("line_text")).alias("words"))
    distinct = cut.select(*LINE, "place", *_halves(F.col("words"))).groupBy(*LINE).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), *[F.min(half).alias(half) for half in HALVES]
    )
    distinct = materialize(distinct, "lines")
    near = _near(docs, distinct).withColumn("near", F.lit(True))
    repeated = distinct.join(near, LINE, "left").where("near or last != first")
    repeated = materialize(repeated.select(*LINE, "first", F.coalesce("near", F.lit(False)).alias("near")), "lines-repeated")
    return (
        lines.select(*PLACE, *LINE)
        .join(repeated, LINE)
        .where(F.col("near") | (F.struct(*PLACE) != F.col("first")))
        .select(*PLACE, (F.col("near") & (F.struct(*PLACE) == F.col("first"))).alias("near"))
    )


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines in ``text``, and with ``n_lines`` and ``n_removed``.

    All rows stay; a document of which every line is repeated has an empty text.
    A null text stays null. Columns already called so are replaced. Lines that are
    one word apart count as repeated, as in ``repeated_lines``.
    """
    removed = repeated_lines(docs).groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("_removed"))
    removed = removed.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    # Documents travel as one column, so that none of theirs can clash with those of the removed lines.
    columns = docs.drop("n_lines", "n_removed").columns
    same = F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("doc.text") == F.col("_hash"))
    rows = docs.select(F.struct(*columns).alias("doc")).join(removed.hint("shuffle_hash"), same, "left")
    rows = rows.withColumn("_lines", F.split("doc.text", "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    text = F.when(F.col("_removed").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    return rows.select(
        *[(text if c == "text" else F.col("doc")[c]).alias(c) for c in columns],
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"),
    )


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its repeated lines, and how many those were."""
    return remove_repeated(read_table(spark, root, "documents").select("doc_id", "text"))
