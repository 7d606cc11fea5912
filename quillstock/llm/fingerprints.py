"""Fingerprint documents as hash trees over their sections, paragraphs and phrases.

A paragraph is a line. Its leaves are its phrases, cut after punctuation. A
section ends after a paragraph whose hash is divisible by eight, so text that is
put in or taken out moves no section but its own. Roots are equal if texts are;
where they differ, the differing branches show what was edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.llm.ordering import with_next
from quillstock.sources.tables import read_table

PHRASE_END = r"(?<=[\p{P}\p{S}])\s+"
PARAGRAPHS_IN_SECTION = 8


def _leaf(phrase: Column) -> Column:
    """23 bits of the phrase's hash above its length, up to 255, as one number."""
    bits = F.shiftleft(F.xxhash64(phrase).bitwiseAND(0x7FFFFF), 8)
    return bits.bitwiseOR(F.least(F.length(phrase), F.lit(255))).cast("int")


def with_tree(rows: DataFrame, text: str, out: str) -> DataFrame:
    """``rows`` with ``out``, the hash tree of a text: ``root, sections, paragraphs, leaves``.

    ``sections`` are structs of a hash and the number of the last paragraph,
    from 1; ``paragraphs`` are hashes. A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = rows.withColumn("_lines", F.split(whole, "\n", -1))
    rows = rows.withColumn("_hashes", F.transform("_lines", lambda line: F.xxhash64(line)))
    count = F.size("_hashes")
    ends = F.filter(
        F.sequence(F.lit(1), count), lambda i: (F.get("_hashes", i - 1) % PARAGRAPHS_IN_SECTION == 0) | (i == count)
    )
    rows = rows.withColumn("_ends", ends)

    def section(end: Column, i: Column) -> Column:
        before = F.when(i == 0, 0).otherwise(F.get("_ends", i - 1))
        return F.struct(F.xxhash64(F.slice("_hashes", before + 1, end - before)).alias("hash"), end.alias("last"))

    rows = rows.withColumn("_sections", F.transform("_ends", section))
    halves = [F.lpad(F.hex(F.xxhash64(F.lit(seed), "_sections")), 16, "0") for seed in (0, 1)]
    leaves = F.flatten(F.transform("_lines", lambda line: F.transform(F.split(line, PHRASE_END, -1), _leaf)))
    tree = F.struct(
        F.lower(F.concat(*halves)).alias("root"), F.col("_sections").alias("sections"),
        F.col("_hashes").alias("paragraphs"), leaves.alias("leaves"),
    )
    return rows.withColumn(out, tree).drop("_lines", "_hashes", "_ends", "_sections")


def as_text(root: Column, leaves: Column) -> Column:
    """A tree as one string: the root, then eight hexadecimal digits for each leaf."""
    return F.concat(root, F.lit(":"), F.lower(F.array_join(F.transform(leaves, lambda x: F.lpad(F.hex(x), 8, "0")), "")))


def likeness(a: Column, b: Column) -> Column:
    """The share of text, from 0 to 1, that two trees' leaves have in common; 1 if both are empty."""

    def length(leaves: Column) -> Column:
        return F.aggregate(leaves, F.lit(0).cast("bigint"), lambda total, x: total + x.bitwiseAND(0xFF))

    longer = F.greatest(length(F.array_distinct(a)), length(F.array_distinct(b)))
    return F.when(longer == 0, 1.0).otherwise(length(F.array_intersect(a, b)) / longer)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Numbers, from 1, of the new tree's paragraphs that the old one lacks, looked for only in sections that differ."""
    known = F.transform(old["sections"], lambda s: s["hash"])

    def inside(section: Column, i: Column) -> Column:
        before = F.when(i == 0, 0).otherwise(F.get(new["sections"], i - 1)["last"])
        numbers = F.sequence(before + 1, section["last"])
        changed = F.filter(numbers, lambda n: ~F.array_contains(old["paragraphs"], F.get(new["paragraphs"], n - 1)))
        return F.when(F.array_contains(known, section["hash"]), F.array().cast("array<int>")).otherwise(changed)

    return F.when(old["root"] == new["root"], F.array().cast("array<int>")).otherwise(F.flatten(F.transform(new["sections"], inside)))


def splice_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text as it is and with its later half replaced by the start of the next document.

    Documents are in descending order of ``doc_id``, null last; the first
    follows the last. The last floor(n/2) of n characters give way to as many of
    the next text, or to all it has. Columns: ``doc_id, n_chars, edited``, the
    trees ``tree`` and ``edited_tree``, and ``next_leaves``. A null text counts
    as empty. Rows that agree in id and text are one document and get the same
    result.
    """
    key = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sizes = rows.select(*key, F.length("text").alias("n_chars")).groupBy(*key).agg(F.max("n_chars").alias("n_chars"), F.count("*").alias("copies"))
    linked = with_next(sizes, [F.col("doc_id").desc_nulls_last(), F.col("text_hash")], key)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    # A document gives the start of its text to the one before it.
    before = linked.select(F.col("next.doc_id").alias("_id"), F.col("next.text_hash").alias("_hash"), F.struct(*key).alias("taker"), half.alias("wanted"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    rows = with_tree(rows.join(before.hint("shuffle_hash"), same), "text", "tree")
    length = F.length("text")
    kept = F.substring("text", F.lit(1), length - F.floor(length / 2).cast("int"))
    own = F.struct(*key, F.struct(kept.alias("text"), length.alias("n_chars"), "tree.root", "tree.leaves").alias("own"), F.lit(None).alias("given"))
    given = F.struct(F.substring("text", F.lit(1), F.col("wanted")).alias("text"), F.col("tree.leaves").alias("leaves"))
    given = F.struct(F.col("taker.doc_id").alias("doc_id"), F.col("taker.text_hash").alias("text_hash"), F.lit(None).alias("own"), given.alias("given"))
    halves = rows.select(F.inline(F.array(own, given))).groupBy(*key).agg(
        F.first("own", True).alias("own"), F.first("given", True).alias("given"), F.count("own").cast("int").alias("copies")
    )
    edited = F.concat("own.text", "given.text").alias("edited")
    halves = halves.select("doc_id", "own", edited, F.col("given.leaves").alias("next_leaves"), F.explode(F.array_repeat("doc_id", F.col("copies"))))
    return with_tree(halves.drop("col"), "edited", "edited_tree")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness to each other and to the next document's."""
    found = splice_with_next(read_table(spark, root, "documents"))
    leaves = F.col("own.leaves")
    return found.select(
        "doc_id",
        F.col("own.n_chars").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own.root"), leaves).alias("fingerprint"),
        as_text(F.col("edited_tree.root"), F.col("edited_tree.leaves")).alias("edited_fingerprint"),
        likeness(leaves, F.col("edited_tree.leaves")).alias("near_edited"),
        likeness(leaves, F.col("next_leaves")).alias("near_next"),
    )
