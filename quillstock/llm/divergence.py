"""How far the word choice of the sources of each language lies apart.

Term counts are kept in slices: those of one source for one block of terms.
Sources are put into blocks, too. A cell of the cube (sources, other sources,
terms) gets the slices it needs, copied for every cell that shares them, and
works out partial divergences, which are summed along the axis of terms.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstock.llm.encoder import in_parts
from quillstock.llm.terms import LETTERS, split_terms
from quillstock.session import materialize
from quillstock.sources.tables import read_table

MIN_DOCS = 3
"""A language keeps the terms that so many of its documents hold."""
TERMS_SHOWN = 200
BLOCK_BYTES = 1 << 24
"""Text for each block of terms."""
SOURCES_AT_ONCE = 32
SCALE = 1_000_000_000
SLICE = "lang string, source string, block long, terms string, counts array<int>"


def _share(counts: np.ndarray | int, total: np.ndarray | int, n_terms: int) -> np.ndarray:
    """Smoothed shares of terms, in billionths and one more."""
    return 1 + SCALE * (counts + 1) // (total + n_terms)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values.astype(np.int32)))


def _joined(terms: pa.Array, ends: np.ndarray) -> pa.Array:
    """One text for each list of terms; terms hold no spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), terms), " ")


def _count(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Slices of all documents, several for each source and block, with the number of documents that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            text, term, distinct = split_terms(batch.column("text"), LETTERS)
            groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            names = pc.binary_join_element_wise(batch.column("lang"), batch.column("source"), "\x00").dictionary_encode()
            group = names.indices.to_numpy().astype(np.int64)
            first = np.unique(group, return_index=True)[1]
            block = np.array([zlib.crc32(word) % n_blocks for word in distinct.cast(pa.binary()).to_pylist()], np.int64)
            in_doc, counts = np.unique(text * len(distinct) + term, return_counts=True)
            doc, term = np.divmod(in_doc, max(1, len(distinct)))
            order = np.lexsort((term, block[term], group[doc]))
            key = (group[doc] * n_blocks + block[term])[order]
            term, counts = term[order], counts[order]
            starts = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
            if not len(starts):
                continue
            n_docs = np.diff(np.append(starts, len(key)))
            counts, key, term = np.add.reduceat(counts, starts), key[starts], term[starts]
            ends = np.append(np.flatnonzero(np.diff(key)) + 1, len(key))
            at = groups.take(pa.array(first[key[ends - 1] // n_blocks]))
            columns = [*at.flatten(), pa.array(key[ends - 1] % n_blocks), _joined(distinct.take(pa.array(term)), ends),
                       _lists(counts, ends), _lists(n_docs, ends)]
            yield pa.record_batch(columns, ["lang", "source", "block", "terms", "counts", "docs"])

    return docs.mapInArrow(run, SLICE + ", docs array<int>")


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """A slice's number and a term's place among the distinct terms for every count of the slices, the terms, and the counts."""
    rows = pc.split_pattern(table["terms"].combine_chunks(), " ")
    lists = table["counts"].combine_chunks()
    words = rows.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows).to_numpy())
    return row, words.indices.to_numpy().astype(np.int64), words.dictionary, lists.flatten().to_numpy().astype(np.int64)


def _merge(table: pa.Table) -> pa.Table:
    """One slice for each source of a language's block of terms, with the kept terms alone, and their counts in the language."""
    row, term, distinct, counts = _entries(table)
    n_docs = np.bincount(term, table["docs"].combine_chunks().flatten().to_numpy(), len(distinct))
    sources = table["source"].combine_chunks().dictionary_encode()
    source = sources.indices.to_numpy()[row].astype(np.int64)
    kept = n_docs[term] >= MIN_DOCS
    key, place = np.unique((source * len(distinct) + term)[kept], return_inverse=True)
    counts = counts[kept]
    merged, in_lang = np.zeros(len(key), np.int64), np.zeros(len(distinct), np.int64)
    np.add.at(merged, place, counts)
    np.add.at(in_lang, term[kept], counts)
    source, term = np.divmod(key, len(distinct))
    ends = np.append(np.flatnonzero(np.diff(source)) + 1, len(key)) if len(key) else np.empty(0, np.int64)
    same = {name: pa.array([table[name][0].as_py()] * len(ends), table.schema.field(name).type) for name in ("lang", "block")}
    return pa.table({
        "lang": same["lang"], "source": sources.dictionary.take(pa.array(source[ends - 1])), "block": same["block"],
        "terms": _joined(distinct.take(pa.array(term)), ends), "counts": _lists(merged, ends), "in_lang": _lists(in_lang[term], ends),
        "n_terms": np.full(len(ends), np.count_nonzero(n_docs >= MIN_DOCS)),
    })


def _telling_terms(slices: DataFrame) -> DataFrame:
    """The terms that a source has more often than its language, the best of each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, _, _, counts = _entries(pa.Table.from_batches([batch]))
            words = pc.split_pattern(batch.column("terms"), " ").flatten()
            total, lang_total, n_terms = (batch.column(name).to_numpy()[row] for name in ("total", "lang_total", "lang_terms"))
            p = _share(counts, total, n_terms)
            q = _share(batch.column("in_lang").flatten().to_numpy().astype(np.int64), lang_total, n_terms)
            more = np.flatnonzero(p > q)
            value = (p - q)[more] ** 2 // q[more]
            place = np.empty(len(more), np.int64)
            place[pc.sort_indices(words.take(pa.array(more)).cast(pa.binary())).to_numpy()] = np.arange(len(more))
            order = np.lexsort((place, -value, row[more]))
            starts = np.searchsorted(row[more][order], row[more][order])
            order = order[np.arange(len(order)) - starts < TERMS_SHOWN]
            of = pa.array(row[more][order])
            yield pa.record_batch([batch.column("lang").take(of), batch.column("source").take(of),
                                   words.take(pa.array(more[order])), pa.array(value[order])], ["lang", "source", "item", "value"])

    return slices.mapInArrow(run, "lang string, source string, item string, value long")


def _compare(table: pa.Table) -> pa.Table:
    """Partial divergences of a cell: of each source in one of its two blocks from each in the other, over its terms."""
    row, term, distinct, counts = _entries(table)
    n_terms = int(table["lang_terms"][0].as_py())
    total, side = table["total"].to_numpy(), table["side"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    # The terms that no source of the cell has are alike; one more column stands for them.
    width = max(1, (1 << 22) // len(total))
    unused = max(table["n_terms"].to_pylist()) - int((np.bincount(term, counts, len(distinct)) > 0).sum())
    value = np.zeros((len(total), len(total)), np.int64)
    order = np.argsort(term, kind="stable")
    row, term, counts = row[order], term[order], counts[order]
    for at in range(0, len(distinct) + 1, width):
        here = slice(*np.searchsorted(term, (at, at + width)))
        size = min(width, len(distinct) + 1 - at)
        dense = np.zeros((len(total), size), np.int64)
        dense[row[here], term[here] - at] = counts[here]
        times = np.where(np.bincount(term[here] - at, counts[here], size) > 0, 1, 0)
        if at + size > len(distinct):
            times[-1] = unused
        shares = _share(dense, total[:, None], n_terms)
        for i, p in enumerate(shares):
            value[i] += ((p - shares) ** 2 // shares) @ times
    names = table["source"].combine_chunks()
    a, b = np.nonzero((side[:, None] != side) if low != high else ~np.eye(len(total), dtype=bool))
    lang = pa.array([table["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value[a, b]})


def divergences(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs from others and from the language.

    In part ``pair``, ``item`` is each other source of the language and ``value``
    the divergence from it, over all terms that at least three documents of the
    language hold. In part ``term``, ``item`` is a term that the source has more
    often than its language, at most 200 of them. Ranks go by falling value, then
    by item. Null texts, languages and sources count as empty; repeated rows are
    documents of their own, and sources without terms have even shares.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + size // BLOCK_BYTES
    merged = "lang string, source string, block long, terms string, counts array<int>, in_lang array<int>, n_terms long"
    slices = materialize(_count(docs, n_blocks).groupBy("lang", "block").applyInArrow(_merge, merged), "term-slices")

    in_lang = slices.select("lang", "block", "n_terms").distinct().groupBy("lang").agg(F.sum("n_terms").alias("lang_terms"))
    totals = slices.groupBy("lang", "source").agg(F.sum(F.expr("aggregate(counts, 0L, (a, n) -> a + n)")).alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(in_lang, "lang", "left").fillna(0)
    of_lang = Window.partitionBy("lang")
    number = F.row_number().over(of_lang.orderBy("source")) - 1
    groups = groups.withColumns({
        "lang_total": F.sum("total").over(of_lang), "group": F.floor(number / SOURCES_AT_ONCE),
        "last": F.floor((F.count("*").over(of_lang) - 1) / SOURCES_AT_ONCE),
    })
    groups = materialize(groups, "term-groups")

    terms = _telling_terms(slices.join(groups, ["lang", "source"])).withColumn("part", F.lit("term"))

    # Every source takes part in every block of terms of its language, also without a term there.
    there = slices.select("lang", "block", F.col("n_terms").alias("in_block")).distinct()
    sides = groups.join(there, "lang").join(slices.select("lang", "source", "block", "terms", "counts"), ["lang", "source", "block"], "left")
    sides = sides.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select(
        "lang", F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"), "block",
        F.col("group").alias("side"), "source", "total", "lang_terms", F.col("in_block").alias("n_terms"),
        F.coalesce("terms", F.lit("")).alias("terms"), F.coalesce("counts", F.array(F.lit(0))).alias("counts"),
    )
    pairs = sides.groupBy("lang", "low", "high", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    # A language without kept terms has no block: its sources differ by nothing.
    alone = groups.where("lang_terms = 0").select("lang", "source")
    alone = alone.join(alone.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.unionByName(alone).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = pairs.unionByName(terms).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TERMS_SHOWN))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their choice of words."""
    return divergences(read_table(spark, root, "documents"))
