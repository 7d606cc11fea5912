"""Ranked search for the documents that match the terms of given items best.

The index keeps, for each document, how often it holds each term that is asked
for. It is sorted by the documents' normaliser, a measure of their length, which
cuts it into strata. Within a stratum a score depends on counts alone, so what a
count adds to it, its impact, is worked out once. The highest counts of a stratum
bound its documents' scores. Strata are visited from the highest bound on, until
none can hold a better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstock.llm.encoder import in_parts
from quillstock.llm.terms import LETTERS_AND_DIGITS, spans, split_terms
from quillstock.session import materialize
from quillstock.sources.tables import read_table

BEST = 10
CHARS_AT_ONCE = 1 << 22
"""Characters of items that are searched for in one pass over the documents."""
STRATA_AT_FIRST = 4


def _index(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id, n, terms, counts`` of all documents with terms: how many, and how often each of ``vocabulary`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            text, term, distinct = split_terms(batch.column("text"), LETTERS_AND_DIGITS)
            wanted = pc.fill_null(pc.index_in(distinct, vocabulary), -1).to_numpy()[term].astype(np.int64)
            found, counts = np.unique((text * len(vocabulary) + wanted)[wanted >= 0], return_counts=True)
            ends = np.searchsorted(found, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                     for values in (found % max(1, len(vocabulary)), counts)]
            sizes = pa.array(np.bincount(text, minlength=batch.num_rows))
            yield pa.record_batch([batch.column("doc_id"), sizes, *lists], ["doc_id", "n", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n long, terms array<int>, counts array<int>")
    return materialize(rows.where("n > 0"), "search-index")


class _Strata:
    """Part of the index: documents, and postings by term, stratum and count."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int) -> None:
        m, stratum = np.unique(batch.column("m").to_numpy(), return_inverse=True)
        lists = batch.column("terms")
        doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
        term = lists.flatten().to_numpy().astype(np.int64)
        count = batch.column("counts").flatten().to_numpy().astype(np.int64)
        key = term * len(m) + stratum[doc]
        order = np.lexsort((count, key))
        self.doc, key, count = doc[order], key[order], count[order]
        # One impact for each count of a term in a stratum.
        runs = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(count, prepend=-1) != 0))
        impact = 1_000_000_000 * count[runs] // (1000 * count[runs] + 8 * m[key[runs] % len(m)])
        self.impact = np.repeat(impact, np.diff(np.append(runs, len(key))))
        #: A group holds a term's postings in a stratum; its last posting has the highest impact.
        self.start = np.flatnonzero(np.diff(key, prepend=-1))
        self.size = np.diff(np.append(self.start, len(key)))
        self.highest = self.impact[self.start + self.size - 1]
        self.stratum = key[self.start] % len(m)
        self.of_term = np.searchsorted(key[self.start] // len(m), np.arange(n_terms + 1))
        self.n_docs, self.n_strata = batch.num_rows, len(m)

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> np.ndarray:
        """Scores of all documents, right for those that belong to the ``k`` best and reach ``least``."""
        scores = np.zeros(self.n_docs, np.int64)
        n_groups = self.of_term[terms + 1] - self.of_term[terms]
        groups, weight = spans(self.of_term[terms], n_groups), np.repeat(weights, n_groups)
        bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(bounds, self.stratum[groups], weight * self.highest[groups])
        order = np.argsort(-bounds, kind="stable")
        at, step = 0, STRATA_AT_FIRST
        while at < len(order) and bounds[order[at]] >= least:
            visited = np.zeros(self.n_strata, bool)
            visited[order[at : at + step]] = True
            chosen = visited[self.stratum[groups]]
            postings = spans(self.start[groups[chosen]], self.size[groups[chosen]])
            np.add.at(scores, self.doc[postings], np.repeat(weight[chosen], self.size[groups[chosen]]) * self.impact[postings])
            if self.n_docs >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            at, step = at + step, 2 * step
        return scores


def _search(docs: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    """The best documents of a block of items, with their ranks; none if there is nothing to find."""
    item, term, vocabulary = split_terms(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
    index = _index(docs, vocabulary)
    n_docs, n_all = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs or not len(term):
        return None
    found = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.zeros(len(vocabulary), np.int64)
    for row in found:
        weight[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    asked = []
    for i in range(len(items)):
        terms, times = np.unique(term[item == i], return_counts=True)
        asked.append((terms, weight[terms] * times))
    ids = items["item_id"].combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [np.ones(k, np.int64) for _ in asked]  # the best scores so far, at least 1
        for batch in batches:
            strata = _Strata(batch, len(vocabulary))
            place = np.empty(batch.num_rows, np.int64)
            place[pc.sort_indices(batch.column("doc_id"), null_placement="at_start").to_numpy()] = np.arange(batch.num_rows)
            for i, (terms, weights) in enumerate(asked):
                scores = strata.best(terms, weights, int(tops[i][0]), k)
                docs = np.flatnonzero(scores >= tops[i][0])
                docs = docs[np.lexsort((place[docs], -scores[docs]))][:k]
                if len(docs):
                    tops[i] = np.sort(np.concatenate((tops[i], scores[docs])))[-k:]
                    columns = [pa.array(np.full(len(docs), i)), batch.column("doc_id").take(pa.array(docs)), pa.array(scores[docs])]
                    yield pa.record_batch(columns, ["item", "doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    m = F.expr(f"25 + (75 * n * {n_docs}L) div {n_all}L")
    strata = index.withColumn("m", m).repartitionByRange("m", "doc_id").sortWithinPartitions("m")
    best = strata.mapInArrow(run, f"item long, doc_id {id_type}, score long")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(pa.table({"item": np.arange(len(items)), "item_id": ids}))
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents, equal scores by ``doc_id``, null first.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. A term adds its weight times its impact for each time that the
    item has it; rare terms weigh more. Documents with a score of 0 are left out.
    Null texts have no terms. Each row of ``items`` is searched for by itself,
    and repeated documents all count. Items go to the tasks in blocks of some
    million characters, each of which takes a pass over the documents.
    """
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // CHARS_AT_ONCE
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search(docs, items.where(block == b).select("item_id", "text").toArrow(), k) for b in range(blocks)]
    found = [rows for rows in found if rows is not None]
    if found:
        return reduce(DataFrame.unionByName, found)
    return items.select("item_id", F.lit(1).alias("rank")).limit(0).join(docs.select("doc_id").limit(0)).withColumn("score", F.lit(0).cast("long"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
