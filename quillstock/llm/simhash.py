"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes the majority of every bit over the hashes
of its word shingles. Documents whose fingerprints differ in a few bits are
near duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.llm.components import components
from quillstock.session import materialize
from quillstock.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
LARGE_BLOCK = 1024
"""Fingerprints that one task compares with each other; a block with more of them is split further."""

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased. A text with fewer words than a shingle counts as one
    shingle; a null text or one without words has fingerprint 0.
    """
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in spans), np.uint64, len(words) - n + 1)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``docs``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def narrower(mask: int, parts: int) -> list[int]:
    """``mask`` with one more of ``parts`` blocks of its free bits added, for each block."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(1 << int(bit) for bit in block) for block in np.array_split(free, parts) if len(block)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(members: Iterable[int], max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the given fingerprints as all pairs within ``max_distance`` bits would: at most one for each."""
    values = np.array(sorted(members), np.int64)
    bits = values.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_distance
    label = np.arange(len(values))
    if near.sum() == len(values):
        return
    while True:
        lower = np.where(near, label[None, :], len(values)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    for i in np.flatnonzero(label != np.arange(len(values))):
        yield int(values[i]), int(values[label[i]])


def linked(found: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints (one column) that differ in at most ``max_distance`` bits.

    The 64 bits are split into one block more than may differ, so a close pair
    shares a block. Fingerprints are compared where they share one. A block
    value that too many of them share is split in the same way by its other
    bits, again and again; once ten bits are left, at most 1024 distinct
    fingerprints can share all others. So no pair is missed and no task
    compares more than that. The links connect the same fingerprints as all
    close pairs do, but are no more than one for each member of a block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for members in batch.column("members").to_pylist() for link in near_links(members, max_distance)]
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    spark = found.sparkSession
    rows = found.toDF("fingerprint").withColumn("mask", F.lit(0).cast("bigint"))
    masks, links = [0], None
    while masks:
        next_masks = {_signed(mask): [_signed(m) for m in narrower(mask, max_distance + 1)] for mask in masks}
        steps = spark.createDataFrame(list(next_masks.items()), "mask bigint, into array<bigint>")
        masks = sorted({m % (1 << BITS) for into in next_masks.values() for m in into})
        rows = rows.join(F.broadcast(steps), "mask").select("fingerprint", F.explode("into").alias("mask"))
        rows = rows.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask")))
        rows = materialize(rows.distinct() if links is not None else rows, "simhash-blocks")
        sizes = rows.groupBy("mask", "block").count().where("count > 1")
        sizes = materialize(sizes, "simhash-sizes")
        shared = rows.join(sizes, ["mask", "block"])
        groups = shared.where(F.col("count") <= LARGE_BLOCK).groupBy("mask", "block").agg(F.collect_list("fingerprint").alias("members"))
        here = groups.select("members").mapInArrow(run, "a bigint, b bigint")
        links = here if links is None else links.unionByName(here)
        rows = shared.where(F.col("count") > LARGE_BLOCK).select("fingerprint", "mask")
        if sizes.where(F.col("count") > LARGE_BLOCK).isEmpty():
            return links
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached by links
    between fingerprints at most ``max_distance`` bits apart. Documents without
    words have fingerprint 0 and link like any others; a null ``doc_id`` gets
    the smallest id of its component, null if there is none. Copies share a
    fingerprint, so only distinct fingerprints are compared.
    """
    rows = materialize(fingerprints(docs, shingle_words), "simhash")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    found = components(linked(distinct.select("fingerprint"), max_distance))
    named = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(named.join(lowest, "component").select("fingerprint", "component_id"), "simhash-named")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows with a null id stay, as nothing tells them apart.
    """
    dropped = near_duplicates(docs, shingle_words, max_distance).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
