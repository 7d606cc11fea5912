"""Near-duplicate vectors by cosine, found with binary codes of randomly rotated vectors.

Vectors that share the sides of enough random planes meet in a bucket; several
sets of planes make it unlikely that a close pair never meets. More vectors take
more planes, and more planes take more sets. In a bucket, a
pair's cosine is first estimated from one vector's rotated signs and the other's
coarsely rounded values. The signs come with a stored correction factor, which
makes the estimate unbiased and gives its error bound. Only pairs that may reach
the threshold within that bound are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.llm.components import components
from quillstock.session import materialize
from quillstock.sources.tables import read_table

MIN_COSINE = 0.9
MIN_RECALL = 0.95
"""The share of pairs just at the threshold that meet in a bucket; closer ones meet more often."""
MIN_TABLES = 8
BUCKET_ROWS = 256
"""Rows that a bucket holds on average; the number of planes follows from it and the number of vectors."""
BLOCK_ROWS = 1024
"""Larger buckets are compared in pairs of blocks of so many vectors."""
ERROR_WIDTHS = 4.0
"""Standard errors that an estimate may be off; 4 lose fewer than one pair in ten thousand."""
QUERY_BITS = 4


def partition(count: int, least: float, recall: float) -> tuple[int, int]:
    """The number of planes for so many vectors, and of sets of planes to find pairs of cosine ``least`` with."""
    if least <= 0:
        return 0, 1  # planes would part such pairs more often than others
    planes = max(1, round(math.log2(max(1, count) / BUCKET_ROWS)))
    meet = (1 - math.acos(min(1.0, least)) / math.pi) ** planes
    return planes, MIN_TABLES if meet == 1 else max(MIN_TABLES, math.ceil(math.log(1 - recall) / math.log1p(-meet)))


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """Binary codes of unit vectors, which estimate their cosine with other vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.size = -(-vectors.shape[1] // 64) * 64
        rotated = np.pad(vectors, ((0, 0), (0, self.size - vectors.shape[1]))) @ rotation(self.size)
        self.signs = self._packed(rotated > 0)
        #: The cosine of each vector with its own code, by which estimates are divided.
        self.factor = np.abs(rotated).sum(axis=1) / math.sqrt(self.size)
        self.low = rotated.min(axis=1)
        self.step = np.maximum((rotated.max(axis=1) - self.low) / ((1 << QUERY_BITS) - 1), 1e-12)
        levels = np.rint((rotated - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.levels = [self._packed(levels >> bit & 1 == 1) for bit in range(QUERY_BITS)]
        self.total = levels.sum(axis=1)
        self.ones = np.bitwise_count(self.signs).sum(axis=1)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1).view(np.uint64)

    def may_reach(self, least: float, other: Codes) -> np.ndarray:
        """Which pairs of these vectors (rows) and the other's (columns) may have a cosine of ``least`` or more."""
        shared = np.zeros((len(self.signs), len(other.signs)))
        for bit, plane in enumerate(other.levels):
            for word in range(self.signs.shape[1]):
                shared += np.bitwise_count(self.signs[:, word, None] & plane[None, :, word]) * float(1 << bit)
        # Twice the sum of the values at the code's ones, less the sum of all.
        product = other.low * (2.0 * self.ones[:, None] - self.size) + other.step * (2 * shared - other.total)
        estimate = product / math.sqrt(self.size) / self.factor[:, None]
        error = np.sqrt(np.maximum(0, 1 - self.factor**2)) / self.factor / math.sqrt(self.size - 1)
        rounding = other.step / 2  # its error averages out over the dimensions
        return estimate + ERROR_WIDTHS * (error[:, None] + rounding / self.factor[:, None]) >= least


def linked_pairs(a: dict[str, np.ndarray], b: dict[str, np.ndarray], table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that are linked and share no bucket of an earlier table; each pair once."""
    codes = Codes(a["vectors"])
    if a is b:
        near = codes.may_reach(least, codes)
        near = np.triu(near | near.T, 1)
    else:
        near = codes.may_reach(least, Codes(b["vectors"]))
    i, j = np.nonzero(near)
    linked = []
    for at in range(0, len(i), 65536):
        x, y = i[at : at + 65536], j[at : at + 65536]
        met = (a["buckets"][x, :table] == b["buckets"][y, :table]).any(axis=1)
        linked.append(~met & (np.einsum("ij,ij->i", a["vectors"][x], b["vectors"][y]) >= least))
    linked = np.concatenate([*linked, np.empty(0, bool)])
    return i[linked], j[linked]


def _spanning(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of the ids, the lowest that it reaches by the links between rows ``i`` and ``j``."""
    label = ids.copy()
    while True:
        lower = label.copy()
        np.minimum.at(lower, i, label[j])
        np.minimum.at(lower, j, label[i])
        if (lower == label).all():
            return label
        label = lower


def _rows(group: pa.Table) -> dict[str, np.ndarray]:
    def matrix(name: str) -> np.ndarray:
        return group.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(group.num_rows, -1)

    vectors = matrix("embedding").astype(np.float64)
    return {
        "ids": group.column("rep").to_numpy(), "copies": group.column("copies").to_numpy(),
        "vectors": vectors / np.linalg.norm(vectors, axis=1, keepdims=True), "buckets": matrix("buckets"),
    }


def _usable() -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, least: float = MIN_COSINE, recall: float = MIN_RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Vectors are linked if their cosine is at least ``least``. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` that links reach, and ``kept`` marks the one vector of a component
    that has it. Vectors that are null, zero or hold null or non-finite values,
    and those with a null id, have no links. Vectors of different lengths are
    never linked. Equal vectors are compared once.

    No pair below the threshold is linked. However many vectors there are, a pair
    just at the threshold is found with a probability of at least ``recall``
    (below 1), and a closer one with a higher one.
    """
    hashes = [F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("check")]
    rows = vectors.select("vec_id", *hashes, (_usable() & F.col("vec_id").isNotNull()).alias("usable"), "embedding")
    distinct = rows.where("usable").groupBy("hash", "check").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = materialize(distinct, "vectors")
    planes, tables = partition(distinct.count(), least, recall)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().to_numpy()
            values, starts = column.flatten().to_numpy(), np.cumsum(sizes) - sizes
            buckets = np.zeros((len(sizes), tables), np.int64)
            for size in np.unique(sizes):
                of = np.flatnonzero(sizes == size)
                normals = np.random.default_rng(23).standard_normal((size, tables * planes))
                sides = values[starts[of, None] + np.arange(size)].astype(np.float64) @ normals > 0
                buckets[of] = sides.reshape(len(of), tables, planes) @ (1 << np.arange(planes))
            lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), pa.array(buckets.ravel()))
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "buckets"])

    dealt = distinct.select("rep", "copies", "embedding")
    dealt = dealt.mapInArrow(deal, dealt.select("*", F.array(F.lit(0).cast("bigint")).alias("buckets")).schema)
    dealt = materialize(dealt, "vector-buckets").select("*", F.size("embedding").alias("length"), F.posexplode("buckets").alias("t", "bucket"))
    where = ["t", "bucket", "length"]
    blocks = dealt.groupBy(*where).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1")
    blocks = materialize(blocks, "vector-blocks")
    own = F.pmod(F.xxhash64("rep"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = dealt.join(blocks, where, "left").withColumn("block", own)
    others = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = dealt.withColumn("other", others).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def link(group: pa.Table) -> pa.Table:
        table, low, high = (group.column(name)[0].as_py() for name in ("t", "low", "high"))
        block = group.column("block").to_numpy()
        a = _rows(group.filter(pa.array(block == low)))
        b = a if low == high else _rows(group.filter(pa.array(block == high)))
        if not len(a["ids"]) or not len(b["ids"]):
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "lowest": pa.array([], pa.int64())})
        i, j = linked_pairs(a, b, table, least)
        shift = 0 if a is b else len(a["ids"])
        ids = a["ids"] if a is b else np.concatenate([a["ids"], b["ids"]])
        links = np.bincount(i, b["copies"][j], len(ids)) + np.bincount(j + shift, a["copies"][i], len(ids))
        lowest, some = _spanning(ids, i, j + shift), links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "lowest": lowest[some]})

    found = dealt.groupBy(*where, "low", "high").applyInArrow(link, "id bigint, links bigint, lowest bigint")
    found = materialize(found, "vector-links")
    counts = found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    reached = components(found.select("id", "lowest"))
    classes = distinct.select("hash", "check", "rep", "copies").join(counts, "rep", "left").join(reached, F.col("rep") == F.col("node"), "left")
    classes = classes.select(
        F.col("hash").alias("_hash"), F.col("check").alias("_check"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "rep").alias("component"),
    )
    classes = materialize(classes, "vector-classes")
    same = F.col("usable") & (F.col("hash") == F.col("_hash")) & (F.col("check") == F.col("_check"))
    component = F.coalesce("component", "vec_id")
    return rows.drop("embedding").join(classes, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near duplicates and the one that stands for them."""
    return near_duplicates(read_table(spark, root, "embeddings"))
