"""Remove passages that also occur earlier in the corpus, byte for byte.

Every window of 100 bytes has an anchor: the lowest hash among its stretches of
32 bytes. Equal windows have equal anchors, so neighbouring windows with one
anchor travel as a run, and a run whose anchor occurs nowhere else has no
copies. Of equal runs only the first can hold a first occurrence. Where an
anchor has several different runs, their bytes are brought together and their
suffixes are ordered by prefixes of doubling length, up to the length of a
window, which tells equal windows apart from others without any hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.session import materialize
from quillstock.sources.tables import read_table

LENGTH = 100
GRAM = 32
SPAN = LENGTH - GRAM + 1
"""Stretches of ``GRAM`` bytes in a window."""
BUFFER = 1 << 19
GROUP_RUNS = 4096
"""Runs whose suffixes are ordered together."""
CROWDED = 50_000
"""Different runs of one anchor beyond which their windows are compared one by one, in many tasks."""

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_BASE = 0xD1342543DE82EF95
_PLACE = ["doc_id", "version"]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes that start at each place."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    found = np.zeros(len(data) - GRAM + 1, np.uint64)
    for i, factor in enumerate(_FACTORS):
        found ^= words[8 * i : 8 * i + len(found)] * factor
        found *= _FACTORS[0]
        found ^= found >> np.uint64(29)
    return found


def lowest_in_window(values: np.ndarray) -> np.ndarray:
    """The lowest of the ``SPAN`` values from each place on."""
    width = 1
    while 2 * width <= SPAN:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (SPAN - width)], values[SPAN - width :])


def runs(data: np.ndarray, ends: np.ndarray, contents: bool = True) -> dict[str, np.ndarray]:
    """The runs of windows with one anchor in several texts that follow one another in ``data``.

    ``text`` is the number of a run's text, ``start`` its place there, ``windows``
    their number, ``anchor`` and ``content`` hashes, and ``inner`` tells whether
    the anchor occurs in it more than once, so that it may repeat itself.
    Without ``contents``, that hash is 0.
    """
    names = ("text", "start", "windows", "anchor", "content", "inner")
    if len(data) < LENGTH:
        return {name: np.empty(0, np.int64) for name in names}
    starts = np.concatenate(([0], ends[:-1]))
    grams = gram_hashes(data)
    lowest = lowest_in_window(grams)
    fits = np.zeros(len(data) + 1, np.int8)
    long = ends - starts >= LENGTH
    np.add.at(fits, starts[long], 1)
    np.add.at(fits, ends[long] - LENGTH + 1, -1)
    fits = np.cumsum(fits[: len(lowest)], dtype=np.int8) > 0
    new = np.concatenate(([True], lowest[1:] != lowest[:-1]))
    new[starts[long]] = True
    new[1:] |= fits[1:] != fits[:-1]
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(lowest)])) - 1
    first, last = first[fits[first]], last[fits[first]]
    anchor = lowest[first]
    span = np.arange(SPAN)
    inner = np.zeros(len(first), bool)
    for at in range(0, len(first), 8192):
        a, b, value = first[at : at + 8192, None] + span, last[at : at + 8192, None] + span, anchor[at : at + 8192, None]
        a_is, b_is = grams[a] == value, grams[b] == value
        same = a[:, 0] + a_is.argmax(axis=1) == b[:, 0] + b_is.argmax(axis=1)
        inner[at : at + 8192] = (a_is.sum(axis=1) > 1) | (b_is.sum(axis=1) > 1) | ~same
    text = np.searchsorted(ends, first, "right")
    content = np.zeros(len(first), np.uint64)
    if contents:
        powers, inverse = _powers(1 << int(len(data)).bit_length())
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams * powers[: len(grams)])))
        content = (sums[last + SPAN] - sums[first]) * inverse[first]
    values = (text, first - starts[text], last - first + 1, anchor.view(np.int64), content.view(np.int64), inner)
    return dict(zip(names, values, strict=True))


def first_windows(data: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Those of the windows (by their places in ``data``) that no earlier one of them equals."""
    padded = np.concatenate((data, np.zeros(LENGTH, np.uint8)))
    rank = np.ndarray((len(data),), ">u8", padded, strides=(1,)).astype(np.uint64)
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    length = 8
    while 2 * length <= LENGTH:
        after = np.concatenate((rank[length:], np.zeros(length, np.int64)))
        rank = np.unique(rank << 32 | after, return_inverse=True)[1].astype(np.int64)
        length *= 2
    both = rank[windows] << 32 | rank[windows + LENGTH - length]
    return windows[np.sort(np.unique(both, return_index=True)[1])]


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text`` as compressed bytes; ``version`` tells apart texts that share an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            data = pa.array([pack((text or "").encode("utf-8", "surrogatepass")) for text in batch.column("text").to_pylist()], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("version"), data], ["doc_id", "version", "packed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _versions(docs).mapInArrow(run, f"doc_id {id_type}, version int, packed binary")


def _versions(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.hash("text").alias("version"), "text")


def _runs(docs: DataFrame, contents: bool = True) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode("utf-8", "surrogatepass") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(text) for text in texts])
            cuts = np.flatnonzero(np.diff(ends // BUFFER, prepend=0))
            for a, b in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                if a == b:
                    continue
                found = runs(np.frombuffer(b"".join(texts[a:b]), np.uint8), np.cumsum([len(text) for text in texts[a:b]]), contents)
                text = pa.array(found.pop("text") + a)
                columns = {name: batch.column(name).take(text) for name in _PLACE}
                kinds = {"start": pa.int32(), "windows": pa.int32(), "anchor": pa.int64(), "content": pa.int64(), "inner": pa.bool_()}
                columns |= {name: pa.array(found[name]).cast(kind) for name, kind in kinds.items()}
                yield pa.record_batch(list(columns.values()), list(columns))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _versions(docs).mapInArrow(run, f"doc_id {id_type}, version int, start int, windows int, anchor bigint, content bigint, inner boolean")


def _first_in_mixed(texts: DataFrame, mixed: DataFrame) -> DataFrame:
    """``doc_id, version, at`` of windows of the ``mixed`` runs that equal no earlier one."""
    id_type = mixed.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        names = ["doc_id", "version", "start", "anchor", "crowd", "data"]
        for batch in batches:
            for i in range(batch.num_rows):
                text = unpack(batch.column("packed")[i].as_py())
                of = batch.column("runs")[i].as_py()
                data = [text[r["start"] : r["start"] + r["windows"] + LENGTH - 1] for r in of]
                place = [pa.repeat(batch.column(name)[i], len(of)) for name in _PLACE]
                columns = [pa.array([r[name] for r in of], kind) for name, kind in (("start", pa.int32()), ("anchor", pa.int64()), ("crowd", pa.int64()))]
                yield pa.record_batch([*place, *columns, pa.array(data, pa.binary())], names)

    by_text = mixed.groupBy(*_PLACE).agg(F.collect_list(F.struct("start", "windows", "anchor", "crowd")).alias("runs"))
    pieces = _join(texts, by_text).mapInArrow(cut, f"doc_id {id_type}, version int, start int, anchor bigint, crowd bigint, data binary")
    pieces = materialize(pieces, "passages")

    def order(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in (*_PLACE, "start")])
        nulls = pa.compute.is_null(group.column("doc_id"))
        group = pa.concat_tables([group.filter(nulls), group.filter(pa.compute.invert(nulls))])
        data = group.column("data").to_pylist()
        ends = np.cumsum([len(piece) for piece in data])
        counts = np.array([len(piece) - LENGTH + 1 for piece in data])
        starts = ends - counts - LENGTH + 1
        windows = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found = first_windows(np.frombuffer(b"".join(data), np.uint8), windows)
        piece = np.searchsorted(ends, found, "right")
        at = group.column("start").to_numpy()[piece] + found - starts[piece]
        return pa.table({**{name: group.column(name).take(pa.array(piece)) for name in _PLACE}, "at": pa.array(at, pa.int32())})

    crowded = F.col("crowd") > CROWDED
    groups = max(1, pieces.count() // GROUP_RUNS)
    found = pieces.where(~crowded).groupBy(F.pmod("anchor", F.lit(groups)).alias("_group")).applyInArrow(order, f"doc_id {id_type}, version int, at int")
    single = pieces.where(crowded).select(*_PLACE, "start", "data", F.explode(F.sequence(F.lit(0), F.length("data") - LENGTH)).alias("i"))
    place = F.struct(*_PLACE, (F.col("start") + F.col("i")).alias("at"))
    single = single.groupBy(F.substring("data", F.col("i") + 1, F.lit(LENGTH)).alias("window")).agg(F.min(place).alias("first"))
    return found.unionByName(single.select("first.*"))


def _join(texts: DataFrame, lists: DataFrame, how: str = "inner") -> DataFrame:
    lists = lists.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return texts.join(lists.hint("shuffle_hash"), same, how).drop("_id", "_version")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, removed`` for every row of ``docs``: its bytes without passages that occur earlier.

    A byte goes if it lies in a window of 100 bytes that also starts earlier: in
    a document with a smaller ``doc_id`` (null first), or before it in the same
    one. ``removed`` lists the start and end of the removed stretches. Texts are
    UTF-8, null ones are empty; windows never cross documents. Rows that agree
    in id and text are one document; different texts with one id are in the
    order of their hashes.
    """
    shared = _runs(docs, contents=False).groupBy("anchor").agg(F.count("*").alias("_n"), F.max("inner").alias("_inner")).where("_n > 1 or _inner").select("anchor")
    found = materialize(_runs(docs).join(shared, "anchor"), "runs")
    distinct = found.groupBy("anchor", "content", "windows").agg(
        F.min(F.struct(*_PLACE, "start")).alias("first"), F.max("inner").alias("inner")
    )
    distinct = materialize(distinct, "runs-distinct")
    crowds = distinct.groupBy("anchor").agg(F.count("*").alias("crowd"), F.max("inner").alias("_inner")).where("crowd > 1 or _inner")
    mixed = distinct.join(crowds, "anchor").select("first.*", "windows", "anchor", "crowd")
    texts = _texts(docs)
    first = _first_in_mixed(texts, mixed)
    # Windows to remove: all of the repeated anchors' runs but first ones, and of mixed runs but their first windows.
    lone = distinct.join(crowds, "anchor", "left_anti").select("first.*")
    lists = (
        found.select(*_PLACE, F.struct("start", "windows").alias("run"), F.lit(None).cast("int").alias("lone"), F.lit(None).cast("int").alias("at"))
        .unionByName(lone.select(*_PLACE, F.lit(None).alias("run"), F.col("start").alias("lone"), F.lit(None).cast("int").alias("at")))
        .unionByName(first.select(*_PLACE, F.lit(None).alias("run"), F.lit(None).cast("int").alias("lone"), "at"))
        .groupBy(*_PLACE)
        .agg(F.collect_list("run").alias("runs"), F.collect_list("lone").alias("lone"), F.collect_list("at").alias("first"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, found_runs, lone_runs, firsts in zip(*(batch.column(c) for c in ("packed", "runs", "lone", "first")), strict=True):
                data = unpack(packed.as_py())
                if not found_runs.is_valid:
                    rows.append((data, len(data), []))
                    continue
                start, count = (found_runs.values.field(i).to_numpy() for i in (0, 1))
                start, of = np.unique(start, return_index=True)
                repeated = ~np.isin(start, lone_runs.values.to_numpy())
                start, count = start[repeated], count[of][repeated]
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                at = np.setdiff1d(at, firsts.values.to_numpy(), assume_unique=True) if len(firsts.values) else at
                gaps = np.flatnonzero(np.diff(at) > LENGTH)
                begins, ends = at[[0, *(gaps + 1)]] if len(at) else at, at[[*gaps, -1]] + LENGTH if len(at) else at
                edges = list(zip(begins.tolist(), ends.tolist(), strict=True))
                kept = b"".join(data[i:j] for i, j in zip([0, *ends], [*begins, len(data)], strict=True))
                rows.append((kept, len(data), edges))
            kept, sizes, spans = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64())))]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "removed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _join(texts, lists, "left").mapInArrow(remove, f"doc_id {id_type}, kept binary, n_bytes bigint, removed array<array<bigint>>")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs earlier in the corpus, and a digest of the rest."""
    found = remove_repeated(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span[1] - span[0])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
