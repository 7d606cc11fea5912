"""Pack documents' token ids into sequences of a fixed length, nearly without padding.

Documents longer than a sequence fill whole ones first. The rest is dealt to
windows by Karmarkar-Karp differencing: of all partial deals, the two that are
least balanced are merged, the fullest windows of one with the emptiest of the
other, until one deal is left. Its windows are nearly equal, so few documents
have to be cut where a window exceeds its capacity.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.llm import encoder
from quillstock.llm.bpe import vocabulary_path
from quillstock.sources.tables import read_table

CAPACITY = 2048
END_ID = 1

Piece = tuple[int, int, int]
"""A document's number, the first of its ids, and how many."""


def balance(sizes: list[int], count: int) -> list[list[int]]:
    """Deal items to ``count`` windows of nearly equal load; the numbers of each window's items."""
    follows = [-1] * len(sizes)
    # A deal has its windows' loads, the fullest first, and the first and last item of each. Empty windows are left out.
    deals = [(-size, i, np.array([[size], [i], [i]])) for i, size in enumerate(sizes)]
    heapq.heapify(deals)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        a, b = heapq.heappop(deals)[2], deals[0][2]
        both = max(0, a.shape[1] + b.shape[1] - count)
        if both:
            full, empty = a[:, a.shape[1] - both :], b[:, b.shape[1] - both :][:, ::-1]
            for last, first in zip(full[2].tolist(), empty[1].tolist(), strict=True):
                follows[last] = first
            joined = np.stack((full[0] + empty[0], full[1], empty[2]))
            merged = np.concatenate((a[:, : a.shape[1] - both], joined, b[:, : b.shape[1] - both]), axis=1)
        else:
            merged = np.concatenate((a, b), axis=1)
        merged = merged[:, np.argsort(-merged[0], kind="stable")]
        lowest = merged[0, -1] if merged.shape[1] == count else 0
        heapq.heapreplace(deals, (int(lowest - merged[0, 0]), number, merged))
    windows = []
    for item in deals[0][2][1].tolist() if deals else []:
        windows.append([])
        while item >= 0:
            windows[-1].append(item)
            item = follows[item]
    return windows


def _fill(pieces: list[Piece], room: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces that fit into ``room``, the last of them cut, and what is left."""
    for i, (doc, start, length) in enumerate(pieces):
        if length >= room:
            rest = [(doc, start + room, length - room)] if length > room else []
            return [*pieces[:i], (doc, start, room)], rest + pieces[i + 1 :]
        room -= length
    return pieces, []


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """Sequences of at most ``capacity`` ids that hold all ids of documents of these lengths.

    There are as many windows as the ids fill. Whatever exceeds a window's
    capacity fills others up; if all are full, more sequences are added. These
    are as long as powers of two, which needs no padding.
    """
    sequences = [[(doc, start, capacity)] for doc, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rest = [(doc, n - n % capacity, n % capacity) for doc, n in enumerate(lengths) if n % capacity]
    total = sum(n for _, _, n in rest)
    over: list[Piece] = []
    filled = []
    if total >= capacity:
        for window in balance([n for _, _, n in rest], total // capacity):
            kept, left = _fill([rest[i] for i in window], capacity)
            filled.append(kept)
            over += left
    else:
        over = rest
    over.reverse()  # pieces are taken from the end

    def take(room: int) -> list[Piece]:
        taken = []
        while room:
            doc, start, length = over.pop()
            if length > room:
                over.append((doc, start + room, length - room))
            taken.append((doc, start, min(length, room)))
            room -= taken[-1][2]
        return taken

    sequences += [window + take(capacity - sum(n for _, _, n in window)) for window in filled]
    left = total % capacity
    return sequences + [take(1 << bit) for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of all packed sequences: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document's ids are those of its whole text, a null text being empty, and
    ``end_id``. ``start`` counts its ids before the piece, ``offset`` those of
    other pieces before it in the sequence. ``ids`` are little-endian unsigned
    32-bit numbers in one binary value. Each task packs documents that lie
    together in the input, some megabytes of text at a time, so nothing is
    shuffled. Repeated rows are documents of their own.
    """
    path = vocabulary or vocabulary_path()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.load(path).encode_with_end
        before = 0
        for batch in encoder.in_parts(batches):
            ids, ends = encode(batch.column("text"), end_id)
            lengths = np.diff(ends, prepend=0)
            sequences = pack_lengths(lengths.tolist(), capacity)
            doc, start, length = np.array([piece for pieces in sequences for piece in pieces], np.int64).T
            sequence = np.repeat(np.arange(len(sequences)), [len(pieces) for pieces in sequences])
            at = np.cumsum(length) - length
            first = np.flatnonzero(np.diff(sequence, prepend=-1))
            begins = (ends - lengths)[doc] + start
            data = [ids[a:b].tobytes() for a, b in zip(begins.tolist(), (begins + length).tolist(), strict=True)]
            number = batch.column("part")[0].as_py() * (1 << 40) + before + sequence
            before += len(sequences)
            columns = [batch.column("doc_id").take(pa.array(doc)), start, length, pa.array(data, pa.binary()),
                       lengths[doc], number, at - at[first][sequence]]
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                  ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, and the checksum of its ids."""
    pieces = pack(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
