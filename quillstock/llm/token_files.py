"""Write token ids to compact files and read them back.

Ids are packed by Simple-8b into 64-bit words: the low four bits of a word name
a selector, which says how many ids share the other 60 bits. Small ids so take
few bits; an id that needs more than 30 bits escapes to a word of its own. A
file holds blocks of documents in ascending order of their ids. A block is one
row: its documents, their numbers of ids, the offsets of their first words, and
the words. As every document begins with a new word, a reader can unpack whole
blocks at once or any document alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstock.llm import encoder
from quillstock.llm.bpe import vocabulary_path
from quillstock.session import run_folder
from quillstock.sources.tables import read_table

END_ID = 1
BLOCK_WORDS = 1 << 18
#: Ids in a word, by selector; each gets 60 // count bits.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
FILE_SCHEMA = (
    "part int, first long, doc_ids array<{id_type}>, n_tokens array<long>, word_offsets array<long>, words binary"
)


def pack(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of several documents' ids, and each document's first word (one more for the end).

    ``ids`` holds the documents' ids one after another, ``ends`` where each
    document ends. Each word takes the most ids that fit its bits.
    """
    n = len(ids)
    places = np.arange(n, dtype=np.int32)
    end = np.repeat(ends.astype(np.int32), np.diff(ends, prepend=0))
    values = ids.astype(np.uint64)
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    selector = np.zeros(n, np.int8)
    # If more ids fit fewer bits, fewer ids fit more bits: only places that passed can pass the next selector.
    passed, highest = places, bits
    for s, count in enumerate(COUNTS[1:], 1):
        for ahead in range(COUNTS[s - 1], count):
            later = passed + ahead
            inside = later < end[passed]
            highest = np.maximum(highest, bits[np.minimum(later, n - 1)] * inside)
        fits = highest <= 60 // count
        passed, highest = passed[fits], highest[fits]
        if not len(passed):
            break
        selector[passed] = s
    after = np.minimum(places + np.array(COUNTS)[selector], end).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = after[at]
    first = np.array(starts, np.int64)
    chosen = selector[first]
    words = chosen.astype(np.uint64)
    for s in np.unique(chosen):
        of = np.flatnonzero(chosen == s)
        for i in range(COUNTS[s]):
            at_ids = first[of] + i
            inside = at_ids < end[first[of]]
            shift = np.uint64(4 + i * (60 // COUNTS[s]))
            words[of[inside]] |= values[at_ids[inside]] << shift
    return words, np.searchsorted(first, np.concatenate(([0], ends)))


def unpack(words: np.ndarray, word_offsets: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """All ids of a block, one document after another."""
    selector = (words & np.uint64(15)).astype(np.int64)
    counts = np.array(COUNTS)[selector]
    # A document's last word may have room for more ids than are left.
    before = np.concatenate(([0], np.cumsum(counts)))
    filled = np.flatnonzero(np.diff(word_offsets))
    last = word_offsets[1:][filled] - 1
    counts[last] -= before[word_offsets[1:][filled]] - before[word_offsets[:-1][filled]] - n_tokens[filled]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint32)
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        width = 60 // COUNTS[s]
        mask = np.uint64((1 << width) - 1)
        for i in range(COUNTS[s]):
            inside = of[counts[of] > i]
            ids[starts[inside] + i] = words[inside] >> np.uint64(4 + i * width) & mask
    return ids


def write(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of every whole text, each followed by ``end_id``, to a new ``folder``.

    Documents are dealt to files by ranges of their ids, null ids first; a null
    text is empty. Texts are dealt before they are encoded: finding the ranges
    reads the rows an extra time, which would otherwise encode every text twice.
    """
    path = vocabulary or vocabulary_path()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder.load(path).encode_with_end
        names = ["part", "first", "doc_ids", "n_tokens", "word_offsets", "words"]
        first = 0
        for rows in encoder.in_parts(batches):
            ids, ends = encode_texts(rows.column("text"), end_id)
            counts = np.diff(ends, prepend=0)
            words, offsets = pack(ids, ends)
            cuts = (np.flatnonzero(np.diff(offsets[1:] // BLOCK_WORDS, prepend=0)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, rows.num_rows], strict=True):
                if a == b:
                    continue
                doc_ids = rows.column("doc_id").slice(a, b - a)
                block = [
                    rows.column("part").slice(0, 1), pa.array([first], pa.int64()),
                    pa.array([doc_ids.to_pylist()], pa.list_(doc_ids.type)),
                    pa.array([counts[a:b]], pa.list_(pa.int64())),
                    pa.array([offsets[a : b + 1] - offsets[a]], pa.list_(pa.int64())),
                    pa.array([words[offsets[a] : offsets[b]].tobytes()], pa.binary()),
                ]
                first += int(counts[a:b].sum())
                yield pa.record_batch(block, names)

    dealt = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = dealt.withColumn("part", F.spark_partition_id()).mapInArrow(encode, FILE_SCHEMA.format(id_type=id_type))
    blocks.write.option("compression", "none").parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files, by vectorised unpacking of whole blocks.

    ``start`` counts the ids of all documents before it. ``ids`` are
    little-endian unsigned 32-bit numbers in one binary value.
    """
    blocks = spark.read.parquet(folder)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                counts = np.array(block["n_tokens"], np.int64)
                ids = unpack(np.frombuffer(block["words"], "<u8"), np.array(block["word_offsets"]), counts)
                ends = np.cumsum(counts)
                data = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - counts, ends, strict=True)]
                columns = {
                    "part": [block["part"]] * len(counts), "doc_id": block["doc_ids"],
                    "start": ends - counts + block["first"], "n_tokens": counts, "ids": data,
                }
                yield pa.record_batch(columns, pa.schema([
                    ("part", pa.int32()), ("doc_id", batch.schema.field("doc_ids").type.value_type),
                    ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()),
                ]))

    docs = blocks.mapInArrow(run, f"part int, doc_id {id_type}, start bigint, n_tokens bigint, ids binary")
    # One row for each file, and no more files than shuffle partitions: small enough to send to every task,
    # which spares a shuffle of all ids.
    in_file = F.max(F.col("first") + F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("part").agg(in_file.alias("size"))
    files = files.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(files), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids stand in the token files, how many there are, and their checksum."""
    folder = f"{run_folder(spark, 'token-files')}/tokens"
    write(read_table(spark, root, "documents"), folder)
    return read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
