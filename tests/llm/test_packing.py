import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quillstock.llm import bpe, packing


def is_power_of_two(n: int) -> bool:
    return n & (n - 1) == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60), st.integers(1, 40))
def test_every_id_lies_in_one_piece_and_nothing_is_padded(lengths, capacity):
    sequences = packing.pack_lengths(lengths, capacity)
    assert all(sum(n for _, _, n in s) == capacity or is_power_of_two(sum(n for _, _, n in s)) for s in sequences)
    assert all(sum(n for _, _, n in s) <= capacity for s in sequences)
    ids = sorted((doc, start + i) for s in sequences for doc, start, n in s for i in range(n))
    assert ids == [(doc, i) for doc, n in enumerate(lengths) for i in range(n)]


def test_windows_are_nearly_equal():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 2048, 900).tolist()
    windows = packing.balance(sizes, 300)
    loads = [sum(sizes[i] for i in window) for window in windows]
    assert sorted(i for window in windows for i in window) == list(range(900))
    assert max(loads) - min(loads) < 0.25 * np.mean(loads)
    assert sum(abs(load - np.mean(loads)) for load in loads) < 0.06 * sum(loads)


@pytest.mark.parametrize("parts", [1, 3])
def test_pieces_give_back_the_ids_of_every_text(spark, parts):
    texts = [None, "", "one word", "one word", "Some, more words. " * 3000, "é ́. 12,5", *[f"text {i} " * (i % 90) for i in range(200)]]
    docs = spark.createDataFrame(
        [(i, text, "clash", 1) for i, text in enumerate(texts)], "doc_id long, text string, ids string, part int"
    ).repartition(parts)
    rows = packing.pack(docs).collect()
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    for doc_id, text in enumerate(texts):
        pieces = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [piece.start for piece in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert {piece.doc_tokens for piece in pieces} == {len(ids)}
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]


def test_query_returns_checksums(spark, data_root):
    rows = packing.packed_documents(spark, data_root)
    assert rows.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    ids = {row.doc_id: row for row in packing.pack(spark.read.parquet(f"{data_root}/documents.parquet")).where("start = 0").collect()}
    for row in rows.where("start = 0").limit(20).collect():
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id].ids)


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
