import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quillstock.llm import bpe, token_files

# Made-up texts with signs, accents, special tokens and separators in odd places.
ODD = [
    None, "", "  ", "İstanbul ΣΑΣ’s it's 12,5 a\x1cb. c", "x<|endoftext|>y <|startoftext|>. z", "é ́. 中文字, 😀😀. don't stop...\nSo?!. Yes_, no",
    "a" * 3000, "''''s'll.", "end.\nnext, and. é, x̂. y", "5. 6, 7. 8", "w. ", "hello, hello. hello",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    names = [token.replace("</w>", "") for token in library().get_vocab() if token.isascii()]
    return [*ODD, *["".join(rng.choice([*names[:3000], " ", ". ", ", ", "É", "."]) for _ in range(rng.randint(1, 60))) for _ in range(400)]]


def library() -> Tokenizer:
    return Tokenizer.from_file(bpe.vocabulary_path())


def test_encodes_and_decodes_as_the_library_does(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    found = {row.doc_id: row for row in bpe.decode(bpe.encode(docs)).collect()}
    tokenizer = library()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_files_give_back_what_was_written(spark, texts, tmp_path):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(5)
    token_files.write(docs, str(tmp_path / "tokens"))
    start = 0
    tokenizer = library()
    found = sorted(token_files.read(spark, str(tmp_path / "tokens")).collect())
    assert len(found) == len(texts)
    for row, text in zip(found, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_packing_of_any_numbers():
    rng = np.random.default_rng(1)
    for _ in range(200):
        counts = rng.integers(0, 80, rng.integers(1, 6))
        ids = (rng.integers(0, 2**32, counts.sum(), dtype=np.uint64) >> rng.integers(0, 32, counts.sum()).astype(np.uint64)).astype("<u4")
        words, offsets = token_files.pack(ids, np.cumsum(counts))
        assert (token_files.unpack(words, offsets, counts) == ids).all()


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs).count() == 0
    token_files.write(docs, str(tmp_path / "tokens"))
    assert token_files.read(spark, str(tmp_path / "tokens")).count() == 0


def test_offsets_gather_bytes():
    table, offsets = np.frombuffer(b"abbccc", np.uint8), np.array([0, 1, 3, 6])
    assert bpe.gather(table, offsets, np.array([2, 0, 1])).tobytes() == b"cccabb"
