"""Exact byte-pair encoding in linear time, and decoding, for word-level BPE vocabularies.

The vocabulary is read from a file of the ``tokenizers`` library. Merging pairs
by rank is replaced by a search for the only token sequence in which every
neighbouring pair is compatible: that is, in which merging would never have
joined the two across their border.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstock.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
KNOWN_AT_ONCE = 200_000
"""Encoded words that a process keeps before it starts afresh."""
ROWS_AT_ONCE = 512
WORD_END = "</w>"
LAST = 0x1000
"""Added to the code point of a word's last symbol, which is a symbol of its own in the vocabulary."""


def vocabulary_path() -> str:
    """The vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class _Known(dict):
    """Results of a function by its argument, worked out when first asked for."""

    def __init__(self, work: Callable[[str], Any]) -> None:
        super().__init__()
        self.work = work

    def __missing__(self, key: str) -> Any:
        value = self[key] = self.work(key)
        return value


class WordBpe:
    """Encodes and decodes texts as the ``tokenizers`` library does with the same vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.ids = {self._symbols(token): i for token, i in vocabulary.items()}
        self.text = {i: token for token, i in self.ids.items()}
        #: A token's rank and the two tokens that merge into it; single symbols have none.
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            pair = (vocabulary[a], vocabulary[b])
            token = self.merged[pair] = vocabulary[a + b]
            if token not in self.rank:
                self.rank[token], self.halves[token] = rank, pair
        self.compatible: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}
        self.matcher = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matcher.add_word(token, (i, len(token)))
        self.matcher.make_automaton()
        self.symbol = byte_symbols()
        self.chunks = _Known(self._encode_chunk)
        self.known_words = _Known(self._encode_word)
        names = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in [*vocabulary.items(), *self.special.items()]:
            names[i] = token
        encoded = [f"{name} ".encode() for name in names]
        self.offsets = np.concatenate(([0], np.cumsum([len(name) for name in encoded]))).astype(np.int64)
        self.bytes = np.frombuffer(b"".join(encoded), np.uint8)

    @staticmethod
    def _symbols(token: str) -> str:
        if not token.endswith(WORD_END) or token == WORD_END:
            return token
        token = token.removesuffix(WORD_END)
        return token[:-1] + chr(ord(token[-1]) + LAST)

    def _pair_fits(self, left: int, right: int) -> bool:
        """Whether merging keeps the border between two neighbouring tokens.

        Undoes the merges on both sides of the border, the latest first. The
        border would have gone if, at any point, the two tokens beside it merge
        before the merge that was undone last.
        """
        fits = self.compatible.get((left, right))
        if fits is None:
            fits = self.compatible[left, right] = self._border_stays(left, right)
        return fits

    def _border_stays(self, left: int, right: int) -> bool:
        last_undone, undone_left = 1 << 60, False
        while True:
            joined = self.merged.get((left, right))
            if joined is not None:
                rank = self.rank[joined]
                # Of equal merges the one further left goes first.
                if rank < last_undone or rank == last_undone and not undone_left:
                    return False
            rank_left, rank_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if rank_left < 0 and rank_right < 0:
                return True
            undone_left = rank_left > rank_right
            last_undone = max(rank_left, rank_right)
            if undone_left:
                left = self.halves[left][1]
            else:
                right = self.halves[right][0]

    def _next_shorter(self, token: int) -> int | None:
        """The longest other token that the token begins with."""
        if token not in self.shorter:
            text = self.text[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self.shorter[token]

    def _encode_word(self, word: str) -> bytes:
        """The ids of one word of the split pattern."""
        symbols = word.encode("utf-8").decode("latin-1").translate(self.symbol)
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + LAST)
        longest: list[int | None] = [None] * (len(symbols) + 1)
        for end, (token, length) in self.matcher.iter(symbols):
            longest[end - length + 1] = token
        found: list[int] = []
        starts: list[int] = []
        dead = bytearray(len(symbols) + 1)
        at, token = 0, longest[0]
        while at < len(symbols):
            while token is not None:
                end = at + len(self.text[token])
                if not dead[end] and (not found or self._pair_fits(found[-1], token)):
                    break
                token = self._next_shorter(token)
            if token is None:  # no way on from here: shorten the token before
                dead[at] = 1
                token, at = found.pop(), starts.pop()
                token = self._next_shorter(token)
            else:
                found.append(token)
                starts.append(at)
                at, token = end, longest[end]
        return packed(*found)

    def _encode_chunk(self, chunk: str) -> bytes:
        if self.split_special and any(name in chunk for name in self.special):
            parts = self.split_special.split(chunk)
            return b"".join(packed(self.special[part]) if part in self.special else self._encode_plain(part) for part in parts)
        return self._encode_plain(chunk)

    def _encode_plain(self, chunk: str) -> bytes:
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return b"".join(map(self.known_words.__getitem__, self.words.findall(chunk.lower())))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit numbers; none for a null text.

        Words don't cross white space, so the ids of each stretch between white
        space are kept for the next time it occurs.
        """
        for known in (self.chunks, self.known_words, self.compatible):
            if len(known) > KNOWN_AT_ONCE:
                known.clear()
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, split_at_space(text or ""))), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' text, joined by spaces, gathered from one table of all tokens' bytes by their offsets."""
        if not len(ids):
            return ""
        return gather(self.bytes, self.offsets, ids)[:-1].tobytes().decode("utf-8")


def packed(*ids: int) -> bytes:
    return array("I", ids).tobytes()


_SPACE = regex.compile(r"\s+")


def split_at_space(text: str) -> list[str]:
    """The stretches of a text between white space."""
    if any(sign in text for sign in "\x1c\x1d\x1e\x1f"):  # white space to Python, but not to the split pattern
        return [part for part in _SPACE.split(text) if part]
    return text.split()


def gather(table: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The entries ``table[offsets[i]:offsets[i + 1]]`` of all ids, one after another."""
    starts = offsets[ids]
    lengths = offsets[ids.astype(np.int64) + 1] - starts
    ends = np.cumsum(lengths)
    return table[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that little is held besides a batch that Spark sends."""
    for batch in batches:
        yield from (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once in each Python process."""
    return WordBpe(path)


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text; an empty array for a null or blank text.

    A column that is already called ``ids`` is replaced. ``vocabulary`` is a
    path that every executor can read.
    """
    path = vocabulary or vocabulary_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in in_parts(batches):
            found = [bpe.encode(text.as_py()) for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.array(np.concatenate([*found, np.empty(0, "<u4")]).astype(np.int32))
            ids = pa.ListArray.from_arrays(pa.array(ends), values)
            yield pa.record_batch([*batch.columns, ids], [*batch.schema.names, "ids"])

    rows = docs.drop("ids")
    return rows.mapInArrow(run, rows.select("*", F.array(F.lit(0)).alias("ids")).schema)


def decode(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``rows`` with ``decoded``, the text of their ``ids``: tokens joined by spaces; a null array gives a null text."""
    path = vocabulary or vocabulary_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in in_parts(batches):
            ids = batch.column("ids")
            texts = [bpe.decode(row.values.to_numpy()) if row.is_valid else None for row in ids]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(run, rows.select("*", F.lit("").alias("decoded")).schema)


def round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ids = encode(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    return decode(ids).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
