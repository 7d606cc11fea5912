"""Token ids of many texts at once, equal to those of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quillstock.llm.bpe import WORD_END, byte_symbols, gather

WORDS_AT_ONCE = 1 << 12
BYTES_AT_ONCE = 1 << 23
LONGEST_MERGED = 64
"""Longer words go to the library: merging takes a round for each symbol of the longest word."""
#: Words of Latin letters whose lower case and normal form are one letter each, and the sign after them.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ňŊ-ž"
PLAIN = f"^[{LETTERS}]{{1,{LONGEST_MERGED}}}[.,;:!?]?$"


class WordMerger:
    """Merges the symbols of many words side by side, in each round the best pair of every word."""

    NONE = 1 << 30

    def __init__(self, spec: dict) -> None:
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        #: Ids of each byte's symbol, inside a word and at its end.
        self.inner = np.array([vocabulary[symbols[byte]] for byte in range(256)], np.int64)
        self.last = np.array([vocabulary[symbols[byte] + WORD_END] for byte in range(256)], np.int64)
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]]
        left, right, self.merged = np.array(merges, np.int64).T
        #: The pairs and their ranks, each in the first free slot from its hash on.
        self.bits = max(4, len(merges).bit_length() + 2)
        self.pair_at = np.full((1 << self.bits) + len(merges), -1, np.int64)
        self.rank_at = np.full(len(self.pair_at), self.NONE, np.int64)
        pairs, ranks = left << 32 | right, np.arange(len(merges))
        slots = self._slots(pairs)
        while len(pairs):
            free = self.pair_at[slots] < 0
            self.pair_at[slots[free]] = pairs[free]
            placed = self.pair_at[slots] == pairs
            self.rank_at[slots[placed]] = ranks[placed]
            pairs, ranks, slots = pairs[~placed], ranks[~placed], slots[~placed] + 1

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair among the merges, or ``NONE``."""
        pairs = left << 32 | right
        slots = self._slots(pairs)
        there = self.pair_at[slots]
        ranks = self.rank_at[slots]
        open_ = np.flatnonzero(there != pairs)
        while len(open_):
            ranks[open_] = self.NONE
            open_ = open_[there[open_] >= 0]  # another pair stands there: look further
            slots[open_] += 1
            there[open_] = self.pair_at[slots[open_]]
            ranks[open_] = self.rank_at[slots[open_]]
            open_ = open_[there[open_] != pairs[open_]]
        return ranks

    def merge(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words given by their bytes and where each ends, one after another, and where each word's ids end."""
        found = self.inner[data]
        found[ends - 1] = self.last[data[ends - 1]]
        # No merge has a word's last symbol on its left, so pairs never cross words.
        ids, places, sizes = found.copy(), np.arange(len(found)), np.diff(ends, prepend=0)
        ranks = np.append(self._ranks(ids[:-1], ids[1:]), self.NONE)
        while len(sizes):
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), np.cumsum(sizes) - sizes)
            more = best >> 32 < self.NONE
            at = best[more] & 0xFFFFFFFF
            ids[at] = found[places[at]] = self.merged[best[more] >> 32]
            found[places[at + 1]] = -1
            stays = np.repeat(more, sizes)
            stays[at + 1] = False
            now = (np.cumsum(stays) - 1)[at]
            ids, places, ranks, sizes = ids[stays], places[stays], ranks[stays], sizes[more] - 1
            changed = np.concatenate((now[now > 0] - 1, now[now < len(ids) - 1]))
            ranks[changed] = self._ranks(ids[changed], ids[changed + 1])
            ranks[-1:] = self.NONE
        left = found >= 0
        return found[left], np.cumsum(left)[ends - 1]


class BatchEncoder:
    """Encodes batches of texts, each distinct stretch between white space once.

    This holds for vocabularies whose words never contain white space or letters
    followed by others. Plain words are merged side by side; all others go to
    the library.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            self.merger = WordMerger(json.load(file))

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words, one after another, and how many each has."""
        words = pc.utf8_lower(words)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        ends = np.frombuffer(words.buffers()[1], np.int32)[1 + words.offset :][: len(words)].astype(np.int64)
        data = data[: ends[-1]]
        signs = ends[data[ends - 1] < 65]
        all_ends = np.sort(np.concatenate((ends, signs - 1)))
        ids, id_ends = self.merger.merge(data, all_ends)
        return ids, np.diff(id_ends[np.searchsorted(all_ends, ends)], prepend=0)

    def encode_with_end(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after the ids of each text."""
        ids, ends = self.encode(texts)
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids end; a null text has none."""
        rows = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = rows.flatten().dictionary_encode()
        places = np.concatenate(([0], np.cumsum(pc.list_value_length(rows).to_numpy())))
        distinct = words.dictionary
        plain = pc.match_substring_regex(distinct, PLAIN)
        is_plain = plain.to_numpy(zero_copy_only=False)
        chosen = distinct.filter(plain)
        parts = [self._merge(chosen.take(pa.array(np.arange(at, min(at + WORDS_AT_ONCE, len(chosen))))))
                 for at in range(0, len(chosen), WORDS_AT_ONCE)]
        others = self.tokenizer.encode_batch_fast(distinct.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        others = [x.ids for x in others]
        table = np.concatenate([np.empty(0, np.int64), *[ids for ids, _ in parts], *[np.array(ids, np.int64) for ids in others]])
        counts = np.concatenate([np.empty(0, np.int64), *[n for _, n in parts], np.array([len(ids) for ids in others], np.int64)])
        order = np.empty(len(distinct), np.int64)
        order[np.concatenate((np.flatnonzero(is_plain), np.flatnonzero(~is_plain)))] = np.arange(len(distinct))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        chunks = order[words.indices.to_numpy()]
        ends = np.concatenate(([0], np.cumsum(counts[chunks])))[places][1:]
        return (gather(table.astype("<u4"), offsets, chunks) if len(chunks) else np.empty(0, "<u4")), ends


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of a part are short together; a long text is a part of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        yield from (batch.slice(a, b - a) for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True))


@lru_cache(maxsize=2)
def load(path: str) -> BatchEncoder:
    """The encoder for the vocabulary at ``path``, built once in each Python process."""
    return BatchEncoder(path)
