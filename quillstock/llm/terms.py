"""Cut many texts into terms at once."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def term_table(signs: str) -> bytes:
    """A table for ``split_terms``: terms are runs of these ASCII signs and of all other characters; only A-Z are lowered."""
    kept = {ord(sign): ord(sign.lower()) for sign in signs}
    return bytes(byte if byte > 127 else kept.get(byte, 32) for byte in range(256))


LETTERS = term_table(string.ascii_letters)
LETTERS_AND_DIGITS = term_table(string.ascii_letters + string.digits)


def split_terms(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All terms of the texts in order: the number of each one's text, its place among the distinct terms, and those.

    A null text has no terms. One of the distinct terms may be empty and unused.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]).translate(table)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(data))
    rows = pc.ascii_split_whitespace(plain)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(rows).to_numpy())
    words = rows.flatten().dictionary_encode()
    term = words.indices.to_numpy()
    empty = pc.index(words.dictionary, "").as_py()
    if empty >= 0:
        text, term = text[term != empty], term[term != empty]
    return text, term, words.dictionary


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
