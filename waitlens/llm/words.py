"""Vectorised hashing of the words of many texts.

Texts are handled as UTF-8 bytes.  A table of 256 byte classes says which bytes
separate words (class 0); a word is a run of bytes of one other class.  Each word
gets a 64-bit hash, computed for a whole batch with a few numpy passes instead of
one Python call per word.
"""

from __future__ import annotations

import functools
import string

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def classes(separators: bytes, marks: bytes = b"") -> np.ndarray:
    """Byte classes: 0 for ``separators``, 2 for ``marks``, 1 for all other bytes."""
    table = np.ones(256, dtype=np.uint8)
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    if marks:
        table[np.frombuffer(marks, dtype=np.uint8)] = 2
    return table


SPACED = classes(WHITE_SPACE)
ALPHANUMERIC = classes(bytes(b for b in range(128) if chr(b) not in string.ascii_letters + string.digits))
PUNCTUATED = classes(WHITE_SPACE, bytes(string.punctuation, "ascii"))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        x = np.full(size, base, dtype=np.uint64)
        x[0] = 1
        return np.cumprod(x, dtype=np.uint64)
    return series(_BASE), series(_INVERSE)


def _hash_block(data: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words of one block that begins and ends at separators."""
    edge = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0), append=np.uint8(0)))
    start, end = edge[:-1], edge[1:]
    word = kinds[start] != 0 if len(start) else np.zeros(0, dtype=bool)
    start, end = start[word], end[word]
    size = 1 << max(20, int(len(data) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start]), start


def word_hashes(texts: list[bytes], kinds: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of ``texts`` with A-Z read as a-z.

    Returns the hashes of all words in order, and ``len(texts) + 1`` bounds: the
    words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    joined = b"\n".join(texts).lower() + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    kind = kinds[data]
    hashes, starts, at = [], [], 0
    while at < len(data):
        to = min(len(data), at + _BLOCK)
        while to < len(data) and kind[to - 1] != 0:  # a word is never cut
            gap = np.flatnonzero(kind[to:to + _BLOCK] == 0)
            to = to + int(gap[0]) + 1 if len(gap) else min(len(data), to + _BLOCK)
        h, s = _hash_block(data[at:to], kind[at:to])
        hashes.append(h)
        starts.append(s + at)
        at = to
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` (at most 5) words; a shorter text is one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _STEPS[k]
    return mix(total)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 22):
    """Yield ``(first row, texts)`` of a batch in parts of about ``size`` bytes; null is empty."""
    part, begin, held = [], 0, 0
    for i, value in enumerate(batch.column(column)):
        text = (value.as_py() or "").encode("utf-8", "surrogatepass")
        part.append(text)
        held += len(text)
        if held >= size:
            yield begin, part
            part, begin, held = [], i + 1, 0
    if part:
        yield begin, part
