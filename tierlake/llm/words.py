"""Words of many texts at once: positions and 64-bit hashes with numpy, inside Arrow tasks.

A text is read as UTF-8 bytes. Every byte has a 64-bit code; separators have
the code 0, and A-Z share the codes of a-z. A word's hash is the polynomial of
its codes modulo 2**64, so all words of a buffer are hashed by one weighted
sum, whatever their length. Two different words collide with a chance of about
2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_codes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Code of each byte: 0 for separators, one code for both cases of an ASCII letter."""
    codes = np.random.default_rng(20260117).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words parted by ASCII white space (space, tab, line feed, vertical tab, form feed, return).
SPACED = byte_codes(b" \t\n\v\f\r")
#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


class Texts(NamedTuple):
    """Some rows of a text column: their bytes and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def row(self, i: int) -> bytes:
        """The UTF-8 bytes of the i-th text of the block."""
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Words in order: hash, row within the block, first byte and the byte after the last."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def of_row(self, i: int) -> np.ndarray:
        """Hashes of the words of one text, in order."""
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``block_bytes``; NULL reads as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1)
        yield Texts(row, raw[at[row]:at[end]], at[row:end + 1] - at[row])
        row = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forward, back = (np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    forward[0] = back[0] = 1
    return np.cumprod(forward, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(texts: Texts, codes: np.ndarray) -> Words:
    """All words of a block of texts; no word reaches over the end of its text."""
    size, n = len(texts.data), len(texts.offsets) - 1
    coded = codes[texts.data]
    inside = coded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1][texts.offsets[:-1] < size]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, texts.offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), starts, bounds)
    forward, back = _powers(max(BLOCK_BYTES, 1 << int(size).bit_length()))
    coded *= forward[:size]
    hashes = mix(np.add.reduceat(coded, starts) * back[starts])
    return Words(hashes, np.repeat(np.arange(n), np.diff(bounds)), starts, bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of a shorter text, its whole sequence as one."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - size + 1 + k]
    return mix(total)


def prefix_hashes(texts: Texts, words: Words, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``length`` bytes of all longer words, and the row of each."""
    forward, back = _powers(max(BLOCK_BYTES, 1 << int(len(texts.data)).bit_length()))
    coded = codes[texts.data]
    fits = words.starts + length < len(coded)
    starts, rows = words.starts[fits], words.rows[fits]
    weighted = coded * forward[:len(coded)]
    total = np.zeros(len(starts), np.uint64)
    whole = np.ones(len(starts), bool)
    for k in range(length + 1):  # one more byte of the same word must follow
        whole &= coded[starts + k] != 0
        if k < length:
            total += weighted[starts + k]
    whole &= starts + length < texts.offsets[rows + 1]
    return mix((total * back[starts] + np.uint64(length))[whole]), rows[whole]
