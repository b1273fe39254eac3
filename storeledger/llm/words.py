"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

A word is a longest run of characters other than the six ASCII blanks (space,
tab, line feed, vertical tab, form feed, carriage return). Letters A-Z are
lower-cased before hashing, other characters stay as they are. Nothing here
makes a Python object per word, so a task's memory is a small multiple of the
piece of text it works on, and a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct stays distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES * 5 // 4)
            self.up = np.full(size, _BASE)
            self.down = np.full(size, _INVERSE)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        up, down = self.up[:n], self.down[:n]
        if n > 8 * PIECE_BYTES:  # don't keep the arrays of one enormous text
            self.up = self.down = np.ones(1, dtype=np.uint64)
        return up, down


_POWERS = _Powers()


@dataclass
class Piece:
    """Some consecutive texts of a batch.

    ``first`` is the index of the first text in the batch, ``data`` the bytes
    of all of them with A-Z lower-cased, ``counts`` the words of each text,
    ``starts`` and ``ends`` the byte positions of every word in ``data``.
    """

    first: int
    data: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        up, down = _POWERS.upto(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:-1], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])

    def text_index(self) -> np.ndarray:
        """For each word, the index of its text within the piece."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES, bare: bool = False) -> Iterator[Piece]:
    """Split a column of texts into pieces of about ``piece_bytes``.

    With ``bare``, ASCII punctuation separates words as blanks do.

    A null text counts as empty. A text longer than a piece is a piece.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + piece_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        yield _piece(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], bare)
        lo = hi


def _piece(first: int, data: np.ndarray, bounds: np.ndarray, bare: bool) -> Piece:
    data = data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)
    blank = (data == 32) | ((data - np.uint8(9)) < 5)
    if bare:
        blank |= ((data - np.uint8(97)) >= 26) & ((data - np.uint8(48)) >= 10) & (data < 128)
    begins, stops = ~blank, ~blank
    begins[1:] &= blank[:-1]
    stops[:-1] &= blank[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = ~blank[inner]  # a text's first byte begins a word by itself
    stops[inner - 1] = ~blank[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    counts = np.diff(np.searchsorted(starts, bounds))
    return Piece(first, data, counts, starts, ends)
