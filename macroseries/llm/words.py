"""Words and their hashes, taken straight from Arrow text columns.

Texts are handled as UTF-8 bytes in slices of a few megabytes, so memory
stays bounded whatever the size of a batch, and no Python object is made per
word.  A word is a run of bytes that a 256-entry table does not map to 0; the
table also folds case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Maps every byte to itself, A-Z to a-z if ``lower``, separators to 0.

    A NUL that is no separator becomes 255, which UTF-8 never uses.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    return table


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Words are everything between white space.
PLAIN = byte_table(WHITE_SPACE, False)
PLAIN_LOWER = byte_table(WHITE_SPACE, True)
#: Words are runs of letters, digits and non-ASCII characters.
ALNUM_LOWER = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base (or of its inverse), modulo 2**64."""
    got = _powers.get(inverse)
    if got is None or len(got) < n:
        factors = np.full(max(n, 1 << 16), _INVERSE if inverse else _BASE, dtype=np.uint64)
        factors[0] = 1
        got = _powers[inverse] = np.cumprod(factors, dtype=np.uint64)
    return got[:n]


def rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive codes."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(n, inverse=True))


@dataclass
class Words:
    """Words of one slice of texts: hash, text number in the batch, and place in the slice's bytes."""

    data: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first_text: int
    last_text: int

    def bounds(self) -> np.ndarray:
        """Where the words of each text of the slice begin, with a closing entry."""
        return np.searchsorted(self.text, np.arange(self.first_text, self.last_text + 1))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return bytes_[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``most`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def _hashed(data: np.ndarray, begins: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    folded = table[data]
    inside = folded != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = begins[(begins > 0) & (begins < len(data))]  # a word never runs on into the next text
    first[begins] = inside[begins]
    last[begins - 1] = inside[begins - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[folded] * powers(len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(len(data), inverse=True)[start]), start, end


def words(column: pa.Array, table: np.ndarray, most: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of all texts of a column, slice by slice.

    A text longer than a slice is hashed piece by piece, cut between words.
    """
    data, offsets = text_bytes(column)
    for first, last in slices(offsets, most):
        lo, hi = int(offsets[first]), int(offsets[last])
        part, found, at = data[lo:hi], [], 0
        begins = offsets[first:last] - lo
        while at < len(part):
            to = min(len(part), at + 2 * most)
            while to < len(part) and (gap := np.flatnonzero(table[part[at:to]] == 0)).size == 0:
                to = min(len(part), to + 2 * most)
            if to < len(part):
                to = at + int(gap[-1]) + 1
            h, s, e = _hashed(part[at:to], begins - at, table)
            found.append((h, s + at, e + at))
            at = to
        h, s, e = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        yield Words(part, h, first + np.searchsorted(begins, s, side="right") - 1, s, e, first, last)


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window of ``width`` words that stays inside one text."""
    h = rolling(found.hashes, width)
    at = np.flatnonzero(found.text[: len(h)] == found.text[width - 1 :]) if len(h) else np.zeros(0, np.int64)
    return h[at], at
