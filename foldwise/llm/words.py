"""Words of many texts at once, as flat arrays of hashes.

Works on the bytes of an Arrow string column. A word is a run of bytes other than white space
(space, tab, line feed, vertical tab, form feed, carriage return); letters A-Z count as a-z.
The hash of a byte run is a polynomial in a fixed odd base modulo 2^64, taken from prefix sums,
so all words of a batch cost a few passes over its bytes. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15 | 1
STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
WORD_CODES = BYTE_CODES.copy()
WORD_CODES[65:91] = WORD_CODES[97:123]  # A-Z as a-z
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_powers", BASE), ("_inverses", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of rows of about `most` bytes: first row, end row, bytes, row offsets in them.

    A longer text forms a run of its own. Nulls read as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, end, raw[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def prefix_sums(data: np.ndarray, codes: np.ndarray = WORD_CODES) -> np.ndarray:
    """Sums from which the hash of any byte range can be taken."""
    _grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal bytes (A-Z as a-z) give equal hashes wherever they stand."""
    return range_hashes(prefix_sums(data), starts, ends)


def shingles(words: np.ndarray, group: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside each group, and their groups.

    A group of fewer words has one shingle, made of all of them. `group` is ascending.
    """
    n = len(words)
    total, factor = words.copy(), 1
    for k in range(1, min(size, n)):
        factor = factor * STEP % 2**64
        total[:-k] += np.where(group[k:] == group[:-k], words[k:] * np.uint64(factor), np.uint64(0))
    whole = np.zeros(n, bool)
    if n >= size:
        whole[: n - size + 1] = group[size - 1 :] == group[: n - size + 1]
    first = np.ones(n, bool)
    first[1:] = group[1:] != group[:-1]
    keep = whole | first
    return mix(total[keep]), group[keep]
