"""Vectorised work on the UTF-8 bytes of many texts at once (NumPy, inside Spark tasks).

Texts of a block lie one after another in one byte array.  Hashes of any run of
bytes come from prefix sums of a polynomial modulo 2**64, so finding words and
hashing them costs a few passes over the bytes and no Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
U64 = np.uint64

_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

# A byte's random 64-bit value, so that short runs of bytes spread over all bits.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's and its inverse's powers 0..n, kept for the next block."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][: n + 1], _powers["down"][: n + 1]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``n + 1`` running sums from which :func:`run_hashes` takes any run of ``data``."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], dtype=np.uint64, out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``[start, end)``, the same wherever the run stands."""
    _, down = powers(len(sums) - 1)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges of about ``limit`` bytes of text.

    Yields the rows, all their text's bytes (null: none), and ``rows + 1``
    offsets into them.  A longer text stands alone, whole.
    """
    texts = pc.fill_null(batch.column(column), "")
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def folded(data: np.ndarray) -> np.ndarray:
    """``data`` in lower case, as far as ASCII and the accented Latin-1 letters go."""
    out = _LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    out[accented] += 32
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters and digits, any case), and the row of each."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = _IS_WORD[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets[:-1]] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return run_hashes(prefix_sums(folded(data)), starts, ends), rows


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, and the row of each.

    A text of fewer words, but one at least, has one shingle of all its words.
    """
    words, rows = word_hashes(data, offsets)
    n = len(words)
    if not n:
        return words, rows
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    counts = np.diff(np.append(firsts, n))
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    row_end = np.repeat(firsts + counts, counts)
    place = np.arange(n)
    keep = (place + size <= row_end) | ((place == row_end - np.repeat(counts, counts)) & (np.repeat(counts, counts) < size))
    place, row_end = place[keep], row_end[keep]
    out = np.zeros(len(place), dtype=np.uint64)
    for k in range(size):
        word = np.where(place + k < row_end, padded[place + k], U64(0))
        out = out * U64(0xC2B2AE3D27D4EB4F) + word
    return mix(out), rows[place]


def counted(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of each row, in order of row and value: values, rows, counts."""
    if not len(values):
        return values, rows, np.zeros(0, np.int64)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    first = np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]) | (rows[1:] != rows[:-1]))))
    return values[first], rows[first], np.diff(np.append(first, len(values)))
