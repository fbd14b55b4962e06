"""Suffix ranks by induced sorting, vectorised with NumPy."""

from __future__ import annotations

import numpy as np


def suffix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix of ``symbols`` (positive integers), told apart by ``depth`` symbols at least.

    Suffixes are classified as smaller or larger than their successor.  Those
    that are leftmost among smaller ones (LMS) cut the sequence into substrings;
    the substrings are sorted and named, and the sequence of names, at most half
    as long, is ranked in the same way.  The order of all suffixes is then
    induced: by their symbols up to the next LMS position, and by its rank.
    """
    n = len(symbols)
    padded = np.append(symbols.astype(np.int64), 0)
    change = np.sign(np.diff(padded))
    # Equal symbols take the class of the next different one.
    nearest = np.minimum.accumulate(np.where(change != 0, np.arange(n), n)[::-1])[::-1]
    smaller = np.append(change[np.minimum(nearest, n - 1)] > 0, True)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    following = lms[np.searchsorted(lms, np.arange(n), side="right")] if len(lms) else np.full(n, n)
    ranks = np.zeros(n + 1, np.int64)
    if len(lms) > 1:
        names = _sorted_classes(padded, lms[:-1], following[lms[:-1]], depth)
        if depth > 1 and len(np.unique(names)) < len(names):
            names = suffix_ranks(names + 1, -(-depth // 2))
        ranks[lms[:-1]] = names + 1
    return _sorted_classes(padded, np.arange(n), following, depth, ranks)


def _sorted_classes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int, ranks: np.ndarray | None = None) -> np.ndarray:
    """Sort the substrings from ``starts`` through ``ends``; equal ones share the place of the first.

    With ``ranks``, equal substrings are ordered by the rank at their end.  A
    substring that ends where another goes on is the larger one.
    """
    bits = int(symbols.max() + 1).bit_length()
    width, above = max(1, 62 // bits), (1 << bits) - 1
    places = np.zeros(len(starts), np.int64)
    active, read = np.arange(len(starts)), 0
    while len(active):
        at, end = starts[active] + read, ends[active]
        keys = np.zeros(len(active), np.int64)
        for k in range(width):
            keys = keys << bits | np.where(at + k <= end, symbols[np.minimum(at + k, end)], above)
        over = at > end
        if ranks is not None:
            keys[over] = ranks[end[over]]
        order = np.lexsort((keys, places[active]))
        active, keys, over = active[order], keys[order], over[order]
        first = np.concatenate(([True], (keys[1:] != keys[:-1]) | (places[active[1:]] != places[active[:-1]])))
        group = np.concatenate(([True], places[active[1:]] != places[active[:-1]]))
        index = np.arange(len(active))
        heads = np.maximum.accumulate(np.where(first, index, 0))
        places[active] += heads - np.maximum.accumulate(np.where(group, index, 0))
        sizes = np.diff(np.append(np.flatnonzero(first), len(active)))
        tied = np.repeat(sizes > 1, sizes) & ~over
        active, read = active[tied], read + width
        if read > depth + width:
            break
    return places
