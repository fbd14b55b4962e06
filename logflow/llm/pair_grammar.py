"""Re-Pair compression of token-id sequences: frequent neighbours become symbols of a grammar."""

from __future__ import annotations

import numpy as np

# A pair must occur this often in a shard to earn a rule.
FREQUENT = 128
_SLOTS = 17


def compress(ids: np.ndarray, lengths: np.ndarray, vocabulary: int) -> dict[str, np.ndarray]:
    """Replace frequent pairs of neighbours by new symbols until none is frequent.

    ``ids`` holds sequences of the given ``lengths`` end to end; no rule spans two.
    Each round gives rules to the most frequent pairs, at most half as many as
    still leave the symbols within 16 bits when the vocabulary is.  Returns ``symbols``, their
    number per sequence (``parts``), the ``rules`` as pairs of earlier symbols,
    the symbols' expansion lengths (``spans``), and the first symbol of each round.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), dtype=bool)
    last[np.cumsum(lengths)[lengths > 0] - 1] = True
    room = (1 << 16 if vocabulary < 1 << 16 else 1 << 24) - vocabulary
    rules, firsts, following = [np.zeros((0, 2), np.int64)], [], vocabulary
    while room:
        codes, at, which = _frequent_pairs(symbols, last, (room + 1) // 2)
        # Where pairs overlap, every second one of the chain is replaced.
        chain = np.concatenate(([True], np.diff(at) != 1)) if len(at) else np.zeros(0, bool)
        step = np.arange(len(at)) - np.maximum.accumulate(np.where(chain, np.arange(len(at)), 0))
        at, which = at[step % 2 == 0], which[step % 2 == 0]
        if not len(at):
            break
        used, which = np.unique(which, return_inverse=True)
        rules.append(np.stack((codes[used] >> 32, codes[used] & 0xFFFFFFFF), axis=1))
        firsts.append(following)
        symbols[at] = following + which
        last[at] |= last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        following, room = following + len(used), room - len(used)
    rules = np.concatenate(rules)
    spans = np.ones(following, np.int64)
    for first, end in zip(firsts, [*firsts[1:], following]):
        spans[first:end] = spans[rules[first - vocabulary : end - vocabulary]].sum(axis=1)
    parts = np.zeros(len(lengths), np.int64)
    parts[lengths > 0] = np.diff(np.flatnonzero(last), prepend=-1)
    return {
        "symbols": symbols.astype(np.uint16 if following <= 1 << 16 else np.uint32),
        "parts": parts.astype(np.uint32),
        "rules": rules.astype(np.uint32),
        "spans": spans[vocabulary:].astype(np.uint32),
        "firsts": np.array(firsts, np.uint32),
    }


def _frequent_pairs(symbols: np.ndarray, last: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``most`` frequent pairs as codes, where each occurs, and which it is.

    Pairs are counted in slots of a hash table; a slot speaks for one of its
    pairs, which is nearly always the frequent one if it has any.
    """
    if len(symbols) < 2:
        return np.zeros((3, 0), np.int64)
    left, right = symbols[:-1], symbols[1:]
    slots = ((left * np.uint32(0x9E3779B1) ^ right) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _SLOTS)
    counts = np.bincount(slots, minlength=1 << _SLOTS)
    at = np.flatnonzero((counts >= FREQUENT)[slots] & ~last[:-1])
    slots, codes = slots[at], left[at].astype(np.int64) << 32 | right[at]
    speaks = np.zeros(1 << _SLOTS, np.int64)
    speaks[slots] = codes
    own = speaks[slots] == codes
    at, slots = at[own], slots[own]
    counts = np.bincount(slots, minlength=1 << _SLOTS)
    chosen = np.flatnonzero(counts >= FREQUENT)
    chosen = np.sort(chosen[np.argsort(-counts[chosen], kind="stable")[:most]])
    number = np.full(1 << _SLOTS, -1)
    number[chosen] = np.arange(len(chosen))
    which = number[slots]
    return speaks[chosen], at[which >= 0], which[which >= 0]


def expand(symbols: np.ndarray, rules: np.ndarray, firsts: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that ``symbols`` (all, or any one sequence's) stand for."""
    out = symbols.astype(np.int64)
    for first in firsts[::-1].astype(np.int64):
        pair = out >= first
        places = np.cumsum(pair + 1) - 1
        longer = np.empty(places[-1] + 1 if len(out) else 0, np.int64)
        longer[places] = out
        replaced = rules[out[pair] - vocabulary].astype(np.int64)
        longer[places[pair] - 1], longer[places[pair]] = replaced[:, 0], replaced[:, 1]
        out = longer
    return out.astype(np.uint32)
