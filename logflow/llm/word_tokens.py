"""Byte-level BPE over whole blocks of text, by encoding each distinct word once.

The tokenizer's split pattern is applied to all characters of a block at once;
the tokenizers library then encodes the words not met before.  It encodes whole
texts that hold one of the definition's added tokens.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from logflow.llm.text_arrays import prefix_sums, run_hashes

# Words kept with their ids between blocks.
KEPT_WORDS = 1_000_000
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Characters with Unicode's White_Space property.
_SPACES = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


@lru_cache(1)
def _kinds() -> np.ndarray:
    kinds = np.array([{"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    kinds[list(_SPACES)] = _SPACE
    return kinds


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level BPE names each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the split pattern of byte-level BPE starts a word.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
    applied to each text by itself.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(at):
        return at
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kinds = _kinds()[chars]
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[offsets[:-1]] = True
    opens = opens[at]
    before, after = np.roll(kinds, 1), np.roll(kinds, -1)
    blank_before = np.roll(chars, 1) == 0x20
    closes = np.append(opens[1:], True)
    starts = opens | (kinds != before) & ~((kinds != _SPACE) & blank_before)
    starts |= (kinds == _SPACE) & ~closes & (after != _SPACE)
    marks = np.flatnonzero(starts & (chars == 0x27))
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        fits = marks[marks + len(ending) < len(chars)]
        for i, letter in enumerate(ending, 1):
            fits = fits[(chars[fits + i] == ord(letter)) & ~opens[fits + i]]
        starts[fits + 1] = False
        rest = fits + len(ending) + 1
        starts[rest[rest < len(chars)]] = True
    return at[starts]


class WordEncoder:
    """Encodes blocks of text with one tokenizer, keeping the ids of words met."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.characters = _byte_characters()
        self.gap = self.characters[0]
        self.gap_id = self.model.token_to_id(self.gap)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.firsts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's followed by ``end_id``, and the number per text."""
        ids, counts = self._encode_words(data, offsets, end_id)
        rows = self._with_added_tokens(data, offsets)
        if rows:
            texts = np.split(ids, np.cumsum(counts)[:-1])
            for row in rows:
                text = data[offsets[row] : offsets[row + 1]].tobytes().decode()
                texts[row] = np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, end_id], np.int32)
                counts[row] = len(texts[row])
            ids = np.concatenate(texts)
        return ids, counts

    def _with_added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """The texts in which an added token's name stands."""
        joined, rows = data.tobytes(), set()
        for name in self.added:
            at = joined.find(name)
            while at >= 0:
                rows.add(int(np.searchsorted(offsets, at, side="right")) - 1)
                at = joined.find(name, at + 1)
        return sorted(rows)

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(offsets) - 1
        starts = word_starts(data, offsets)
        if not len(starts):
            return np.full(n, end_id, np.int32), np.ones(n, np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(run_hashes(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self._forget()
        known = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[known] != hashes if len(self.hashes) else np.ones(len(hashes), bool))
        if len(new):
            self._learn(hashes[new], [data[i:j].tobytes() for i, j in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            known = np.searchsorted(self.hashes, hashes)
        counts = self.counts[known][which]
        begins = np.cumsum(counts) - counts
        rows = np.repeat(np.searchsorted(offsets, starts, side="right") - 1, counts)
        order = np.arange(len(rows))
        out = np.full(len(rows) + n, end_id, np.int32)
        out[order + rows] = self.ids[np.repeat(self.firsts[known][which] - begins, counts) + order]
        return out, np.bincount(rows, minlength=n) + 1

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words and keep their ids; ``hashes`` are sorted."""
        # No merge rule has the zero byte, so it keeps the words of one call apart.
        apart = [w if b"\0" not in w else b"" for w in words]
        named = b"\0".join(apart).decode("latin-1").translate(self.characters).split(self.gap)
        ids = np.array([t.id for i in range(0, len(named), 16) for t in self.model.tokenize(self.gap.join([*named[i : i + 16], ""]))], np.int32)
        gaps = ids == self.gap_id
        counts = np.diff(np.flatnonzero(gaps), prepend=-1) - 1
        ids = ids[~gaps]
        firsts = np.cumsum(counts) - counts
        for i, word in enumerate(words):
            if b"\0" in word:
                own = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.characters))]
                firsts[i], counts[i] = len(ids), len(own)
                ids = np.append(ids, np.array(own, np.int32))
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.firsts = np.insert(self.firsts, places, firsts + len(self.ids))
        self.counts = np.insert(self.counts, places, counts)
        self.ids = np.append(self.ids, ids)


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (the text of its JSON file)."""
    return WordEncoder(definition)
