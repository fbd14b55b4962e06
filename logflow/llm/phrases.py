"""Collocations per language: phrases of two to four words that stand together more often than their parts do elsewhere.

All counts come from suffix trees of words, cut off at four words.  One tree over
a whole corpus fits no machine, so it is built in parts:

1. Hashed counts in a table of fixed size show which prefixes can be frequent:
   first of single words and word pairs, then of the longer runs whose pairs can all
   be frequent.  The table only overestimates.
2. Every word position gives a leaf: the longest run of up to four words from it
   that can be frequent.  A rare word gives an empty leaf.
3. Leaves in text order are cut into groups that fit a memory budget.  A prefix
   with more leaves than that is thereby cut at longer prefixes.  Each group
   builds its subtree alone: a node's count is the total of the leaves below it.
   Nodes on the border of two groups add up.

Texts are compared in lower case (A to Z).  Phrases never cross ``. , ; : ! ?``
or a line break.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.storage import stored
from logflow.llm.text_arrays import U64, blocks, mix, prefix_sums, run_hashes

MOST_WORDS = 4
TABLE_BITS = 27
GROUP_LEAVES = 250_000
RANGE_BITS = 16
SLOTS_AT_ONCE = 1 << 23
NO_LANGUAGE = "und"

_SPACES = list(b" \t")
_PIECE_ENDS = list(b".,;:!?\n\x0b\x0c\r")
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[_SPACES + _PIECE_ENDS] = False
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[_PIECE_ENDS] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of a block of texts, with hashes that differ between languages."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        inside = np.concatenate(([False], _IN_WORD[data], [False]))
        text_starts = np.zeros(len(data) + 1, dtype=bool)
        text_starts[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | text_starts[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | text_starts[1:])) + 1
        self.rows = np.searchsorted(offsets, self.starts, side="right") - 1
        self.data = _LOWER[data]
        self.hashes = run_hashes(prefix_sums(self.data), self.starts, self.ends) ^ mix(languages[self.rows])
        ended = np.concatenate(([0], np.cumsum(_ENDS_PIECE[data])))
        # Whether the next word follows in the same piece of text.
        self.goes_on = np.zeros(len(self.starts), dtype=bool)
        self.goes_on[:-1] = (ended[self.starts[1:]] == ended[self.ends[:-1]]) & (self.rows[1:] == self.rows[:-1])

    def runs(self) -> Iterator[np.ndarray]:
        """The hashes of all runs of one word, then of two words, and so on, by first word."""
        hashes = self.hashes
        yield hashes
        for k in range(1, MOST_WORDS):
            hashes = _chained(hashes[:-1], self.hashes[k:])
            yield hashes


def _chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * U64(0xC2B2AE3D27D4EB4F) + second)


def _texts_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    for part, data, offsets in blocks(batch, "text"):
        if len(data):
            yield part, _Words(data, offsets, part.column("lang_hash").to_numpy(zero_copy_only=False).view(np.uint64))


def _runs(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` for each run, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(firsts - before, sizes) + np.arange(int(sizes.sum()))


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def _is_flagged(flags: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes & U64((1 << bits) - 1)).astype(np.int64)
    return (flags[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _frequent(docs: DataFrame, least: int, bits: int, runs: Callable[[_Words], list[np.ndarray]]) -> np.ndarray:
    """A table of ``2**bits`` flags: those of all ``runs`` (hashes) that occur ``least`` times are set.

    Tasks exchange their counts as packed arrays, one per range of the table.
    """
    mask = U64((1 << bits) - 1)

    def packed(slots: list[np.ndarray]) -> pa.RecordBatch:
        slot, n = np.unique(np.concatenate(slots), return_counts=True)
        places, firsts = np.unique(slot >> RANGE_BITS, return_index=True)
        low, n = slot.astype(f"u{RANGE_BITS // 8}"), n.astype(np.uint32)
        cuts = [*firsts, len(slot)]
        return pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), *[pa.array([x[i:j].tobytes() for i, j in pairwise(cuts)], pa.binary()) for x in (low, n)]], names=["place", "slots", "counts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, size = [], 0
        for batch in batches:
            for _, words in _texts_of(batch):
                slots.append((np.concatenate(runs(words)) & mask).astype(np.uint32))
                size += len(slots[-1])
                if size >= SLOTS_AT_ONCE:
                    yield packed(slots)
                    slots, size = [], 0
        if size:
            yield packed(slots)

    def flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for place, same in groupby(rows, key=itemgetter("place")):
            totals = np.zeros(1 << RANGE_BITS, dtype=np.int64)
            for row in same:
                totals[np.frombuffer(row["slots"], f"u{RANGE_BITS // 8}")] += np.frombuffer(row["counts"], np.uint32)
            yield pa.RecordBatch.from_pydict({"place": pa.array([place], pa.int32()), "flags": [np.packbits(totals >= least, bitorder="little").tobytes()]})

    counts = docs.mapInArrow(counted, "place int, slots binary, counts binary").repartition("place").sortWithinPartitions("place")
    found = stored(counts.mapInArrow(flagged, "place int, flags binary"), "frequent-prefixes").collect()  # 2**bits flags at most
    table = np.zeros((1 << max(0, bits - RANGE_BITS), 1 << (RANGE_BITS - 3)), dtype=np.uint8)
    for row in found:
        table[row.place] = np.frombuffer(row.flags, np.uint8)
    return table.reshape(-1)


def _possible_prefixes(docs: DataFrame, least: int, bits: int) -> np.ndarray:
    """A table of ``2**bits`` flags: those of every run of up to four words that occurs ``least`` times are set."""

    def words_and_pairs(words: _Words) -> list[np.ndarray]:
        single, pairs = islice(words.runs(), 2)
        return [single, pairs[words.goes_on[:-1]]]

    short = _frequent(docs, least, bits, words_and_pairs)

    def longer_runs(words: _Words) -> list[np.ndarray]:
        _, pairs, *longer = words.runs()
        wanted, found = words.goes_on[:-1] & _is_flagged(short, bits, pairs), []
        for hashes in longer:
            wanted = wanted[:-1] & wanted[1:]  # all pairs within the run can be frequent
            found.append(hashes[wanted])
        return found

    return short | _frequent(docs, least, bits, longer_runs)


def _leaves(docs: DataFrame, possible: np.ndarray, bits: int) -> DataFrame:
    """How often each run of words starts a suffix: ``lang, phrase, n``; a space follows each word."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _texts_of(batch):
                if not len(words.starts):
                    continue
                depth = np.zeros(len(words.starts), dtype=np.int64)
                key = mix(mix(part.column("lang_hash").to_numpy(zero_copy_only=False).view(np.uint64)))[words.rows]
                at = np.arange(len(depth))
                for k, hashes in enumerate(words.runs()):
                    at = at[at < len(hashes)]
                    at = at[words.goes_on[at + k - 1]] if k else at
                    at = at[_is_flagged(possible, bits, hashes[at])]
                    depth[at], key[at] = k + 1, hashes[at]
                _, firsts, counts = np.unique(key, return_index=True, return_counts=True)
                word = _runs(firsts, depth[firsts])
                sizes = words.ends[word] - words.starts[word] + 1
                text = words.data[np.minimum(_runs(words.starts[word], sizes), len(words.data) - 1)]
                ends = np.cumsum(sizes)
                text[ends - 1] = 32
                leaf_ends = np.concatenate(([0], ends))[np.cumsum(depth[firsts])]
                yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(words.rows[firsts])), _strings(text, np.diff(leaf_ends, prepend=0)), pa.array(counts)], names=["lang", "phrase", "n"])

    return docs.mapInArrow(leaves, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def subtree(leaves: pa.Table) -> pa.RecordBatch:
    """All nodes of the tree over ``lang, phrase, n`` (sorted), each with the total of the leaves below it."""
    languages = leaves.column("lang").combine_chunks().dictionary_encode()
    phrases = leaves.column("phrase").combine_chunks().cast(pa.large_string())
    counts, codes = leaves.column("n").to_numpy(), languages.indices.to_numpy()
    _, offsets, data = phrases.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[phrases.offset : phrases.offset + len(phrases) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    spaces = np.flatnonzero(data == 32)
    leaf = np.searchsorted(offsets, spaces, side="right") - 1
    depth = np.arange(len(spaces)) - np.searchsorted(spaces, offsets[leaf])
    hashes = run_hashes(prefix_sums(data), offsets[leaf], spaces + 1)
    node_leaf, node_size, totals = [], [], []
    for k in range(-1, MOST_WORDS):  # -1: the root
        at = leaf[depth == k] if k >= 0 else np.arange(len(phrases))
        if not len(at):
            continue
        value = hashes[depth == k] if k >= 0 else np.zeros(len(at), np.uint64)
        size = spaces[depth == k] + 1 - offsets[at] if k >= 0 else np.zeros(len(at), np.int64)
        firsts = np.flatnonzero(np.concatenate(([True], (value[1:] != value[:-1]) | (codes[at][1:] != codes[at][:-1]))))
        node_leaf.append(at[firsts])
        node_size.append(size[firsts])
        totals.append(np.add.reduceat(counts[at], firsts))
    at, sizes = np.concatenate(node_leaf), np.concatenate(node_size)
    names = languages.dictionary.take(pa.array(codes[at]))
    return pa.RecordBatch.from_arrays([names, _strings(data[_runs(offsets[at], sizes)], sizes), pa.array(np.concatenate(totals))], names=["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int = 30, bits: int = TABLE_BITS, group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """Occurrences of every phrase of up to four words that occurs ``least`` times: ``lang, phrase, n``.

    The empty phrase has the number of all words.  Null languages count as
    ``und``, null texts as empty.  Only ``lang`` and ``text`` are read.
    """
    language = F.coalesce("lang", F.lit(NO_LANGUAGE))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("lang_hash"), "text")
    leaves = stored(_leaves(texts, _possible_prefixes(texts, least, bits), bits), "suffix-leaves")
    groups = -(-leaves.count() // group_leaves) or 1

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = [b for b in batches if b.num_rows]
        if group:
            yield subtree(pa.Table.from_batches(group))

    nodes = leaves.repartitionByRange(groups, "lang", "phrase").sortWithinPartitions("lang", "phrase").mapInArrow(subtrees, leaves.schema)
    total = nodes.groupBy("lang", F.rtrim("phrase").alias("phrase")).agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, **sizes) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where the score
    ``floor(2000000 a / (l + r))`` is lowest; ``l`` and ``r`` count its parts.  ``n``
    is the language's number of words.  A phrase within a longer one that has 80 %
    of its occurrences is left out.  Equal scores go by ``a``, then by the phrase's
    bytes.  Nulls are read as in :func:`phrase_counts`; repeated rows count again.
    """
    counts = stored(phrase_counts(docs, least, **sizes), "phrase-counts")
    words = F.split("phrase", " ")
    found = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def run(first, size):
        return F.concat_ws(" ", F.slice("words", first, size))

    length = F.size("words")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("left"), run(F.col("k") + 1, length - F.col("k")).alias("right"))
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    lowest = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    sizes_within = F.sequence(F.lit(2), length - 1)
    within = F.flatten(F.transform(sizes_within, lambda size: F.transform(F.sequence(F.lit(1), length - size + 1), lambda first: run(first, size))))
    longer = found.where(length > 2).select("lang", F.explode(within).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = lowest.join(longer, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
