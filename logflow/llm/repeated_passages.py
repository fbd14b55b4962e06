"""Exact removal of long passages that occur more than once in a corpus.

A window is a string of ``LENGTH`` bytes.  Each window belongs to the piece of
text in which its smallest fingerprint of ``ANCHOR`` bytes stays the same, so
equal windows lie in pieces with the same fingerprint.  Pieces that share a
fingerprint meet in a shard, whose suffix array tells which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.storage import stored
from logflow.llm.suffix_arrays import suffix_ranks
from logflow.llm.text_arrays import U64, blocks, prefix_sums, run_hashes

LENGTH = 400
ANCHOR = 64
SHARD_BYTES = 2_000_000
# A fingerprint with more different pieces than this has its windows compared by hash, spread over all tasks.
CROWDED = 2_000
_PLACE_BITS = U64(28)


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes (null: none).  Strings don't span documents;
    both places may be in one document and may overlap.  All are judged on the
    input, so every occurrence goes.  Returns one row per input row: ``doc_id,
    n_bytes, n_removed, n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept`` (the remaining bytes).  Texts shorter than ``length`` stay whole.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("row"))
    pieces = stored(texts.where(F.octet_length("text") >= length).mapInArrow(_cutter(length), "row long, start int, windows int, anchor long, piece long"), "pieces")
    # Pieces met once whose fingerprint no other piece has hold no repeated window.
    kinds = stored(pieces.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "windows")).alias("sample")), "piece-kinds")
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    rivals = stored(kinds.join(anchors, "anchor"), "rival-pieces")

    samples = rivals.groupBy("sample.row").agg(F.collect_list(F.struct("anchor", "piece", "sample.start", "sample.windows", "kinds")).alias("pieces"))
    chosen = texts.select("row", "text").dropDuplicates(["row"]).join(samples, "row")
    views = stored(chosen.mapInArrow(_reader(length), "anchor long, piece long, kinds long, text binary"), "piece-texts")
    size = views.agg(F.sum(F.length("text"))).first()[0] or 0
    shard = F.pmod("anchor", F.lit(max(1, -(-size // SHARD_BYTES))))
    runs = views.where(F.col("kinds") <= CROWDED).groupBy(shard.alias("shard")).applyInArrow(_sorter(length), "anchor long, piece long, first int, last int")
    runs = stored(runs.unionByName(_crowded_runs(views.where(F.col("kinds") > CROWDED), length)), "repeated-runs")

    whole = kinds.where("n > 1").select("anchor", "piece", F.lit(0).alias("first"), F.col("sample.windows").alias("windows"))
    whole = whole.select("anchor", "piece", "first", (F.col("windows") - 1).alias("last"))
    found = stored(whole.unionByName(runs), "repeated-pieces")
    spans = pieces.join(found, ["anchor", "piece"]).select("row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    spans = stored(spans.distinct().groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "repeated-spans")
    cut = texts.join(spans, "row", "left").select("doc_id", "text", "spans.start", "spans.end")
    return cut.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _cutter(length: int):
    span = length - ANCHOR + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                sums = prefix_sums(data)
                at = np.arange(len(data) - ANCHOR + 1)
                prints = run_hashes(sums, at, at + ANCHOR)
                # The last of equal prints is the smallest, wherever the window stands.
                least = _sliding_minimum((prints >> _PLACE_BITS) << _PLACE_BITS | (U64((1 << 28) - 1) - at.astype(np.uint64)), span)
                anchors = (1 << 28) - 1 - (least & U64((1 << 28) - 1)).astype(np.int64)
                starts = np.arange(len(anchors))
                rows = np.searchsorted(offsets, starts, side="right") - 1
                inside = starts + length <= offsets[rows + 1]
                starts, anchors, rows = starts[inside], anchors[inside], rows[inside]
                first = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))))
                counts = np.diff(np.append(first, len(starts)))
                starts, anchors, rows = starts[first], anchors[first], rows[first]
                pieces = run_hashes(sums, starts, starts + counts - 1 + length) + (anchors - starts).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(rows)), pa.array((starts - offsets[rows]).astype(np.int32)), pa.array(counts.astype(np.int32)),
                     pa.array(prints[anchors].view(np.int64)), pa.array(pieces.view(np.int64))],
                    ["row", "start", "windows", "anchor", "piece"],
                )

    return cut


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of every ``span`` values in a row, from running minima of blocks of that size."""
    n = len(values)
    blocks_ = np.full(-(-n // span) * span, np.iinfo(np.uint64).max, np.uint64)
    blocks_[:n] = values
    blocks_ = blocks_.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks_, axis=1).ravel()
    behind = np.minimum.accumulate(blocks_[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - span + 1], ahead[span - 1 : n])


def _reader(length: int):
    """Cut the sampled pieces out of their texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, pieces = batch.column("text")[i].as_py().encode(), batch.column("pieces")[i].as_py()
                columns = [[p[c] for p in pieces] for c in ("anchor", "piece", "kinds")]
                views = [text[p["start"] : p["start"] + p["windows"] - 1 + length] for p in pieces]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(views, pa.binary())], ["anchor", "piece", "kinds", "text"])

    return read


def _sorter(length: int):
    """Find the windows that repeat within a shard of pieces, from its suffix array."""

    def sort(table: pa.Table) -> pa.Table:
        texts = table.column("text").to_pylist()
        sizes = np.array([len(t) + 1 for t in texts])
        symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 2
        begins = np.cumsum(sizes) - sizes
        symbols[begins + sizes - 1] = 1
        ranks = suffix_ranks(symbols, length)
        views = np.repeat(np.arange(len(texts)), sizes - length)
        windows = np.arange(len(views)) - np.repeat(np.cumsum(sizes - length) - (sizes - length), sizes - length) + begins[views]
        order = np.argsort(ranks[windows], kind="stable")
        # Neighbours in the array whose common prefix reaches the length are the repeats.
        hashes = run_hashes(prefix_sums((symbols - 2).astype(np.uint8)), windows, windows + length)[order]
        same = np.concatenate(([False], hashes[1:] == hashes[:-1], [False]))
        repeated = np.zeros(len(windows), bool)
        repeated[order] = same[1:] | same[:-1]
        return _runs(table, views[repeated], (windows - begins[views])[repeated])

    return sort


def _runs(table: pa.Table, views: np.ndarray, places: np.ndarray) -> pa.Table:
    """Runs of neighbouring windows, ``first`` to ``last``, of each view."""
    first = np.concatenate(([True], (np.diff(views) != 0) | (np.diff(places) != 1))) if len(views) else np.zeros(0, bool)
    last = np.append(first[1:], True) if len(views) else first
    keys = table.select(["anchor", "piece"]).take(pa.array(views[first]))
    return keys.append_column("first", pa.array(places[first].astype(np.int32))).append_column("last", pa.array(places[last].astype(np.int32)))


def _crowded_runs(views: DataFrame, length: int) -> DataFrame:
    """Repeated windows of pieces whose fingerprint is too common for one shard, by their hashes."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                at = np.arange(len(text) - length + 1)
                hashes = run_hashes(prefix_sums(np.frombuffer(text, np.uint8)), at, at + length).view(np.int64)
                keys = [pa.array(np.full(len(at), batch.column(c)[i].as_py())) for c in ("anchor", "piece")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(at.astype(np.int32)), pa.array(hashes)], ["anchor", "piece", "first", "window"])

    windows = stored(views.mapInArrow(spell, "anchor long, piece long, first int, window long"), "crowded-windows")
    often = stored(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "crowded-repeats")
    return windows.join(often, "window").select("anchor", "piece", "first", F.col("first").alias("last"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "start", "end"))):
            data, kept, end, spans = (text or "").encode(), [], 0, 0
            for a, b in zip(starts or [], ends or []):
                if a > end or not spans:
                    kept.append(data[end:a])
                    spans += 1
                end = max(end, b)
            kept = b"".join([*kept, data[end:]])
            rows.append((doc_id, len(data), len(data) - len(kept), spans, sha256(kept).hexdigest(), kept))
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], names)
