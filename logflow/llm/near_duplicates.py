"""Near-duplicate documents by weighted min-wise sampling of their word shingles.

Each document is a weighted set: its shingles of five words, weighted by how
often they stand in it and by how rare they are in the corpus (TF-IDF).  The
documents that hold a shingle are counted for every shingle of the corpus.
Improved consistent weighted sampling draws samples that two documents share
with a probability equal to their weighted Jaccard similarity.  Documents that
share all samples of a band are candidates; their similarity is then computed
from the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.components import components
from logflow.llm.storage import stored
from logflow.llm.text_arrays import U64, blocks, counted, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_SAMPLES = 6
# IDF runs from 1 (in all documents) to 2 (in one), in so many steps.
IDF_STEPS = 32
# A bucket is dealt over one more part for each so many documents.
PART_ROWS = 256
# 64-bit words of a document's marks: one bit per slot of the rare shingles' hashes.
MARK_WORDS = 16
# About so many bytes of text make a block of documents, and so many are worked on at once.
BLOCK_TEXT = 8 << 20
PIECE_TEXT = 1 << 18
# Bytes by which the shingles of a bucket are told apart.
KEY_BYTES = 5
SIGNATURE = "doc_id long, text_key long, set_a long, set_b long, bands array<long>, weight double, common_weight double, marks array<long>, idf binary"


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose weighted Jaccard similarity reaches ``similarity``.

    Returns ``doc_id, class_id, kept``, one row per input row.  ``class_id`` is
    the smallest id of the class, and only the document of that id is ``kept``.
    Equal documents are collapsed first.  In each band's bucket all documents are
    compared with the one that shares the most buckets with others, which joins
    most of a group at once.  Documents of a bucket that are in different classes
    after that are compared with each other, unless their marks (bits of their
    rare shingles) prove them too different; so no link is lost, and a group of
    alike documents is not expanded into all its pairs.  Classes join documents
    linked through others.

    Words are runs of letters and digits in any case; punctuation and spacing
    don't count.  A text without words (null and empty ones too) is in a class
    of its own.  Texts under five words are equal or different as a whole.
    Rows that repeat an id share one class and one decision.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(_signatures(docs), "signatures")

    worded = signed.where("bands is not null")
    equal = stored(worded.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal-texts")
    copies = stored(worded.select("doc_id", "set_a", "set_b").join(equal, ["set_a", "set_b"]).select("doc_id", "first").where("doc_id != first"), "copies")
    distinct = worded.join(copies.select("doc_id"), "doc_id", "left_anti")
    links = _verified_links(docs, distinct, similarity)

    classes = components(copies.select("doc_id", "first").unionByName(links.toDF("doc_id", "first")), "doc_id", "first")
    classes = classes.withColumnRenamed("node", "doc_id")
    return (
        signed.select("doc_id")
        .join(classes, "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
    )


def _verified_links(docs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``doc_id, other`` of different texts that are similar enough, enough of them to join each class."""
    distinct = distinct.where("doc_id is not null")
    rows = distinct.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    sizes = stored(rows.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    # A large bucket is dealt over several parts, so that no task gets it whole.
    parts = F.floor(F.col("n") / PART_ROWS) + 1
    rows = stored(rows.join(sizes, ["band", "bucket"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)), "bucket-rows")
    in_all_parts = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    key = ["band", "bucket", "part"]

    members = stored(rows.select("doc_id").distinct(), "bucket-members")
    chosen = stored(
        distinct.join(members, "doc_id", "left_semi").select("doc_id", "text_key", "idf", "weight", "common_weight", "marks").dropDuplicates(["doc_id"]), "chosen-texts"
    )
    marks = chosen.select("doc_id", "weight", "common_weight", "marks")
    texts = docs.withColumn("text_key", F.xxhash64("text")).join(chosen.select("doc_id", "text_key", "idf"), ["doc_id", "text_key"])
    sets = stored(texts.dropDuplicates(["doc_id", "text_key"]).mapInArrow(_weigh, "doc_id long, shingles binary, weights binary"), "shingle-sets")

    # The document that meets most others, over all its buckets, stands in the middle of its group.
    met = rows.groupBy("doc_id").agg(F.sum("n").alias("n_met"))
    hubs = rows.join(met, "doc_id").groupBy("band", "bucket", "n").agg(F.max_by("doc_id", F.struct("n_met", -F.col("doc_id"))).alias("hub"))
    pairs = rows.join(hubs.select("band", "bucket", "hub", in_all_parts), key).where("doc_id != hub")
    pairs = stored(pairs.select(F.greatest("doc_id", "hub").alias("doc_id"), F.least("doc_id", "hub").alias("other")).distinct(), "hub-pairs")
    links = stored(_alike(pairs, sets, similarity), "hub-links")

    # Then all others of a bucket that are not in one class yet, as far as their marks let them be alike.
    classes = components(links, "doc_id", "other").withColumnRenamed("node", "doc_id")
    rows = stored(rows.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("component", "doc_id")).drop("component"), "classed-rows")
    mixed = rows.groupBy("band", "bucket", "n").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least != most")
    rows = rows.join(mixed.select("band", "bucket", in_all_parts), key).join(marks, "doc_id")
    rows = stored(rows, "mixed-buckets")
    a, b = rows.alias("a"), rows.select("doc_id", "class_id", "band", "bucket", "weight", "common_weight", "marks", in_all_parts).alias("b")
    same_part = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in key]
    others = a.join(b, [*same_part, F.col("a.doc_id") > F.col("b.doc_id"), F.col("a.class_id") != F.col("b.class_id"), _can_be_alike(similarity)])
    others = others.select("a.doc_id", F.col("b.doc_id").alias("other")).distinct().join(pairs, ["doc_id", "other"], "left_anti")
    return links.unionByName(stored(_alike(stored(others, "other-pairs"), sets, similarity), "other-links"))


def _can_be_alike(similarity: float) -> Column:
    """False only if documents ``a`` and ``b`` are surely less alike than ``similarity``.

    Each mark that differs stands for a rare shingle that one of them has more
    often, which makes a difference of ``_RARE`` at least.
    """
    marks = sum(F.bit_count(F.col("a.marks")[i].bitwiseXOR(F.col("b.marks")[i])) for i in range(MARK_WORDS))
    differing = _RARE * marks + F.abs(F.col("a.common_weight") - F.col("b.common_weight"))
    total = F.col("a.weight") + F.col("b.weight")
    differing = F.greatest(differing, F.abs(F.col("a.weight") - F.col("b.weight")))
    return differing <= total * ((1 - similarity) / (1 + similarity) + 1e-5)


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity, from both whole sets, is high enough."""
    theirs = sets.toDF("other", "their_shingles", "their_weights")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, u, b, v in zip(*(batch.column(c) for c in ("shingles", "weights", "their_shingles", "their_weights"))):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                u, v = (np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in (u, v))
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                same = b[at] == a
                shared = np.minimum(u[same], v[at[same]]).sum()
                alike.append(shared >= similarity * (u.sum() + v.sum() - shared))
            yield batch.select(["doc_id", "other"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(sets, "doc_id").join(theirs, "other").mapInArrow(measure, "doc_id long, other long")


def _signatures(docs: DataFrame) -> DataFrame:
    """Each document's samples, marks and the IDF of its shingles in order of their hashes.

    Documents are dealt into blocks and shingles, by their first bits, into
    buckets.  Each block sends its distinct shingles to the buckets, which add up
    the documents of all blocks and send every shingle's IDF back.  Blocks and
    buckets stay equally large as the corpus grows; there are only more of them.
    """
    n_docs, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    bits = max(1, int(size // BLOCK_TEXT).bit_length())
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << bits)).cast("int")).withColumn("text_key", F.xxhash64("text"))

    def spread(block: pa.Table) -> pa.Table:
        values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *(values for _, values, _, _ in _sets(block))]), return_counts=True)
        cuts = np.searchsorted(values >> U64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        buckets = np.flatnonzero(np.diff(cuts))
        cuts = np.append(cuts[buckets], len(values))
        keys = (values << U64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        return pa.table({
            "bucket": pa.array(buckets, pa.int32()),
            "block": pa.array(np.full(len(buckets), block.column("block")[0].as_py()), pa.int32()),
            "shingles": _binary(keys, cuts * KEY_BYTES),
            "docs": _binary(n.astype(np.int32), cuts * 4),
        })

    def rate(bucket: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        shingles, cuts = _content(bucket.column("shingles").chunk(0))
        keys = np.zeros((len(shingles) // KEY_BYTES, 8), np.uint8)
        keys[:, :KEY_BYTES] = shingles.reshape(-1, KEY_BYTES)
        _, which = np.unique(keys.view(">u8").ravel().astype(np.uint64), return_inverse=True)
        in_docs = np.bincount(which, _content(bucket.column("docs").chunk(0))[0].view(np.int32))
        return pa.table({"block": bucket.column("block"), "bucket": bucket.column("bucket"), "idf": _binary(_idf(in_docs, n_docs)[which], cuts // KEY_BYTES)})

    shingles = placed.groupBy("block").applyInArrow(spread, "bucket int, block int, shingles binary, docs binary")
    rated = shingles.groupBy("bucket").applyInArrow(rate, "block int, bucket int, idf binary")
    return placed.groupBy("block").cogroup(rated.groupBy("block")).applyInArrow(_sign, SIGNATURE)


def _idf(in_docs: np.ndarray, n_docs: int) -> np.ndarray:
    """Damped IDF in steps: 2 for a shingle of one document, 1 for one that all of ``n_docs`` have."""
    return np.rint(IDF_STEPS * (2 - np.log(in_docs) / np.log(max(n_docs, 2)))).astype(np.uint8)


def _sets(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: the rows, their distinct shingles, and the row and count of each."""
    for batch in table.combine_chunks().to_batches():
        for part, data, offsets in blocks(batch, "text", PIECE_TEXT):
            yield part, *counted(*shingles(data, offsets, SHINGLE_WORDS))


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary values that end where the next one starts, at the bytes ``cuts``."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a binary column, and where each starts and ends."""
    _, cuts, data = column.buffers()
    cuts = np.frombuffer(cuts, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[cuts[0] : cuts[-1]], cuts - cuts[0]


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text and their weights, TF times IDF."""
    for batch in batches:
        for part, values, rows, counts in _sets(pa.Table.from_batches([batch])):
            weights = (_content(part.column("idf"))[0] / IDF_STEPS * counts).astype(np.float32)
            cuts = np.searchsorted(rows, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _binary(values, cuts * 8), _binary(weights, cuts * 4)], ["doc_id", "shingles", "weights"])


_STEPS = 1 << 16
_LAST = U64((1 << 64) - 1)
_TIES = U64((1 << 40) - 1)
# A shingle of this IDF or more counts as rare.
_RARE = 1.75


@lru_cache(1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random r, b and log c for 65,536 hash values, and their codes for each step of IDF, and for an IDF of 2 alone."""
    random = np.random.default_rng(7)
    r, c, b = random.gamma(2, 1, _STEPS), random.gamma(2, 1, _STEPS), random.random(_STEPS)
    log_c = np.log(c)
    codes = [_codes(r, b, log_c, np.log(step / IDF_STEPS)) >> U64(40) for step in range(IDF_STEPS, 2 * IDF_STEPS + 1)]
    return r, b, log_c, np.concatenate(codes).astype(np.uint32), codes[-1] << U64(40)


def _codes(r: np.ndarray, b: np.ndarray, log_c: np.ndarray, log_weight: np.ndarray | float) -> np.ndarray:
    """log(c / (y e^r)), y being the quantised weight, in the high 24 bits of an integer."""
    value = log_c - r * (np.floor(log_weight / r + b) - b + 1)
    return (np.clip((value + 64) * (1 << 17), 0, (1 << 24) - 1)).astype(np.uint64) << U64(40)


def weighted_samples(values: np.ndarray, weights: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent samples of each weighted set; sets lie one after another from ``firsts``.

    A sample is the element with the smallest c / (y e^r), where r and c are
    Gamma(2, 1) and the quantised weight y follow from the element's hash.  The
    hash's other bits break ties, so the smallest code names element and weight.
    """
    r, b, log_c, known, rarest = _draws()
    other = np.flatnonzero(weights != 2)
    steps = weights[other] * IDF_STEPS - IDF_STEPS
    odd = (steps < 0) | (steps > IDF_STEPS) | (steps % 1 != 0)
    steps = np.where(odd, 0, steps).astype(np.int64) * _STEPS
    light = weights[other] < 2
    row = np.searchsorted(firsts, other, side="right") - 1
    out = np.empty((n, len(firsts)), np.uint64)
    for k, factor in enumerate(np.random.default_rng(n).integers(1 << 62, 1 << 63, n, dtype=np.uint64) | U64(1)):
        h = mix(values * factor) if k % 8 == 0 else h * factor
        draw = (h >> U64(48)).astype(np.int64)
        codes = rarest[draw]
        codes |= (h << U64(16)) >> U64(24)
        if len(other):
            # A lower weight never has a smaller code, so few of the others can still be the smallest.
            least = codes[other]
            codes[other] = _LAST
            near = np.flatnonzero(~light | (least <= np.minimum.reduceat(codes, firsts)[row]))
            at = draw[other[near]]
            exact = known[steps[near] + at].astype(np.uint64) << U64(40)
            is_odd = odd[near]
            if is_odd.any():
                at = at[is_odd]
                exact[is_odd] = _codes(r[at], b[at], log_c[at], np.log(weights[other[near[is_odd]]]))
            codes[other[near]] = exact | (least[near] & _TIES)
        out[k] = np.minimum.reduceat(codes, firsts)
    return out


def _sign(block: pa.Table, rated: pa.Table) -> pa.Table:
    """Signatures of a block's documents; ``rated`` has the IDF of its distinct shingles by bucket."""
    pieces = list(_sets(block))
    if rated.num_rows:
        idf, _ = _content(rated.sort_by("bucket").combine_chunks().column("idf").chunk(0))
        _, which = np.unique(np.concatenate([values for _, values, _, _ in pieces]), return_inverse=True)
        idf = idf[which]
    else:
        idf = np.zeros(0, np.uint8)
    signed, at = [], 0
    for part, values, rows, counts in pieces:
        signed.append(_sign_piece(part, values, rows, counts, idf[at : at + len(values)]))
        at += len(values)
    return pa.Table.from_batches(signed)


def _sign_piece(part: pa.RecordBatch, values: np.ndarray, rows: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> pa.RecordBatch:
    n = part.num_rows
    weights = idf / IDF_STEPS * counts
    sets, bands = np.zeros((2, n), np.int64), [None] * n
    if len(values):
        firsts = np.flatnonzero(np.diff(rows, prepend=-1))
        samples = weighted_samples(values, weights, firsts, BANDS * BAND_SAMPLES)
        keys = np.zeros((BANDS, len(firsts)), np.uint64)
        for k, sample in enumerate(samples):
            keys[k // BAND_SAMPLES] = mix(keys[k // BAND_SAMPLES] + sample)
        for i, row in enumerate(rows[firsts]):
            bands[row] = keys[:, i].view(np.int64)
        for side, salt in enumerate((0x1234567, 0x89ABCDEF)):
            sets[side, rows[firsts]] = np.add.reduceat(mix(values * U64(2 * salt + 1) + counts.astype(np.uint64)), firsts).view(np.int64)
    rare = idf >= _RARE * IDF_STEPS
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id"), part.column("text_key"), pa.array(sets[0]), pa.array(sets[1]), pa.array(bands, pa.list_(pa.int64())),
            *(pa.array(np.bincount(rows[chosen], weights[chosen], n).astype(np.float64)) for chosen in (weights > 0, ~rare)),
            pa.array(list(_marks(values[rare], rows[rare], counts[rare], n)), pa.list_(pa.int64())),
            _binary(idf, np.searchsorted(rows, np.arange(n + 1))),
        ],
        ["doc_id", "text_key", "set_a", "set_b", "bands", "weight", "common_weight", "marks", "idf"],
    )


def _marks(values: np.ndarray, rows: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the parity, in each slot of hashes, of its shingles' counts."""
    marks = np.zeros((n, MARK_WORDS), np.uint64)
    odd = counts % 2 == 1
    slots = values[odd] % U64(64 * MARK_WORDS)
    np.bitwise_xor.at(marks, (rows[odd], (slots >> U64(6)).astype(np.int64)), U64(1) << (slots & U64(63)))
    return marks.view(np.int64)
