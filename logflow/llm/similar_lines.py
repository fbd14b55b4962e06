"""Repeated lines across documents, found by an exact set-similarity join.

A line is the set of its words.  Words are ordered from rare to common, so two
sets of Jaccard similarity t share one of their first words (prefix filter).
Pairs whose sizes, places of the shared word (length and positional filters) or
word marks rule out t are dropped; the others are compared in full.  Everything runs as
built-in column expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.storage import stored

SIMILARITY = 0.8
# Words are ranked by the frequency of their hash's slot, a table of fixed size.
_SLOTS = 1 << 18
# The join on words runs over one part of them after another, so that it need not have all its rows on disk at once.
_PASSES = 4


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def _slot(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(_SLOTS - 1).cast("int")


def _slot_ranks(docs: DataFrame) -> Column:
    """A constant array: for each slot, its rank from rare to common in all documents."""
    counts = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy(_slot(F.col("word")).alias("slot")).agg(F.count("*").alias("n"))
    every = docs.sparkSession.range(_SLOTS).select(F.col("id").cast("int").alias("slot")).join(counts, "slot", "left")
    ranked = every.select("slot", (F.row_number().over(Window.orderBy(F.coalesce("n", F.lit(0)), "slot")) - 1).alias("rank"))
    ranks = ranked.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("slot", "rank"))), lambda x: x["rank"].cast("string")), " ")).first()[0]
    return F.split(F.lit(ranks), " ").cast("array<int>")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the lines that are similar enough to an earlier one.

    Earlier means a smaller document id, or a smaller line number in the same
    document.  Returns ``doc_id, line`` (from 0), one row per repeated line.
    Case, punctuation, the order of words and repeats within the line don't
    count.  Short lines count like long ones; lines without words are never
    repeated.  Null and empty texts have no lines.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    ranks = _slot_ranks(docs)
    # A word's rank and 13 more bits of its hash: its place in the order and its identity.
    code = lambda word: F.shiftleft(F.get(ranks, _slot(word)), 13).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 51).cast("int"))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).select("doc_id", "line", _words(F.col("text")).alias("words"))
    codes = F.sort_array(F.array_distinct(F.transform("words", code))).alias("codes")
    # A generator keeps the codes a column of its own, so that they are not computed again for each mark.
    coded = lines.select("doc_id", "line", F.xxhash64(F.get("words", F.lit(0))).alias("word"), F.inline(F.array(F.struct(codes))))
    # Each word flips a bit of each mark, so differing bits bound the differing words from below.
    marks = [F.expr(f"aggregate(codes, 0L, (m, x) -> m ^ shiftleft(1L, {bits}))").alias(mark) for mark, bits in (("mark_a", "x"), ("mark_b", "x >> 6"))]
    coded = stored(coded.select("*", *marks), "coded-lines").where(F.size("codes") > 0)
    # One code alone is too short to tell all words apart.
    sets = coded.withColumn("set", F.when(F.size("codes") == 1, F.col("word")).otherwise(F.xxhash64("codes"))).drop("word")
    later = _later_sets(sets, _close_sets(sets, similarity), similarity)

    # A set's lines go if an earlier one is alike; of the others, all but the first go.
    places = stored(sets.select("set", F.struct("doc_id", "line").alias("place")), "line-places")
    firsts = places.groupBy("set").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    judged = firsts.join(later.withColumn("later", F.lit(True)), "set", "left").where("later or n > 1")
    return (
        places.join(stored(judged, "repeated-sets"), "set")
        .where(F.coalesce("later", F.lit(False)) | (F.col("place") != F.col("first")))
        .select("place.doc_id", "place.line")
    )


def _close_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``set, other`` of different sets that can be similar enough, each once.

    Of two alike sets, the smaller one has a shared word among fewer of its first
    words than the larger one (index and probe prefix).
    """
    size = F.size("codes")
    # A set too small to be like one with a word more is like its equals only.
    joined = sets.where(size >= (size + 1) * similarity - 1e-9)
    probe = size - F.ceil(size * similarity - 1e-9).cast("int") + 1
    rows = joined.select("set", size.alias("size"), "mark_a", "mark_b", F.posexplode(F.slice("codes", 1, probe)).alias("at", "code"))
    index = F.col("at") <= F.col("size") - F.ceil(F.col("size") * (2 * similarity / (1 + similarity)) - 1e-9)
    shared = F.ceil((F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-9)
    most = F.col("a.size") + F.col("b.size") - 2 * shared
    close = (
        (F.col("a.code") == F.col("b.code"))
        & (F.col("a.size") <= F.col("b.size"))
        & (F.bit_count(F.col("a.mark_a").bitwiseXOR(F.col("b.mark_a"))) <= most)
        & (F.bit_count(F.col("a.mark_b").bitwiseXOR(F.col("b.mark_b"))) <= most)
        & ((F.col("a.size") < F.col("b.size")) | (F.col("a.set") < F.col("b.set")))
        & (F.col("a.size") >= F.col("b.size") * similarity - 1e-9)
        & (F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at")) >= shared - F.least("a.at", "b.at"))
    )

    def joined_on(part: DataFrame) -> DataFrame:
        # Equal lines meet in the same partition, where one of them is kept.
        part = part.repartition("code").distinct()
        return part.where(index).alias("a").join(part.alias("b"), close).select("a.set", F.col("b.set").alias("other")).distinct()

    parts = [stored(joined_on(rows.where(F.pmod(F.hash("code"), F.lit(_PASSES)) == i)), "line-pairs") for i in range(_PASSES)]
    return stored(reduce(DataFrame.union, parts).distinct(), "line-pairs")


def _later_sets(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Of each pair that is similar enough, by all its words, the ``set`` whose first line comes later."""
    members = stored(pairs.select("set").union(pairs.select("other")).distinct(), "paired-sets")
    firsts = sets.join(members, "set", "left_semi").groupBy("set").agg(F.min(F.struct("doc_id", "line", "codes")).alias("first"))
    firsts = stored(firsts.select("set", F.struct("first.doc_id", "first.line").alias("place"), "first.codes"), "paired-lines")

    # Long lines need more marks than the join has: a bit for each word, in 256.
    bits = [F.expr(f"bit_or(if((code >> 6 & 3) = {i}, shiftleft(1L, code), 0L))").alias(f"mark{i}") for i in range(4)]
    marks = stored(firsts.select("set", F.explode("codes").alias("code")).groupBy("set").agg(F.count("*").alias("size"), *bits), "line-marks")
    close = pairs.join(marks.alias("a"), "set").join(marks.withColumnRenamed("set", "other").alias("b"), "other")
    differing = sum(F.bit_count(F.col(f"a.mark{i}").bitwiseXOR(F.col(f"b.mark{i}"))) for i in range(4))
    total = F.col("a.size") + F.col("b.size")
    close = close.where(differing <= total - 2 * F.ceil(total * (similarity / (1 + similarity)) - 1e-9)).select("set", "other")

    theirs = firsts.toDF("other", "their_place", "their_codes")
    common = F.size(F.array_intersect("codes", "their_codes"))
    alike = close.join(theirs, "other").join(firsts, "set").where(common >= (F.size("codes") + F.size("their_codes") - common) * similarity - 1e-9)
    return stored(alike.select(F.when(F.col("place") < F.col("their_place"), F.col("other")).otherwise(F.col("set")).alias("set")).distinct(), "later-sets")


def without_lines(docs: DataFrame, repeated: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop the ``repeated`` lines from the texts of ``docs``; all other columns and rows stay."""
    gone = repeated.groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("line").alias("gone_lines"))
    kept = F.filter(F.split(text_column, "\n"), lambda line, at: ~F.array_contains(F.coalesce("gone_lines", F.array().cast("array<int>")), at))
    return docs.join(gone, F.col(id_column) == F.col("gone_id"), "left").withColumn(text_column, F.array_join(kept, "\n")).drop("gone_id", "gone_lines")
