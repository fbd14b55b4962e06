"""Benchmark questions in training documents, also with other numbers, names or units.

Texts become templates: typed placeholders stand for numbers, units and names.
Windows of five template words are joined by hash; a document holds a question
if it has most of its windows and fills their placeholders consistently.
Everything runs as built-in column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.storage import stored

WINDOW_WORDS = 5
SHARE = 0.8
SLOTS = 1 << 24
UNITS = (
    "mm cm dm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t lb lbs oz pound pounds ounce ounces ton tons "
    "ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months "
    "year years percent dollar dollars cent cents euro euros usd eur gbp kmh mph w kw v a j kj cal kcal hz degrees"
).split()
# Opens a placeholder; its type and the word it stands for follow.
_SLOT = "\x01"
# Stands before a capitalised word that opens a sentence or line: a name or an ordinary word.
_OPENER = "\x02"


def template_windows(rows: DataFrame, text: Column, position: str) -> DataFrame:
    """One row per window of five words of ``text``: its ``position``, ``words`` and template ``key``.

    Capital letters, punctuation and white space don't count.  Capitalised words
    within a sentence are taken for names.  A window with one that opens a
    sentence has two rows: ``named`` is 0 where it is an ordinary word, 1 where
    it is a name.
    """
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;]) (?=\p{Lu}\p{Ll}+(?![\p{L}\p{N}]))", f" {_SLOT}p")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(?=\p{Lu}\p{Ll}+(?![\p{L}\p{N}]))", _OPENER)
    units = "|".join(UNITS)
    numbers = F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", "")
    numbers = F.regexp_replace(numbers, rf"(?i)(?<![\p{{L}}\p{{N}}])(?=[0-9]+(?:{units})?(?![\p{{L}}\p{{N}}]))", f"{_SLOT}n")
    numbers = F.regexp_replace(numbers, rf"(?i)({_SLOT}n[0-9]+) ?({units})(?![\p{{L}}\p{{N}}])", f"$1 {_SLOT}u$2")
    text = F.when(text.rlike("[0-9]"), numbers).otherwise(text)
    text = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{_SLOT}{_OPENER}]+", " ")
    windows = F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\S)(?=(\S+" + r" \S+" * (WINDOW_WORDS - 1) + "))"), F.lit(1))

    def keyed(words: Column) -> Column:
        template = F.when(F.contains(words, F.lit(_SLOT)), F.regexp_replace(words, rf"(?<={_SLOT}[npu])\S+", "")).otherwise(words)
        return F.struct(words.alias("words"), F.xxhash64(template).alias("key"))

    opener = F.lit(_OPENER)
    readings = F.array(F.replace("words", opener, F.lit("")), F.replace("words", opener, F.lit(f"{_SLOT}p")))
    readings = F.when(F.contains("words", opener), readings).otherwise(F.array("words"))
    found = rows.select("*", F.posexplode(windows).alias(position, "words"))
    # Keys come out of the generator, so that a later filter on them does not compute them again.
    return found.select(*rows.columns, position, F.posexplode(F.transform(readings, keyed)).alias("named", "_window")).select(*rows.columns, position, "named", "_window.*")


def _is_possible(key: str, keys: DataFrame) -> Column:
    """Whether ``key`` can be among ``keys``: false for nearly all others, from one bit per slot of a table of fixed size."""
    slots = keys.select(F.expr(f"pmod(key, {SLOTS})").alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    every = keys.sparkSession.range(SLOTS // 64).join(words, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("id", "bits")))
    table = every.agg(F.transform(in_order, lambda word: word["bits"])).scalar()
    slot = F.pmod(key, F.lit(SLOTS))
    return F.getbit(F.get(table, F.floor(slot / 64).cast("int")), (slot % 64).cast("int")) == 1


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find the documents that hold at least ``share`` of a benchmark item's windows.

    Returns ``doc_id, item_id, share, reworded``, one row per document and item
    that it holds.  Each placeholder value of the item must stand for one value
    of the document in at least ``share`` of the places; ``reworded`` tells that
    some value differs.  Null texts, and items or documents under five words,
    match nothing.  Rows that repeat an id count as one document.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    # A capital at an item's start may be a name to a document that has words before it: both readings count.
    items = items.distinct().withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
    items = template_windows(items, F.concat(F.when(F.col("ahead") == 1, "a ").otherwise(""), "text"), "place")
    items = items.withColumn("place", F.col("place") - F.col("ahead")).where("place >= 0")
    items = items.groupBy("item_id", "place", "key", F.col("words").alias("item_words")).agg(F.min("named").alias("item_named"))
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    items = stored(items, "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    windows = template_windows(rows.select("doc_id", "text"), F.col("text"), "at").select("doc_id", "key", "words", "named")
    values = lambda words: F.regexp_extract_all(words, F.lit(rf"{_SLOT}.(\S+)"), F.lit(1))
    # Only windows that a benchmark item can have are shuffled.
    matches = windows.where(_is_possible("key", items)).join(items, "key").select(
        "doc_id", "item_id", "place", F.greatest("named", "item_named").alias("named"), F.arrays_zip(values(F.col("item_words")).alias("item"), values(F.col("words")).alias("doc")).alias("slots")
    )
    # Judged twice: with words that open a sentence as ordinary words only, and as names too.
    matches = stored(matches, "benchmark-matches").withColumn("named", F.explode(F.sequence("named", F.lit(1))))

    found = matches.groupBy("doc_id", "item_id", "named").agg(F.countDistinct("place").alias("found")).join(sizes, "item_id")
    found = found.where(F.col("found") >= F.col("windows") * share)
    filled = matches.select("doc_id", "item_id", "named", F.explode("slots").alias("slot")).groupBy("doc_id", "item_id", "named", "slot").agg(F.count("*").alias("n"))
    filled = filled.groupBy("doc_id", "item_id", "named", "slot.item").agg(F.sum("n").alias("all"), F.max(F.struct("n", F.col("slot.doc").alias("doc"))).alias("most"))
    filled = filled.groupBy("doc_id", "item_id", "named").agg(
        (F.sum("most.n") / F.sum("all")).alias("consistent"), F.max(F.col("most.doc") != F.col("item")).alias("reworded")
    )
    return (
        found.join(filled, ["doc_id", "item_id", "named"], "left")
        .where(F.coalesce("consistent", F.lit(1.0)) >= share)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("found") / F.col("windows")).alias("share"), F.max(F.coalesce("reworded", F.lit(False))).alias("reworded"))
    )
