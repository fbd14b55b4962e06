"""Mixing the sources of a corpus to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 17
_DIGITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, column: str, cycle: tuple[float, ...]) -> DataFrame:
    """Give distinct sources, by code point with null last, the weights of ``cycle`` in turn.

    Ranks within range partitions are shifted by the sizes of the partitions
    before, so no task needs to see all sources.
    """
    key = F.col(column).asc_nulls_last()
    ranged = stored(
        sources.select(column).distinct().repartitionByRange(key).sortWithinPartitions(key)
        .select(column, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("rank")),
        "sources",
    )
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("shift"))
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return ranged.join(shifts, "part").select(column, F.get(weights, ((F.col("rank") + F.col("shift")) % len(cycle)).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Share ``total`` among sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has ``weight`` and ``source_size`` per source; ``target`` is added.
    Sources that reach their cap are clamped to it and their excess goes to the
    others by weight, until none is above.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        open_ = cap > F.col("weight") * level
        clamped, free = sizes.agg(F.sum(F.when(~open_, cap)), F.sum(F.when(open_, F.col("weight")))).first()
        if not free:
            break
        higher = max(level, (total - (clamped or 0.0)) / free)
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sizes.withColumn("target", F.least(cap, F.col("weight") * level))


def mixture(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
            id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """Decide how often the mix takes each document.

    ``weights`` gives ``source_column`` (null is a source too) and ``weight``.
    The mix holds ``share`` of all words.  A source whose target is k whole
    repetitions and a fraction takes all its documents k times, and once more
    those that come first in a seeded order by id, as many as come nearest to
    the fraction.  Reruns agree.

    Returns the documents' decisions (``doc_id, size, source_size, target,
    taken, copies``) and the plan that :func:`take` applies to the documents.
    Documents without words have size 0 and are taken like the others.  An
    empty table gives no rows.
    """
    order = _order(F.col(id_column), seed)
    sized = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), order.alias("order")), "document-sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    named = weights.select(F.col(source_column).alias("named"), "weight")
    totals = stored(totals.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"), "source-weights")
    total = (totals.agg(F.sum("source_size")).first()[0] or 0) * share
    targets = source_targets(totals, total, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1)
    plan = targets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = stored(_cuts(sized, plan), "mixing-plan")
    picked = _with_copies(sized, plan, F.col("source"), F.col("order"))
    return picked.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"), plan


def take(docs: DataFrame, plan: DataFrame, seed: int = SEED, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """The mix itself: every document as many times as ``plan`` takes it, with the columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("row"))
    picked = _with_copies(rows, plan, F.col(f"row.`{source_column}`"), _order(F.col(f"row.`{id_column}`"), seed))
    return picked.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _order(doc_id: Column, seed: int) -> Column:
    """A document's place in the seeded order, as two digits to base 2**12."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 64 - 2 * _DIGITS)


def _with_copies(rows: DataFrame, plan: DataFrame, source: Column, order: Column) -> DataFrame:
    plan = plan.withColumnRenamed("source", "planned_source")
    return rows.join(plan, source.eqNullSafe(F.col("planned_source"))).withColumn("copies", F.col("whole") + (order < F.col("cut")).cast("int"))


def _cuts(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``cut``: documents before it in the seeded order fill the fractional repetition.

    Found digit by digit from sums per digit, at most 4,096 rows per source each time.
    """
    base = 1 << _DIGITS
    plan = plan.withColumn("high", F.lit(0).cast("long"))
    needs = plan.select(F.col("source").alias("needy"), "rest", "high")
    running = F.sum("size").over(Window.partitionBy("needy").orderBy("digit"))
    for step, last in ((base, False), (1, True)):
        digit = F.floor(F.col("order") / step)
        inside = F.lit(True) if not last else F.floor(F.col("order") / base) == F.col("high")
        sums = sized.join(needs, F.col("source").eqNullSafe(F.col("needy"))).where(inside).groupBy("needy", "rest", digit.alias("digit")).agg(F.sum("size").alias("size"))
        found = sums.withColumn("upto", running).where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest")))
        rest = F.col("rest") - F.col("upto") + F.col("size")
        if last:
            digit = F.col("digit") + (rest * 2 >= F.col("size")).cast("int")
            needs = found.select("needy", digit.alias("cut"))
        else:
            needs = stored(found.select("needy", rest.alias("rest"), F.col("digit").alias("high")), "mixing-cuts")
    return plan.drop("high").join(needs, F.col("source").eqNullSafe(F.col("needy")), "left").drop("needy").withColumn("cut", F.coalesce("cut", F.lit(0)))
