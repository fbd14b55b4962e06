"""Change-log operators: de-duplication, point-in-time restore, history and audit.

Input is a row-based change log with ``seq`` (global log order, unique per
event), ``ts``, ``tbl``, ``op`` and ``row_id``, and a full row image
``row_after`` as JSON text.  Replayed stretches of the log repeat events with
the same ``seq``; those copies are identical.

"Latest image per key" is computed as ``max(struct(seq, ...))``: its partial
phase runs map-side, so a hot row costs one buffer per task instead of one task
for the whole row, and copies of an event do not change a maximum, so no
separate de-duplication shuffle is needed there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.json_text import whole_json
from logflow.operators.access_log import drop_copies
from logflow.operators.ordered import crowded_keys, with_neighbor

CHANGE_OPS = ("INSERT", "UPDATE", "DELETE")
CHANGE_KEY = ["tbl", "row_id"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``seq`` with all columns unchanged (replayed copies removed).

    Replayed copies are identical events, so this drops identical rows.
    """
    return drop_copies(events)


def row_changes(events: DataFrame) -> DataFrame:
    """Events that change a row: op INSERT, UPDATE or DELETE with a table and a row id."""
    return events.filter(
        F.col("op").isin(*CHANGE_OPS) & F.col("tbl").isNotNull() & F.col("row_id").isNotNull()
    )


def latest_change(changes: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Per key, the change with the highest ``seq``: ``keys..., seq, carry...``."""
    winner = F.max(F.struct(F.col("seq"), *[F.col(c) for c in carry])).alias("_w")
    return changes.groupBy(*keys).agg(winner).select(
        *keys, F.col("_w.seq").alias("seq"), *[F.col(f"_w.{c}").alias(c) for c in carry]
    )


def snapshot_as_of(events: DataFrame, as_of, inclusive: bool = True) -> DataFrame:
    """Live rows as of ``as_of`` from the log alone: ``tbl, row_id, seq, row_after``.

    Changes with ``ts <= as_of`` count (``<`` when not ``inclusive``); per key
    the highest ``seq`` wins and a winning DELETE removes the row.
    """
    cut = F.lit(as_of).cast("timestamp")
    changes = row_changes(events).filter(
        (F.col("ts") <= cut) if inclusive else (F.col("ts") < cut)
    )
    latest = latest_change(changes, CHANGE_KEY, ["op", "row_after"])
    return latest.filter(F.col("op") != "DELETE").select("tbl", "row_id", "seq", "row_after")


def row_image(row_after, columns: list[str] | tuple) -> Column:
    """Members of a JSON row image as a struct of strings (null when absent, null or unparsable).

    Select it as a column of its own before its members, or each of them parses the
    image again.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    text = F.col(row_after) if isinstance(row_after, str) else row_after
    return F.from_json(whole_json(text), schema, {"mode": "PERMISSIVE"})


def position_at(events: DataFrame, as_of) -> int:
    """The greatest ``seq`` of events up to ``as_of``; below every ``seq`` if there is none."""
    last = events.where(F.col("ts") <= F.lit(as_of).cast("timestamp")).agg(F.max("seq")).first()[0]
    return -(1 << 63) if last is None else last


def restore_table(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    columns: list[str] | tuple,
    keep_seq: str | None = None,
) -> DataFrame:
    """Apply the latest change per row to a base table.

    ``changes`` holds one table's changes (``row_id, seq, op, row_after``).  Per
    ``row_id`` the highest ``seq`` wins over the base row: INSERT and UPDATE
    give the image's members, DELETE removes the row.  Untouched base rows are
    kept.  With ``keep_seq`` the winning ``seq`` is returned under that name
    (null for untouched base rows).
    """
    latest = latest_change(changes, ["row_id"], ["op", "row_after"])
    images = latest.select("row_id", "seq", "op", row_image("row_after", columns).alias("_image"))
    merged = base.select(F.col(key).alias("row_id"), *columns).join(images, "row_id", "full_outer")
    changed = F.col("seq").isNotNull()
    out = merged.filter(~changed | (F.col("op") != "DELETE")).select(
        F.col("row_id").alias(key),
        *[F.when(changed, F.col("_image")[c]).otherwise(F.col(c)).alias(c) for c in columns],
        *([F.col("seq").alias(keep_seq)] if keep_seq else []),
    )
    return out


def change_messages(base: DataFrame, changes: DataFrame, key: str, columns: list[str] | tuple) -> DataFrame:
    """One message per change, with the row before and after it: ``seq, key, value``.

    ``value`` is a JSON object with ``seq``, ``op``, ``ts`` (epoch milliseconds),
    ``before`` and ``after``; the row before a logged row's first change comes from
    ``base``.  Base rows take part as changes below every ``seq``, so the previous
    row is found without a join, also for rows that change all the time.
    """
    image = F.struct(*columns)
    once = drop_copies(changes.select("row_id", "seq", "op", "ts", "row_after"))
    logged = once.select("row_id", "seq", "op", "ts", row_image("row_after", columns).alias("image"))
    stored = base.select(F.col(key).alias("row_id"), F.lit(-(1 << 62)).alias("seq"), F.lit("BASE").alias("op"), F.lit(None).cast("timestamp").alias("ts"), image.alias("image"))
    often_changed = crowded_keys(changes, ["row_id"])
    steps = with_neighbor(logged.unionByName(stored), ["row_id"], "seq", "prev", carry=["op", "image"], crowded=often_changed).where("op <> 'BASE'")

    def row(op: str, image: str, name: str) -> Column:
        members = F.struct(F.col("row_id").alias(key), *[F.col(image)[c].alias(c) for c in columns])
        return F.when(F.col(op) != "DELETE", members).alias(name)

    body = F.struct("seq", "op", F.unix_millis("ts").alias("ts"), row("prev_op", "prev_image", "before"), row("op", "image", "after"))
    return steps.select("seq", F.col("row_id").cast("string").alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def audit_statements(
    statements: DataFrame, rules: list[tuple[str, str, str]], text: str = "statement"
) -> DataFrame:
    """Match each statement against caller-supplied ``(rule, pattern, severity)`` rules.

    Patterns are Java regular expressions (inline flags allowed) searched
    anywhere in the text.  Each rule becomes its own literal ``rlike`` (the
    pattern is compiled once per task), and matches are exploded into one row
    per statement and rule, with ``rule`` and ``severity`` added.  Without rules
    nothing matches.
    """
    if not rules:
        nothing = F.lit(None).cast("string")
        return statements.where(F.lit(False)).withColumn("rule", nothing).withColumn("severity", nothing)
    hits = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(text).rlike(pattern), F.struct(F.lit(rule).alias("rule"), F.lit(sev).alias("severity"))
                )
                for rule, pattern, sev in rules
            ]
        )
    )
    return statements.withColumn("_hit", F.explode(hits)).select(
        "*", F.col("_hit.rule").alias("rule"), F.col("_hit.severity").alias("severity")
    ).drop("_hit")


def load_rules(rules: DataFrame) -> list[tuple[str, str, str]]:
    """Read a rules table ``rule, pattern, severity``, which is configuration, as literals."""
    return sorted(tuple(r) for r in rules.select("rule", "pattern", "severity").collect())


def history(changes: DataFrame) -> DataFrame:
    """Every distinct change with ``next_seq``, the next change of the same row."""
    return with_neighbor(dedupe_events(changes), CHANGE_KEY, "seq", "next")


def canonical_image(row_after: Column) -> Column:
    """Row image as canonical JSON text: members sorted by name, spacing removed."""
    return F.to_json(F.try_parse_json(whole_json(row_after)))


def noop_updates(events: DataFrame) -> DataFrame:
    """UPDATEs whose image equals the previous change's image of the same row.

    The previous change (in ``seq`` order) must be an INSERT or UPDATE and its
    image equal as parsed JSON (member order and spacing ignored).  Returns
    ``seq, tbl, row_id``.  Images are compared by their SHA-256, so whole images
    are never shuffled.
    """
    image = F.sha2(canonical_image(F.col("row_after")), 256).alias("image")
    changes = drop_copies(row_changes(events).select(*CHANGE_KEY, "seq", "op", image))
    steps = with_neighbor(changes, CHANGE_KEY, "seq", "prev", carry=["op", "image"])
    same = (F.col("op") == "UPDATE") & F.col("prev_op").isin("INSERT", "UPDATE") & (F.col("image") == F.col("prev_image"))
    return steps.where(same).select("seq", "tbl", "row_id")


def delete_reinsert_keys(events: DataFrame) -> DataFrame:
    """Rows deleted and later inserted again: ``tbl, row_id, n_deletes, n_reinserts, last_op``.

    A re-insert is an INSERT with a higher ``seq`` than the row's first DELETE.
    Both aggregates combine map-side, so a hot row stays cheap; the join back
    touches only INSERT rows of keys that have a DELETE.
    """
    once = dedupe_events(row_changes(events).select(*CHANGE_KEY, "seq", "op"))
    per_key = once.groupBy(*CHANGE_KEY).agg(
        F.count_if(F.col("op") == "DELETE").alias("n_deletes"),
        F.min(F.when(F.col("op") == "DELETE", F.col("seq"))).alias("first_delete"),
        F.max_by("op", "seq").alias("last_op"),
    )
    deleted = per_key.filter(F.col("first_delete").isNotNull())
    reinserts = (
        once.filter(F.col("op") == "INSERT")
        .join(deleted.select(*CHANGE_KEY, "first_delete"), CHANGE_KEY, "inner")
        .filter(F.col("seq") > F.col("first_delete"))
        .groupBy(*CHANGE_KEY)
        .agg(F.count(F.lit(1)).alias("n_reinserts"))
    )
    return deleted.join(reinserts, CHANGE_KEY, "inner").select(
        *CHANGE_KEY, "n_deletes", "n_reinserts", "last_op"
    )


def changes_per_minute(events: DataFrame) -> DataFrame:
    """Distinct events per ``(tbl, op, UTC minute)``; null ``tbl`` is its own group."""
    from logflow.functions.time import utc_floor

    return (
        dedupe_events(events.select("seq", "tbl", "op", "ts"))
        .groupBy("tbl", "op", utc_floor("ts", "minute").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def transaction_sizes(events: DataFrame) -> DataFrame:
    """Per non-null ``xid``: events, distinct tables, sorted ops, first time, seq range."""
    once = dedupe_events(events.select("seq", "xid", "tbl", "op", "ts"))
    return (
        once.filter(F.col("xid").isNotNull())
        .groupBy("xid")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("tbl").alias("n_tables"),
            F.array_sort(F.collect_set("op")).alias("ops"),
            F.min("ts").alias("first_ts"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def hot_rows(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows changed most often: ``rank, tbl, row_id, n_changes``.

    Counts are a hash aggregate over distinct events; the top ``k`` is a
    ``TakeOrderedAndProject`` (a per-task top-k merged on one task), so only
    ``k`` rows per task move.
    """
    once = dedupe_events(row_changes(events).select("seq", *CHANGE_KEY))
    counts = once.groupBy(*CHANGE_KEY).agg(F.count(F.lit(1)).alias("n_changes"))
    top = counts.orderBy(F.col("n_changes").desc(), F.col("tbl").asc(), F.col("row_id").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("n_changes").desc(), F.col("tbl").asc(), F.col("row_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *CHANGE_KEY, "n_changes")


def diff_tables(before: DataFrame, after: DataFrame, key: str, columns: list[str] | tuple) -> DataFrame:
    """Net change by key between two versions: ``key, change`` (insert, delete or update).

    Columns compare null-safely and exactly; identical keys give no row.
    """
    b = before.select(F.col(key), F.struct(*columns).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(F.col(key), F.struct(*columns).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("insert"))
        .when(F.col("_in_a").isNull(), F.lit("delete"))
        .when(~F.col("_b").eqNullSafe(F.col("_a")), F.lit("update"))
    )
    return j.select(key, change.alias("change")).filter(F.col("change").isNotNull())
