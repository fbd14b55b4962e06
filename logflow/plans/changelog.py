"""Named jobs over the change log ``binlog_events`` and the ``accounts`` base backup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import changelog as cl
from logflow.session import run_folder
from logflow.sources.schemas import ACCOUNT_COLUMNS
from logflow.sources.tables import read_table

# Cut-off of the change-log-only restore, and of the restore of table accounts.
SNAPSHOT_CUTOFF = dt.datetime(2025, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)
ACCOUNTS_CUTOFF = dt.datetime(2025, 3, 5, 0, 0, 0, tzinfo=dt.timezone.utc)


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "binlog_events")


def _cut(t: dt.datetime):
    return F.lit(t).cast("timestamp")


def binlog_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return cl.dedupe_events(events(spark, folder))


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return cl.snapshot_as_of(events(spark, folder), _cut(SNAPSHOT_CUTOFF))


def account_changes(spark: SparkSession, folder: str) -> DataFrame:
    return cl.row_changes(events(spark, folder)).filter(F.col("tbl") == "accounts")


def restore_accounts(spark: SparkSession, folder: str, as_of=ACCOUNTS_CUTOFF) -> DataFrame:
    base = read_table(spark, folder, "account_snapshot")
    changes = account_changes(spark, folder).filter(F.col("ts") <= _cut(as_of))
    return cl.restore_table(base, changes, "id", ACCOUNT_COLUMNS)


def account_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Restore accounts as of the cut-off and store it as a new snapshot."""
    out = run_folder(spark, "accounts-restored") + "/snapshot"
    restore_accounts(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def account_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    base = read_table(spark, folder, "account_snapshot")
    return cl.diff_tables(base, restore_accounts(spark, folder), "id", ACCOUNT_COLUMNS)


def audit_changes(spark: SparkSession, folder: str) -> DataFrame:
    rules = cl.load_rules(read_table(spark, folder, "audit_rules"))
    hits = cl.audit_statements(events(spark, folder).select("seq", "ts", "statement"), rules, "statement")
    return cl.dedupe_events(hits.select("seq", "ts", "rule", "severity", "statement"))


def publish_changes(messages: DataFrame, path: str, topic: dict | None = None) -> None:
    """Write ``seq, key, value`` to a topic-shaped folder, or to the Kafka topic that options ``topic`` name.

    Messages of one key are sent by one task in ``seq`` order, as their readers need them.
    """
    in_order = messages.repartition("key").sortWithinPartitions("key", "seq")
    if topic:
        in_order.select("key", "value").write.format("kafka").options(**topic).save()
    else:
        in_order.write.parquet(path)


def account_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every change to accounts as a message with the row before and after it."""
    path = run_folder(spark, "account-changes") + "/topic"
    base = read_table(spark, folder, "account_snapshot")
    publish_changes(cl.change_messages(base, account_changes(spark, folder), "id", ACCOUNT_COLUMNS), path)
    return spark.read.parquet(path)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    hist = cl.history(account_changes(spark, folder).select(*cl.CHANGE_KEY, "seq", "op", "ts", "row_after"))
    return hist.select(
        F.col("row_id").alias("id"), "seq", "op", "ts", "row_after", "next_seq"
    )


def noop_updates(spark: SparkSession, folder: str) -> DataFrame:
    return cl.noop_updates(events(spark, folder))


def changes_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return cl.changes_per_minute(events(spark, folder))


def transaction_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cl.transaction_sizes(events(spark, folder))


def hot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cl.hot_rows(events(spark, folder), 20)


def delete_reinsert_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cl.delete_reinsert_keys(events(spark, folder))


# Reference SQL (DuckDB) for the jobs above, over the tables as views.  Each
# states the job's result directly, with window functions where the job uses
# aggregates, and serves as an independent check of it.
_CHANGES = (
    "op IN ('INSERT', 'UPDATE', 'DELETE') AND tbl IS NOT NULL AND row_id IS NOT NULL"
)

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT seq, log_file, log_pos, server_id, xid, ts, db, tbl, op, row_id, row_after, statement
FROM binlog_events
"""

LIVE_ROWS_AT_CUTOFF_SQL = f"""
WITH ch AS (
  SELECT DISTINCT seq, tbl, row_id, op, row_after FROM binlog_events
  WHERE {_CHANGES} AND ts <= TIMESTAMPTZ '2025-03-04 12:00:00+00'
)
SELECT tbl, row_id, seq, row_after FROM ch
QUALIFY row_number() OVER (PARTITION BY tbl, row_id ORDER BY seq DESC) = 1 AND op <> 'DELETE'
"""

_ACCOUNT_IMAGE = ", ".join(
    f"CASE WHEN json_valid(row_after) THEN json_extract_string(row_after, '$.{c}') END AS {c}"
    for c in ACCOUNT_COLUMNS
)

RESTORED_ACCOUNTS_SQL = f"""
WITH w AS (
  SELECT DISTINCT seq, row_id, op, row_after FROM binlog_events
  WHERE {_CHANGES} AND tbl = 'accounts' AND ts <= TIMESTAMPTZ '2025-03-05 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) = 1
)
SELECT row_id AS id, {_ACCOUNT_IMAGE} FROM w WHERE op <> 'DELETE'
UNION ALL
SELECT id, {", ".join(ACCOUNT_COLUMNS)} FROM account_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.row_id = s.id)
"""

ACCOUNT_CHANGES_DIFF_SQL = f"""
WITH after AS ({RESTORED_ACCOUNTS_SQL}),
b AS (SELECT id, {", ".join(ACCOUNT_COLUMNS)} FROM account_snapshot)
SELECT coalesce(b.id, after.id) AS id,
       CASE WHEN b.id IS NULL THEN 'insert' WHEN after.id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM b FULL OUTER JOIN after ON b.id = after.id
WHERE b.id IS NULL OR after.id IS NULL OR {" OR ".join(f"b.{c} IS DISTINCT FROM after.{c}" for c in ACCOUNT_COLUMNS)}
"""

AUDIT_MATCHES_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, statement FROM binlog_events)
SELECT e.seq, e.ts, r.rule, r.severity, e.statement
FROM e JOIN audit_rules r ON regexp_matches(e.statement, r.pattern)
"""

ACCOUNT_VERSIONS_SQL = f"""
WITH ch AS (
  SELECT DISTINCT seq, row_id, op, ts, row_after FROM binlog_events
  WHERE {_CHANGES} AND tbl = 'accounts'
)
SELECT row_id AS id, seq, op, ts, row_after,
       lead(seq) OVER (PARTITION BY row_id ORDER BY seq) AS next_seq
FROM ch
"""

CHANGES_PER_MINUTE_SQL = """
WITH e AS (SELECT DISTINCT seq, tbl, op, ts FROM binlog_events)
SELECT tbl, op, to_timestamp((epoch_us(ts) // 60000000) * 60) AS minute, count(*)::BIGINT AS n
FROM e GROUP BY ALL
"""

TRANSACTION_SHAPES_SQL = """
WITH e AS (SELECT DISTINCT seq, xid, tbl, op, ts FROM binlog_events)
SELECT xid, count(*)::BIGINT AS n_events, count(DISTINCT tbl)::BIGINT AS n_tables,
       list_sort(list(DISTINCT op)) AS ops, min(ts) AS first_ts, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM e WHERE xid IS NOT NULL GROUP BY xid
"""

MOST_CHANGED_ROWS_SQL = f"""
WITH c AS (
  SELECT tbl, row_id, count(DISTINCT seq)::BIGINT AS n FROM binlog_events
  WHERE {_CHANGES} GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tbl, row_id) AS INTEGER) AS rank,
       tbl, row_id, n AS n_changes
FROM c ORDER BY n DESC, tbl, row_id LIMIT 20
"""

REINSERTED_KEYS_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, tbl, row_id, op FROM binlog_events WHERE {_CHANGES}),
k AS (
  SELECT tbl, row_id, count(*) FILTER (WHERE op = 'DELETE') AS n_deletes,
         min(seq) FILTER (WHERE op = 'DELETE') AS first_delete, arg_max(op, seq) AS last_op
  FROM ch GROUP BY ALL
)
SELECT k.tbl, k.row_id, k.n_deletes::BIGINT AS n_deletes, count(*)::BIGINT AS n_reinserts, k.last_op
FROM k JOIN ch ON ch.tbl = k.tbl AND ch.row_id = k.row_id AND ch.op = 'INSERT' AND ch.seq > k.first_delete
GROUP BY k.tbl, k.row_id, k.n_deletes, k.last_op
"""
