"""Each job with reference SQL must return exactly the rows DuckDB returns for it."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from paths import data_dir
from logflow.plans import changelog, query_log, tasks, topics

CASES = [
    (changelog.binlog_dedupe, changelog.DISTINCT_EVENTS_SQL),
    (changelog.snapshot_as_of, changelog.LIVE_ROWS_AT_CUTOFF_SQL),
    (changelog.restore_accounts, changelog.RESTORED_ACCOUNTS_SQL),
    (changelog.account_snapshot_diff, changelog.ACCOUNT_CHANGES_DIFF_SQL),
    (changelog.audit_changes, changelog.AUDIT_MATCHES_SQL),
    (changelog.account_history, changelog.ACCOUNT_VERSIONS_SQL),
    (changelog.changes_per_minute, changelog.CHANGES_PER_MINUTE_SQL),
    (changelog.transaction_sizes, changelog.TRANSACTION_SHAPES_SQL),
    (changelog.hot_rows, changelog.MOST_CHANGED_ROWS_SQL),
    (changelog.delete_reinsert_keys, changelog.REINSERTED_KEYS_SQL),
    (query_log.query_log_dedupe, query_log.DISTINCT_STATEMENTS_SQL),
    (query_log.slow_queries, query_log.SLOW_STATEMENTS_SQL),
    (query_log.slow_or_unindexed, query_log.SLOW_OR_UNINDEXED_SQL),
    (query_log.throttle_unindexed, query_log.THROTTLED_UNINDEXED_SQL),
    (query_log.slow_log_hourly, query_log.HOURLY_LOAD_SQL),
    (query_log.audit_query_log, query_log.AUDIT_STATEMENT_MATCHES_SQL),
    (query_log.unindexed_by_client, query_log.CLIENT_INDEX_USE_SQL),
    (tasks.task_nodes_at_depth, tasks.TASK_NODES_SQL),
    (tasks.pending_tasks, tasks.PENDING_TASKS_SQL),
    (tasks.task_pick, tasks.FIRST_FREE_PENDING_SQL),
    (tasks.next_tasks, tasks.FREE_PENDING_RANKED_SQL),
    (tasks.task_backlog_by_group, tasks.BACKLOG_SQL),
    (tasks.task_slot_gaps, tasks.SLOT_GAPS_SQL),
    (tasks.stale_task_locks, tasks.STALE_LOCKS_SQL),
    (tasks.task_payload_validation, tasks.PAYLOAD_PROBLEMS_SQL),
    (tasks.task_tree_orphans, tasks.ORPHANS_SQL),
    (tasks.task_subtree_counts, tasks.SUBTREE_COUNTS_SQL),
    (tasks.task_completion_latency, tasks.COMPLETION_LATENCY_SQL),
    (topics.dedupe_topic_records, topics.DISTINCT_RECORDS_SQL),
    (topics.partition_load, topics.PARTITION_LOAD_SQL),
    (topics.offset_gaps, topics.OFFSET_GAPS_SQL),
    (topics.prepare_records, topics.PREPARED_RECORDS_SQL),
    (topics.choose_composite_key, topics.COMPOSITE_KEYS_SQL),
]


def _folders():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_dir(), "..", "odd")) or os.path.isdir(
        os.path.join(data_dir(), "odd")
    ):
        out.append("odd")
    return out


def _folder(name: str) -> str:
    inside = os.path.join(data_dir(), name)
    return inside if os.path.isdir(inside) else os.path.join(data_dir(), "..", name)


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = _folder(folder)
    assert_same(job(spark, path), duck(path), sql)
