"""Named jobs over the task tree snapshot ``task_nodes`` and its lock and completion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logflow.operators import tasks as tk
from logflow.session import run_folder
from logflow.sources.tables import read_table, table_path

ROOT = "/jobs"


def nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_nodes")


def locks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_locks")


def write_snapshot(spark: SparkSession, snapshot: DataFrame, out: str) -> DataFrame:
    """Write a tree snapshot as a new table version at ``out`` (which must not exist yet)
    and return it read back; the input snapshot is never overwritten."""
    snapshot.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def pick_and_complete(
    spark: SparkSession, nodes_path: str, locks_path: str, out: str, root: str = ROOT
) -> DataFrame:
    """Entry point: pick the next free pending task from the snapshot at ``nodes_path``
    (locks at ``locks_path``) and write the tree with it marked handled to ``out``."""
    from logflow.sources.schemas import TASK_LOCKS, TASK_NODES

    tree = spark.read.schema(TASK_NODES).parquet(nodes_path)
    held = spark.read.schema(TASK_LOCKS).parquet(locks_path)
    picked = tk.pick_task(tree, held, root).select("path")
    return write_snapshot(spark, tk.mark_handled(tree, picked), out)


def mark_handled_snapshot(spark: SparkSession, nodes_path: str, completions_path: str, out: str) -> DataFrame:
    """Entry point: record completion reports in a new snapshot at ``out``; rerunning on
    the output changes nothing."""
    from logflow.sources.schemas import TASK_COMPLETIONS, TASK_NODES

    tree = spark.read.schema(TASK_NODES).parquet(nodes_path)
    done = spark.read.schema(TASK_COMPLETIONS).parquet(completions_path)
    return write_snapshot(spark, tk.mark_handled(tree, done), out)


def purge_snapshot(spark: SparkSession, nodes_path: str, out: str, root: str = ROOT) -> DataFrame:
    """Entry point: write the tree without finished leaf tasks to a new snapshot at ``out``."""
    from logflow.sources.schemas import TASK_NODES

    tree = spark.read.schema(TASK_NODES).parquet(nodes_path)
    return write_snapshot(spark, tk.purge_handled(tree, root), out)


def task_nodes_at_depth(spark: SparkSession, folder: str) -> DataFrame:
    return tk.nodes_at_depth(nodes(spark, folder), ROOT, 3)


def pending_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return tk.pending_tasks(nodes(spark, folder), ROOT)


def task_pick(spark: SparkSession, folder: str) -> DataFrame:
    return tk.pick_task(nodes(spark, folder), locks(spark, folder), ROOT)


def next_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return tk.next_tasks(nodes(spark, folder), locks(spark, folder), ROOT, 10)


def task_pick_and_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Pick the next free pending task, then store the tree with it marked handled."""
    return pick_and_complete(
        spark,
        table_path(folder, "task_nodes"),
        table_path(folder, "task_locks"),
        run_folder(spark, "task-pick") + "/task_nodes",
    )


def mark_tasks_handled(spark: SparkSession, folder: str) -> DataFrame:
    return mark_handled_snapshot(
        spark,
        table_path(folder, "task_nodes"),
        table_path(folder, "task_completions"),
        run_folder(spark, "task-marked") + "/task_nodes",
    )


def purge_handled_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return purge_snapshot(
        spark, table_path(folder, "task_nodes"), run_folder(spark, "task-purged") + "/task_nodes"
    )


def task_backlog_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return tk.backlog_by_group(nodes(spark, folder), locks(spark, folder), ROOT)


def task_slot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tk.slot_gaps(nodes(spark, folder), ROOT)


def stale_task_locks(spark: SparkSession, folder: str) -> DataFrame:
    return tk.stale_locks(nodes(spark, folder), locks(spark, folder), ROOT)


def task_payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    return tk.payload_validation(nodes(spark, folder), ROOT)


def task_tree_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return tk.orphans(nodes(spark, folder))


def task_subtree_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tk.subtree_counts(nodes(spark, folder), ROOT)


def task_completion_latency(spark: SparkSession, folder: str) -> DataFrame:
    done = read_table(spark, folder, "task_completions")
    return tk.completion_latency(nodes(spark, folder), done, ROOT)


# Reference SQL (DuckDB) for the jobs above, over the tables as views.
_SEGMENTS = "string_split(substr(path, 7), '/')"
_IS_TASK = f"(path LIKE '/jobs/%' AND len({_SEGMENTS}) = 3 AND NOT list_contains({_SEGMENTS}, ''))"
_FLAG_TYPE = "json_type(payload, '$.is_handle')"
_STATE = f"""(CASE
  WHEN payload IS NULL OR NOT json_valid(payload) THEN 'invalid'
  WHEN json_type(payload) <> 'OBJECT' OR NOT json_exists(payload, '$.is_handle') THEN 'invalid'
  WHEN {_FLAG_TYPE} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       AND CAST(json_extract(payload, '$.is_handle') AS DOUBLE) = 1 THEN 'handled'
  WHEN {_FLAG_TYPE} = 'BOOLEAN' AND CAST(json_extract(payload, '$.is_handle') AS BOOLEAN) THEN 'handled'
  ELSE 'pending' END)"""
_TASKS = f"""tasks AS (
  SELECT *, {_STATE} AS state, {_SEGMENTS}[1] AS grp, {_SEGMENTS}[2] AS task, {_SEGMENTS}[3] AS slot
  FROM task_nodes WHERE {_IS_TASK})"""

TASK_NODES_SQL = f"SELECT path, payload, {_SEGMENTS} AS segments FROM task_nodes WHERE {_IS_TASK}"

PENDING_TASKS_SQL = f"WITH {_TASKS} SELECT path, payload FROM tasks WHERE state = 'pending'"

FREE_PENDING_RANKED_SQL = f"""
WITH {_TASKS}
SELECT CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS rank, path, payload
FROM tasks WHERE state = 'pending' AND path NOT IN (SELECT path FROM task_locks)
ORDER BY path LIMIT 10
"""

FIRST_FREE_PENDING_SQL = f"""
WITH {_TASKS}
SELECT path, payload FROM tasks
WHERE state = 'pending' AND path NOT IN (SELECT path FROM task_locks)
ORDER BY path LIMIT 1
"""

BACKLOG_SQL = f"""
WITH {_TASKS}
SELECT grp, task, count(*)::BIGINT AS n_slots,
       count(*) FILTER (WHERE state = 'pending')::BIGINT AS n_pending,
       count(*) FILTER (WHERE state = 'handled')::BIGINT AS n_handled,
       count(*) FILTER (WHERE state = 'invalid')::BIGINT AS n_invalid,
       count(*) FILTER (WHERE state = 'pending' AND path IN (SELECT path FROM task_locks))::BIGINT AS n_held,
       min(slot) FILTER (WHERE state = 'pending') AS oldest_pending
FROM tasks GROUP BY grp, task
"""

STALE_LOCKS_SQL = f"""
SELECT l.path, l.owner, l.session_id,
  CASE WHEN n.path IS NULL THEN 'missing'
       WHEN NOT {_IS_TASK.replace('path', 'n.path')} THEN 'not_task'
       WHEN {_STATE.replace('payload', 'n.payload')} = 'handled' THEN 'handled'
       ELSE 'invalid' END AS reason
FROM task_locks l LEFT JOIN task_nodes n ON l.path = n.path
WHERE n.path IS NULL OR NOT {_IS_TASK.replace('path', 'n.path')}
   OR {_STATE.replace('payload', 'n.payload')} <> 'pending'
"""

PAYLOAD_PROBLEMS_SQL = f"""
SELECT path, payload,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN NOT json_valid(payload) THEN 'not_json'
       WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
       ELSE 'no_flag' END AS problem
FROM task_nodes
WHERE {_IS_TASK} AND (payload IS NULL OR NOT json_valid(payload)
      OR json_type(payload) <> 'OBJECT' OR NOT json_exists(payload, '$.is_handle'))
"""

ORPHANS_SQL = """
SELECT path, regexp_extract(path, '^(.+)/[^/]*$', 1) AS missing_parent FROM task_nodes
WHERE path LIKE '/%' AND len(string_split(substr(path, 2), '/')) >= 2
  AND regexp_extract(path, '^(.+)/[^/]*$', 1) NOT IN (SELECT path FROM task_nodes)
"""

SUBTREE_COUNTS_SQL = f"""
WITH {_TASKS},
anc AS (
  SELECT '/jobs' AS path, state FROM tasks
  UNION ALL SELECT '/jobs/' || grp, state FROM tasks
  UNION ALL SELECT '/jobs/' || grp || '/' || task, state FROM tasks
)
SELECT path, count(*)::BIGINT AS n_tasks,
       count(*) FILTER (WHERE state = 'pending')::BIGINT AS n_pending,
       count(*) FILTER (WHERE state = 'handled')::BIGINT AS n_handled,
       count(*) FILTER (WHERE state = 'invalid')::BIGINT AS n_invalid
FROM anc GROUP BY path
"""

COMPLETION_LATENCY_SQL = f"""
WITH {_TASKS},
done AS (SELECT path, min(finished_at) AS done_at FROM task_completions GROUP BY path),
lat AS (
  SELECT grp, task,
         (epoch_us(done_at) - epoch_us(try_strptime(slot, '%Y.%m.%d.%H')::TIMESTAMP AT TIME ZONE 'UTC'))
           / 3600000000.0 AS h
  FROM tasks JOIN done USING (path)
)
SELECT grp, task, count(*)::BIGINT AS n_completed, avg(h) AS mean_latency_h, max(h) AS max_latency_h
FROM lat GROUP BY grp, task
"""

# Expected hours of each task that have no slot, gathered into runs.
SLOT_GAPS_SQL = f"""
WITH {_TASKS},
s AS (
  SELECT DISTINCT grp, task, try_strptime(slot, '%Y.%m.%d.%H') AS h FROM tasks
  WHERE regexp_full_match(slot, '[0-9]{{4}}(\\.[0-9]{{2}}){{3}}') AND try_strptime(slot, '%Y.%m.%d.%H') IS NOT NULL
),
r AS (SELECT grp, task, generate_series(min(h), max(h), INTERVAL 1 HOUR) AS hours FROM s GROUP BY grp, task),
e AS (SELECT grp, task, unnest(hours) AS h FROM r),
m AS (SELECT *, row_number() OVER (PARTITION BY grp, task ORDER BY h) AS i FROM e ANTI JOIN s USING (grp, task, h))
SELECT grp, task, min(h) AS gap_start, max(h) AS gap_end, count(*) AS n_missing
FROM m GROUP BY grp, task, h - to_hours(i)
"""
