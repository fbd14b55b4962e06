"""Task-tree jobs on a small hand-made tree and on the test tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from logflow.operators import tasks as tk
from logflow.plans import tasks as plans

# A made-up task tree: the seed's shape plus odd payloads, a sibling root, a
# deeper lock child and a node whose parent is absent.
NODES = [
    ("/jobs", "0"),
    ("/jobs/c1", "0"),
    ("/jobs/c1/task1", "0"),
    ("/jobs/c1/task1/2022.01.01.01", '{"is_handle": 0}'),
    ("/jobs/c1/task1/2022.01.01.02", '{"is_handle": 0, "meta": {"try": [1, 2]}}'),
    ("/jobs/c1/task1/2022.01.01.03", '{"is_handle": 1}'),
    ("/jobs/c1/task1/2022.01.01.04", '{"is_handle": true}'),
    ("/jobs/c1/task1/2022.01.01.05", '{"is_handle": 1.0}'),
    ("/jobs/c1/task1/2022.01.01.06", '{"is_handle": 2}'),
    ("/jobs/c1/task1/2022.01.01.07", '{"is_handle": "1"}'),
    ("/jobs/c1/task1/2022.01.01.08", '{"is_handle": null}'),
    ("/jobs/c1/task1/2022.01.01.09", "{}"),
    ("/jobs/c1/task1/2022.01.01.10", "x"),
    ("/jobs/c1/task1/2022.01.01.11", None),
    ("/jobs/c1/task1/2022.01.01.12", '{"IS_HANDLE": 1}'),
    ("/jobs/c1/task1/2022.01.01.03/lock-0001", ""),
    ("/jobs2/c1/task1/2022.01.01.01", '{"is_handle": 0}'),
    ("/jobs/c2/task9/2022.02.01.00", '{"is_handle": 0}'),
]


@pytest.fixture()
def tree(spark):
    rows = [(p, v, 1, None, 0) for p, v in NODES]
    return spark.createDataFrame(
        rows, "path string, payload string, version int, mtime timestamp, ephemeral_owner bigint"
    )


def _paths(df):
    return sorted(r.path for r in df.collect())


def test_pending_handled_invalid(spark, tree):
    pending = _paths(tk.pending_tasks(tree, "jobs"))
    assert pending == [
        "/jobs/c1/task1/2022.01.01.01", "/jobs/c1/task1/2022.01.01.02",
        "/jobs/c1/task1/2022.01.01.06", "/jobs/c1/task1/2022.01.01.07",
        "/jobs/c1/task1/2022.01.01.08", "/jobs/c2/task9/2022.02.01.00",
    ]
    problems = {r.path[-2:]: r.problem for r in tk.payload_validation(tree, "/jobs").collect()}
    assert problems == {"09": "no_flag", "10": "not_json", "11": "null_payload", "12": "no_flag"}


def test_pick_skips_held_and_returns_nothing_when_all_held(spark, tree):
    none_held = spark.createDataFrame([], "path string")
    assert _paths(tk.pick_task(tree, none_held, "/jobs")) == ["/jobs/c1/task1/2022.01.01.01"]
    held = spark.createDataFrame([("/jobs/c1/task1/2022.01.01.01",)], "path string")
    assert _paths(tk.pick_task(tree, held, "/jobs/")) == ["/jobs/c1/task1/2022.01.01.02"]
    everything = tk.pending_tasks(tree, "/jobs").select("path")
    assert tk.pick_task(tree, everything, "/jobs").count() == 0


def test_mark_handled_keeps_other_fields_and_is_idempotent(spark, tree):
    done = spark.createDataFrame(
        [("/jobs/c1/task1/2022.01.01.02",), ("/jobs/c1/task1/2022.01.01.02",),
         ("jobs/c1/task1/2022.01.01.01",), ("/jobs/c1/task1/2022.01.01.10",)],
        "path string",
    )
    once = tk.mark_handled(tree, done)
    rows = {r.path: r for r in once.collect()}
    marked = rows["/jobs/c1/task1/2022.01.01.02"]
    assert json.loads(marked.payload) == {"is_handle": 1, "meta": {"try": [1, 2]}}
    assert marked.version == 2
    assert rows["/jobs/c1/task1/2022.01.01.01"].payload == '{"is_handle": 0}'
    assert rows["/jobs/c1/task1/2022.01.01.10"].payload == "x"
    twice = {r.path: (r.payload, r.version) for r in tk.mark_handled(once, done).collect()}
    assert twice == {p: (r.payload, r.version) for p, r in rows.items()}


def test_purge_keeps_handled_nodes_with_children(spark, tree):
    kept = set(_paths(tk.purge_handled(tree, "/jobs")))
    assert "/jobs/c1/task1/2022.01.01.03" in kept
    assert "/jobs/c1/task1/2022.01.01.04" not in kept
    assert "/jobs/c1/task1/2022.01.01.05" not in kept
    assert len(kept) == len(NODES) - 2


def test_depth_and_orphans(spark, tree):
    at_depth = tk.nodes_at_depth(tree, "/jobs").collect()
    assert all(len(r.segments) == 3 for r in at_depth)
    assert "/jobs/c1/task1/2022.01.01.03/lock-0001" not in {r.path for r in at_depth}
    orphans = {r.path: r.missing_parent for r in tk.orphans(tree).collect()}
    assert orphans["/jobs/c2/task9/2022.02.01.00"] == "/jobs/c2/task9"
    assert "/jobs" not in orphans


def test_pick_and_complete_writes_a_new_snapshot(spark, sf001):
    before = {r.path: r for r in plans.nodes(spark, sf001).collect()}
    picked = plans.task_pick(spark, sf001).collect()
    after = {r.path: r for r in plans.task_pick_and_complete(spark, sf001).collect()}
    assert set(after) == set(before)
    changed = [p for p in after if (after[p].payload, after[p].version) != (before[p].payload, before[p].version)]
    assert changed == [picked[0].path]
    assert json.loads(after[changed[0]].payload)["is_handle"] == 1
    assert after[changed[0]].version == before[changed[0]].version + 1
    raw = pq.read_table(f"{sf001}/task_nodes.parquet").num_rows
    assert raw == len(before)


def test_mark_tasks_handled_on_tables_matches_python(spark, sf001):
    nodes = pq.read_table(f"{sf001}/task_nodes.parquet").to_pylist()
    done = {r["path"] for r in pq.read_table(f"{sf001}/task_completions.parquet").to_pylist()}

    def pending(payload):
        try:
            obj = json.loads(payload)
        except (TypeError, ValueError):
            return False
        if not isinstance(obj, dict) or "is_handle" not in obj:
            return False
        v = obj["is_handle"]
        return not (v is True or (type(v) in (int, float) and v == 1))

    got = {r.path: r for r in plans.mark_tasks_handled(spark, sf001).collect()}
    for n in nodes:
        r = got[n["path"]]
        if n["path"] in done and pending(n["payload"]):
            want = dict(json.loads(n["payload"]), is_handle=1)
            assert json.loads(r.payload) == want and r.version == n["version"] + 1
        else:
            assert (r.payload, r.version) == (n["payload"], n["version"])


def test_mark_handled_snapshot_rerun_changes_nothing(spark, sf001, scratch):
    first = plans.mark_handled_snapshot(
        spark, f"{sf001}/task_nodes.parquet", f"{sf001}/task_completions.parquet", f"{scratch}/v1"
    )
    second = plans.mark_handled_snapshot(
        spark, f"{scratch}/v1", f"{sf001}/task_completions.parquet", f"{scratch}/v2"
    )
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    with pytest.raises(Exception):
        plans.mark_handled_snapshot(spark, f"{scratch}/v1", f"{sf001}/task_completions.parquet", f"{scratch}/v1")
