"""The Arrow-batched passes carry state across batches of one partition.

With tiny Arrow batches every partition spans many batches, which exercises
the carried row between batches and the partition boundary rows.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from logflow.plans import changelog, topics


@pytest.fixture()
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "37")
    yield
    spark.conf.set(key, before)


def test_next_change_with_small_batches(spark, sf001, small_batches):
    assert_same(changelog.account_history(spark, sf001), duck(sf001), changelog.ACCOUNT_VERSIONS_SQL)


def test_previous_change_with_small_batches(spark, sf001, small_batches):
    from test_changelog import _changes  # the plain-Python replay helpers
    import json
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{sf001}/binlog_events.parquet").to_pylist()
    once = {r["seq"]: r for r in rows}
    log = [once[s] for s in sorted(once)]
    prev, want = {}, set()
    for r in _changes(log):
        key = (r["tbl"], r["row_id"])
        p = prev.get(key)
        if r["op"] == "UPDATE" and p is not None and p["op"] in ("INSERT", "UPDATE"):
            try:
                if json.loads(r["row_after"]) == json.loads(p["row_after"]):
                    want.add((r["seq"], r["tbl"], r["row_id"]))
            except (TypeError, ValueError):
                pass
        prev[key] = r
    got = {(x.seq, x.tbl, x.row_id) for x in changelog.noop_updates(spark, sf001).collect()}
    assert got == want


def test_offset_gaps_with_small_batches(spark, sf001, small_batches):
    assert_same(topics.offset_gaps(spark, sf001), duck(sf001), topics.OFFSET_GAPS_SQL)


def test_disorder_with_small_batches(spark, sf001, small_batches):
    from collections import defaultdict

    import pyarrow.parquet as pq

    from line_oracle import parse_line
    from logflow.plans import traffic

    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    counted = []
    for r in seen.values():
        ts, path, _ = parse_line(None if r["value"] is None else r["value"].decode("utf-8", "replace"))
        if ts is not None:
            counted.append((r["timestamp"], r["topic"], r["partition"], r["offset"], ts, path))
    counted.sort()
    newest, acc = None, defaultdict(lambda: [0, 0, 0])
    for *_, ts, path in counted:
        lag = 0 if newest is None else max(0, newest - ts)
        a = acc[path]
        a[0], a[1], a[2] = a[0] + 1, a[1] + (lag > 5), max(a[2], lag)
        newest = ts if newest is None else max(newest, ts)
    got = {r.path: (r.n, r.n_late, r.max_lag_s) for r in traffic.disorder_report(spark, sf001).collect()}
    assert got == {p: tuple(a) for p, a in acc.items()}
