"""Change-log jobs checked against plain-Python replays of the log."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from logflow.operators import changelog as cl
from logflow.plans import changelog
from logflow.sources.schemas import ACCOUNT_COLUMNS, BINLOG_EVENTS

CHANGE_OPS = {"INSERT", "UPDATE", "DELETE"}


@pytest.fixture(scope="module")
def log(sf001):
    rows = pq.read_table(f"{sf001}/binlog_events.parquet").to_pylist()
    once = {r["seq"]: r for r in rows}
    return [once[s] for s in sorted(once)]


def _changes(log):
    return [r for r in log if r["op"] in CHANGE_OPS and r["tbl"] is not None and r["row_id"] is not None]


def test_noop_updates_match_python(spark, sf001, log):
    prev = {}
    want = set()
    for r in _changes(log):
        key = (r["tbl"], r["row_id"])
        p = prev.get(key)
        if r["op"] == "UPDATE" and p is not None and p["op"] in ("INSERT", "UPDATE"):
            try:
                same = json.loads(r["row_after"]) == json.loads(p["row_after"])
            except (TypeError, ValueError):
                same = False
            if same:
                want.add((r["seq"], r["tbl"], r["row_id"]))
        prev[key] = r
    got = {(x.seq, x.tbl, x.row_id) for x in changelog.noop_updates(spark, sf001).collect()}
    assert got == want


def _replay(base, log, until=None):
    table = {r["id"]: {c: r[c] for c in ACCOUNT_COLUMNS} | {"last_seq": None} for r in base}
    for r in _changes(log):
        if r["tbl"] != "accounts" or (until is not None and r["ts"] > until):
            continue
        if r["op"] == "DELETE":
            table.pop(r["row_id"], None)
            continue
        try:
            img = json.loads(r["row_after"])
        except (TypeError, ValueError):
            img = {}
        img = img if isinstance(img, dict) else {}
        table[r["row_id"]] = {c: img.get(c) for c in ACCOUNT_COLUMNS} | {"last_seq": r["seq"]}
    return table


def test_restore_as_of_matches_replay(spark, sf001, log):
    base = pq.read_table(f"{sf001}/account_snapshot.parquet").to_pylist()
    want = _replay(base, log, changelog.ACCOUNTS_CUTOFF)
    got = {r.id: {c: r[c] for c in ACCOUNT_COLUMNS} for r in changelog.account_snapshot_as_of(spark, sf001).collect()}
    assert got == {k: {c: v[c] for c in ACCOUNT_COLUMNS} for k, v in want.items()}


def test_snapshot_of_hand_made_log(spark):
    # A made-up log: delete then re-insert, a no-op update, a change at the
    # cut-off, a replayed copy, a statement without a row.
    import datetime as dt

    def t(minute):
        return dt.datetime(2025, 1, 1, 0, minute, tzinfo=dt.timezone.utc)

    rows = [
        (1, "f", 1, 1, 1, t(0), "shop", "a", "INSERT", 7, '{"v": 1}', "i"),
        (2, "f", 2, 1, 1, t(1), "shop", "a", "DELETE", 7, None, "d"),
        (3, "f", 3, 1, 2, t(2), "shop", "a", "INSERT", 7, '{"v": 2}', "i"),
        (4, "f", 4, 1, 2, t(3), "shop", "a", "UPDATE", 7, '{"v":2}', "u"),
        (4, "f", 4, 1, 2, t(3), "shop", "a", "UPDATE", 7, '{"v":2}', "u"),
        (5, "f", 5, 1, 3, t(5), "shop", "a", "UPDATE", 8, '{"v": 3}', "u"),
        (6, "f", 6, 1, 3, t(6), "shop", None, "QUERY", None, None, "create table"),
    ]
    ev = spark.createDataFrame(rows, BINLOG_EVENTS)
    snap = {(r.tbl, r.row_id): r.seq for r in cl.snapshot_as_of(ev, t(5)).collect()}
    assert snap == {("a", 7): 4, ("a", 8): 5}
    assert {r.seq for r in cl.noop_updates(ev).collect()} == {4}
    dr = [(r.row_id, r.n_deletes, r.n_reinserts, r.last_op) for r in cl.delete_reinsert_keys(ev).collect()]
    assert dr == [(7, 1, 1, "UPDATE")]
    hist = {r.seq: r.next_seq for r in cl.history(cl.row_changes(ev)).collect()}
    assert hist == {1: 2, 2: 3, 3: 4, 4: None, 5: None}
