"""Access-log jobs against a plain-Python computation over the same records."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import os

import pyarrow.parquet as pq
import pytest

from paths import data_dir
from line_oracle import parse_line
from logflow.plans import traffic

UTC = dt.timezone.utc


def _epoch(t) -> int:
    return int(t.replace(tzinfo=UTC).timestamp()) if t.tzinfo is None else int(t.timestamp())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def expected(folder):
    rows = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    parsed = {}
    for rid, r in seen.items():
        raw = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        ts, path, status = parse_line(raw)
        parsed[rid] = dict(rec=r, raw=raw, ts=ts, path=path, status=status)
    counted = {k: v for k, v in parsed.items() if v["ts"] is not None}
    return dict(rows=rows, parsed=parsed, counted=counted)


def _windows(counted, size=60, slide=20):
    out = Counter()
    for v in counted.values():
        ts = v["ts"]
        start = ts - ts % slide
        while start > ts - size:
            out[(v["path"], start)] += 1
            start -= slide
    return out


def test_flagship_matches_brute_force(spark, folder, expected):
    got = {
        (r.path, _epoch(r.window_start)): (r.n, _epoch(r.window_end))
        for r in traffic.api_traffic_batch(spark, folder).collect()
    }
    want = _windows(expected["counted"])
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert all(end - start == 60 for (_, start), (_, end) in got.items())
    assert sum(v[0] for v in got.values()) == 3 * len(expected["counted"])


def test_tumbling_matches_brute_force(spark, folder, expected):
    got = Counter(
        {(r.path, _epoch(r.window_start)): r.n for r in traffic.tumbling_path_counts(spark, folder).collect()}
    )
    assert got == _windows(expected["counted"], 60, 60)


def test_count_by_path(spark, folder, expected):
    got = {r.path: r.n for r in traffic.count_by_path(spark, folder).collect()}
    assert got == dict(Counter(v["path"] for v in expected["counted"].values()))


def test_parse_keeps_every_row(spark, folder, expected):
    df = traffic.parse_access_log(spark, folder)
    assert df.count() == len(expected["rows"])
    assert df.columns == ["topic", "partition", "offset", "ts", "path", "status", "raw"]


def test_rejected_lines(spark, folder, expected):
    got = {(r.topic, r.partition, r.offset): (r.raw, r.status) for r in traffic.rejected_lines(spark, folder).collect()}
    want = {k: (v["raw"], v["status"]) for k, v in expected["parsed"].items() if v["status"] != "ok"}
    assert got == want
    ok = sum(1 for v in expected["parsed"].values() if v["status"] == "ok")
    assert len(got) + ok == len(expected["parsed"])


def test_top_paths_per_window(spark, folder, expected):
    by_window = defaultdict(list)
    for (path, start), n in _windows(expected["counted"]).items():
        by_window[start].append((-n, path))
    want = {}
    for start, items in by_window.items():
        for rank, (neg, path) in enumerate(sorted(items)[:10], start=1):
            want[(start, rank)] = (path, -neg)
    got = {
        (_epoch(r.window_start), r.rank): (r.path, r.n)
        for r in traffic.top_paths_per_window(spark, folder).collect()
    }
    assert got == want


def test_window_contents_and_reports(spark, folder, expected):
    contents = traffic.api_window_contents(spark, folder)
    rows = contents.collect()
    assert all(len(r.elements) == r.n for r in rows)
    assert all([e.ts for e in r.elements] == sorted(e.ts for e in r.elements) for r in rows)
    reports = {(r.path, _epoch(r.window_start)): r.report for r in traffic.api_window_reports(spark, folder).collect()}
    sample = rows[0]
    start = sample.window_start.replace(tzinfo=UTC) if sample.window_start.tzinfo is None else sample.window_start
    end = start + dt.timedelta(seconds=60)
    items = ", ".join(f"({_epoch(e.ts)},{e.path})" for e in sample.elements)
    text = (
        f"key=[{sample.path}]的窗口[{start:%Y-%m-%d %H:%M:%S}.000, {end:%Y-%m-%d %H:%M:%S}.000)"
        f"包含{sample.n}条数据===>[{items}]"
    )
    assert reports[(sample.path, _epoch(sample.window_start))] == text


def test_requests_by_client_path(spark, folder, expected):
    want = Counter()
    for v in expected["counted"].values():
        key = v["rec"]["key"]
        want[(None if key is None else key.decode("utf-8", "replace"), v["path"])] += 1
    got = Counter({(r.client, r.path): r.n for r in traffic.requests_by_client_path(spark, folder).collect()})
    assert got == want


def test_parse_status_by_hour(spark, folder, expected):
    want = Counter()
    for v in expected["parsed"].values():
        hour = _epoch(v["rec"]["timestamp"]) // 3600 * 3600
        want[(v["rec"]["topic"], hour, v["status"])] += 1
    got = Counter({(r.topic, _epoch(r.hour), r.status): r.n for r in traffic.parse_status_by_hour(spark, folder).collect()})
    assert got == want


def test_path_first_last_seen(spark, folder, expected):
    acc = {}
    for v in expected["counted"].values():
        a = acc.setdefault(v["path"], [v["ts"], v["ts"], 0, set()])
        a[0], a[1], a[2] = min(a[0], v["ts"]), max(a[1], v["ts"]), a[2] + 1
        if v["rec"]["key"] is not None:
            a[3].add(v["rec"]["key"])
    want = {p: (a[0], a[1], a[2], len(a[3])) for p, a in acc.items()}
    got = {
        r.path: (_epoch(r.first_ts), _epoch(r.last_ts), r.n, r.n_clients)
        for r in traffic.path_first_last_seen(spark, folder).collect()
    }
    assert got == want


def test_daily_path_rollup_totals(spark, folder, expected):
    rows = traffic.daily_path_rollup(spark, folder).collect()
    total = [r.n for r in rows if r.day is None and r.path is None]
    assert total == [len(expected["counted"])]
    per_day = Counter()
    for v in expected["counted"].values():
        per_day[dt.datetime.fromtimestamp(v["ts"], UTC).date()] += 1
    assert {r.day: r.n for r in rows if r.day is not None and r.path is None} == dict(per_day)
    detail = sum(r.n for r in rows if r.path is not None)
    assert detail == len(expected["counted"])


def test_approximate_distinct_paths_within_bound(spark, folder, expected):
    exact = defaultdict(set)
    for v in expected["counted"].values():
        exact[v["ts"] // 60 * 60].add(v["path"])
    got = {_epoch(r.minute): r.n_paths_est for r in traffic.distinct_paths_per_minute_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - len(p)) <= 0.05 * len(p) for m, p in exact.items())


def test_distinct_clients_within_bound(spark, folder, expected):
    exact = defaultdict(set)
    for v in expected["counted"].values():
        k = (v["path"], v["ts"] // 3600 * 3600)
        exact.setdefault(k, set())
        if v["rec"]["key"] is not None:
            exact[k].add(v["rec"]["key"])
    got = {(r.path, _epoch(r.hour)): r.n_clients_est for r in traffic.distinct_clients_per_path_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(c)) <= 0.05 * len(c) for k, c in exact.items())


def test_heavy_hitters_bounds(spark, folder, expected):
    counts = Counter(v["path"] for v in expected["counted"].values())
    total = len(expected["counted"])
    got = {r.path: r.n_est for r in traffic.heavy_hitter_paths_approx(spark, folder).collect()}
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.009 * total:
            assert p not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_ingest_delay_by_partition(spark, folder, expected):
    acc = defaultdict(list)
    for v in expected["counted"].values():
        rec = v["rec"]
        delay = rec["timestamp"].timestamp() - v["ts"]
        acc[(rec["topic"], rec["partition"])].append(delay)
    got = {(r.topic, r.partition): r for r in traffic.ingest_delay_by_partition(spark, folder).collect()}
    assert set(got) == set(acc)
    for k, ds in acc.items():
        r = got[k]
        assert r.n == len(ds) and r.n_over_5s == sum(d > 5 for d in ds)
        assert r.mean_delay_s == pytest.approx(sum(ds) / len(ds), abs=1e-6)
        assert r.max_delay_s == pytest.approx(max(ds), abs=1e-6)


def test_disorder_report_matches_brute_force(spark, folder, expected):
    arrivals = sorted(
        expected["counted"].values(),
        key=lambda v: (v["rec"]["timestamp"], v["rec"]["topic"], v["rec"]["partition"], v["rec"]["offset"]),
    )
    newest = None
    acc = defaultdict(lambda: [0, 0, 0])
    for v in arrivals:
        lag = 0 if newest is None else max(0, newest - v["ts"])
        a = acc[v["path"]]
        a[0] += 1
        a[1] += lag > 5
        a[2] = max(a[2], lag)
        newest = v["ts"] if newest is None else max(newest, v["ts"])
    got = {r.path: (r.n, r.n_late, r.max_lag_s) for r in traffic.disorder_report(spark, folder).collect()}
    assert got == {p: tuple(a) for p, a in acc.items()}


def test_window_contents_members_match_brute_force(spark, folder, expected):
    members = defaultdict(list)
    for v in expected["counted"].values():
        ts = v["ts"]
        start = ts - ts % 20
        while start > ts - 60:
            members[(v["path"], start)].append(ts)
            start -= 20
    got = {
        (r.path, _epoch(r.window_start)): [_epoch(e.ts) for e in r.elements]
        for r in traffic.api_window_contents(spark, folder).collect()
    }
    assert got == {k: sorted(v) for k, v in members.items()}


def test_window_report_labels_are_replaceable(spark, tiny):
    from logflow.operators import windows as win

    contents = traffic.api_window_contents(spark, tiny)
    plain = win.window_report(contents, labels=("path ", " window ", " holds ", " items ", ""))
    r = plain.orderBy("path", "window_start").first()
    assert r.report.startswith(f"path {r.path} window ")
    assert f" holds {r.n} items (" in r.report


def test_backfill_adds_only_the_day_asked_for(spark, scratch):
    import datetime as dt

    from logflow.plans.traffic import backfill_window_counts

    def at(day, minute):
        return dt.datetime(2025, 3, day, 0, minute, tzinfo=dt.timezone.utc)

    parsed = spark.createDataFrame(
        [("t", 0, i, at(day, 5), "/a", "ok") for i, day in enumerate([3, 4, 4, 5])] + [("t", 0, 1, at(4, 5), "/a", "ok")],
        "topic string, partition int, offset long, ts timestamp, path string, status string",
    )
    old = [("/a", at(4, 5), at(4, 6), 9, 0), ("/old", at(4, 5), at(4, 6), 1, 0), ("/a", at(3, 5), at(3, 6), 7, 0)]
    spark.createDataFrame(old, "path string, window_start timestamp, window_end timestamp, n long, batch_id long").write.parquet(f"{scratch}/counts")
    for _ in range(2):
        counts = backfill_window_counts(spark, parsed, f"{scratch}/counts", dt.date(2025, 3, 4), slide="60 seconds")
        assert sorted((r.path, r.n) for r in counts.collect()) == [("/a", 2), ("/a", 7), ("/old", 1)]
