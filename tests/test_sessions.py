"""Client sessions against a plain walk through each client's requests."""

from __future__ import annotations

import datetime as dt
import random
from logflow.plans import traffic

START = dt.datetime(2025, 3, 3, 23, 10)
SILENCE = dt.timedelta(minutes=30)


def walked(requests):
    out, open_sessions = [], {}
    for client, ts, path in sorted((r for r in requests if None not in r[:2]), key=lambda r: r[:2]):
        last = open_sessions.get(client)
        if last is None or ts - last[1] >= SILENCE:
            last = open_sessions[client] = [ts, ts, 0, set()]
            out.append((client, last))
        last[1], last[2] = ts, last[2] + 1
        last[3].add(path)
    return sorted((client, start, end, n, len(paths)) for client, (start, end, n, paths) in out)


def test_sessions_hold_every_request_with_a_key(spark, tiny):
    requests = [(bytes(r.key).decode(errors="replace"), r.ts, r.path) for r in traffic.requests(spark, tiny, extra=["key"]).collect() if r.key is not None]
    assert sorted(map(tuple, traffic.client_sessions(spark, tiny).collect())) == walked(requests)
