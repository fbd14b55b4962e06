"""Hand-made access-log lines and URIs, including odd ones, through the parser."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from line_oracle import parse_line
from logflow.operators.access_log import parse_access_log, parse_lines
from logflow.sources.schemas import TOPIC_RECORDS

# Lines are made up for the test, in the shape of the gateway's trace lines.
LINES = [
    ("I: 24-01-01 08:00:00 uri[/a] x", 1704067200, "/a", "ok"),
    ("24-01-01 08:00:00 uri[/a]", None, "", "no_match"),
    ("I: 2024-01-01 08:00:00 uri[/a]", None, "", "no_match"),
    ("I: 24-01-01 08:00:00 uri[/a]\n", None, "", "no_match"),
    ("I: 24-01-01 08:00:00 uri[/a] ", None, "", "no_match"),
    ("I: 24-01-01 08:00:00 uri[/a] r: 24-01-01 08:00:09 uri[/b]", 1704067209, "/b", "ok"),
    ("I: 24-01-01 08:00:00 uri[/a?ids[0]=1]", 1704067200, "/a", "ok"),
    ("I: 24-01-01 08:00:00 uri[]", 1704067200, "", "ok"),
    ("I: 24-02-30 10:00:00 uri[/a]", None, "", "bad_time"),
    ("I: 24-01-01 24:00:00 uri[/a]", None, "", "bad_time"),
    ("I: 24-13-01 00:00:00 uri[/a]", None, "", "bad_time"),
    ("I: 24-01-01 00:00:60 uri[/a]", None, "", "bad_time"),
    ("I: 99-12-31 23:59:59 uri[/a]", 4102415999, "/a", "ok"),
    ("I: 69-01-01 08:00:00 uri[/a]", 3124224000, "/a", "ok"),
    ("I: 24-01-01 08:00:00 uri[/a b]", 1704067200, "", "bad_uri"),
]

URIS = [
    ("/a/b?x=1", "/a/b"), ("/a#f", "/a"), ("//a/b", "a/b"), ("///a", "/a"),
    ("/a%20b", "/a b"), ("/a+b", "/a+b"), ("/a%2Fb", "/a/b"), ("/%2Fa", "a"),
    ("/%E4%B8%AD", "/中"), ("/%FF", "/�"), ("/a/../b", "/a/../b"), ("/a;v=1", "/a;v=1"),
    ("api/v1", "/v1"), ("http://x/y", "x/y"), ("api", ""), ("?x=1", ""), ("/API/V1/", "/API/V1/"),
]
BAD_URIS = ["/a b", "/a%zz", "/a?q={1}", "/a|b", "/a%"]


def _parse(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "raw string")
    return parse_lines(df, "raw").select("raw", F.unix_seconds("ts").alias("t"), "path", "status").collect()


def test_line_vectors(spark):
    got = _parse(spark, [line for line, *_ in LINES])
    for (line, t, path, status), r in zip(LINES, got):
        assert (r.t, r.path, r.status) == (t, path, status), line
        assert parse_line(line) == (t, path, status)


@pytest.mark.parametrize("uri,path", URIS)
def test_uri_vectors(spark, uri, path):
    (r,) = _parse(spark, [f"I: 24-01-01 08:00:00 uri[{uri}]"])
    assert (r.path, r.status) == (path, "ok")


@pytest.mark.parametrize("uri", BAD_URIS)
def test_illegal_uris_keep_time(spark, uri):
    (r,) = _parse(spark, [f"I: 24-01-01 08:00:00 uri[{uri}]"])
    assert (r.t, r.path, r.status) == (1704067200, "", "bad_uri")


def test_bytes_null_and_invalid_utf8(spark):
    # Made-up records: a tombstone, deliberately broken UTF-8 and raw CJK bytes.
    rows = [
        (None, None, "t", 0, 0, None, 0),
        (None, b"\xff\x61: 24-01-01 08:00:00 uri[/%C3]", "t", 0, 1, None, 0),
        (b"k", b"x: 24-01-01 08:00:00 uri[/\xe4\xb8\xad]", "t", 0, 2, None, 0),
    ]
    df = spark.createDataFrame(rows, TOPIC_RECORDS)
    got = {r.offset: r for r in parse_access_log(df).collect()}
    assert got[0].status == "no_match" and got[0].raw is None and got[0].ts is None
    assert got[1].raw.startswith("�a") and got[1].path == "/�"
    assert got[2].path == "/中"


def test_long_query_string_does_not_break_the_parser(spark):
    line = "I: 24-01-01 08:00:00 uri[/a?" + "x=1&" * 50_000 + "] tail"
    (r,) = _parse(spark, [line])
    assert (r.path, r.status) == ("/a", "ok")


def test_flagship_plan_has_one_exchange_per_key_and_no_python(spark, sf001):
    from logflow.plans.traffic import api_traffic_batch

    plan = api_traffic_batch(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2


def test_http_status_is_read_behind_the_uri(spark):
    from logflow.functions.access_log import http_status

    stamp = "web: 25-03-03 08:00:00 uri"
    lines = {
        f"{stamp}[/a] status=404 client=1": 404,
        f"{stamp}[/a] status=599": 599,
        f"{stamp}[/a status=500] client=1": None,
        f"{stamp}[/a] x=[status=500] status=- status=200": None,
        f"{stamp}[/a] client=1 status=0": None,
        f"{stamp}[/a] status=600": None,
        f"{stamp}[/a] status=20": None,
        f"{stamp}[/a] status=\u0662\u0660\u0660": None,
        f"{stamp}[/a] status=200 {stamp}[/b] status=301 x": 301,
        f"{stamp}[/a] status=200\n at x": None,
        "status=200": None,
    }
    rows = spark.createDataFrame([(line,) for line in lines], "raw string").select("raw", http_status("raw").alias("status"))
    assert {r.raw: r.status for r in rows.collect()} == lines


def test_status_counts_hold_every_request_of_the_response_topic(spark, sf001):
    from logflow.operators import access_log as alo
    from logflow.plans import traffic
    from logflow.sources.tables import read_table

    counts = traffic.path_status_codes(spark, sf001).collect()
    requests = alo.counted_requests(alo.parse_access_log(read_table(spark, sf001, "response_records")))
    assert sum(r.n for r in counts) == requests.count()
    assert {r.http_status for r in counts} >= {None, 200}
