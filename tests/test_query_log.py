"""Statement-log jobs: fingerprints, quantile bounds and long statements."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logflow.functions.sql_text import fingerprint
from logflow.plans import query_log

CASES = [
    ("SELECT * FROM t WHERE id = 42;", "select * from t where id = ?"),
    ("select a from t where name = 'it''s' and x=1.5", "select a from t where name = ? and x=?"),
    ("SELECT /* hint */ a FROM t1 WHERE b IN (1, 2,3)", "select a from t1 where b in (?+)"),
    ("SELECT a\n  FROM  t WHERE s = 'open", "select a from t where s = ?"),
    ("UPDATE t SET c2 = 'x' WHERE id IN ('a', 'b');", "update t set c2 = ? where id in (?+)"),
    ("select 1 ;", "select ?"),
    ("select .5, 1., 0x1F, -2.5E-3, 1e5", "select ?, ?, ?, -?, ?"),
    ("select t1.c, x1, 0xZZ from t.5a", "select t1.c, x1, 0xzz from t.5a"),
    ("select col_1, t2.c3 from t2", "select col_1, t2.c3 from t2"),
    ("select f(1, a)", "select f(?, a)"),
]


@pytest.mark.parametrize("sql,want", CASES)
def test_fingerprint_vectors(spark, sql, want):
    df = spark.createDataFrame([(sql,)], "s string")
    assert df.select(fingerprint("s").alias("f")).first().f == want


def test_fingerprint_of_a_huge_in_list(spark):
    ids = ", ".join(str(i) for i in range(60_000))
    sql = f"SELECT * FROM t WHERE id IN ({ids}) AND note = '{'x' * 50_000}'"
    df = spark.createDataFrame([(sql,)], "s string")
    assert df.select(fingerprint("s").alias("f")).first().f == "select * from t where id in (?+) and note = ?"


def test_digest_counts_add_up(spark, sf001):
    rows = {r["query_id"]: r for r in pq.read_table(f"{sf001}/query_log.parquet").to_pylist()}
    got = query_log.slow_query_digest(spark, sf001).collect()
    assert sum(r.n for r in got) == len(rows)
    assert sum(r.total_time_us for r in got) == sum(r["query_time_us"] for r in rows.values())
    assert sum(r.n_slow for r in got) == sum(r["query_time_us"] > 10_000_000 for r in rows.values())


def test_quantiles_within_rank_bounds(spark, sf001):
    rows = {r["query_id"]: r for r in pq.read_table(f"{sf001}/query_log.parquet").to_pylist()}
    groups = defaultdict(list)
    for r in rows.values():
        hour = int(r["ts"].timestamp()) // 3600 * 3600
        groups[(r["db"], hour)].append(r["query_time_us"])
    got = query_log.slow_query_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.db, int(r.hour.timestamp()) // 3600 * 3600)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_throttle_keeps_every_slow_statement(spark, sf001):
    kept = query_log.throttle_unindexed(spark, sf001)
    slow = query_log.slow_queries(spark, sf001)
    assert slow.join(kept, "query_id", "left_anti").count() == 0
    per_minute = (
        kept.filter((F.col("query_time_us") <= 10_000_000))
        .groupBy(F.date_trunc("minute", "ts"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert per_minute <= 10
