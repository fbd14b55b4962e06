"""Command-line runner, unthrottled statement logging and the console/memory tail."""

from __future__ import annotations

from logflow.__main__ import main
from logflow.operators import query_log as ql
from logflow.plans import query_log, traffic
from logflow.sources.tables import read_table


def test_command_line_runs_a_job(spark, tiny, scratch):
    main(["traffic.count_by_path", tiny, f"{scratch}/out"])
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))
    assert got == sorted(map(tuple, traffic.count_by_path(spark, tiny).collect()))


def test_throttle_limit_zero_keeps_every_unindexed_statement(spark, sf001):
    log = read_table(spark, sf001, "query_log")
    unlimited = ql.throttle_unindexed(log, per_minute=0)
    assert sorted(map(tuple, unlimited.collect())) == sorted(
        map(tuple, query_log.slow_or_unindexed(spark, sf001).collect())
    )
