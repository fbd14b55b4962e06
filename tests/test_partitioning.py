"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from logflow.plans import changelog, topics, traffic


@pytest.mark.parametrize(
    "job",
    [traffic.api_traffic_batch, traffic.count_by_path, traffic.disorder_report,
     changelog.account_history, changelog.noop_updates, topics.partition_load],
    ids=lambda f: f.__name__,
)
def test_same_result_for_any_partition_count(spark, sf001, job):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set(key, n)
            results.append(sorted(map(repr, job(spark, sf001).collect())))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]
