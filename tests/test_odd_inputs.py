"""Inputs that a job's own tables rarely hold: text after JSON, steady traffic, outages, exponents, no rules."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from logflow.functions.access_log import latency_ms
from logflow.functions.json_text import whole_json
from logflow.functions.sql_text import fingerprint
from logflow.functions.task_payload import payload_problem, payload_state
from logflow.operators import changelog, tasks

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def test_text_after_json_makes_it_invalid(spark):
    texts = ['{"is_handle": 0}', ' {"is_handle":1} ', '{"is_handle": 0} x', '{"is_handle": 0}, 1', '{"is_handle": 0}] [1', "1", "", None, "null"]
    rows = spark.createDataFrame([(t,) for t in texts], "p string").select(
        whole_json(F.col("p")).isNotNull().alias("whole"), payload_state(F.col("p")).alias("state"), payload_problem(F.col("p")).alias("why")
    ).collect()
    assert [r.whole for r in rows] == [True, True, False, False, False, True, False, False, True]
    assert [r.state for r in rows[:5]] == ["pending", "handled", "invalid", "invalid", "invalid"] and rows[2].why == "not_json"


def test_long_durations_and_exponents(spark):
    row = spark.range(1).select(latency_ms(F.lit("ms=5 x ms=12345678901")).alias("ms"), fingerprint(F.lit("select 1.5e3, 1e5, a1 from t")).alias("shape")).first()
    assert row.ms == 12345678901 and row.shape == "select ?, ?, a1 from t"


def test_no_rules_and_root_nodes(spark):
    statements = spark.createDataFrame([("drop",)], "statement string")
    assert changelog.audit_statements(statements, []).columns == ["statement", "rule", "severity"] and changelog.audit_statements(statements, []).count() == 0
    row = spark.range(1).select(tasks.ancestors(F.lit("/jobs")).alias("top"), tasks.ancestors(F.lit("/a/b/c")).alias("deep")).first()
    assert row.top == [] and row.deep == ["/a", "/a/b"]
