"""Named jobs over the executed-statement log ``query_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logflow.operators import changelog as cl
from logflow.operators import query_log as ql
from logflow.sources.tables import read_table


def statements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_log")


def query_log_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return ql.dedupe_statements(statements(spark, folder))


def slow_queries(spark: SparkSession, folder: str) -> DataFrame:
    return ql.slow_queries(statements(spark, folder))


def slow_or_unindexed(spark: SparkSession, folder: str) -> DataFrame:
    return ql.slow_queries(statements(spark, folder), include_unindexed=True)


def throttle_unindexed(spark: SparkSession, folder: str) -> DataFrame:
    return ql.throttle_unindexed(statements(spark, folder), per_minute=10)


def slow_query_digest(spark: SparkSession, folder: str) -> DataFrame:
    return ql.digest(statements(spark, folder))


def slow_log_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return ql.hourly_load(statements(spark, folder))


def slow_query_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ql.time_quantiles(statements(spark, folder))


def unindexed_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return ql.unindexed_by_client(statements(spark, folder))


def audit_query_log(spark: SparkSession, folder: str) -> DataFrame:
    rules = cl.load_rules(read_table(spark, folder, "audit_rules"))
    hits = cl.audit_statements(statements(spark, folder), rules, "sql_text")
    return ql.dedupe_statements(hits.select("query_id", "ts", "user_host", "rule", "severity"))


# Reference SQL (DuckDB) for the jobs above, over the tables as views.
DISTINCT_STATEMENTS_SQL = "SELECT DISTINCT * FROM query_log"

SLOW_STATEMENTS_SQL = "SELECT DISTINCT * FROM query_log WHERE query_time_us > 10000000"

SLOW_OR_UNINDEXED_SQL = (
    "SELECT DISTINCT * FROM query_log WHERE query_time_us > 10000000 OR used_index = false"
)

THROTTLED_UNINDEXED_SQL = """
WITH q AS (SELECT DISTINCT * FROM query_log),
u AS (
  SELECT * FROM q WHERE query_time_us <= 10000000 AND used_index = false
  QUALIFY row_number() OVER (PARTITION BY epoch_us(ts) // 60000000 ORDER BY ts, query_id) <= 10
)
SELECT * FROM q WHERE query_time_us > 10000000
UNION ALL
SELECT * FROM u
"""

HOURLY_LOAD_SQL = """
WITH q AS (SELECT DISTINCT query_id, ts, db, query_time_us, used_index FROM query_log)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, db, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE query_time_us > 10000000)::BIGINT AS n_slow,
       count(*) FILTER (WHERE used_index = false)::BIGINT AS n_unindexed,
       sum(query_time_us)::BIGINT AS total_time_us, max(query_time_us) AS max_time_us
FROM q GROUP BY ALL
"""

AUDIT_STATEMENT_MATCHES_SQL = """
WITH q AS (SELECT DISTINCT query_id, ts, user_host, sql_text FROM query_log)
SELECT q.query_id, q.ts, q.user_host, r.rule, r.severity
FROM q JOIN audit_rules r ON regexp_matches(q.sql_text, r.pattern)
"""

CLIENT_INDEX_USE_SQL = """
WITH q AS (SELECT DISTINCT query_id, user_host, used_index FROM query_log)
SELECT user_host, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE used_index = false)::BIGINT AS n_unindexed,
       count(*) FILTER (WHERE used_index IS NULL)::BIGINT AS n_unknown,
       (count(*) FILTER (WHERE used_index = false))::DOUBLE / count(*) AS share
FROM q GROUP BY user_host
"""
