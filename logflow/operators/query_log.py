"""Statement-log operators: slow-query filters, throttling, digests and summaries.

Input rows carry ``query_id, ts, user_host, query_time_us, lock_time_us,
rows_sent, rows_examined, used_index, db, sql_text``.  Log rotation repeats
rows with the same ``query_id``; copies are identical, so row filters run before
the de-duplication and only surviving rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.sql_text import fingerprint
from logflow.functions.time import utc_floor
from logflow.operators.access_log import drop_copies

SLOW_THRESHOLD_US = 10_000_000


def dedupe_statements(log: DataFrame) -> DataFrame:
    """One row per ``query_id`` with all columns unchanged (rotation copies are identical)."""
    return drop_copies(log)


def is_slow(threshold_us: int = SLOW_THRESHOLD_US):
    """Strictly slower than the threshold (exactly the threshold is not slow)."""
    return F.col("query_time_us") > F.lit(threshold_us)


def unindexed():
    """Statements known to have used no index (null means unknown and is not counted)."""
    return F.coalesce(F.col("used_index") == F.lit(False), F.lit(False))


def slow_queries(
    log: DataFrame, threshold_us: int = SLOW_THRESHOLD_US, include_unindexed: bool = False
) -> DataFrame:
    """Slow statements, optionally also those that used no index, once per ``query_id``."""
    keep = is_slow(threshold_us)
    if include_unindexed:
        keep = keep | unindexed()
    return dedupe_statements(log.filter(keep))


def throttle_unindexed(
    log: DataFrame, per_minute: int = 10, threshold_us: int = SLOW_THRESHOLD_US
) -> DataFrame:
    """Slow statements, plus at most ``per_minute`` unindexed statements per UTC minute.

    Unindexed, not-slow statements are ranked per clock minute by
    ``(ts, query_id)``; ``per_minute = 0`` keeps them all.  The ``rank <= k``
    filter lets Spark keep only the top ``k`` per minute in each task before the
    shuffle, so a burst minute does not move all its rows.
    """
    once_cols = log.columns
    slow = is_slow(threshold_us)
    candidates = log.filter(slow | unindexed())
    once = dedupe_statements(candidates)
    kept_slow = once.filter(slow)
    rest = once.filter(~slow)
    if per_minute > 0:
        w = Window.partitionBy(utc_floor("ts", "minute")).orderBy("ts", "query_id")
        rest = rest.withColumn("_rn", F.row_number().over(w)).filter(
            F.col("_rn") <= per_minute
        ).drop("_rn")
    return kept_slow.unionByName(rest.select(*once_cols))


def digest(log: DataFrame, threshold_us: int = SLOW_THRESHOLD_US) -> DataFrame:
    """Per statement fingerprint: count, total and worst time, slow and unindexed counts, first time."""
    once = dedupe_statements(
        log.select("query_id", "ts", "query_time_us", "used_index", fingerprint("sql_text").alias("fingerprint"))
    )
    return (
        once.select(
            "fingerprint",
            "ts",
            "query_time_us",
            is_slow(threshold_us).alias("_slow"),
            unindexed().alias("_unindexed"),
        )
        .groupBy("fingerprint")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("query_time_us").alias("total_time_us"),
            F.max("query_time_us").alias("max_time_us"),
            F.count_if("_slow").alias("n_slow"),
            F.count_if("_unindexed").alias("n_unindexed"),
            F.min("ts").alias("first_ts"),
        )
    )


def hourly_load(log: DataFrame, threshold_us: int = SLOW_THRESHOLD_US) -> DataFrame:
    """Per (UTC hour, db): statements, slow, unindexed, total and maximum time."""
    once = dedupe_statements(log.select("query_id", "ts", "db", "query_time_us", "used_index"))
    return once.groupBy(utc_floor("ts", "hour").alias("hour"), "db").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_slow(threshold_us)).alias("n_slow"),
        F.count_if(unindexed()).alias("n_unindexed"),
        F.sum("query_time_us").alias("total_time_us"),
        F.max("query_time_us").alias("max_time_us"),
    )


def time_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (db, UTC hour): exact count and approximate p50, p95, p99 of statement time.

    ``percentile_approx`` returns values of the group with rank error at most
    ``n / accuracy``; its summary is mergeable, so the partial phase runs map-side.
    """
    once = dedupe_statements(log.select("query_id", "ts", "db", "query_time_us"))
    q = F.percentile_approx("query_time_us", [0.5, 0.95, 0.99], accuracy)
    return (
        once.groupBy("db", utc_floor("ts", "hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "db",
            "hour",
            "n",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p95"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def unindexed_by_client(log: DataFrame) -> DataFrame:
    """Per client (``user_host``): statements, unindexed, unknown index use and the unindexed share."""
    once = dedupe_statements(log.select("query_id", "user_host", "used_index"))
    return (
        once.groupBy("user_host")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(unindexed()).alias("n_unindexed"),
            F.count_if(F.col("used_index").isNull()).alias("n_unknown"),
        )
        .withColumn("share", F.col("n_unindexed") / F.col("n"))
    )
