"""Named jobs over the access-log topic table ``topic_records``.

Each job takes ``(spark, folder)`` where ``folder`` holds the table files, and
returns a lazy DataFrame.  They share one shape: scan only the needed columns,
parse once, drop redelivered copies on the narrow parsed projection, then
aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.time import utc_date
from logflow.operators import access_log as alo
from logflow.operators import sessions
from logflow.operators import traffic as tr
from logflow.operators import windows as win
from logflow.session import run_folder, session_zone
from logflow.sources.tables import read_table
from logflow.streaming.traffic import COUNT_VERSIONS, latest_counts
from logflow.streaming.upsert import upsert


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    return alo.parse_access_log(topic_records(spark, folder))


def requests(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """Counted requests: parsed records with an event time, once per record id."""
    extra = extra or []
    parsed = alo.parse_access_log(topic_records(spark, folder), keep=extra)
    return alo.counted_requests(parsed, extra)


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_records(spark, folder)


def write_dead_letters(rejected: DataFrame, out: str) -> None:
    """Store rejected records (``topic, partition, offset, raw, status``) in a dead-letter folder,
    partitioned by status so each kind of failure can be replayed on its own."""
    rejected.write.mode("errorifexists").partitionBy("status").parquet(out)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of the topic table, written to a dead-letter folder and read back."""
    out = run_folder(spark, "dead-letter") + "/rejected"
    rejected = alo.rejected_lines(parsed_records(spark, folder))
    write_dead_letters(rejected, out)
    return spark.read.schema(rejected.schema).parquet(out).select("topic", "partition", "offset", "raw", "status")


def api_traffic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: requests per path in 60 s windows sliding every 20 s."""
    return win.sliding_count(requests(spark, folder), "path", "ts", "60 seconds", "20 seconds")


def tumbling_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return win.sliding_count(requests(spark, folder), "path", "ts", "60 seconds", "60 seconds")


def count_by_path(spark: SparkSession, folder: str) -> DataFrame:
    return win.count_by_key(requests(spark, folder), ["path"])


def api_window_contents(spark: SparkSession, folder: str) -> DataFrame:
    return win.window_contents(requests(spark, folder), "path", "ts", "60 seconds", "20 seconds")


def api_window_reports(spark: SparkSession, folder: str) -> DataFrame:
    return win.window_report(
        api_window_contents(spark, folder), "path", "UTC", session_zone(spark)
    )


def top_paths_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return win.top_k_per_window(api_traffic_batch(spark, folder), 10, "path")


def requests_by_client_path(spark: SparkSession, folder: str) -> DataFrame:
    reqs = requests(spark, folder, extra=["key"])
    return win.count_by_key(
        reqs.select(alo.al.decode_utf8("key").alias("client"), "path"), ["client", "path"]
    )


def path_status_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL path and HTTP status, from the topic that logs responses."""
    parsed = alo.parse_access_log(read_table(spark, folder, "response_records")).where("ts is not null")
    found = parsed.select(*alo.RECORD_ID, "ts", "path", alo.al.http_status("raw").alias("http_status"))
    return win.count_by_key(alo.drop_copies(found), ["path", "http_status"])


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's requests in sessions that 30 minutes of silence end."""
    reqs = requests(spark, folder, extra=["key"])
    return sessions.client_sessions(reqs.select(alo.al.decode_utf8("key").alias("client"), "ts", "path"))


def parse_status_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return tr.parse_status_by_hour(topic_records(spark, folder))


def path_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return tr.path_first_last_seen(requests(spark, folder, extra=["key"]))


def daily_path_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return tr.daily_path_rollup(requests(spark, folder))


def distinct_paths_per_minute_approx(spark: SparkSession, folder: str) -> DataFrame:
    return tr.distinct_paths_per_minute_approx(requests(spark, folder))


def distinct_clients_per_path_approx(spark: SparkSession, folder: str) -> DataFrame:
    return tr.distinct_clients_per_path_approx(requests(spark, folder, extra=["key"]))


def heavy_hitter_paths_approx(spark: SparkSession, folder: str) -> DataFrame:
    return tr.heavy_hitter_paths(requests(spark, folder))


def ingest_delay_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    return tr.ingest_delay_by_partition(requests(spark, folder, extra=["timestamp"]))


def disorder_report(spark: SparkSession, folder: str) -> DataFrame:
    return tr.disorder_report(requests(spark, folder, extra=["timestamp"]))


def traffic_anomaly_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return tr.traffic_anomaly_minutes(requests(spark, folder))


def request_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return tr.request_volume_forecast(api_traffic_batch(spark, folder))


def path_latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Request duration (the lines' ``ms=`` field) per path: median, p95 and p99."""
    parsed = alo.parse_access_log(topic_records(spark, folder))
    timed = parsed.withColumn("ms", alo.al.latency_ms("raw"))
    return tr.path_latency_quantiles(alo.counted_requests(timed, ["ms"]))


def window_count_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return tr.window_count_quantiles(api_traffic_batch(spark, folder))


def backfill_window_counts(
    spark: SparkSession, parsed: DataFrame, table: str, day, size: str = "60 seconds", slide: str = "20 seconds"
) -> DataFrame:
    """Recompute one UTC day of sliding-window path counts and upsert it into ``table``.

    ``table`` holds versions of window counts, as the late-update stream writes
    them (``path, window_start, window_end, n, batch_id``).  Windows that start
    on ``day`` are counted again from ``parsed``, the parsed records of the whole
    topic; only event times from ``day`` to one window length past it are
    shuffled.  The new counts are added as a version that only later
    micro-batches replace, so rows of other windows stay and a run that was cut off can be repeated.  Returns the newest
    counts of all windows.
    """
    the_day = F.lit(day).cast("date")
    day_start = F.timestamp_seconds(F.unix_date(the_day).cast("long") * 86400)
    horizon = day_start + F.expr("INTERVAL 1 DAY") + F.expr(f"INTERVAL {size}")
    scoped = alo.counted_requests(parsed.filter((F.col("ts") >= day_start) & (F.col("ts") < horizon)))
    fresh = win.sliding_count(scoped, "path", "ts", size, slide).filter(utc_date("window_start") == the_day)
    versions = spark.read.schema(COUNT_VERSIONS).parquet(table)
    batch_id, backfills = versions.agg(F.max("batch_id"), F.max("backfill")).first()
    version = {"batch_id": F.lit(batch_id or 0).cast("long"), "backfill": F.lit((backfills or 0) + 1)}
    upsert(fresh.withColumns(version), table)
    return latest_counts(spark.read.schema(COUNT_VERSIONS).parquet(table))
