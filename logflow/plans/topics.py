"""Named jobs over raw topic records: hygiene, decoding and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logflow.operators import tables as tb
from logflow.operators import topics as tp
from logflow.plans.traffic import api_traffic_batch, topic_records
from logflow.session import run_folder
from logflow.sources import topics as src


def dedupe_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return tp.dedupe_records(topic_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tp.offset_gaps(topic_records(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    return tp.partition_load(topic_records(spark, folder))


def undecodable_records(spark: SparkSession, folder: str) -> DataFrame:
    return tp.undecodable_records(topic_records(spark, folder))


def decode_keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    return src.decode_keyed(topic_records(spark, folder))


def prepare_records(spark: SparkSession, folder: str) -> DataFrame:
    return tp.prepare_records(topic_records(spark, folder))


def publish(
    prepared: DataFrame,
    destination: str,
    sink: str = "parquet",
    path: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Send ``ok`` records to ``destination`` and return ``status, n, bytes`` per status.

    Counts are gathered with an observation on the same pass that writes, so the
    prepared records are computed once.  ``sink="kafka"`` passes ``options``
    (``kafka.bootstrap.servers``, ``kafka.acks``, ``kafka.retries``,
    ``kafka.compression.type``, ``kafka.batch.size``, ``kafka.linger.ms``, ...)
    to Spark's Kafka writer; the default writes a topic-shaped Parquet folder.
    """
    spark = prepared.sparkSession
    statuses = ["ok", "filtered", "too_large"]
    obs = Observation("publish")
    metrics = []
    for s in statuses:
        is_s = F.col("status") == s
        metrics += [
            F.count_if(is_s).alias(f"n_{s}"),
            F.coalesce(F.sum(F.when(is_s, F.col("size"))), F.lit(0)).alias(f"bytes_{s}"),
        ]
    observed = prepared.observe(obs, *metrics)
    rows = tp.to_sink_rows(observed, destination)
    writer = rows.write.options(**(options or {}))
    if sink == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("errorifexists").format(sink).save(path)
    got = obs.get
    report = [(s, int(got[f"n_{s}"]), int(got[f"bytes_{s}"])) for s in statuses if got[f"n_{s}"]]
    return spark.createDataFrame(report, "status string, n long, bytes long")


def publish_records(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "publish") + "/topic"
    return publish(tp.prepare_records(topic_records(spark, folder)), "edge-access-copy", path=out)


def window_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship's window counts as keyed messages, computed in batch."""
    return tp.window_messages(api_traffic_batch(spark, folder))


# Unique indexes of the stored topic table, in definition order.
RECORD_KEYS = [
    ("uk_client_time", ["key", "timestamp"]),
    ("uk_partition_offset", ["partition", "offset"]),
    ("uk_record", ["topic", "partition", "offset"]),
]


def choose_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the key of the topic's distinct records and store them in its order.

    The distinct records are written once and read back, both to measure the keys and to sort.
    """
    distinct, path = tp.dedupe_records(topic_records(spark, folder)), run_folder(spark, "distinct-records") + "/records"
    distinct.write.parquet(path)
    records = spark.read.schema(distinct.schema).parquet(path)
    report = tb.choose_composite_key(records, RECORD_KEYS)
    chosen = report.where("chosen").first()
    if chosen is not None:
        tb.write_key_ordered(records, chosen.key_columns, run_folder(spark, "records-by-key") + "/records")
    return report


# Reference SQL (DuckDB) for the jobs above, over the tables as views.
DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM topic_records"

PARTITION_LOAD_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", count(*) AS copies, bool_or(key IS NULL) AS null_key,
         bool_or(value IS NULL) AS null_value, max(octet_length(value)) AS value_bytes,
         min(timestamp) AS t0, max(timestamp) AS t1
  FROM topic_records GROUP BY ALL
)
SELECT topic, partition, count(*)::BIGINT AS n_records, (sum(copies) - count(*))::BIGINT AS n_redelivered,
       count(*) FILTER (WHERE null_key)::BIGINT AS n_null_key,
       count(*) FILTER (WHERE null_value)::BIGINT AS n_null_value,
       coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes, min(t0) AS first_ts, max(t1) AS last_ts
FROM r GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt > "offset" + 1
"""

PREPARED_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, partition, "offset", key, value,
         (coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS size
  FROM topic_records
)
SELECT *, CASE WHEN value IS NULL THEN 'filtered' WHEN size > 1048576 THEN 'too_large' ELSE 'ok' END AS status
FROM r
"""

# Each key's nulls and duplicates, counted over whole combinations.
COMPOSITE_KEYS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, timestamp FROM topic_records),
m AS (
  SELECT 1 AS position, 'uk_client_time' AS candidate, ['key', 'timestamp'] AS key_columns,
         count(*) FILTER (WHERE key IS NULL OR timestamp IS NULL) AS n_null,
         count(*) FILTER (WHERE key IS NOT NULL AND timestamp IS NOT NULL)
           - count(DISTINCT (key, timestamp)) FILTER (WHERE key IS NOT NULL AND timestamp IS NOT NULL) AS n_duplicate FROM r
  UNION ALL
  SELECT 2, 'uk_partition_offset', ['partition', 'offset'], 0, count(*) - count(DISTINCT (partition, "offset")) FROM r
  UNION ALL
  SELECT 3, 'uk_record', ['topic', 'partition', 'offset'], 0, count(*) - count(DISTINCT (topic, partition, "offset")) FROM r
)
SELECT position, candidate, key_columns, n_null, n_duplicate,
       coalesce(position = (SELECT min(position) FROM m WHERE n_null = 0 AND n_duplicate = 0), false) AS chosen
FROM m
"""
