"""Topic sources and decoders.

``read_topic`` subscribes to Kafka topics with caller-supplied servers, topics
and credentials; ``read_topic_files`` reads a topic export on files with the
same fixed schema, as a batch or a stream.  Decoders turn record bytes into
text with invalid UTF-8 replaced, never failing on bad bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.access_log import decode_utf8
from logflow.sources.tables import stream_table


def topic_options(
    servers: str,
    topics: str | list[str],
    start: str = "earliest",
    group: str | None = None,
    isolation: str | None = None,
    sasl: dict | None = None,
    extra: dict | None = None,
) -> dict[str, str]:
    """Kafka source options for a subscription.

    ``start`` is ``earliest``, ``latest`` or a JSON offsets spec; offsets after
    the first run come from the query checkpoint, which owns them (Spark does
    not commit offsets to the consumer group).  ``isolation`` is
    ``read_committed`` or ``read_uncommitted``.  ``sasl`` takes ``protocol``,
    ``mechanism`` and ``jaas`` (the JAAS login line), always from the caller.
    """
    subs = topics if isinstance(topics, str) else ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": subs,
        "startingOffsets": start,
        "failOnDataLoss": "true",
    }
    if group:
        opts["kafka.group.id"] = group
    if isolation:
        opts["kafka.isolation.level"] = isolation
    if sasl:
        opts["kafka.security.protocol"] = sasl.get("protocol", "SASL_PLAINTEXT")
        opts["kafka.sasl.mechanism"] = sasl.get("mechanism", "PLAIN")
        if "jaas" in sasl:
            opts["kafka.sasl.jaas.config"] = sasl["jaas"]
    opts.update(extra or {})
    return opts


def read_topic(
    spark: SparkSession,
    servers: str,
    topics: str | list[str],
    start: str = "earliest",
    group: str | None = None,
    isolation: str | None = None,
    sasl: dict | None = None,
    extra: dict | None = None,
    fmt: str = "kafka",
) -> DataFrame:
    """Subscribe to topics as a stream with Kafka's record schema.

    Columns: ``key, value, topic, partition, offset, timestamp, timestampType``.
    New partitions are picked up on every micro-batch.  ``fmt`` is injectable
    for sources that speak the same options.
    """
    opts = topic_options(servers, topics, start, group, isolation, sasl, extra)
    df = spark.readStream.format(fmt).options(**opts).load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def read_topic_files(
    spark: SparkSession, folder: str, name: str = "topic_records", stream: bool = True
) -> DataFrame:
    """A topic export on files (Kafka's schema) as a stream or a batch table."""
    if stream:
        return stream_table(spark, folder, name)
    from logflow.sources.tables import read_table

    return read_table(spark, folder, name)


def decode_values(records: DataFrame) -> DataFrame:
    """Record values as UTF-8 text: ``value``; key and metadata dropped, order kept."""
    return records.select(decode_utf8("value").alias("value"))


KEYED_TEXT_KEY = "key: "
KEYED_TEXT_VALUE = "** value: "


def decode_keyed(records: DataFrame) -> DataFrame:
    """Both parts as text plus one line ``key: K** value: V`` (null rendered empty)."""
    key = decode_utf8("key")
    value = decode_utf8("value")
    return records.select(key.alias("key"), value.alias("value")).select(
        "key",
        "value",
        F.concat(
            F.lit(KEYED_TEXT_KEY),
            F.coalesce(F.col("key"), F.lit("")),
            F.lit(KEYED_TEXT_VALUE),
            F.coalesce(F.col("value"), F.lit("")),
        ).alias("text"),
    )
