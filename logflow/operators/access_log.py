"""Access-log operators: typed requests, rejected lines and the counted set.

``parse_access_log`` turns topic records (Kafka's schema) into one typed row per
record; ``rejected_lines`` is its dead-letter view; ``counted_requests`` keeps
the requests that carry an event time, once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions import access_log as al

RECORD_ID = ["topic", "partition", "offset"]


def drop_copies(df: DataFrame) -> DataFrame:
    """Remove repeated copies of rows.

    The logs here repeat records as exact copies (same id, same content), so
    de-duplicating on the id equals dropping identical rows.  ``distinct()``
    plans as a hash aggregate whose map side already drops local copies, while
    ``dropDuplicates(id)`` keeps ``first()`` of every other column, which
    forces a sort-based aggregate when those columns are strings.
    """
    return df.distinct()


def decode_lines(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``raw``, the value decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return records.withColumn("raw", al.decode_utf8(value))


def parse_lines(lines: DataFrame, raw: str = "raw", offset: str = al.DEFAULT_OFFSET) -> DataFrame:
    """Add ``ts``, ``path`` and ``status`` parsed from text column ``raw``.

    ``status`` is the first that applies of ``no_match`` (no match or null),
    ``bad_time`` (impossible calendar time), ``bad_uri`` (illegal URI) and
    ``ok``.  ``no_match`` and ``bad_time`` rows get a null ``ts`` and path
    ``''``; ``bad_uri`` keeps its ``ts`` with path ``''``.

    The regex runs once per line: its result is a column of its own, which
    Catalyst keeps as a separate projection because several outputs use it.
    """
    cols = [c for c in lines.columns]
    with_fields = lines.select(*cols, al.line_fields(F.col(raw)).alias("_fields"))
    fields = F.col("_fields")
    matched = al.line_matched(F.col(raw), fields)
    stamp_ts = F.when(matched, al.stamp_to_ts(al.stamp_of(fields), offset))
    raw_path = al.raw_uri_path(al.uri_of(fields))
    staged = with_fields.select(
        *cols,
        matched.alias("_matched"),
        stamp_ts.alias("ts"),
        raw_path.alias("_raw_path"),
    )
    status = (
        F.when(~F.col("_matched"), F.lit(al.STATUS_NO_MATCH))
        .when(F.col("ts").isNull(), F.lit(al.STATUS_BAD_TIME))
        .when(F.col("_raw_path").isNull(), F.lit(al.STATUS_BAD_URI))
        .otherwise(F.lit(al.STATUS_OK))
    )
    path = F.when(status == al.STATUS_OK, al.decode_path(F.col("_raw_path"))).otherwise(F.lit(""))
    # The parsed fields come out of a one-row generator: Catalyst keeps any
    # later filter on them above it, so the line regex is not re-evaluated
    # inside a pushed-down filter (filters get no common-subexpression
    # elimination, projections do).
    fields = F.struct(F.col("ts").alias("ts"), path.alias("path"), status.alias("status"))
    return staged.select(*cols, F.inline(F.array(fields)))


def parse_access_log(
    records: DataFrame, offset: str = al.DEFAULT_OFFSET, keep: list[str] | tuple = ()
) -> DataFrame:
    """Topic records to typed requests: ``topic, partition, offset, ts, path, status, raw``.

    One row per input row, copies included; ``keep`` names record columns to
    carry along.  Works on batch and streaming DataFrames alike.
    """
    keep = list(keep)
    lines = records.select(
        "topic", "partition", "offset", *keep, al.decode_utf8("value").alias("raw")
    )
    parsed = parse_lines(lines, "raw", offset)
    return parsed.select("topic", "partition", "offset", "ts", "path", "status", "raw", *keep)


def rejected_lines(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Dead-letter view of parsed records: ``topic, partition, offset, raw, status``.

    Keeps every record whose status is not ``ok``.  With ``dedupe`` each record
    id appears once even when the record was delivered twice.
    """
    out = parsed.filter(F.col("status") != al.STATUS_OK).select(*RECORD_ID, "raw", "status")
    return drop_copies(out) if dedupe else out


def counted_requests(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Requests that carry an event time (``ok`` or ``bad_uri``), once per record id.

    The event-time filter runs before the shuffle (the parsed fields come out of
    a generator, so it cannot be pushed into the parse).  Copies of a record are
    identical, so de-duplication is a hash aggregate on ``(record id, path,
    extra...)`` with ``max(ts)``: fixed-width buffers keep it a map-side-combined
    ``HashAggregate`` (no sort), and only the narrow parsed projection moves.
    """
    extra = list(extra or [])
    timed = parsed.filter(F.col("ts").isNotNull())
    once = timed.groupBy(*RECORD_ID, "path", *extra).agg(F.max("ts").alias("ts"))
    return once.select(*RECORD_ID, "ts", "path", *extra)
