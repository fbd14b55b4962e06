"""Event-time windows on streams: closing, lateness, restarts and the flagship stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _feed(spark, folder, batch_index, seconds):
    rows = [(BASE + dt.timedelta(seconds=s), "/p") for s in seconds]
    path = os.path.join(folder, f"batch-{batch_index:03d}")
    spark.createDataFrame(rows, "ts timestamp, path string").coalesce(1).write.parquet(path)
    # Files must be seen in order: each batch folder gets a later modification time.
    t = 1_700_000_000 + batch_index * 100
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (t, t))


def _read(spark, out):
    if not os.path.isdir(out):
        return {}
    rows = spark.read.parquet(out).collect()
    return {int((r.window_start.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()): r.n for r in rows}


@pytest.mark.parametrize("job", ["api_traffic_batch", "parse_status_by_hour", "daily_path_rollup", "api_window_reports"])
def test_results_do_not_depend_on_the_session_zone(spark, tiny, job):
    from pyspark.sql import types as T

    from logflow.plans import traffic

    def snapshot():
        df = getattr(traffic, job)(spark, tiny)
        cols = [
            F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.unix_date(f.name).alias(f.name) if isinstance(f.dataType, T.DateType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
        return sorted(map(repr, df.select(*cols).collect()))

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
