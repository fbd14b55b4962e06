"""Run any streaming job of this package on Kafka topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from logflow.sources.topics import read_topic


def run_on_topics(
    job: Callable,
    spark: SparkSession,
    servers: str,
    topics: str | list[str],
    *,
    start: str = "earliest",
    group: str | None = None,
    isolation: str | None = None,
    sasl: dict | None = None,
    max_per_batch: int = 10_000_000,
    extra: dict | None = None,
    fmt: str = "kafka",
    **job_args,
):
    """Subscribe to ``topics`` and start ``job`` (a ``start_...`` function) on their records.

    A micro-batch takes at most ``max_per_batch`` records; the next ones take
    the rest, so a large backlog is worked off in parts.  ``extra`` holds further
    source options.  ``job_args`` go to the job.  Kafka delivers each offset once
    per query: give ``dedupe="none"`` to jobs that drop copies, so that they keep
    no record ids.  Restarts resume from the job's checkpoint.
    """
    options = {"maxOffsetsPerTrigger": str(max_per_batch)} | (extra or {})
    records = read_topic(spark, servers, topics, start, group=group, isolation=isolation, sasl=sasl, extra=options, fmt=fmt)
    return job(records, **job_args)
