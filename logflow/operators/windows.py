"""Keyed counts and event-time windows over request rows.

``sliding_count`` is the flagship aggregation: a hash aggregate on
``(window, key)`` whose partial phase runs before the shuffle, so a hot key is
combined map-side and only one counter per key and window crosses the network.
The same functions run on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.time import format_in_zone


def count_by_key(df: DataFrame, keys: list[str] | str, name: str = "n") -> DataFrame:
    """Rows per key: ``keys..., n`` (partial counts are merged after the shuffle)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sliding_count(
    df: DataFrame,
    key: str = "path",
    ts: str = "ts",
    size: str = "60 seconds",
    slide: str = "20 seconds",
) -> DataFrame:
    """Rows per key in epoch-aligned, half-open windows of ``size`` every ``slide``.

    Returns ``key, window_start, window_end, n``.  Each row falls in
    ``size / slide`` windows; windows without rows give no output.  A tumbling
    count is the same call with ``slide == size``.
    """
    return (
        df.groupBy(F.window(ts, size, slide).alias("w"), F.col(key))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            key,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n",
        )
    )


def window_contents(
    df: DataFrame,
    key: str = "path",
    ts: str = "ts",
    size: str = "60 seconds",
    slide: str = "20 seconds",
) -> DataFrame:
    """Bounds, count and members of every window: ``key, window_start, window_end, n, elements``.

    ``elements`` is the array of ``(ts, key)`` members sorted by time.  It holds
    every member, so state and output grow with the traffic of a window; use it
    for inspection, not as the production count.
    """
    member = F.struct(F.col(ts).alias("ts"), F.col(key).alias(key))
    return (
        df.groupBy(F.window(ts, size, slide).alias("w"), F.col(key))
        .agg(F.count(F.lit(1)).alias("n"), F.collect_list(member).alias("elements"))
        .select(
            key,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n",
            F.sort_array("elements").alias("elements"),
        )
    )


# Default report line: "key=[K]的窗口[START, END)包含N条数据===>[ITEMS]", which reads
# "the window [START, END) of key K holds N records ===> [items]".
REPORT_PREFIX = "key=["
REPORT_WINDOW = "]的窗口["
REPORT_COUNT = ")包含"
REPORT_ITEMS = "条数据===>["
REPORT_END = "]"
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# The five literal pieces of the line, in order.
REPORT_LABELS = (REPORT_PREFIX, REPORT_WINDOW, REPORT_COUNT, REPORT_ITEMS, REPORT_END)


def window_report(
    windows: DataFrame,
    key: str = "path",
    zone: str = "UTC",
    session_zone: str = "UTC",
    labels: tuple[str, str, str, str, str] = REPORT_LABELS,
) -> DataFrame:
    """Add ``report``, one text line per window of :func:`window_contents`.

    Bounds are written as ``yyyy-MM-dd HH:mm:ss.SSS`` in ``zone``; members as
    ``(epoch_seconds,key)`` joined by ``", "`` in time order.  ``labels`` are
    the five literal pieces around key, bounds, count and members.
    """
    prefix, window_label, count_label, items_label, end = labels
    items = F.array_join(
        F.transform(
            F.col("elements"),
            lambda e: F.concat(
                F.lit("("), F.unix_seconds(e["ts"]).cast("string"), F.lit(","), e[key], F.lit(")")
            ),
        ),
        ", ",
    )
    report = F.concat(
        F.lit(prefix),
        F.col(key),
        F.lit(window_label),
        format_in_zone("window_start", REPORT_TIME_FORMAT, zone, session_zone),
        F.lit(", "),
        format_in_zone("window_end", REPORT_TIME_FORMAT, zone, session_zone),
        F.lit(count_label),
        F.col("n").cast("string"),
        F.lit(items_label),
        items,
        F.lit(end),
    )
    return windows.select(key, "window_start", "window_end", "n", report.alias("report"))


def top_k_per_window(
    counts: DataFrame, k: int = 10, key: str = "path", window: str = "window_start"
) -> DataFrame:
    """The ``k`` largest counts per window, ties by key ascending: ``window_start, window_end, rank, key, n``.

    The ranking window is partitioned by window start, so each window's keys are
    ranked in one task; the rows per window are bounded by the distinct keys
    active in that window, and Spark's window-group limit keeps only the top
    ``k`` per partition before the shuffle.
    """
    w = Window.partitionBy(window).orderBy(F.col("n").desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(window, "window_end", F.col("rank").cast("int").alias("rank"), key, "n")
    )
