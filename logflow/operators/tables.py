"""Table checks before export: key choice, key-ordered storage and string widths.

Declared columns come from a schema table ``table_name, column_name, ordinal,
data_type, char_length, is_nullable, index_name, index_order``; it describes a
handful of columns and is read as configuration.  Every measurement of the
data itself is one distributed aggregate.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The largest row, in bytes, that the string columns of one row may use together.
ROW_BYTE_LIMIT = 65_532

# Types of few bytes whose values are equal in a group only if they are the same.
_GROUPED_AS_THEY_ARE = ("boolean", "tinyint", "smallint", "int", "bigint", "date", "timestamp")


def _declared(schema_columns: DataFrame, table: str) -> list:
    rows = schema_columns.filter(F.col("table_name") == table).collect()
    return sorted(rows, key=lambda r: r["ordinal"])


def key_candidates(schema_columns: DataFrame, table: str) -> list[tuple[str, str]]:
    """Unique indexes of ``table`` as ``(index_name, column_name)`` in definition order.

    A ``PRIMARY`` index comes first, then the others by ``index_order``.
    """
    idx = [r for r in _declared(schema_columns, table) if r["index_name"] is not None]
    idx.sort(key=lambda r: (r["index_name"] != "PRIMARY", r["index_order"] or 0, r["ordinal"]))
    return [(r["index_name"], r["column_name"]) for r in idx]


def choose_key(df: DataFrame, candidates: list[tuple[str, str]]) -> DataFrame:
    """Test each candidate key column: ``position, candidate, column_name, n_null, n_duplicate, chosen``.

    All candidates are measured in one pass: the columns are unpivoted into
    ``(position, value)`` pairs and counted per pair (map-side partial counts),
    so a duplicate count needs no per-column distinct aggregate.  The first
    candidate with no null and no duplicate is chosen.
    """
    spark = df.sparkSession
    if not candidates:
        return spark.createDataFrame(
            [], "position int, candidate string, column_name string, n_null long, n_duplicate long, chosen boolean"
        )
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.col(col).cast("string").alias("value"))
                for i, (_, col) in enumerate(candidates)
            ]
        )
    )
    per_value = (
        df.select(pairs.alias("p"))
        .select("p.position", "p.value")
        .groupBy("position", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = per_value.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n") - 1)), F.lit(0))
        .cast("long")
        .alias("n_duplicate"),
    )
    names = spark.createDataFrame(
        [(i + 1, name, col) for i, (name, col) in enumerate(candidates)],
        "position int, candidate string, column_name string",
    )
    measured = names.join(stats, "position", "left").select(
        "position",
        "candidate",
        "column_name",
        F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
        F.coalesce("n_duplicate", F.lit(0)).cast("long").alias("n_duplicate"),
    )
    ok = (F.col("n_null") == 0) & (F.col("n_duplicate") == 0)
    # One row per candidate index: a window over all of them is tiny.
    first_ok = F.min(F.when(ok, F.col("position"))).over(Window.partitionBy(F.lit(0)))
    return measured.withColumn(
        "chosen", F.coalesce(F.col("position") == first_ok, F.lit(False))
    ).orderBy("position")


def choose_composite_key(df: DataFrame, candidates: list[tuple[str, list[str]]]) -> DataFrame:
    """Test keys of several columns: ``position, candidate, key_columns, n_null, n_duplicate, chosen``.

    ``n_null`` counts rows with a null in any of the key's columns, ``n_duplicate``
    those beyond the first of each combination without nulls.  The first key with
    neither is chosen.  Each key reads only its own columns of ``df`` and counts equal
    values map-side.
    """
    kinds = dict(df.dtypes)

    def exact(column: str) -> Column:
        """The value in 32 bytes at most, so that grouping tells apart whatever differs.

        As text, 0.0 and -0.0 differ.  Only digests have 32 bytes, so none equals a short value.
        """
        if kinds[column] in _GROUPED_AS_THEY_ARE:
            return F.col(column)
        value = F.col(column) if kinds[column] == "binary" else F.col(column).cast("string").cast("binary")
        return F.when(F.octet_length(value) < 32, value).otherwise(F.unhex(F.sha2(value, 256)))

    def measured(index: int, key: list[str]) -> DataFrame:
        # All rows with a null fall into one group, which is null throughout.
        whole = reduce(and_, [F.col(c).isNotNull() for c in key])
        counts = df.groupBy(*[F.when(whole, exact(c)).alias(f"value_{i}") for i, c in enumerate(key)]).agg(F.count(F.lit(1)).alias("n"))
        is_null = F.col("value_0").isNull()
        n_null, n_duplicate = F.sum(F.when(is_null, F.col("n")).otherwise(0)), F.sum(F.when(~is_null, F.col("n") - 1).otherwise(0))
        return counts.agg(n_null.alias("n_null"), n_duplicate.alias("n_duplicate")).select(F.lit(index).alias("index"), "n_null", "n_duplicate").na.fill(0)

    one_row_each = [measured(i, key) for i, (_, key) in enumerate(candidates)]
    found = {r["index"]: (r["n_null"], r["n_duplicate"]) for r in reduce(DataFrame.union, one_row_each).collect()} if candidates else {}
    figures = [found[i] for i in range(len(candidates))]
    first = next((i for i, pair in enumerate(figures) if pair == (0, 0)), None)
    rows = [(i + 1, name, key, *figures[i], i == first) for i, (name, key) in enumerate(candidates)]
    return df.sparkSession.createDataFrame(rows, "position int, candidate string, key_columns array<string>, n_null long, n_duplicate long, chosen boolean")


def write_key_ordered(df: DataFrame, key: list[str] | str, path: str, num_partitions: int | None = None) -> None:
    """Store ``df`` in key order: range-partitioned by key and sorted within each file.

    Readers then skip files and row groups by key range from Parquet min/max
    statistics.
    """
    from logflow.session import partitions_for

    keys = [key] if isinstance(key, str) else list(key)
    n = num_partitions or partitions_for(df)
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)


def schema_problems(df: DataFrame, schema_columns: DataFrame, table: str, row_limit: int = ROW_BYTE_LIMIT) -> Column:
    """What the declared schema forbids in a row of ``df``: an array of ``column_name, reason``.

    Reasons are ``null`` in a column declared without nulls, ``too long`` (more
    characters than declared) and, for column ``*``, ``too many bytes`` in all CHAR and
    VARCHAR values together.
    """
    problems, row_bytes = [], F.lit(0).cast("long")
    for column in _declared(schema_columns, table):
        name = column["column_name"]
        if name not in df.columns:
            continue
        if not column["is_nullable"]:
            problems.append((F.col(name).isNull(), name, "null"))
        if column["data_type"] in ("CHAR", "VARCHAR"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
            if column["char_length"] is not None:
                problems.append((F.char_length(name) > column["char_length"], name, "too long"))
    problems.append((row_bytes > row_limit, "*", "too many bytes"))
    return F.array_compact(F.array(*[F.when(forbidden, F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason"))) for forbidden, name, reason in problems]))


def string_columns(schema_columns: DataFrame, table: str) -> list[tuple[str, int]]:
    """``(column_name, char_length)`` of the CHAR and VARCHAR columns of ``table``."""
    return [
        (r["column_name"], int(r["char_length"]))
        for r in _declared(schema_columns, table)
        if r["data_type"] in ("CHAR", "VARCHAR") and r["char_length"] is not None
    ]


def audit_string_widths(
    df: DataFrame, widths: list[tuple[str, int]], row_limit: int = ROW_BYTE_LIMIT
) -> DataFrame:
    """Per declared string column: max characters and bytes, values over the width and over the
    byte limit; plus a ``*`` row for the per-row totals over those columns.

    Characters are Unicode code points, bytes are UTF-8, nulls count 0; one
    aggregate pass computes every figure.
    """
    chars = {c: F.coalesce(F.char_length(F.col(c)), F.lit(0)) for c, _ in widths}
    bytes_ = {c: F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c, _ in widths}
    measured = df.select(
        *[chars[c].alias(f"c_{i}") for i, (c, _) in enumerate(widths)],
        *[bytes_[c].alias(f"b_{i}") for i, (c, _) in enumerate(widths)],
    )
    row_chars = sum((F.col(f"c_{i}") for i in range(len(widths))), F.lit(0))
    row_bytes = sum((F.col(f"b_{i}") for i in range(len(widths))), F.lit(0))
    measured = measured.withColumn("c_row", row_chars).withColumn("b_row", row_bytes)
    aggs = []
    for i, (_, n) in enumerate(widths):
        aggs += [
            F.max(f"c_{i}").cast("long").alias(f"max_c_{i}"),
            F.max(f"b_{i}").cast("long").alias(f"max_b_{i}"),
            F.count_if(F.col(f"c_{i}") > n).alias(f"long_{i}"),
            F.count_if(F.col(f"b_{i}") > row_limit).alias(f"big_{i}"),
        ]
    aggs += [
        F.max("c_row").cast("long").alias("max_c_row"),
        F.max("b_row").cast("long").alias("max_b_row"),
        F.count_if(F.col("b_row") > row_limit).alias("big_row"),
    ]
    one = measured.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.col(f"max_c_{i}"), F.lit(0)).alias("max_chars"),
            F.coalesce(F.col(f"max_b_{i}"), F.lit(0)).alias("max_bytes"),
            F.col(f"long_{i}").cast("long").alias("n_too_long"),
            F.col(f"big_{i}").cast("long").alias("n_too_big"),
        )
        for i, (c, _) in enumerate(widths)
    ]
    rows.append(
        F.struct(
            F.lit("*").alias("column_name"),
            F.coalesce(F.col("max_c_row"), F.lit(0)).alias("max_chars"),
            F.coalesce(F.col("max_b_row"), F.lit(0)).alias("max_bytes"),
            F.lit(None).cast("long").alias("n_too_long"),
            F.col("big_row").cast("long").alias("n_too_big"),
        )
    )
    return one.select(F.inline(F.array(*rows)))


def width_violations(df: DataFrame, key: str, widths: list[tuple[str, int]]) -> DataFrame:
    """Every value longer than its declared width: ``key, column_name, chars, bytes, declared``.

    Characters are code points counted without trimming; nulls never violate.
    """
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.char_length(F.col(c)).cast("long").alias("chars"),
                F.octet_length(F.col(c)).cast("long").alias("bytes"),
                F.lit(n).cast("int").alias("declared"),
            )
            for c, n in widths
        ]
    )
    over = F.filter(items, lambda s: s["chars"] > s["declared"])
    return df.select(F.col(key), F.explode(over).alias("v")).select(
        key, "v.column_name", "v.chars", "v.bytes", "v.declared"
    )
