"""Key choice, string widths, key-ordered storage and topic hygiene jobs."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from logflow.operators import tables as tb
from logflow.plans import tables, topics
from logflow.sources.schemas import TOPIC_RECORDS
from logflow.sources.topics import decode_keyed


def test_choose_key_hand_made(spark):
    # Made-up rows: a unique column with a null, a duplicated column, a clean one.
    df = spark.createDataFrame(
        [(1, "a", "x", "p"), (2, None, "x", "q"), (3, "c", "y", "r")],
        "id long, email string, nick string, code string",
    )
    got = tb.choose_key(df, [("uk_email", "email"), ("uk_nick", "nick"), ("uk_code", "code")]).collect()
    assert [(r.position, r.n_null, r.n_duplicate, r.chosen) for r in got] == [
        (1, 1, 0, False), (2, 0, 1, False), (3, 0, 0, True),
    ]


def test_string_widths_count_characters_and_bytes(spark):
    # Ten Chinese characters are 30 bytes and still fit CHAR(10).
    df = spark.createDataFrame([("中" * 10, "ab"), (None, "abc"), ("x" * 11, None)], "a string, b string")
    got = {r.column_name: r for r in tb.audit_string_widths(df, [("a", 10), ("b", 2)], row_limit=30).collect()}
    assert (got["a"].max_chars, got["a"].max_bytes, got["a"].n_too_long) == (11, 30, 1)
    assert (got["b"].max_chars, got["b"].n_too_long) == (3, 1)
    assert (got["*"].max_chars, got["*"].max_bytes, got["*"].n_too_long, got["*"].n_too_big) == (12, 32, None, 1)


def test_audit_string_widths_on_table(spark, sf001):
    rows = pq.read_table(f"{sf001}/account_snapshot.parquet").to_pylist()
    widths = {r.column_name: r for r in tables.audit_string_widths(spark, sf001).collect()}
    bio = [len(r["bio"] or "") for r in rows]
    assert widths["bio"].max_chars == max(bio)
    assert widths["bio"].n_too_long == sum(b > 8000 for b in bio)
    nick = [r["nickname"] for r in rows]
    assert widths["nickname"].max_bytes == max(len((n or "").encode()) for n in nick)


def test_key_ordered_files_hold_disjoint_key_ranges(spark, sf001):
    stored = tables.write_key_ordered(spark, sf001)
    assert stored.count() == pq.read_table(f"{sf001}/account_snapshot.parquet").num_rows
    folder = stored.inputFiles()[0].rsplit("/", 1)[0].replace("file://", "")
    ranges = []
    for f in sorted(glob.glob(f"{folder}/part-*.parquet")):
        col = pq.read_table(f, columns=["username"]).column("username").to_pylist()
        if col:
            assert col == sorted(col)
            ranges.append((col[0], col[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def _records(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_undecodable_records_match_python(spark):
    import os

    from paths import data_dir

    folder = os.path.join(data_dir(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir(), "sf0.01")

    def bad(b):
        try:
            b.decode("utf-8", "strict")
            return False
        except UnicodeDecodeError:
            return True

    want = {}
    for r in pq.read_table(f"{folder}/topic_records.parquet").to_pylist():
        rid = (r["topic"], r["partition"], r["offset"])
        if r["value"] is None:
            want[rid] = "null_value"
        elif bad(r["value"]):
            want[rid] = "bad_utf8_value"
        elif r["key"] is not None and bad(r["key"]):
            want[rid] = "bad_utf8_key"
    got = {(r.topic, r.partition, r.offset): r.problem for r in topics.undecodable_records(spark, folder).collect()}
    assert got == want


def _table_folders():
    import os

    from paths import data_dir

    return [p for p in (os.path.join(data_dir(), "sf0.01"), os.path.join(data_dir(), "odd")) if os.path.isdir(p)]


def test_choose_key_and_widths_match_python(spark):
    for folder in _table_folders():
        rows = pq.read_table(f"{folder}/account_snapshot.parquet").to_pylist()
        decl = [r for r in pq.read_table(f"{folder}/schema_columns.parquet").to_pylist() if r["table_name"] == "accounts"]
        idx = sorted((r for r in decl if r["index_name"] is not None),
                     key=lambda r: (r["index_name"] != "PRIMARY", r["index_order"]))
        want, chosen = [], False
        for pos, r in enumerate(idx, start=1):
            values = [a[r["column_name"]] for a in rows]
            n_null = sum(v is None for v in values)
            present = [v for v in values if v is not None]
            n_dup = len(present) - len(set(present))
            ok = n_null == 0 and n_dup == 0 and not chosen
            chosen = chosen or ok
            want.append((pos, r["index_name"], r["column_name"], n_null, n_dup, ok))
        got = [tuple(r) for r in tables.choose_key(spark, folder).collect()]
        assert got == want, folder

        strings = [r for r in sorted(decl, key=lambda r: r["ordinal"]) if r["data_type"] in ("CHAR", "VARCHAR")]
        widths = {r.column_name: r for r in tables.audit_string_widths(spark, folder).collect()}
        row_bytes = [0] * len(rows)
        for d in strings:
            c = d["column_name"]
            chars = [len(a[c]) if a[c] is not None else 0 for a in rows]
            nbytes = [len(a[c].encode()) if a[c] is not None else 0 for a in rows]
            row_bytes = [x + y for x, y in zip(row_bytes, nbytes)]
            w = widths[c]
            assert (w.max_chars, w.max_bytes) == (max(chars), max(nbytes)), (folder, c)
            assert w.n_too_long == sum(x > d["char_length"] for x in chars)
            assert w.n_too_big == sum(x > 65_532 for x in nbytes)
        assert widths["*"].max_bytes == max(row_bytes)
        assert widths["*"].n_too_big == sum(x > 65_532 for x in row_bytes)


def test_composite_keys_count_nulls_and_repeats_of_whole_combinations(spark):
    rows = [("ab", "c", 1), ("a", "bc", 1), ("a", None, 2), ("a", None, 3), (None, None, 4), ("x", "y", 5), ("x", "y", 6)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    report = tb.choose_composite_key(df, [("ab", ["a", "b"]), ("an", ["a", "n"]), ("n", ["n", "n"])]).collect()
    assert [tuple(r) for r in report] == [(1, "ab", ["a", "b"], 3, 1, False), (2, "an", ["a", "n"], 1, 0, False), (3, "n", ["n", "n"], 0, 1, False)]
    assert [r.chosen for r in tb.choose_composite_key(df.limit(0), [("ab", ["a", "b"]), ("n", ["n"])]).collect()] == [True, False]


def test_composite_keys_tell_apart_long_texts_and_signed_zeros(spark):
    long = "x" * 40
    rows = [(long + "a", 0.0, b"k" * 32), (long + "b", 0.0, b"k" * 32), (long + "a", -0.0, b"k" * 31), (long + "a", 0.0, None), ("", float("nan"), b""), ("", float("nan"), b"")]
    df = spark.createDataFrame(rows, "t string, d double, b binary")
    report = tb.choose_composite_key(df, [("td", ["t", "d"]), ("b", ["b"]), ("tdb", ["t", "d", "b"])]).collect()
    assert [(r.n_null, r.n_duplicate) for r in report] == [(0, 2), (1, 2), (1, 1)]
    assert not any(r.chosen for r in report)


def test_keys_are_measured_and_records_sorted_without_deduplicating_again(spark, tiny, monkeypatch):
    plans = []
    for step in ("choose_composite_key", "write_key_ordered"):
        run = getattr(tb, step)
        monkeypatch.setattr(tb, step, lambda df, *args, run=run: (plans.append(df._jdf.queryExecution().executedPlan().toString()), run(df, *args))[1])
    assert topics.choose_composite_key(spark, tiny).where("chosen").count() == 1
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
