"""The account change feed and the checked export, against the restore and a replay of the log."""

from __future__ import annotations

import glob
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logflow.operators import changelog as cl
from logflow.plans import changelog, tables
from logflow.sources.schemas import ACCOUNT_COLUMNS
from logflow.sources.tables import read_table


def _image(row_id, text):
    try:
        members = json.loads(text)
    except (TypeError, ValueError):
        members = {}
    return {"id": row_id} | {c: members.get(c) for c in ACCOUNT_COLUMNS}


def test_published_texts_keep_nulls_and_unicode(spark):
    base = spark.createDataFrame([(1, " Ä́ \U0001f600", None)], "id long, email string, note string")
    changes = [(1, 5, "UPDATE", '{"email": null, "note": "a\\"b"}'), (1, 9, "DELETE", None), (1, 12, "INSERT", "not JSON"), (2, 7, "UPDATE", "{}")]
    log = spark.createDataFrame(changes, "row_id long, seq long, op string, row_after string").withColumn("ts", F.lit("1969-12-31 23:59:59.9995Z").cast("timestamp"))
    got = {r.seq: json.loads(r.value) for r in cl.change_messages(base, log.unionByName(log), "id", ["email", "note"]).collect()}
    empty = {"email": None, "note": None}
    assert [(got[s]["before"], got[s]["after"]) for s in (5, 9, 12, 7)] == [
        ({"id": 1, "email": " Ä́ \U0001f600", "note": None}, {"id": 1, "email": None, "note": 'a"b'}),
        ({"id": 1, "email": None, "note": 'a"b'}, None),
        (None, {"id": 1} | empty),
        (None, {"id": 2} | empty),
    ]


def test_rows_changed_often_get_the_same_messages(spark, monkeypatch):
    base = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (3, None), (9, "unchanged")], "id long, email string")  # id 1 comes twice
    changes = [(i % 3 + 1 if i % 2 else 1, i << 19, "DELETE" if i % 7 == 0 else "UPDATE", None if i % 5 == 0 else json.dumps({"email": f"e{i}"})) for i in range(1, 60)] + [(4, 7, "INSERT", "{}")]
    log = spark.createDataFrame(changes * 2, "row_id long, seq long, op string, row_after string").withColumn("ts", F.lit("2025-03-03 00:00:00Z").cast("timestamp"))

    def messages():
        found = cl.change_messages(base, log, "id", ["email"])
        rows = sorted(map(tuple, found.collect()))
        return rows, found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0].count("Window [")

    whole, windows = messages()
    assert len(whole) == 60 and json.loads(whole[2][2])["before"] == {"id": 1, "email": "b"}
    assert windows == 1  # no row is changed often, so none is looked at for edges
    monkeypatch.setattr(cl, "crowded_keys", lambda df, keys, real=cl.crowded_keys: real(df, keys, 30))
    cut, windows = messages()
    assert cut == whole and windows > 1


SCHEMA = "table_name string, column_name string, ordinal int, data_type string, char_length int, is_nullable boolean, index_name string, index_order int"


def test_export_holds_back_what_the_schema_forbids(spark, scratch):
    columns = [("t", "id", 1, "BIGINT", None, True, "uk_id", 2), ("t", "name", 2, "VARCHAR", 3, False, "uk_name", 1), ("t", "bio", 3, "VARCHAR", None, True, None, None), ("t", "gone", 4, "CHAR", 1, False, "PRIMARY", 0)]
    declared = spark.createDataFrame(columns, SCHEMA)
    rows = [(3, "abc", None), (2, "ééé", ""), (1, "abcd", None), (4, None, "x"), (5, "b ", "x" * 65_530), (6, "b ", "x" * 65_531), (7, None, "é" * 40_000)]
    df = spark.createDataFrame(rows, "id long, name string, bio string")
    exported = tables.export(df, declared, "t", "id", f"{scratch}/a")
    assert sorted(map(tuple, exported.collect())) == sorted((r for r in rows if r[0] in (2, 3, 5)), key=lambda r: r[0])
    rejected = spark.read.parquet(f"{scratch}/a/rejected").select("id", "column_name", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(1, "name", "too long"), (4, "name", "null"), (6, "*", "too many bytes"), (7, "*", "too many bytes"), (7, "name", "null")]
    in_files = sorted([r["name"] for r in pq.read_table(path).to_pylist()] for path in glob.glob(f"{scratch}/a/exported/*.parquet"))
    assert [name for names in in_files for name in names] == sorted(["abc", "ééé", "b "])


def test_exported_and_rejected_accounts_are_the_restored_ones(spark, sf001, scratch):
    restored = changelog.restore_accounts(spark, sf001)
    exported = tables.export(restored, read_table(spark, sf001, "schema_columns"), "accounts", "id", f"{scratch}/accounts")
    rejected = spark.read.parquet(f"{scratch}/accounts/rejected").select(*restored.columns).distinct()
    assert rejected.count() > 0
    assert sorted(map(repr, exported.unionByName(rejected).collect())) == sorted(map(repr, restored.collect()))
