"""Repairs the turns of conversations at least cost, by weighted parsing over spans of rows.

A conversation should read ``(s?(ua)+)?`` by its role initials: an optional system
row, then user and assistant in turn.  Edits of a row: keep it (cost 0), give it the
role user or assistant (2), delete it (3); an empty user or assistant row can be
inserted anywhere (2).  Blank and repeated rows must go; a truncated row that stays
adds 1.

The grammar is in Chomsky normal form.  Its symbols are pairs of places in the
wanted order, ``X(p, q)`` standing for all texts that lead from ``p`` to ``q``, and
its rules are ``X(p, q) -> X(p, r) X(r, q)``.  A span's cell for a symbol holds the
cheapest edits, by (cost, audit).  Insertions derive from no row at all, so every
cell is closed under them.  As a symbol can be split between any two rows, one split
per span is enough, and spans are combined bottom-up by doubling their length.
Long conversations are parsed in many tasks, a thousand rows each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logflow.llm.storage import stored
from logflow.session import partitions_for

ROWS_BITS = 10  # a task parses spans of up to 2**10 rows

# Places in the wanted order, and the steps between them that a role makes.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
LEGAL_PAIRS = {"su", "ua", "au"}
RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# (from, to): (cost, audit, role of each row that stays, its number); "k" keeps the role, and -1 is a new row.
Cells = dict[tuple[int, int], tuple[int, str, str, tuple[int, ...]]]


def _cheaper(cells: Cells, symbol: tuple[int, int], edits: tuple) -> None:
    if symbol not in cells or edits < cells[symbol]:
        cells[symbol] = edits


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    cells: Cells = {}
    for (p, r), x in left.items():
        for (q, s), y in right.items():
            if r == q:
                _cheaper(cells, (p, s), (x[0] + y[0], x[1] + y[1], x[2] + y[2], x[3] + y[3]))
    return cells


def _no_rows() -> Cells:
    """The cells of an empty span: nothing, or inserted rows."""
    stay: Cells = {(p, p): (0, "", "", ()) for p in range(4)}
    one = dict(stay)
    for role in "ua":
        for step in STEPS[role]:
            _cheaper(one, step, (INSERT, "I", role, (-1,)))
    return joined(one, joined(one, one))


NO_ROWS = _no_rows()


def row_cells(place: int, initial: str, fault: str, copies: int) -> Cells:
    """The cells of one row that stands ``copies`` times in a row; all but the first are deleted."""
    edits: Cells = {(p, p): (DELETE, "D", "", ()) for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for step in STEPS.get(initial, ()):
            _cheaper(edits, step, (extra, "K", "k", (place,)))
        for role in "ua":
            for step in STEPS[role]:
                _cheaper(edits, step, (RETAG + extra, "R", role, (place,)))
    if copies > 1:
        edits = joined(edits, joined(NO_ROWS, {(p, p): (DELETE * (copies - 1), "D" * (copies - 1), "", ()) for p in range(4)}))
    return joined(NO_ROWS, joined(edits, NO_ROWS))


def combined(spans: list[Cells]) -> Cells:
    """All spans taken as one, bottom-up."""
    while len(spans) > 1:
        pairs = [joined(*spans[i : i + 2]) for i in range(0, len(spans) - 1, 2)]
        spans = pairs + spans[len(spans) - len(spans) % 2 :]
    return spans[0] if spans else NO_ROWS


def _illegal(initials: list[str]) -> int:
    return sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials))


_CELLS = "array<struct<p int, q int, cost long, audit string, roles string, places array<long>>>"
_SPANS = f"conv_id long, block long, illegal long, first string, last string, cells {_CELLS}"
_REPAIRS = "conv_id long, illegal long, cost long, audit string, roles string, places array<long>"


def _in_batches(rows: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` (a dict to a dict) to every row."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([function(row) for row in batch.to_pylist()], schema=arrow)

    return rows.mapInArrow(run, schema)


def _parsed(span: dict) -> dict:
    rows = span["rows"]
    cells = combined([row_cells(r["place"], r["initial"], r["fault"], r["copies"]) for r in rows])
    illegal = _illegal([r["initial"] for r in rows]) + sum(r["copies"] - 1 for r in rows)
    packed = [dict(zip(("p", "q", "cost", "audit", "roles", "places"), (*k, *v))) for k, v in cells.items()]
    return {"conv_id": span["conv_id"], "block": span["block"], "illegal": illegal, "first": rows[0]["initial"], "last": rows[-1]["initial"], "cells": packed}


def _repaired(conversation: dict) -> dict:
    spans = conversation["spans"]
    cells = combined([{(c["p"], c["q"]): (c["cost"], c["audit"], c["roles"], tuple(c["places"])) for c in s["cells"]} for s in spans])
    cost, audit, roles, places = min(cells[START, end] for end in (START, ASSISTANT) if (START, end) in cells)
    illegal = sum(s["illegal"] for s in spans) + sum(a["last"] + b["first"] not in LEGAL_PAIRS for a, b in pairwise(spans))
    return {"conv_id": conversation["conv_id"], "illegal": illegal, "cost": cost, "audit": audit, "roles": roles, "places": places}


def _numbered(turns: DataFrame) -> DataFrame:
    """All different rows in order with ``place`` (rising), ``copies`` and ``fault``."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = stored(rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")), "different-turns")
    digest = F.sha2("text", 256)
    turn = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    firsts = rows.groupBy(F.col("conv_id").alias("id"), F.col("role").alias("of_role"), digest.alias("digest")).agg(F.min(turn).alias("first_turn"))
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("role") == F.col("of_role")) & (digest == F.col("digest"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(turn != F.col("first_turn"), "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    marked = rows.join(firsts, same).select(*rows.columns, fault.alias("fault"))
    order = ["conv_id", "turn", "role", "text"]
    in_order = marked.repartitionByRange(partitions_for(rows), *order).sortWithinPartitions(*order)
    return stored(in_order.withColumn("place", F.monotonically_increasing_id()), "numbered-turns")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and its repaired rows.

    ``turns`` has ``conv_id`` and ``turn`` (integers), ``role`` and ``text``; rows
    are taken by turn, nulls first, at equal turns by role and text.  Null roles
    and texts count as one space; a null ``conv_id`` is a conversation of its own.

    The report has ``gaps`` (turns missing between the first and the last), the
    rows by first fault (``blank``; ``duplicate`` of an earlier role and text;
    ``truncated``, not ending in ``.``, ``!`` or ``?``), ``illegal`` (neighbours
    other than system-user, user-assistant and assistant-user), ``cost`` and
    ``audit``, one letter per edit: Keep, Rerole, Delete, Insert.  Of equally
    cheap repairs the first in byte order counts.  The rows have ``conv_id,
    position, role, text``.  Memory grows with the audit of one conversation, not
    with its texts.
    """
    rows = _numbered(turns)
    initial = F.substring("role", 1, 1)
    brief = F.struct("place", F.when(initial.isin(*STEPS), initial).otherwise("-").alias("initial"), "fault", "copies")
    spans = rows.groupBy("conv_id", F.shiftright("place", ROWS_BITS).alias("block")).agg(F.sort_array(F.collect_list(brief)).alias("rows"))
    parsed = _in_batches(spans, _parsed, _SPANS)
    by_conversation = parsed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "illegal", "first", "last", "cells"))).alias("spans"))
    repairs = stored(_in_batches(by_conversation, _repaired, _REPAIRS), "conversation-repairs")

    def faulty(fault: str, copies):
        return F.sum(F.when(F.col("fault") == fault, copies).otherwise(0))

    # Further copies of a row repeat it, unless they are blank.
    again = F.sum(F.when(F.col("fault").isin("truncated", ""), F.col("copies") - 1).otherwise(0))
    counts = rows.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        faulty("blank", F.col("copies")).alias("blank"),
        (faulty("duplicate", F.col("copies")) + again).alias("duplicate"),
        faulty("truncated", F.lit(1)).alias("truncated"),
    )
    report = counts.join(repairs, F.col("id").eqNullSafe(F.col("conv_id"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    kept = repairs.select("conv_id", "roles", F.posexplode("places").alias("position", "place"))
    kept = kept.select("conv_id", "position", "place", F.substr("roles", F.col("position") + 1, F.lit(1)).alias("new_role"))
    role = F.when(F.col("new_role") == "u", "user").when(F.col("new_role") == "a", "assistant").otherwise(F.col("role"))
    repaired = kept.join(rows.select("place", "role", "text"), "place", "left").select("conv_id", "position", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line breaks: ``conv_id, sha256``.

    ``turns`` has ``conv_id, position, role, text``.  Rows pass one by one, so no
    conversation is held whole.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (pair for batch in batches for pair in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "line"))))
        for conv_id, lines in groupby(rows, key=lambda pair: pair[0]):
            digest = sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": digest.hexdigest()}], schema=pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digests, "conv_id long, sha256 string")
