"""Token-id files: documents as ids in order, compressed by a grammar per shard.

A folder of token files is a Parquet table with one row per shard of about two
million ids.  Its columns ``partition, shard`` order the shards; ``doc_ids``
and ``parts`` (symbols per document) index the documents; ``rules`` and
``spans`` hold the grammar and the length of each rule's expansion; ``symbols``
is the compressed sequence.  Arrays are little-endian binaries.  One document
is decoded from its own symbols alone.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.llm.pair_grammar import compress, expand
from logflow.llm.text_arrays import blocks

SHARD_IDS = 2_000_000
_SHARDS = "partition int, shard int, n_ids long, vocabulary long, symbol_bytes int, doc_ids binary, parts binary, rules binary, spans binary, firsts binary, symbols binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0) -> None:
    """Encode whole texts and write their ids to the new folder ``path``, by ascending id.

    ``tokenizer`` is the path of a byte-level BPE definition of the tokenizers
    library.  Every document ends with ``end_id``; a null or empty text is that
    id alone.  An added token's name in a text, such as ``<|endoftext|>``, is that
    token's id.  Rows that repeat an id are written one after another.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    parsed = json.loads(definition)
    vocabulary = 1 + max([end_id, *parsed["model"]["vocab"].values(), *(token["id"] for token in parsed.get("added_tokens") or [])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from logflow.llm.word_tokens import word_encoder

        encoder, partition, shard = word_encoder(definition), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def row() -> pa.RecordBatch:
            doc_ids, ids, lengths = (np.concatenate(x) for x in zip(*held))
            packed = compress(ids, lengths, vocabulary)
            values = [partition, shard, len(ids), vocabulary, packed["symbols"].itemsize, doc_ids.tobytes()]
            values += [packed[name].tobytes() for name in ("parts", "rules", "spans", "firsts", "symbols")]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()] + [pa.binary()] * 6
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [c.split()[0] for c in _SHARDS.split(", ")])

        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                # A copy of the ids: a view would keep the whole batch in memory, texts too.
                held.append((part.column("doc_id").to_numpy(zero_copy_only=False).copy(), *encoder.encode(data, offsets, end_id)))
                if sum(len(x[1]) for x in held) >= SHARD_IDS:
                    yield row()
                    held, shard = [], shard + 1
        if held:
            yield row()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the documents of a folder of token files.

    Returns ``doc_id, start, n_tokens, ids_crc32, ids`` per document: the number
    of ids before it, its own number of ids, their CRC-32 as little-endian
    unsigned 32-bit integers, and the ids.
    """
    shards = spark.read.schema(_SHARDS).parquet(path)
    # One narrow row per shard, so one task can add up all shards' sizes.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = shards.select("partition", "shard", before.alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                firsts, parts = np.frombuffer(row["firsts"], np.uint32), np.frombuffer(row["parts"], np.uint32).astype(np.int64)
                symbols = np.frombuffer(row["symbols"], np.uint16 if row["symbol_bytes"] == 2 else np.uint32)
                doc_ids, start = np.frombuffer(row["doc_ids"], np.int64), row["start"]
                spans = np.concatenate((np.ones(row["vocabulary"], np.int64), np.frombuffer(row["spans"], np.uint32)))
                totals = np.concatenate(([0], np.cumsum(spans[symbols])))
                cuts = totals[np.concatenate(([0], np.cumsum(parts)))]
                ids = expand(symbols, rules, firsts, row["vocabulary"])
                for i in range(0, len(doc_ids), 1000):
                    edges = cuts[i : i + 1001]
                    each = [ids[a:b] for a, b in zip(edges, edges[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[i : i + 1000]),
                            pa.array(start + edges[:-1]),
                            pa.array(np.diff(edges)),
                            pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in each], pa.int64()),
                            pa.ListArray.from_arrays(pa.array(edges - edges[0], pa.int32()), pa.array(ids[edges[0] : edges[-1]].view(np.int32))),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                    )

    return shards.join(starts, ["partition", "shard"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def default_tokenizer() -> str:
    """The byte-level BPE definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
