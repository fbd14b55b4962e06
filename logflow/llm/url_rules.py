"""Allow and block rules for URLs, held in a cascade of Bloom filters: exact answers without a join.

A rule names a host, which stands for its subdomains too, and the start of a
path.  A URL can only fit rules that end like its host and start like its path,
so a few keys per URL are to be looked up.  The first filter holds the rules' keys.
It wrongly accepts some keys of the URLs at hand; the second filter holds those,
the third holds the rules' keys that the second accepts, and so on until none is
left.  As every key of all URLs was tried when the cascade was built, its answers
for them are exact.  It takes a few bytes per rule, however many URLs there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.storage import stored
from logflow.llm.text_arrays import U64, mix

# Rules held in one cascade; a longer list is worked off in parts, so that none outgrows a worker's memory.
RULES_AT_ONCE = 4_000_000
KEY = np.dtype([("a", np.uint64), ("b", np.uint64)])


class BloomFilter:
    """Keys are pairs of 64-bit hashes; ``seed`` makes the filters of a cascade independent."""

    def __init__(self, keys: np.ndarray, wrong: float, seed: int):
        self.seed, self.hashes = seed, max(1, round(-math.log2(wrong)))
        self.bits = max(64, math.ceil(len(keys) * self.hashes / math.log(2)))
        self.words = np.zeros(-(-self.bits // 8), dtype=np.uint8)
        for place in self._places(keys):
            np.bitwise_or.at(self.words, place >> 3, (1 << (place & 7)).astype(np.uint8))

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(self.hashes):
            step = U64(2 * (self.seed * 64 + k) + 1)
            with np.errstate(over="ignore"):
                yield (mix(mix(keys["a"] * step) ^ (keys["b"] + step)) % U64(self.bits)).astype(np.int64)

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for place in self._places(keys):
            found &= (self.words[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return found


class Cascade:
    """Exact membership in ``listed``, for those keys and for all that were tried in building."""

    def __init__(self, first: BloomFilter, listed: np.ndarray, accepted: np.ndarray):
        """``accepted``: the keys not listed that ``first`` accepts."""
        self.filters = [first]
        inside, outside = accepted, listed
        while len(inside):
            self.filters.append(BloomFilter(inside, 0.5, len(self.filters)))
            inside, outside = outside[self.filters[-1].accepts(outside)], inside

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        asked = np.arange(len(keys))
        for level, each in enumerate(self.filters):
            asked = asked[each.accepts(keys[asked])]
            found[asked] = level % 2 == 0
        return found


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, in lower case (A to Z), and the path without query and fragment.

    Both are empty for null and for texts without ``://``.
    """
    has_host = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substr(url, F.instr(url, "://") + 3)
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.when(has_host, _ascii_lower(host)).otherwise(""), F.when(has_host, path).otherwise("")


def _hashes(key: Column) -> Column:
    return F.array(F.xxhash64(key), F.xxhash64(F.lit(1), key))


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All keys in a column of lists of hashes, and the row of each."""
    flat = np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False)).view(KEY)
    return flat, np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()) // 2)


def _candidates(rules: DataFrame) -> Column:
    """The keys of ``host`` and ``path`` that a rule could have, longest first."""
    shapes = rules.select((F.regexp_count("host", F.lit(r"\.")) + 1).alias("labels"), F.length("path").alias("size")).distinct()
    keys = [
        F.when(
            (F.regexp_count("host", F.lit(r"\.")) >= labels - 1) & (F.length("path") >= size),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, size)),
        )
        for labels, size in sorted(map(tuple, shapes.collect()), reverse=True)  # a host has 127 labels at most; few lengths of paths
    ]
    by_length = F.transform(F.array_compact(F.array(*keys)), lambda key: F.struct(F.length(key).alias("size"), key.alias("key")))
    return F.transform(F.sort_array(by_length, asc=False), lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", at_once: int = RULES_AT_ONCE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each row's URL.

    ``rules`` has ``host``, ``path`` and ``blocks`` (boolean).  A rule fits its host
    and all subdomains where the URL's path starts with the rule's; the longest
    rule that fits decides (host and path together; at equal length the one later
    in byte order).  ``rule`` is null and the verdict ``allow`` where none fits.  Of
    rules with the same host and path, a blocking one counts.  Rules with a null, or
    with a path that is not empty and starts with no ``/``, fit nothing.  Columns of
    ``pages`` with one of the four names are replaced; repeated rows stay.
    """
    rules = rules.where("blocks is not null and (path = '' or startswith(path, '/'))").groupBy(_ascii_lower(F.col("host")).alias("host"), "path").agg(F.max("blocks").alias("blocks"))
    rules = stored(rules.where("host is not null"), "url-rules")
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    n_rules = rules.count()
    parts = -(-n_rules // at_once)
    for part in range(parts):
        own = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == part)
        judged = _judged_by(judged, own)
        if parts > 1:
            judged = stored(judged, "judged-urls")
    return judged


def _judged_by(judged: DataFrame, rules: DataFrame) -> DataFrame:
    listed = rules.select(_hashes(F.concat("host", "path")).alias("key"), "blocks").toArrow().combine_chunks()
    if not len(listed):
        return judged
    keys, _ = _keys(listed.column("key").combine_chunks())
    blocks = listed.column("blocks").to_numpy()
    candidates = _candidates(rules)
    hashes = F.flatten(F.transform(candidates, _hashes))

    asked = judged.select(hashes.alias("keys"))
    n_asked = asked.agg(F.sum(F.size("keys"))).first()[0] or 0
    # With this share, the second filter has fewer keys than there are rules.
    first = BloomFilter(keys, min(0.5, len(keys) / max(n_asked, 1)), 0)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique((asked := _keys(batch.column(0))[0])[first.accepts(asked)])
            yield pa.RecordBatch.from_arrays([pa.array(found["a"].view(np.int64)), pa.array(found["b"].view(np.int64))], names=["a", "b"])

    wrong = asked.mapInArrow(accepted, "a long, b long").distinct().toArrow()
    wrong = np.rec.fromarrays([wrong.column(c).to_numpy().view(np.uint64) for c in "ab"], dtype=KEY)
    in_rules = Cascade(first, keys, np.setdiff1d(wrong, keys))
    all_rules = BloomFilter(keys[blocks], 0.5, 0)
    allowing = keys[~blocks]
    in_blocking = Cascade(all_rules, keys[blocks], allowing[all_rules.accepts(allowing)])

    @F.pandas_udf("struct<place int, blocks boolean>")
    def longest(column: pd.Series) -> pd.DataFrame:
        found, rows = _keys(pa.array(column, pa.list_(pa.int64())))
        hit = np.flatnonzero(in_rules.contains(found))
        hit = hit[np.unique(rows[hit], return_index=True)[1]]
        place, blocked = np.zeros(len(column), np.int32), np.zeros(len(column), bool)
        place[rows[hit]] = hit - np.searchsorted(rows, rows[hit]) + 1
        blocked[rows[hit]] = in_blocking.contains(found[hit])
        return pd.DataFrame({"place": place, "blocks": blocked})

    names = [c for c in judged.columns if c not in ("rule", "verdict")]
    found = judged.withColumn("_found", longest(hashes)).withColumn("_key", F.when(F.col("_found.place") > 0, F.get(candidates, F.col("_found.place") - 1)))
    better = F.col("_key").isNotNull() & (F.col("rule").isNull() | (F.struct(F.length("_key"), F.col("_key")) > F.struct(F.length("rule"), F.col("rule"))))
    verdict = F.when(F.col("_found.blocks"), "block").otherwise("allow")
    return found.select(*names, F.when(better, F.col("_key")).otherwise(F.col("rule")).alias("rule"), F.when(better, verdict).otherwise(F.col("verdict")).alias("verdict"))
