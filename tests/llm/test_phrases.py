"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logflow.llm import phrases

DOCS = "doc_id long, lang string, text string, n string, phrase string"


def counted(rows):
    """Every phrase of up to four words, and the number of words, per language."""
    found, n = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return found, n


def expected(rows, least, top):
    found, n = counted(rows)
    candidates = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= least}
    covered = {(lang, w[i : i + k]) for (lang, w), a in candidates.items() for k in range(2, len(w)) for i in range(len(w) - k + 1) if 100 * a >= 80 * candidates[lang, w[i : i + k]]}
    by_language = defaultdict(list)
    for (lang, w), a in candidates.items():
        if (lang, w) not in covered:
            parts = [(found[lang, w[:k]], found[lang, w[k:]]) for k in range(1, len(w))]
            score, k = min((2000000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
            by_language[lang].append((-score, -a, " ".join(w).encode(), *parts[k]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for lang, some in by_language.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(some)[:top], 1))


def texts(seed: int, n: int) -> list[tuple]:
    """Made-up texts over few words, with odd spacing and signs."""
    r = random.Random(seed)
    vocabulary = ["the", "The", "of", "a", "ab", "été", "\u00c9t\u00e9", "x\x01", "1", "-", "naïve"]
    gaps = [" "] * 8 + ["  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    return [(r.choice(["en", "fr", "und", None]), "".join(r.choice(vocabulary) + r.choice(gaps) for _ in range(r.randint(0, 60)))) for _ in range(n)]


def test_collocations_equal_plain_counting(spark):
    rows = texts(1, 150) + [("en", None), ("en", ""), ("en", " ., "), ("en", "New York City " * 40), ("en", "of the people. " * 3000), ("xx", "alone")]
    docs = spark.createDataFrame([(i, lang, text, "n", "p") for i, (lang, text) in enumerate(rows)], DOCS)
    want = expected(rows, 5, 40)
    assert len(want) > 100
    for sizes in ({"bits": 22}, {"bits": 4, "group_leaves": 50}):  # 4: a table so full that it excludes nothing
        assert sorted(map(tuple, phrases.collocations(docs, 5, 40, **sizes).collect())) == want


def test_no_documents_give_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS), bits=10).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    big = 4 * 10**14  # times 2,000,000 is over 2**63
    counts = spark.createDataFrame([("en", "", 9 * big), ("en", "a b", big), ("en", "a", 3 * big), ("en", "b", big + 1)], "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, least: counts)
    row = phrases.collocations(counts).first()
    assert (row.score, row.a, row.n) == (2000000 * big // (4 * big + 1), big, 9 * big)
    assert isinstance(phrases.collocations(counts).schema["score"].dataType, LongType)


def test_subtree_totals_its_leaves():
    leaves = pa.table({"lang": ["en", "en", "en", "fr"], "phrase": ["", "a ", "a b ", "a b "], "n": [5, 1, 2, 4]})
    nodes = {(r["lang"], r["phrase"]): r["n"] for r in phrases.subtree(leaves).to_pylist()}
    assert nodes == {("en", ""): 8, ("en", "a "): 3, ("en", "a b "): 2, ("fr", ""): 4, ("fr", "a "): 4, ("fr", "a b "): 4}


def test_leaves_end_where_a_run_of_frequent_pairs_is_rare(spark):
    rows = [(1, None, "a b")] * 9 + [(1, None, "b c")] * 9 + [(1, None, "a b c"), (1, None, "A b, c"), (1, None, None), (2, None, "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    texts = docs.select(F.lit("und").alias("lang"), F.lit(7).cast("long").alias("lang_hash"), "text")
    leaves = phrases._leaves(texts, phrases._possible_prefixes(texts, 5, 22), 22)
    assert {r.phrase: r.n for r in leaves.collect()} == {"a b ": 11, "b ": 10, "b c ": 10, "c ": 11, "": 1}
    assert {(r.lang, r.phrase): r.n for r in phrases.phrase_counts(docs, 5, bits=22).collect()} == {("und", ""): 43, ("und", "a"): 11, ("und", "b"): 20, ("und", "c"): 11, ("und", "a b"): 11, ("und", "b c"): 10}
