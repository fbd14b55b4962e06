"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a classifier over hashed
letter n-grams tells the languages that have it set from the others.  A text
gets the language whose codeword loses least against the classifiers' outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.storage import stored
from logflow.llm.text_arrays import blocks, folded

UNKNOWN = "und"
GRAMS = (2, 3, 4)
_BITS = 15
FEATURES = 1 << _BITS
# Up to this many languages every way to split them is a bit of the code.
_ALL_SPLITS = 5
# Below this score the two best languages are too close to tell.
CLEAR_SCORE = 0.5
# Bytes of text judged at once: each n-gram takes a row of the model's weights.
_BLOCK_BYTES = 1 << 17


def _letters() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    for b in [*range(97, 123), *range(128, 256)]:
        table[b] = b
    return table


_LETTERS = _letters()


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the feature of each n-gram that has a letter, and its row."""
    letters = _LETTERS[folded(data)].astype(np.uint32)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    gram = letters
    for n in range(2, max(GRAMS) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) ^ letters[n - 1 :]
        if n in GRAMS and len(gram):
            whole = (rows[: len(gram)] == rows[n - 1 :]) & (letters[1 : len(gram) + 1] != 32)
            yield ((gram[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)).astype(np.int64), rows[: len(gram)][whole]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # features x bits, log odds
    trust: np.ndarray  # per bit, how well it separates its languages

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability-like score of each language for each row (equal without letters)."""
        n = len(offsets) - 1
        sums, counts = np.zeros((n, self.codes.shape[1])), np.zeros(n)
        for features, rows in _features(data, offsets):
            if len(rows):
                firsts = np.flatnonzero(np.diff(rows, prepend=-1))
                sums[rows[firsts]] += np.add.reduceat(self.weights[features], firsts, axis=0)
                counts += np.bincount(rows, minlength=n)
        margins = sums / np.maximum(counts, 1)[:, None] / self.trust
        # Decoding: each bit loses exp(-agreement), weighted by its trust.
        loss = np.exp(-np.clip(margins[:, None, :] * self.codes, -3, 3)) @ (self.trust / self.trust.sum())
        likely = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)))
        return likely / likely.sum(axis=1, keepdims=True)


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` classes: all splits in two for few, else seeded random splits."""
    if n <= _ALL_SPLITS:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
        return np.array(splits, np.float64).T if splits else np.ones((n, 1))
    random = np.random.default_rng(n)
    size = int(np.ceil(12 * np.log2(n)))
    while True:
        codes = np.stack([random.permutation(np.resize([1.0, -1.0], n)) for _ in range(size)], axis=1)
        if len(np.unique(codes, axis=0)) == n:
            return codes


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from all labelled rows of ``docs``; rows without text or label are left out.

    N-grams are counted per language in the tasks and summed by Spark; only the
    summed table of a fixed number of features per language reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                languages, codes = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                counts = np.zeros(len(languages) * FEATURES, np.int64)
                for features, rows in _features(data, offsets):
                    counts += np.bincount(codes[rows] * FEATURES + features, minlength=len(counts))
                for language, own in zip(languages, counts.reshape(-1, FEATURES)):
                    totals[language] = totals.get(language, 0) + own
        for language, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(own[seen])], ["lang", "feature", "n"])

    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = stored(labelled.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")), "language-counts").toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((len(languages), FEATURES), 0.5)
    table[np.searchsorted(np.array(languages, dtype=object), counts["lang"].to_numpy()), counts["feature"]] += counts["n"]
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights, trust = np.zeros((FEATURES, codes.shape[1]), np.float32), np.ones(codes.shape[1])
    for bit, code in enumerate(codes.T if len(languages) > 1 else []):
        weights[:, bit] = np.log(table[code > 0].mean(axis=0)) - np.log(table[code < 0].mean(axis=0))
        means = table @ weights[:, bit]
        middle = (means[code > 0].min() + means[code < 0].max()) / 2
        weights[:, bit] -= middle
        trust[bit] = max(np.abs(means - middle).min(), 1e-3)
    return LanguageModel(languages, codes, weights, trust)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to the rows of ``docs``.

    A null text and one without any letter get ``und`` and score 0, as do all
    texts if the model knows no language.  ``ambiguous`` marks these and texts
    whose best score is under ``CLEAR_SCORE``.  Columns of these names in
    ``docs`` are replaced.
    """

    def predict(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, lettered in texts:
            names, scores = np.full(len(text), UNKNOWN, dtype=object), np.zeros(len(text))
            row = 0
            for part, data, offsets in blocks(pa.RecordBatch.from_arrays([text], ["text"]), "text", _BLOCK_BYTES):
                if model.languages:
                    found = model.scores(data, offsets)
                    names[row : row + part.num_rows] = np.array(model.languages, dtype=object)[found.argmax(axis=1)]
                    scores[row : row + part.num_rows] = found.max(axis=1)
                row += part.num_rows
            known = lettered.to_numpy(zero_copy_only=False)
            yield pa.StructArray.from_arrays([pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(np.where(known, scores, 0.0))], ["lang", "score"])

    judge = F.arrow_udf(predict, "lang string, score double")
    text = F.col(text_column)
    judged = docs.withColumn("lang_pred", judge(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False))))
    judged = judged.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
    return judged.withColumn("ambiguous", F.col("score") < CLEAR_SCORE)
