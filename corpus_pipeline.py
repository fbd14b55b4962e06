"""Training corpus from raw documents: language, near duplicates, benchmark leaks, source mix, token ids.

Each stage is a function ``(spark, docs, folder) -> DataFrame``.  :func:`run`
writes a stage's result to shared storage and gives it to the next one, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import decontamination, language, mixture, near_duplicates, token_files
from logflow.llm.queries import SOURCE_WEIGHTS
from logflow.llm.storage import stored
from logflow.session import run_folder
from logflow.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids`` (left_semi) or is not (left_anti)."""
    chosen = ids.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(chosen, docs["doc_id"] == chosen["chosen_id"], how)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; texts without letters and undecided ones go."""
    model = language.learn_languages(docs)
    judged = language.identify_languages(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")), model)
    return judged.where(~F.col("ambiguous")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    classes = stored(near_duplicates.near_duplicate_classes(docs), "classes")
    return _only(docs, classes.where(~F.col("kept")), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(decontamination.contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaks")
    return _only(docs, leaks, "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    _, plan = mixture.mixture(docs, mixture.cyclic_weights(docs, "source", SOURCE_WEIGHTS))
    return mixture.take(docs, plan)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents to token files and return each one's place and ids as read back."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(docs, path, token_files.default_tokenizer())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmarks),
    ("source mix", mixed),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
