"""Named corpus jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``benchmark``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import (
    decontamination, language, main_text, mixture, near_duplicates, phrases, projections, pseudonyms, repeated_passages, similar_lines, token_files,
    url_rules,
)
from logflow.session import run_folder
from logflow.sources.tables import read_table

# For trials; pass a secret of your own to ``pseudonyms.pseudonymise``.
TRIAL_KEY = "trial key, not a secret"
SOURCE_WEIGHTS = (1, 2, 3)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources, weighted 1, 2, 3 in turn, takes each document."""
    docs = read_table(spark, folder, "documents")
    decisions, _ = mixture.mixture(docs, mixture.cyclic_weights(docs, "source", SOURCE_WEIGHTS))
    return decisions


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, TRIAL_KEY)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to token files and describe what the files hold."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, token_files.default_tokenizer())
    return token_files.read_token_files(spark, path).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of lines and which of them repeat an earlier line of any document."""
    docs = read_table(spark, folder, "documents")
    repeated = similar_lines.repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("repeated_lines"))
    lines = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return lines.join(repeated, "doc_id", "left").withColumn("repeated_lines", F.coalesce("repeated_lines", none)).withColumn("n_repeated", F.size("repeated_lines"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    vectors = read_table(spark, folder, "embeddings")
    return projections.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere.

    ``kept_text`` is the remaining text; a character that a cut goes through becomes U+FFFD there.
    """
    left = repeated_passages.without_repeated_passages(read_table(spark, folder, "documents"))
    return left.withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


URL_RULES = [
    ("com", "/", False),
    ("example.com", "/en/", True),
    ("www.example.com", "/en/", False),
    ("net", "/es/", True),
    ("net", "/fr/", True),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a small set of rules allows or blocks every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, blocks boolean")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return phrases.collocations(read_table(spark, folder, "documents"))
