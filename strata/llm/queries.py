"""The corpus operators applied to a folder of tables, one function for each job.

Each function takes ``(spark, root)``, ``root`` holding ``<table>.parquet``, works on the
whole table and returns a DataFrame. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    byte_bpe,
    class_ngrams,
    host_trust,
    html_text,
    jaccard_join,
    language,
    near_duplicates,
    packing,
    quality,
    resampling,
)
from strata.llm.packing import tokenizer_file

URL_RULES = [
    host_trust.UrlRule("org", "/", "allow"),
    host_trust.UrlRule("example.org", "/es/", "block"),
    host_trust.UrlRule("example.org", "/en/1", "block"),
    host_trust.UrlRule("com", "/fr/", "allow"),
    host_trust.UrlRule("com", "/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: the place of every piece."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), width=3, percent=85, stored=True)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page, by rule or by its host's trust."""
    return host_trust.judge_urls(_table(spark, root, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge_quality(_table(spark, root, "documents")).select(F.col("document.doc_id").alias("doc_id"), *measured)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return byte_bpe.round_trip(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of the labelled ones."""
    return language.held_out_languages(_table(spark, root, "documents"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document under a class model trained on four fifths of them."""
    documents = _table(spark, root, "documents")
    test = language.fold(F.col("doc_id"), 5) == 1
    scored = class_ngrams.score_texts(documents, documents.where(~test))
    return scored.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share at least 80 % of their five-word n-grams, directly or through others."""
    return jaccard_join.linked_documents(_table(spark, root, "documents"), stored=True)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of all documents whose words are distributed most like those of the benchmark texts, drawn by weight."""
    return resampling.draw(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
