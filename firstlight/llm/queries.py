"""Named queries over the text tables of one folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.llm import (
    exact_copies,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    token_files,
    url_filter,
    vector_duplicates,
)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's measures and whether it and its source pass the quality rules."""
    return quality.judge_documents(documents(spark, tables))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and report each one's ids as read back from them."""
    return token_files.token_table(documents(spark, tables), tokenizer_file())


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have equal texts and which of them stays."""
    return exact_copies.copy_groups(documents(spark, tables))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, tables), tokenizer_file())


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents with a SentencePiece model, decode them again and compare."""
    threads = int(spark.sparkContext.getConf().get("spark.task.cpus", "1"))
    return pieces.encode_and_decode(documents(spark, tables), tokenizer_file("piece_bpe_32k.model"), threads)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document has e-mail and IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(documents(spark, tables))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(documents(spark, tables))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose five-word shingles are alike."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages that stand earlier in the corpus."""
    clean = repeated_passages.without_repeats(documents(spark, tables))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors whose cosine is at least 0.95."""
    return vector_duplicates.near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
