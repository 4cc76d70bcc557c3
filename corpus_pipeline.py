"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``; the last returns where each piece of each document
stands in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstlight.llm import exact_copies, near_duplicates, packing, personal_data, quality
from firstlight.llm.queries import documents, tokenizer_file
from firstlight.llm.text import saved


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or come from a source that mostly has such."""
    return quality.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of each group of texts that are nearly alike."""
    return near_duplicates.keep_one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
