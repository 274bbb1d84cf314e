"""Turns raw documents into training tokens, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder
of tables, and returns a table that is written as Parquet before the next stage reads it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import bpe, decontaminate, jaccard_join, quality, secrets
from tidemark.llm.files import written
from tidemark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on all labels, rejects."""
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, folder, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, folder, "benchmark"))


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets and counts the characters anew."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes each text: doc_id, lang, source, n_tokens and token_ids (little-endian unsigned 32-bit integers)."""
    coded = bpe.encode_documents(docs, bpe.tokenizer_json())
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", clean_documents),
    ("secrets", safe_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
