"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import exact_dedup, packing, pii, quality, simhash
from eventide.session import new_run_dir, table_path, temporary_tables


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def private_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return pii.replace_entities(docs, pii.surrogate_key(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into whole sequences of 1024, each with the ids of its documents."""
    return packing.sequences(packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("pii", private_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder, each written before the next one reads it.

    Tables that a stage needed on its way are removed once its result is written.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name}")
        with temporary_tables(spark):
            stage(spark, docs, tables_dir).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
    return docs
