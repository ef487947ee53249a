"""Turns raw documents into packed training sequences, one stage after the other.

Junk goes first, then near duplicates, documents that hold test items of the benchmark, and
personal data inside texts; what is left is packed. Every stage works on all rows that the one
before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import decontamination, packing, personal_data, quality, simhash
from aerowx.llm.tables import read, stored


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=4, distance=4)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without test items of the benchmark."""
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def personal_data_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    length_type = docs.schema["n_chars"].dataType
    clean = docs.withColumn("text", personal_data.redacted(docs))
    return clean.withColumn("n_chars", F.length("text").cast(length_type)).select(docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 1,024."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], capacity=1024)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("personal_data_removal", personal_data_removal),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`; each starts from the stored result of the last."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
