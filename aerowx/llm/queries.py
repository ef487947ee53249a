"""The operators applied to a folder of tables, one function of (spark, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerowx.llm import (
    alignment,
    decontamination,
    exact_copies,
    main_text,
    merkle,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    simhash,
    toxicity,
    winnowing,
)
from aerowx.llm.tables import read


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 1,024."""
    return packing.pack_documents(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], capacity=1024)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a test item of the benchmark."""
    return decontamination.leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, distance=4)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is worth keeping."""
    return quality.score_quality(read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read(spark, folder, "documents"))


def winnowed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited text and the next document."""
    return winnowing.compare_edited(read(spark, folder, "documents"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its strings of 100 bytes that occur earlier."""
    return repeats.remove_repeats(read(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, checked against texts that partly lost their line ends."""
    return merkle.verify_rows(read(spark, folder, "documents"), merkle.without_line_ends())


def exact_text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_copies.find_copies(read(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers split every document, and how common each link between their tokens is."""
    return alignment.align_tokens(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
