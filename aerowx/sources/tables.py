"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os
import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of a named parquet table under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; extra file columns are ignored."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def plain_path(path: str) -> str:
    """A file's path with one slash after its scheme, as Spark's listing and its rows may differ in that."""
    return re.sub("^([a-z0-9]+:)/+", r"\1/", path)


def read_readable(spark: SparkSession, base_dir: str, name: str) -> tuple[DataFrame, list[str]]:
    """One input table without its damaged files, and the paths of those.

    A file that gives no row is opened by itself to tell a damaged one from an empty one. Only
    the files' footers are read for this.
    """
    path = table_path(base_dir, name)
    rows = spark.read.schema(schemas.TABLE_SCHEMAS[name]).option("ignoreCorruptFiles", True).parquet(path)

    seen = {plain_path(row[0]) for row in rows.select("_metadata.file_path").distinct().collect()}
    damaged = []
    for file in sorted({plain_path(file) for file in rows.inputFiles()} - seen):
        try:
            spark.read.schema(schemas.TABLE_SCHEMAS[name]).option("ignoreCorruptFiles", False).parquet(file).agg(F.count("*")).collect()
        except Py4JJavaError as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            damaged.append(file)
    return rows, damaged


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
