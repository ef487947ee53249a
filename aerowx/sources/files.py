"""CSV sinks and sources of the weather tables: per-airport-year files and result tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx import schemas
from aerowx.sources.tables import plain_path


def write_station_year_csv(clean: DataFrame, folder: str) -> None:
    """Writes clean rows as CSV, one folder per (icao, year), replacing only those partitions.

    Rows of an airport-year are brought together first, so it has one file, or a few if it is
    very large, however many tasks the rows come from.
    """
    (
        clean.select(*schemas.CLEAN_COLUMNS)
        .hint("rebalance", "icao", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("nullValue", "NA")
        .partitionBy("icao", "year")
        .csv(folder)
    )


def write_sorted_csv(df: DataFrame, folder: str, order: Sequence[str], columns: Sequence[str] | None = None) -> None:
    """Writes a table as CSV files that hold its rows in ``order`` when read by file name.

    Each task sorts one range of the order, so no task sorts the whole table. Only ``columns``
    are written, if given; the order may use others. A folder with files is replaced.
    """
    by_range = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = by_range.select(*columns) if columns else by_range
    rows.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(folder)


def write_result_csv(df: DataFrame, folder: str, warn_if_empty: bool = False) -> None:
    """Writes a result table as CSV with a header; missing values are written as ``NA``.

    With ``warn_if_empty`` a warning is logged when the table has no rows (the daily table
    is written either way, so a downstream reader finds the header).
    """
    if warn_if_empty and df.isEmpty():
        logging.getLogger("aerowx").warning(
            "No weather data was summarised for %s; check the station list and the archive.", folder
        )
    df.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(folder)


def read_result_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Reads a result table back that was written here as CSV."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "NA").csv(folder)


_FILE_COLUMNS = [c for c in schemas.CLEAN_COLUMNS if c not in ("icao", "year")]


def read_station_year_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Reads the per-airport-year CSV files of ``folder``; returns (rows, unreadable files).

    Only ``*.csv`` files are read, so stray notes and markers are ignored. Columns are matched by
    the names in each file's own header: files are grouped by header and each group is read with
    the columns in its order, so files may hold them in any order and others besides. A file
    that gives no line, or lacks a column that is needed, is skipped and listed with its problem. Values are read as
    text and converted with ``try_cast``; a value that does not convert becomes null.
    """
    lines = (
        spark.read.option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .option("ignoreCorruptFiles", True)
        .text(folder)
    )
    text = (
        lines.filter(F.col("_metadata.file_block_start") == 0)
        .select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("_at"))
    )
    headers = text.groupBy("path").agg(F.min_by("value", "_at").alias("header"))
    names = F.transform(F.split("header", ","), lambda name: F.trim(F.replace(name, F.lit('"'), F.lit(""))))
    headers = headers.withColumn("names", names).withColumn("lacks", F.array_except(F.array(*map(F.lit, _FILE_COLUMNS)), "names"))
    bad = headers.filter(F.size("lacks") > 0).select(
        "path", F.concat(F.lit("header lacks "), F.array_join("lacks", ", ")).alias("problem")
    )
    # Spark's driver lists every file to plan a read, so it can hold their paths; layouts are few.
    layouts = headers.groupBy("names", "lacks").agg(F.collect_list("path").alias("paths")).collect()
    silent = {*map(plain_path, lines.inputFiles())} - {plain_path(path) for layout in layouts for path in layout["paths"]}
    bad = bad.unionByName(
        spark.createDataFrame([(path, "gives no line") for path in sorted(silent)], "path string, problem string")
    )
    layouts = [layout for layout in layouts if not layout["lacks"]]
    parts = [_read_layout(spark, layout["names"], layout["paths"]) for layout in layouts]
    if not parts:
        return spark.createDataFrame([], schemas.CLEAN_SCHEMA), bad
    return reduce(DataFrame.unionByName, parts), bad


def _read_layout(spark: SparkSession, names: Sequence[str], paths: Sequence[str]) -> DataFrame:
    """Clean rows of CSV files whose columns are ``names``, in that order."""
    schema = T.StructType([T.StructField(f"{name}_{i}", T.StringType()) for i, name in enumerate(names)])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("ignoreCorruptFiles", True)
        .csv([unquote(path) for path in paths])
    )
    value = {name: F.col(f"`{name}_{i}`") for i, name in reversed([*enumerate(names)])}
    path = F.col("_metadata.file_path")
    return raw.select(
        value["date"].try_cast("date").alias("date"),
        value["time"].alias("time"),
        F.regexp_extract(path, r"icao=([^/]+)/year=([0-9]+)/", 1).alias("icao"),
        F.regexp_extract(path, r"icao=([^/]+)/year=([0-9]+)/", 2).try_cast("int").alias("year"),
        *[value[m].try_cast("double").alias(m) for m in schemas.CLEAN_MEASURES],
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A hand-kept list in CSV with a header: ``NA`` and empty fields are missing, text is
    trimmed, and columns are taken by name from the header (extra columns are ignored). Quoted
    fields may hold commas, and quotes that are written twice."""
    raw = spark.read.option("header", True).option("nullValue", "NA").option("escape", '"').csv(path)
    present = {c.strip(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.trim(F.col(f"`{present[field.name]}`"))
            value = F.when(value != "", value)
            cols.append(value.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_archive_text(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines read straight from the gzipped station-year files of ``folder``.

    Returns ``source_file`` (the path below ``folder``), ``line_no`` and ``record``, the
    columns the decoders read. A gzip file cannot be split, so each file is read in order
    by one task and a line's number is its position in that task's output; files that
    cannot be read (for example a corrupt gzip) are skipped and the run goes on.
    """
    text = (
        spark.read.option("pathGlobFilter", "*.gz")
        .option("recursiveFileLookup", True)
        .option("ignoreCorruptFiles", True)
        .text(folder)
        .select(
            F.col("value").alias("record"),
            F.col("_metadata.file_path").alias("_path"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    # Numbering runs within one file, so a window holds at most one station-year file.
    in_file = Window.partitionBy("_path").orderBy("_pos")
    base = folder.rstrip("/").split("://")[-1]
    rel = F.regexp_replace(F.regexp_replace("_path", r"^[a-z]+:", ""), "^" + _literal(base) + "/?", "")
    return text.select(
        rel.alias("source_file"), F.row_number().over(in_file).cast("bigint").alias("line_no"), "record"
    )


def _literal(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)
