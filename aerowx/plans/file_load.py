"""Loading gzipped archive files into a stored table of lines, file by file.

Only files of the selected stations and years are opened, found by their names. A file counts in
full or not at all: it is unpacked to its end before any of its lines is stored, and then once more
for the lines, so that no task holds a whole unpacked file. Every load adds a
folder of its own, and the latest load of a path is the one that counts, so a load that stopped
half-way is repeated and a replaced file takes the place of the old one.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.operators import stations as st
from aerowx.session import path_exists

LOADED = "path string, version string, state string, line_no long, record string"
BLOCK = 10_000
"""Lines that a task hands over at a time."""
CHUNK = 1 << 20
"""Bytes that a task unpacks at a time."""


def file_state(content: bytes) -> str:
    """``ok``, ``no_data`` or ``unreadable``, after unpacking a file to its end."""
    state = "no_data"
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
            while file.read(CHUNK):
                state = "ok"
    except (EOFError, OSError, zlib.error):
        return "unreadable"
    return state


def unpacked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbered lines of each file, or one row without a line if it is unreadable or has none."""
    for frame in frames:
        for path, version, content in frame[["path", "version", "content"]].itertuples(index=False):
            state = file_state(content)
            if state != "ok":
                yield pd.DataFrame({"path": [path], "version": [version], "state": [state], "line_no": [None], "record": [None]})
                continue
            with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
                lines = io.TextIOWrapper(file, "utf-8", "replace", newline="\n")
                start = 1
                while block := [line.removesuffix("\n") for line in islice(lines, BLOCK)]:
                    numbers = range(start, start + len(block))
                    yield pd.DataFrame({"path": path, "version": version, "state": state, "line_no": numbers, "record": block})
                    start += len(block)


def archive_listing(spark: SparkSession, folder: str, stations: DataFrame, years: Sequence[int]) -> DataFrame:
    """Files named after a selected station and year: ``file`` as Spark names it, ``path`` below the folder, ``version``.

    Nothing is opened. The version is the file's size and time of change.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.gz")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(F.col("path").alias("file"), F.concat_ws("@", "length", F.unix_micros("modificationTime")).alias("version"))
    )
    below = "/" + folder.rstrip("/").split(":", 1)[-1].strip("/") + "/"
    named = files.select(
        "file",
        F.substring_index("file", below, -1).alias("path"),
        "version",
        fx.file_usaf(F.col("file")).alias("usaf"),
        fx.file_wban(F.col("file")).alias("wban"),
        fx.file_year(F.col("file")).alias("year"),
    )
    units = st.station_years(stations.select("usaf", "wban"), years)
    return named.join(units, ["usaf", "wban", "year"], "left_semi")


def load_records(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the latest load of every path: its lines, or one row that says why it has none."""
    if not path_exists(spark, f"{store}/loads"):
        return spark.createDataFrame([], f"{LOADED}, load string")
    rows = spark.read.schema(f"{LOADED}, load string").parquet(f"{store}/loads")
    latest = rows.groupBy("path").agg(F.max("load").alias("load"))
    return rows.join(latest, ["path", "load"], "left_semi")


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """Lines of all files loaded so far, with ``source_file`` and ``line_no`` as the decoders read them."""
    return load_records(spark, store).filter("state = 'ok'").select(F.col("path").alias("source_file"), "line_no", "record")


def load_archive_files(
    spark: SparkSession, folder: str, store: str, stations: DataFrame, years: Sequence[int] = schemas.DEFAULT_YEARS
) -> DataFrame:
    """Stores the lines of new and replaced files, and tells the state of every selected file.

    Returns ``path``, ``usaf``, ``wban``, ``year``, ``state`` (``ok``, ``no_data`` or
    ``unreadable``), ``n_lines`` and ``n_chars``. Files that could not be read are tried again by
    the next load.
    """
    listing = archive_listing(spark, folder, stations, years)
    done = load_records(spark, store).filter("state <> 'unreadable'").select("path", "version").distinct()
    todo = listing.join(done, ["path", "version"], "left_anti").select("file", "path", "version")
    # There are no more of these than stations times years and deliveries.
    paths = [row["file"] for row in todo.collect()]
    if paths:
        number = f"{spark.sql('SELECT unix_micros(current_timestamp())').first()[0]:020d}-{uuid.uuid4().hex}"
        content = spark.read.format("binaryFile").load(paths).select(F.col("path").alias("file"), "content")
        opened = content.join(F.broadcast(todo), "file").select("path", "version", "content")
        opened.mapInPandas(unpacked, LOADED).write.parquet(f"{store}/loads/load={number}")
    # A load gives a path one state. As a key it needs no sorting of the lines, unlike a first value.
    counts = load_records(spark, store).groupBy("path", "state").agg(
        F.count("line_no").alias("n_lines"),
        F.coalesce(F.sum(F.length("record")), F.lit(0)).cast("long").alias("n_chars"),
    )
    return listing.join(counts, "path").select("path", "usaf", "wban", F.col("year").cast("int").alias("year"), "state", "n_lines", "n_chars")
