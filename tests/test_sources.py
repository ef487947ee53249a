"""Readers of raw files: gzipped archive files and hand-kept CSV lists (rows made up here)."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.operators import decode
from aerowx.sources import files

# A made-up report line in the archive's fixed-width layout.
RECORD = (
    "0049700001200012023011500534+47440-122310FM-15+0113KSEA V0201801N003110120019N016093199"
    "+00501+00201101321ADDAA101000395GA1075+012005999REMMET010AA10699991"
)


def test_archive_text_numbers_lines_and_skips_corrupt_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archive", "000", "2023")
    os.makedirs(folder)
    lines = [RECORD, RECORD[:15] + "20230116" + RECORD[23:], RECORD[:90]]
    with gzip.open(os.path.join(folder, "700001-20001-2023.gz"), "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "700002-20002-2023.gz"), "wb") as fh:
        fh.write(b"not a gzip stream")  # deliberately corrupt, made up for the test
    df = files.read_archive_text(spark, os.path.join(scratch_dir, "archive"))
    rows = sorted((r.source_file, r.line_no, r.record) for r in df.collect())
    assert rows == [("000/2023/700001-20001-2023.gz", i + 1, line) for i, line in enumerate(lines)]
    decoded = decode.decode_archive_lines(df.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
    assert sorted(r.date for r in decoded.collect()) == ["20230115", "20230116"]


def test_csv_list_trims_and_reads_na_as_missing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "airports.csv")
    with open(path, "w") as fh:
        fh.write("country,airport_code,city_name,extra\n")
        fh.write("X, ABC ,NA,1\n")
        fh.write("Y,,Somewhere,2\n")
    df = files.read_csv_table(spark, path, schemas.AIRPORT_LIST)
    assert df.columns == ["airport_code", "city_name", "country"]
    assert sorted(df.collect(), key=lambda r: r.country) == [
        ("ABC", None, "X"),
        (None, "Somewhere", "Y"),
    ]


def test_station_files_skip_stray_and_bad_files(spark, scratch_dir, sf001):
    from aerowx.plans import core, storage

    folder = os.path.join(scratch_dir, "station_data")
    clean = core.clean_observations(spark, sf001)
    files.write_station_year_csv(clean, folder)
    with open(os.path.join(folder, "README.txt"), "w") as fh:
        fh.write("notes about this folder\n")
    bad_dir = os.path.join(folder, "icao=QZZZ", "year=2023")
    os.makedirs(bad_dir)
    with open(os.path.join(bad_dir, "part-bad.csv"), "w") as fh:
        # made up for the test: columns in the wrong order
        fh.write("time,date,temperature\n0053,2023-01-15,5.0\n")
    report = os.path.join(scratch_dir, "unreadable")
    hourly = storage.hourly_from_folder(spark, folder, report)
    expected = core.hourly_weather(spark, sf001)
    from frames import assert_same_rows

    assert_same_rows(hourly.toPandas(), expected.toPandas())
    bad = spark.read.parquet(report).collect()
    assert len(bad) == 1 and bad[0].path.endswith("part-bad.csv")
