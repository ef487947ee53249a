"""A run of the whole weather job: its tables, reruns, other years and damaged inputs."""

from __future__ import annotations

import csv
import glob
import os
import re
import shutil

import pytest
from frames import assert_same_rows
from pyspark.sql import functions as F

from aerowx.plans import core, tables_run
from aerowx.sources import files


@pytest.fixture(scope="module")
def archive(spark, data_root, tmp_path_factory) -> str:
    """The smallest tables with the archive in several files, one of them damaged for the test."""
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("archive"))
    for name in ("station_catalog", "airport_list", "airport_codes", "zone_boxes", "zone_offsets"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    lines = os.path.join(folder, "archive_lines.parquet")
    spark.read.parquet(os.path.join(source, "archive_lines.parquet")).repartition(3).write.parquet(lines)
    spark.read.parquet(lines).limit(0).write.mode("append").parquet(lines)
    with open(os.path.join(lines, "part-damaged.parquet"), "wb") as fh:
        fh.write(b"PAR1 this is no table PAR1")
    return folder


@pytest.fixture(scope="module")
def loaded(spark, archive, tmp_path_factory) -> tuple[str, str]:
    root = str(tmp_path_factory.mktemp("tables"))
    return root, tables_run.load_weather_tables(spark, archive, root)


def in_file_order(folder: str) -> list[dict]:
    return [row for path in sorted(glob.glob(f"{folder}/part-*.csv")) for row in csv.DictReader(open(path))]


def test_run_stores_the_rows_of_the_single_jobs_in_order(spark, data_root, loaded):
    source = os.path.join(data_root, "sf0.001")
    for name, job in (("clean", core.clean_observations), ("hourly", core.hourly_weather), ("daily", core.daily_weather)):
        assert_same_rows(tables_run.run_table(spark, loaded[1], name).toPandas(), job(spark, source).toPandas())
    hours = [(row["icao"], row["date"], row["time_utc"]) for row in in_file_order(f"{loaded[1]}/hourly")]
    assert hours == sorted(hours) and len(hours) > 100
    days = in_file_order(f"{loaded[1]}/daily")
    assert len(days) > 10 and sum(a["date"] > b["date"] for a, b in zip(days, days[1:])) < len(days) / 10
    for folder in glob.glob(f"{loaded[1]}/clean/icao=*/year=*"):
        assert len(glob.glob(f"{folder}/*.csv")) == 1


def test_rejected_lines_have_their_first_reason_once(spark, loaded):
    rejected = tables_run.run_table(spark, loaded[1], "rejected").toPandas()
    assert not rejected.duplicated(["source_file", "line_no"]).any()
    assert (rejected["reason"].eq("short") == rejected["record"].str.len().lt(105)).all()
    assert set(rejected["reason"]) <= {"short", "bad_date", "bad_time"}


def test_run_again_or_for_one_year(spark, archive, loaded):
    root, first = loaded
    record = tables_run.run_records(spark, root).first()
    assert 0 < record["completed_stations"] <= record["selected_stations"]
    assert [os.path.basename(path) for path in record["unreadable"]] == ["part-damaged.parquet"]
    again = tables_run.load_weather_tables(spark, archive, root, years=[2024])
    both = tables_run.run_table(spark, first, "clean").toPandas()
    assert_same_rows(tables_run.run_table(spark, again, "clean").toPandas(), both[both["year"] == 2024])
    assert_same_rows(tables_run.stored_clean(spark, root).toPandas(), both)
    counts = tables_run.stored_row_counts(spark, first).toPandas()
    assert_same_rows(tables_run.weather_tables_run(spark, archive).toPandas(), counts)
    assert counts.loc[counts["table_name"] == "clean", "n_rows"].sum() == len(both)


def test_years_without_reports_give_empty_tables_and_a_warning(spark, archive, tmp_path, caplog):
    run = tables_run.load_weather_tables(spark, archive, str(tmp_path), years=[1999])
    assert tables_run.stored_row_counts(spark, run).count() == 0
    assert any("No daily weather" in message for message in caplog.messages)


def test_station_files_count_in_full_with_columns_in_another_order(spark, loaded, tmp_path):
    clean = tables_run.run_table(spark, loaded[1], "clean")
    files.write_station_year_csv(clean, str(tmp_path))
    first, second = sorted(glob.glob(f"{tmp_path}/icao=*/year=*/*.csv"))[:2]
    rows = list(csv.reader(open(first)))
    os.remove(first)
    with open(first.replace("part-", "turned-"), "w", newline="") as fh:
        csv.writer(fh, quoting=csv.QUOTE_ALL).writerows([["note", *reversed(row)] for row in rows])
    with open(second, "a") as fh:
        fh.write("x")  # damaged for the test: it no longer agrees with its checksum
    (tmp_path / "icao=QZZZ" / "year=2023").mkdir(parents=True)
    (tmp_path / "icao=QZZZ" / "year=2023" / "broken.csv").write_bytes(b"\x00\x01 no table \xff")  # damaged for the test
    read, bad = files.read_station_year_csv(spark, str(tmp_path))
    lost = re.search("icao=(.*)/year=(.*)/", second)
    want = clean.filter(~((F.col("icao") == lost[1]) & (F.col("year") == int(lost[2]))))
    assert_same_rows(read.toPandas(), want.toPandas())
    assert {os.path.basename(row["path"]) for row in bad.collect()} == {"broken.csv", os.path.basename(second)}


def test_quoted_fields_hold_commas_and_quotes(spark, tmp_path):
    from aerowx import schemas

    (tmp_path / "list.csv").write_text('airport_code,city_name,country\nABC,"The ""Bay"", north",X\n')
    assert files.read_csv_table(spark, str(tmp_path / "list.csv"), schemas.AIRPORT_LIST).collect() == [("ABC", 'The "Bay", north', "X")]
