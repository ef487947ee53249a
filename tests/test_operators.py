"""Unit tests of the operators on small rows built here (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.functions import timecols as tc
from aerowx.operators import clean as cl
from aerowx.operators import decode
from aerowx.operators import localtime as lt
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm

# A made-up report: fixed part, an ADD section with AA1 and GA1, and a remark that repeats
# the letters AA1 as a decoy.
RECORD = (
    "0049700001200012023011500534+47440-122310FM-15+0113KSEA V0201801N003110120019N016093199"
    "+00501+00201101321ADDAA101000395GA1075+012005999REMMET010AA10699991"
)


def _lines(spark, records, source="archive/000/2023/700001-20001-2023.gz"):
    rows = [(source, i + 1, r, dt.datetime(2023, 1, 15, 1, 0)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, schemas.ARCHIVE_LINES)


def test_decode_fixed_fields_and_add_section(spark):
    row = decode.decode_archive_lines(_lines(spark, [RECORD])).first()
    assert (row.usaf_station, row.wban_station, row.date, row.time) == ("700001", "20001", "20230115", "0053")
    assert (row.temperature, row.temperature_dewpoint, row.air_pressure) == ("+0050", "+0020", "10132")
    assert (row.AA1_depth, row.GA1_coverage_code, row.file_year) == ("0003", "07", 2023)


def test_groups_only_searched_inside_add_section(spark):
    no_add = RECORD[:105] + "REMMET010AA10699991GA108"
    row = decode.decode_archive_lines(_lines(spark, [no_add])).first()
    assert row.AA1_depth is None and row.GA1_coverage_code is None


def test_reject_reasons_in_order(spark):
    bad_date = RECORD[:15] + "20230230" + RECORD[23:]
    bad_time = RECORD[:23] + "2460" + RECORD[27:]
    bad_measure = RECORD[:87] + "+00x1" + RECORD[92:]
    df = decode.rejected_lines(_lines(spark, [RECORD[:100], bad_date, bad_time, bad_measure, RECORD]))
    got = {r.line_no: r.reason for r in df.collect()}
    assert got == {1: "short", 2: "bad_date", 3: "bad_time", 4: "bad_measure"}


def test_retried_copies_count_once(spark):
    lines = _lines(spark, [RECORD]).unionByName(_lines(spark, [RECORD]))
    assert decode.decode_archive_lines(lines).count() == 1


def test_time_formatting(spark):
    df = spark.createDataFrame([("53",), ("0053",), ("0",)], "t string")
    got = [r[0] for r in df.select(fx.format_hhmm(F.col("t"))).collect()]
    assert got == ["00:53", "00:53", "00:00"]


def test_sentinels_and_scaling(spark):
    df = spark.createDataFrame([("09999", "99999", "+9999", "x")], "c string, p string, t string, w string")
    m = {x.raw: x for x in schemas.MEASURES}
    row = df.select(
        cl.clean_measure(F.col("c"), m["ceiling_height"]).alias("c"),
        cl.clean_measure(F.col("p"), m["air_pressure"]).alias("p"),
        cl.clean_measure(F.col("t"), m["temperature"]).alias("t"),
        cl.clean_measure(F.col("w"), m["wind_speed"]).alias("w"),
    ).first()
    assert row.c == 999.9 and row.p is None and row.t is None and row.w is None


def _clean_rows(spark, rows):
    cols = ["date", "time", "icao", "year", *schemas.CLEAN_MEASURES]
    full = [(dt.date(2023, 1, 15), t, "KSEA", 2023, temp, *([1.0] * 7)) for t, temp in rows]
    return spark.createDataFrame(full, schemas.CLEAN_SCHEMA).select(*cols)


def test_hourly_mean_rounds_half_even_and_is_strict(spark):
    df = _clean_rows(spark, [("0010", 0.1), ("0020", 0.1), ("0030", 0.1), ("0040", 0.2), ("0110", None), ("0120", 1.0)])
    rows = {r.time_utc: r for r in sm.hourly_means(df).collect()}
    assert rows["00:00"].temperature_c == 0.12
    assert rows["01:00"].temperature_c is None
    lenient = {r.time_utc: r for r in sm.hourly_means(df, skip_nulls=True).collect()}
    assert lenient["01:00"].temperature_c == 1.0


def test_fixed_daylight_flag(spark):
    days = [dt.date(2023, 3, 11), dt.date(2023, 3, 12), dt.date(2023, 11, 5), dt.date(2023, 11, 6)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(tc.fixed_dst_flag(F.col("d"))).collect()] == [False, True, True, False]


def test_zone_lookup_edges_overlap_and_misses(spark):
    boxes = spark.createDataFrame(
        [("Z/A", 0.0, 10.0, 0.0, 10.0, 2), ("Z/B", 10.0, 20.0, 0.0, 10.0, 2), ("Z/C", 5.0, 15.0, 5.0, 15.0, 1)],
        schemas.ZONE_BOXES,
    )
    pts = spark.createDataFrame(
        [("p1", 10.0, 1.0), ("p2", 7.0, 7.0), ("p3", 50.0, 50.0), ("p4", None, 1.0)], "id string, lat double, lon double"
    )
    got = {r.id: r.timezone for r in st.lookup_timezone(pts, boxes, ["id"]).collect()}
    assert got == {"p1": "Z/B", "p2": "Z/C", "p3": None, "p4": None}


def test_null_codes_never_match(spark):
    airport_list = spark.createDataFrame([(None, "x", "y"), (" ABC ", "x", "y")], schemas.AIRPORT_LIST)
    codes = spark.createDataFrame(
        [("ABC", "QABC", "n", "c", "k", 1.0, 1.0, 1, "t"), (None, None, "n", "c", "k", 1.0, 1.0, 1, "t")],
        schemas.AIRPORT_CODES,
    )
    assert {r.icao for r in st.matched_icao(airport_list, codes).collect()} == {"QABC"}


def test_last_station_kept_per_airport_year(spark):
    rows = spark.createDataFrame(
        [("QAAA", 2023, "700001", "20001"), ("QAAA", 2023, "700002", "20002"), ("QAAA", 2024, "700001", "20001")],
        "icao string, year int, usaf string, wban string",
    )
    got = sorted((r.year, r.usaf) for r in cl.keep_last_station(rows).collect())
    assert got == [(2023, "700002"), (2024, "700001")]


def test_zone_offsets_from_rules(spark):
    zones = spark.createDataFrame([("America/St_Johns",), ("Asia/Kathmandu",)], "tz_name string")
    got = sorted((r.tz_name, r.is_dst, r.utc_offset_h) for r in lt.zone_offset_table(zones).collect())
    assert got == [("America/St_Johns", False, -3.5), ("America/St_Johns", True, -2.5), ("Asia/Kathmandu", False, 5.75)]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], schemas.CLEAN_SCHEMA)
    out = sm.hourly_means(empty)
    assert out.columns == schemas.HOURLY_COLUMNS and out.count() == 0
