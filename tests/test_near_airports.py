"""Hourly temperatures compared with, and filled from, those of near airports."""

from __future__ import annotations

import datetime as dt

import pytest

from aerowx.plans.series import complete_hours, previous_within
from aerowx.plans.spatial import compared_with_near, filled_from_near, nearest_hourly

DAY = dt.date(2023, 5, 1)
AIRPORTS = {"KAAA": 0.0, "KBBB": 10.0, "KCCC": 20.0, "KDDD": 40.0}


def near_table(spark):
    """All four airports on a line, near one another; KEEE only near itself."""
    pairs = [(a, b, abs(x - y)) for a, x in AIRPORTS.items() for b, y in AIRPORTS.items()]
    return spark.createDataFrame([*pairs, ("KEEE", "KEEE", 0.0)], "icao string, nbr string, distance_km double")


def hours(spark, rows):
    """Hourly rows (icao, hour, temperature, whether all reports of the hour had it)."""
    return spark.createDataFrame(
        [(DAY, icao, f"{hour:02d}:00", temp, whole) for icao, hour, temp, whole in rows],
        "date date, icao string, time_utc string, temperature_c double, temperature_c_complete boolean",
    )


def test_temperature_against_median_of_near_airports(spark):
    table = hours(spark, [
        ("KAAA", 0, 30.0, True), ("KBBB", 0, 10.0, True), ("KCCC", 0, 12.0, True), ("KDDD", 0, 11.0, True),
        # Only two others have a temperature in this hour, and KEEE has no neighbour at all.
        ("KAAA", 1, 5.0, True), ("KBBB", 1, 6.0, True), ("KCCC", 1, 7.0, True), ("KDDD", 1, None, False),
        ("KEEE", 0, 50.0, True),
    ])
    found = {(r.icao, r.time_utc): r for r in compared_with_near(table, near_table(spark)).collect()}
    # At hour 1 KDDD has three neighbours but no temperature of its own.
    assert set(found) == {(icao, "00:00") for icao in AIRPORTS}
    hot = found["KAAA", "00:00"]
    assert (hot.n_neighbors, hot.neighbor_median, hot.departure, hot.suspect) == (3, 11.0, 19.0, True)
    assert not found["KBBB", "00:00"].suspect


def test_missing_temperature_filled_by_distance(spark):
    table = hours(spark, [
        ("KAAA", 1, 9.0, True), ("KAAA", 3, 4.0, False), ("KAAA", 4, 9.0, True),
        *[("KBBB", h, 10.0, True) for h in range(6)],
        *[("KCCC", h, 20.0, True) for h in range(6)],
    ])
    found = {(r.icao, r.hour_start.hour): r for r in filled_from_near(table, near_table(spark)).collect()}
    # Hour 2 has no report and hour 3 an incomplete one; hours 0 and 5 lie outside KAAA's reports.
    assert set(found) == {("KAAA", 2), ("KAAA", 3)}
    expected = (10.0 / 10**2 + 20.0 / 20**2) / (1 / 10**2 + 1 / 20**2)
    for row in found.values():
        assert row.filled_c == pytest.approx(expected)
        assert row.n_sources == 2


def test_complete_hours_and_previous_value_across_midnight(spark):
    at = lambda day, hour, minute=0: dt.datetime(2023, 5, day, hour, minute)
    schema = "icao string, {} timestamp_ntz, value double"
    table = spark.createDataFrame(
        [("KAAA", at(1, 22), 1.0), ("KAAA", at(2, 1), None), ("KBBB", at(1, 0), 3.0)], schema.format("hour_start")
    )
    filled = sorted((r.icao, r.hour_start, r.has_data, r.value) for r in complete_hours(table).collect())
    assert filled == [
        ("KAAA", at(1, 22), True, 1.0), ("KAAA", at(1, 23), False, None), ("KAAA", at(2, 0), False, None),
        ("KAAA", at(2, 1), True, None), ("KBBB", at(1, 0), True, 3.0),
    ]
    reports = spark.createDataFrame(
        [("KAAA", at(1, 21), 0.0), ("KAAA", at(1, 22, 30), 1.0), ("KAAA", at(2, 0, 15), 2.0), ("KAAA", at(2, 2, 16), 3.0)],
        schema.format("obs_time"),
    )
    found = sorted((r.obs_time, r.previous) for r in previous_within(reports, "value", 120).collect())
    assert found == [(at(1, 22, 30), 0.0), (at(2, 0, 15), 1.0)]


def test_hours_are_compared_where_they_were_dealt(spark):
    table = hours(spark, [("KAAA", 0, 1.0, True), ("KBBB", 0, 2.0, True)])
    plan = compared_with_near(table, near_table(spark))._jdf.queryExecution().executedPlan().toString()
    # What stands before the join runs after it: the repeated hours must not be shuffled again.
    after_join = plan.split("BroadcastHashJoin")[0]
    assert after_join != plan and "Exchange" not in after_join


def test_nearest_station_of_each_hour(spark):
    near = spark.createDataFrame(
        [("AAA", "700001", "20001", 5.0, True), ("AAA", "700002", "20002", 9.0, False), ("BBB", "700002", "20002", 1.0, True)],
        "code string, usaf string, wban string, distance_km double, own_station boolean",
    )
    # Reports made up for the test: station, hour and temperature in tenths.
    reports = [("700001", "20001", 1, 10), ("700002", "20002", 1, 20), ("700002", "20002", 2, 30), ("700002", "20002", 23, 40)]
    lines = spark.createDataFrame(
        [
            (f"archive/000/2023/{usaf}-{wban}-2023.gz", hour,
             f"0000{usaf}{wban}20230501{hour:02d}004+40000-100000FM-15+0100KAAA V0201801N0050122000199016000199+{temp:04d}1+00501101001",
             dt.datetime(2023, 5, 2))
            for usaf, wban, hour, temp in reports
        ],
        "source_file string, line_no long, record string, loaded_at timestamp_ntz",
    )
    table = nearest_hourly(lines, near)
    found = sorted((r.code, r.time_utc, r.usaf, r.temperature_c, r.own_station) for r in table.collect())
    assert found == [
        ("AAA", "01:00", "700001", 1.0, True), ("AAA", "02:00", "700002", 3.0, False), ("AAA", "23:00", "700002", 4.0, False),
        ("BBB", "01:00", "700002", 2.0, True), ("BBB", "02:00", "700002", 3.0, True), ("BBB", "23:00", "700002", 4.0, True),
    ]
    # The means repeated for every airport are not sorted or held for each of them.
    assert "SortAggregate" not in table._jdf.queryExecution().executedPlan().toString()
