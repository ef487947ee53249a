"""Weather events against a search over single hours, and stations near the airports of interest."""

from __future__ import annotations

import datetime as dt
import random

from aerowx import schemas
from aerowx.operators.events import weather_events
from aerowx.plans.spatial import stations_near_codes

DAY = dt.datetime(2024, 1, 1)


def searched(hours: dict, near: set) -> list[tuple]:
    """Events found by walking from each hour to all that touch it."""
    left, found = set(hours), []
    while left:
        event, todo = set(), [min(left)]
        while todo:
            at = todo.pop()
            if at in left:
                left.remove(at)
                event.add(at)
                hour, icao = at
                todo += [(hour - 1, icao), (hour + 1, icao)]
                todo += [(hour, b) for a, b in near if a == icao] + [(hour, a) for a, b in near if b == icao]
        first, last = min(event), max(event)
        found.append(
            (DAY + dt.timedelta(hours=first[0]), first[1], DAY + dt.timedelta(hours=last[0]), len({i for _, i in event}),
             len({h for h, _ in event}), len(event), sum(hours[at] for at in event))
        )
    return sorted(found)


def test_events_join_hours_in_time_and_space(spark):
    pick = random.Random(5)
    hours = {(h, icao): pick.random() < 0.3 for h in range(120) for icao in "ABCDEF" if pick.random() < 0.35}
    near = {("A", "B"), ("B", "C"), ("D", "E")}
    rows = [(icao, DAY + dt.timedelta(hours=h), severe) for (h, icao), severe in hours.items()]
    low = spark.createDataFrame(rows, "icao string, hour_start timestamp_ntz, severe boolean")
    pairs = spark.createDataFrame(sorted(near), "icao string, nbr string")
    found = weather_events(low, pairs, lambda table: table.checkpoint())
    expected = searched(hours, near)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert max(e[3] for e in expected) == 3
    assert weather_events(low.limit(0), pairs, lambda table: table.checkpoint()).count() == 0


def test_codes_of_several_positions_take_the_nearest(spark):
    codes = spark.createDataFrame(
        [("AAA ", "KAAA", 10.0, 20.0), ("AAA", None, 10.3, 20.0), ("BBB", None, 50.0, 20.0), ("CCC", "KCCC", 10.0, 20.0)],
        "code string, icao string, latitude double, longitude double",
    )
    wanted = spark.createDataFrame([(" AAA",), ("AAA",), ("BBB",), (None,)], "airport_code string")
    catalog = spark.createDataFrame(
        [("000001", "00001", "KAAA", 10.31, 20.0), ("000002", "00001", None, 10.0, 20.0), ("000003", "00001", "KAAA", None, 20.0),
         ("999999", "00001", "KAAA", 10.0, 20.0), ("000004", "00001", "KCCC", 11.0, 20.0)],
        "usaf string, wban string, icao string, lat double, lon double",
    )
    found = {r.usaf: r for r in stations_near_codes(wanted, codes, catalog).collect()}
    assert set(found) == {"000001", "000002"}
    assert abs(found["000001"].distance_km - 0.01 * schemas.EARTH_RADIUS_KM * 3.141592653589793 / 180) < 1e-6
    assert found["000001"].own_station and not found["000002"].own_station
    assert {r.code for r in found.values()} == {"AAA"}
