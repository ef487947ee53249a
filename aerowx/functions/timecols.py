"""Timestamp expressions: UTC instants, fixed-date daylight flags and zone conversion.

All timestamps are ``TIMESTAMP_NTZ`` so that the session time zone cannot change a result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerowx.schemas import DST_RANGES


def utc_timestamp(date: Column, hhmm: Column) -> Column:
    """UTC instant of a date and a ``HHMM`` (or ``HH:MM``) time."""
    digits = F.regexp_replace(hhmm, ":", "")
    padded = F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits)
    return F.try_make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.substring(padded, 1, 2).try_cast("int"),
        F.substring(padded, 3, 2).try_cast("int"),
        F.lit(0),
    )


def hour_timestamp(date: Column, hour: Column) -> Column:
    """Start of an hour of a date."""
    return F.try_make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), hour, F.lit(0), F.lit(0)
    )


def fixed_dst_flag(date: Column, ranges: Sequence[tuple[dt.date, dt.date]] = DST_RANGES) -> Column:
    """True when the date lies in one of the fixed ranges, ends included."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | date.between(F.lit(lo), F.lit(hi))
    return F.coalesce(cond, F.lit(False)) if ranges else F.lit(False)


def shift_hours(ts: Column, offset_h: Column) -> Column:
    """``ts`` plus a possibly fractional number of hours, applied as whole minutes."""
    minutes = F.round(offset_h * 60).cast("int")
    return F.timestamp_add("MINUTE", minutes, ts)


def utc_to_local(ts_utc: Column, zone: Column) -> Column:
    """Wall-clock time in an IANA zone of a UTC instant, under the zone's rules."""
    return F.when(zone.isNotNull(), F.convert_timezone(F.lit("UTC"), zone, ts_utc))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole minutes."""
    return F.timestamp_diff("MINUTE", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fractions kept (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def minutes_between_exact(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, fractions kept."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
