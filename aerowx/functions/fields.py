"""Expressions over the text fields of an archive record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_INT = r"^[+-]?[0-9]+$"
HHMM = r"^([01][0-9]|2[0-3])[0-5][0-9]$"
YYYYMMDD = r"^[0-9]{8}$"
FILE_NAME = r"([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$"


def signed_int(field: Column) -> Column:
    """The field read as an optionally signed integer; null when it is not one."""
    return F.when(field.rlike(SIGNED_INT), field.try_cast("bigint"))


def is_signed_int(field: Column) -> Column:
    return F.coalesce(field.rlike(SIGNED_INT), F.lit(False))


def parse_yyyymmdd(field: Column) -> Column:
    """A real calendar date from ``YYYYMMDD`` text; null for anything else, never an error."""
    return F.when(field.rlike(YYYYMMDD), F.try_to_date(field, "yyyyMMdd"))


def is_valid_hhmm(field: Column) -> Column:
    """True for ``HHMM`` with hour 00-23 and minute 00-59."""
    return F.coalesce(field.rlike(HHMM), F.lit(False))


def format_hhmm(time: Column) -> Column:
    """Zero-pads a time to four digits and formats it as ``HH:MM`` (``53`` gives ``00:53``)."""
    padded = F.when(F.length(time) < 4, F.lpad(time, 4, "0")).otherwise(time)
    return F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2))


def hour_of(time: Column) -> Column:
    """The hour of a ``HHMM`` or ``HH:MM`` time, by truncation."""
    padded = F.when(F.length(time) < 4, F.lpad(time, 4, "0")).otherwise(time)
    return F.substring(padded, 1, 2).try_cast("int")


def hour_label(hour: Column) -> Column:
    """Labels an hour as ``HH:00``; null stays null."""
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def file_usaf(path: Column) -> Column:
    return F.regexp_extract(path, FILE_NAME, 1)


def file_wban(path: Column) -> Column:
    return F.regexp_extract(path, FILE_NAME, 2)


def file_year(path: Column) -> Column:
    """The 4-digit year in a ``usaf-wban-year.gz`` file name; null for other names."""
    return F.regexp_extract(path, FILE_NAME, 3).try_cast("int")


def is_archive_file(path: Column) -> Column:
    return F.coalesce(path.rlike(FILE_NAME), F.lit(False))
