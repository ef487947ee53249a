"""Decoding archive lines into fields, and the validity checks that set bad lines aside.

A line is one fixed-width report. The fixed part is 105 characters; an optional ``ADD``
section follows at position 106 and holds the ``AA1`` (precipitation) and ``GA1`` (sky
cover) groups. Remarks after ``REM`` may repeat those letters, so the groups are only
searched inside the ``ADD`` section.

Decoding is a single projection of substring and regex expressions, so it runs inside
whole-stage codegen and is pruned to the fields a job actually reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.functions import timecols as tc

_ADD_SECTION = r"^.{105}ADD(.*?)(?:REM|EQD|QNN|$)"
_REMARK = r"REM(.*?)(?:EQD|QNN|$)"

# Measure fields that must read as signed integers for a line to pass every check.
_CHECKED_FIXED = (
    "wind_speed",
    "ceiling_height",
    "visibility_distance",
    "temperature",
    "temperature_dewpoint",
    "air_pressure",
)


def _add_section(record: Column) -> Column:
    return F.when(
        F.substring(record, 106, 3) == "ADD", F.regexp_extract(record, _ADD_SECTION, 1)
    )


def _group_field(section: Column, tag: str, skip: int, length: int) -> Column:
    pos = F.instr(section, tag)
    return F.when(pos > 0, F.substring(section, pos + len(tag) + skip, length))


def parse_lines(lines: DataFrame) -> DataFrame:
    """All fields of each archive row, plus the file's station ids and year and the checks.

    Keeps every input row (retried copies included); callers deduplicate with
    :func:`unique_lines` after cutting the rows down to what they need. The ``ADD`` section
    is extracted in its own projection and read from there, so the pattern runs once per
    row however many fields and checks use it.
    """
    record = F.col("record")
    cols = {
        "length": F.length(record),
        "file_usaf": fx.file_usaf(F.col("source_file")),
        "file_wban": fx.file_wban(F.col("source_file")),
        "file_year": fx.file_year(F.col("source_file")),
        "_add": _add_section(record),
    }
    for name, start, length in schemas.FIXED_FIELDS:
        cols[name] = F.substring(record, start, length)
    cols["report_type"] = F.rtrim(F.substring(record, *schemas.REPORT_TYPE_FIELD))
    cols["remark"] = F.when(
        F.instr(F.substr(record, F.lit(106)), "REM") > 0,
        F.regexp_extract(F.substr(record, F.lit(106)), _REMARK, 1),
    )
    parsed = lines.withColumns(cols)
    section = F.col("_add")
    parsed = parsed.withColumns(
        {
            "AA1_period": _group_field(section, "AA1", 0, 2),
            "AA1_depth": _group_field(section, "AA1", 2, 4),
            "GA1_coverage_code": _group_field(section, "GA1", 0, 2),
            "has_add_aa1": F.coalesce(F.instr(section, "AA1") > 0, F.lit(False)),
            "has_add_ga1": F.coalesce(F.instr(section, "GA1") > 0, F.lit(False)),
            "obs_date": fx.parse_yyyymmdd(F.col("date")),
            "_time_ok": fx.is_valid_hhmm(F.col("time")),
        }
    )
    return parsed.withColumns(
        {
            "reason": reject_reason(),
            "clean_ok": (F.col("length") >= schemas.FIXED_PART_LENGTH)
            & F.col("obs_date").isNotNull()
            & F.col("_time_ok"),
            "obs_time": F.when(F.col("_time_ok"), tc.utc_timestamp(F.col("obs_date"), F.col("time"))),
        }
    ).drop("_add", "_time_ok")


def reject_reason() -> Column:
    """First failed check of a parsed line (with ``obs_date`` and ``_time_ok``), or null."""
    short = F.col("length") < schemas.FIXED_PART_LENGTH
    bad_date = F.col("obs_date").isNull()
    bad_time = ~F.col("_time_ok")
    bad_measure = F.lit(False)
    for name in _CHECKED_FIXED:
        bad_measure = bad_measure | ~fx.is_signed_int(F.col(name))
    for name in ("AA1_depth", "GA1_coverage_code"):
        bad_measure = bad_measure | (F.col(name).isNotNull() & ~fx.is_signed_int(F.col(name)))
    return (
        F.when(short, "short")
        .when(bad_date, "bad_date")
        .when(bad_time, "bad_time")
        .when(bad_measure, "bad_measure")
    )


def unique_lines(df: DataFrame) -> DataFrame:
    """One row per line: retried loads repeat a line in every column, which a hashed distinct removes."""
    return df.distinct()


def decode_archive_lines(lines: DataFrame) -> DataFrame:
    """Decoded text fields of every distinct line of at least 105 characters."""
    parsed = parse_lines(lines).filter(F.col("length") >= schemas.FIXED_PART_LENGTH)
    return unique_lines(parsed.select(*schemas.DECODED_COLUMNS))


def short_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of lines too short to hold the fixed part, with file and line number."""
    parsed = parse_lines(lines).filter(F.col("length") < schemas.FIXED_PART_LENGTH)
    return unique_lines(parsed.select("source_file", "line_no", "length", "record", "loaded_at"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line that fails a check, with the first failed check and its length."""
    parsed = parse_lines(lines).filter(F.col("reason").isNotNull())
    return unique_lines(
        parsed.select(
            "source_file", "line_no", F.col("reason"), F.col("length").cast("int").alias("length")
        )
    )


def checked_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Distinct lines that pass every check (length, date, time and measure fields).

    Besides the file's station and year they carry only ``columns``, so that the shuffle which
    removes retried copies moves no field that the caller does not read.
    """
    passed = parse_lines(lines).filter(F.col("reason").isNull())
    return (
        passed.select("source_file", "line_no", "file_usaf", "file_wban", "file_year", *columns)
        .distinct()
    )
