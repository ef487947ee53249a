"""Hourly means kept current batch by batch, against the whole table computed anew after each."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from frames import assert_same_rows
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.operators import clean as cl
from aerowx.operators import summaries as sm
from aerowx.plans import core, upkeep
from aerowx.sources.tables import Tables


def test_upkeep_equals_the_table_computed_anew(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    lines, stations = Tables(spark, folder).archive_lines.cache(), core.destination_stations(spark, folder).cache()
    cuts = [dt.date(2023, 5, 1), dt.date(2023, 11, 1), dt.date(2024, 6, 1), dt.date(2100, 1, 1)]
    keeper = upkeep.HourlyUpkeep(spark, str(tmp_path), stations)
    before: dict = {}
    versions: dict = {}
    for low, high in zip([dt.date(1900, 1, 1), *cuts], cuts):
        landed = lines.filter(F.col("loaded_at") < F.lit(high))
        now = sm.hourly_means(cl.clean_observations(landed, stations)).toPandas().astype(object)
        now = now.where(now.notna(), None)
        after = {row[:3]: row[3:] for row in now.itertuples(index=False, name=None)}
        for key, values in after.items():
            if before.get(key) != values:
                versions[key] = (high, versions.get(key, (None, 0))[1] + 1)
        before = after
        batch = landed.filter(F.col("loaded_at") >= F.lit(low))
        keeper.land(batch, high)
        keeper.land(batch, high)
    want = pd.DataFrame([(*key, *values, *versions[key]) for key, values in before.items()], columns=[*schemas.HOURLY_COLUMNS, "last_changed", "n_versions"])
    assert len(want) > 100
    assert_same_rows(keeper.table().toPandas(), want)


def test_a_batch_reads_only_the_months_that_it_touches(spark, tmp_path):
    stations = spark.createDataFrame([("700001", "20001", "KAAA")], "usaf string, wban string, icao string")

    def lines(day: str):
        # Reports made up for the test: one an hour, with all measures present.
        records = [f"000070000120001{day}{h:02d}004+40000-100000FM-15+0100KAAA V0201801N0050122000199016000199+01001+00501101001" for h in range(5)]
        rows = [("archive/000/2023/700001-20001-2023.gz", int(day) * 10 + h, record, dt.datetime(2023, 1, 1)) for h, record in enumerate(records)]
        return spark.createDataFrame(rows, "source_file string, line_no long, record string, loaded_at timestamp_ntz")

    keeper = upkeep.HourlyUpkeep(spark, str(tmp_path), stations)
    keeper.land(lines("20230110"), dt.date(2023, 1, 1))
    assert keeper.table().count() == 5
    # January's reports are made unreadable; a batch of March must not need them.
    for file in (tmp_path / "reports").rglob("part-*"):
        file.write_bytes(b"not a table")
    for file in (tmp_path / "reports").rglob(".part-*"):
        file.unlink()
    keeper.land(lines("20230310"), dt.date(2023, 3, 1))
    assert keeper.table().count() == 10
