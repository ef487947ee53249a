"""Command line: run one named job over a data folder and write its result, or load all tables.

    python -m aerowx list
    python -m aerowx run hourly_weather /data/weather /out/hourly_weather [--csv]
    python -m aerowx load /data/weather /out/tables [2023 2024 ...]

``run`` writes parquet, or with ``--csv`` CSV with a header and ``NA`` for missing. ``load``
stores clean reports, rejected lines, hourly means and daily extremes of the chosen years.
"""

from __future__ import annotations

import sys

from aerowx.plans import tables_run
from aerowx.plans.catalog import JOB_NAMES, JOBS
from aerowx.schemas import DEFAULT_YEARS
from aerowx.session import build_session
from aerowx.sources import files


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "run", "load"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        for name in JOB_NAMES:
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if argv[0] == "load" and len(argv) >= 3:
        spark = build_session()
        run = tables_run.load_weather_tables(spark, argv[1], argv[2], [int(year) for year in argv[3:]] or DEFAULT_YEARS)
        tables_run.stored_row_counts(spark, run).orderBy("table_name", "icao").show(1000, truncate=False)
        return 0
    if len(argv) < 4:
        print(__doc__)
        return 2
    name, data_dir, out = argv[1], argv[2], argv[3]
    spark = build_session()
    df = JOBS[name](spark, data_dir)
    if "--csv" in argv[4:]:
        files.write_result_csv(df, out, warn_if_empty=name.startswith("daily_weather"))
    else:
        df.write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
