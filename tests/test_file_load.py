"""Loading gzipped archive files made up here: damaged, empty, replaced and unselected ones."""

from __future__ import annotations

import gzip
import tracemalloc

import pandas as pd
import pytest

from aerowx.plans import file_load


@pytest.fixture()
def archive(tmp_path):
    def put(name: str, text: str, share: float = 1.0) -> None:
        path = tmp_path / "files" / "archive" / "000" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        data = gzip.compress(text.encode())
        path.write_bytes(data[: int(len(data) * share)])

    put("700001-20001-2023.gz", "first\nsécond\n\nlast")
    put("700001-20001-2024.gz", "".join(f"line {i}\n" for i in range(5000)), share=0.5)
    put("700002-20002-2023.gz", "")
    put("700001-20001-2022.gz", "another year\n")
    put("700009-20009-2023.gz", "another station\n", share=0.5)
    return tmp_path, put


def test_files_count_in_full_or_not_at_all(spark, archive):
    folder, put = archive
    stations = spark.createDataFrame([("700001", "20001"), ("700002", "20002")], "usaf string, wban string")

    def load() -> dict:
        report = file_load.load_archive_files(spark, f"{folder}/files", f"{folder}/store", stations).collect()
        return {row["path"].removeprefix("archive/000/"): (row["state"], row["n_lines"], row["n_chars"]) for row in report}

    want = {
        "700001-20001-2023.gz": ("ok", 4, 15),
        "700001-20001-2024.gz": ("unreadable", 0, 0),
        "700002-20002-2023.gz": ("no_data", 0, 0),
    }
    assert load() == want
    loads = len(list((folder / "store" / "loads").glob("load=*")))
    assert sorted(row["line_no"] for row in file_load.stored_lines(spark, f"{folder}/store").collect()) == [1, 2, 3, 4]
    put("700001-20001-2024.gz", "whole\nagain\n")
    put("700001-20001-2023.gz", "new text\n")
    assert load() == want | {"700001-20001-2024.gz": ("ok", 2, 10), "700001-20001-2023.gz": ("ok", 1, 8)}
    assert load() == want | {"700001-20001-2024.gz": ("ok", 2, 10), "700001-20001-2023.gz": ("ok", 1, 8)}
    assert len(list((folder / "store" / "loads").glob("load=*"))) == loads + 1
    assert file_load.stored_lines(spark, f"{folder}/store").count() == 3


def test_a_large_file_is_unpacked_in_parts():
    text = "".join(f"{i:0100d}\n" for i in range(200_000))
    frame = pd.DataFrame({"path": ["a.gz"], "version": ["1"], "content": [gzip.compress(text.encode(), 1)]})
    tracemalloc.start()
    lines = sum(len(part) for part in file_load.unpacked(iter([frame])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lines == 200_000
    assert peak < len(text) / 2
