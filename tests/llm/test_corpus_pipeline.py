"""The whole corpus pipeline on stored tables: each stage's decisions reach the packed result."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from aerowx.llm.packing import id_encoder


def test_pipeline_drops_cleans_and_packs(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(source, "documents.parquet"))
    benchmark = pq.read_table(os.path.join(source, "benchmark.parquet"))
    item = max((text for text in benchmark["text"].to_pylist() if text), key=len)
    # Documents that the pipeline keeps as they are, to be spoilt one by one below.
    before = corpus_pipeline.run(spark, source).toPandas()
    rows = {row["doc_id"]: row for row in table.to_pylist()}
    kept = sorted(set(before["doc_id"]), key=lambda i: (-len(rows[i]["text"]), i))
    copied, leaking, addressed, plain = kept[5:9]
    copy, junk, empty = (max(rows) + n for n in (1, 2, 3))
    address = "jane.roe@example.org"  # made up for this test
    rows[leaking]["text"] += " " + item
    rows[addressed]["text"] += f" Write to {address} today."
    rows[copy] = rows[copied] | {"doc_id": copy}
    rows[junk] = rows[copied] | {"doc_id": junk, "text": "$$$ ### >>> " * 60}
    rows[empty] = rows[copied] | {"doc_id": empty, "text": None, "n_chars": None}
    schema = pa.schema([field.with_nullable(True) for field in table.schema])
    pq.write_table(pa.Table.from_pylist([*rows.values()], schema), os.path.join(scratch_dir, "documents.parquet"))
    pq.write_table(benchmark, os.path.join(scratch_dir, "benchmark.parquet"))

    packed = corpus_pipeline.run(spark, scratch_dir).toPandas()
    found = set(packed["doc_id"])
    assert len({copied, copy} & found) == 1
    assert not {leaking, junk} & found
    assert {addressed, plain} <= found

    # Each document ends with one more token; the address was replaced by its kind before packing.
    encode = id_encoder(os.environ["TOKENIZER_DIR"])
    tokens = packed.groupby("doc_id")["length"].sum()
    for doc, text in ((plain, rows[plain]["text"]), (addressed, rows[addressed]["text"].replace(address, "<EMAIL>"))):
        assert tokens[doc] == len(encode(text)) // 4 + 1

    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]]
        assert ends[-1] <= 1024
