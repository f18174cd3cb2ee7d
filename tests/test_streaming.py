"""Streaming jobs: file ingest once per file, distinct products with restarts and resets."""

from __future__ import annotations

import os
import re

import pytest

from enrichflow.schemas import OFFER_SCHEMA
from enrichflow.session import new_work_dir, unique_table_name
from enrichflow.sources import tables as tb
from enrichflow.sources.offer_files import load_schema
from enrichflow.streaming.dedup import (refresh_distinct_keys, stream_distinct_keys,
                                        table_stream)
from enrichflow.streaming.ingest import ingest_offer_files
from enrichflow.streaming.sink import append_stream

# Made-up product keys that differ only in case, accents or spaces, plus empty and null.
KEYS = ["Café", "café", "Cafe", "Café ", "", None]


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))


def _offers(spark, products, batch):
    rows = [(p, "1,00", f"f{batch}.json", batch) for p in products]
    return spark.createDataFrame(rows, "product string, price string, DATASOURCE string, "
                                 "load_batch long")


def test_refresh_is_exact_null_safe_and_rerunnable(spark):
    folder = new_work_dir(spark, "dedup")
    source, target = unique_table_name("offers"), unique_table_name("products")
    tb.create_table(spark, source, _offers(spark, KEYS * 3, 1), f"{folder}/src")
    tb.create_table(spark, target, spark.createDataFrame([(None,), ("x",)], "product string"),
                    f"{folder}/tgt")
    refresh_distinct_keys(spark, source, target, f"{folder}/ck")
    got = sorted(spark.table(target).collect(), key=str)
    assert len(got) == 7  # five text keys + the existing null + x
    refresh_distinct_keys(spark, source, target, f"{folder}/ck")
    assert spark.table(target).count() == 7
    tb.append(spark, source, _offers(spark, ["Pão", None, "Café"], 2))
    refresh_distinct_keys(spark, source, target, f"{folder}/ck")
    assert spark.table(target).count() == 8
    # Checkpoint lost: a fresh one rereads everything; null-safe matching adds nothing.
    refresh_distinct_keys(spark, source, target, f"{folder}/ck-new")
    assert spark.table(target).count() == 8
    refresh_distinct_keys(spark, source, target, f"{folder}/ck", reset=True)
    got = [r["product"] for r in spark.table(target).collect()]
    assert sorted(got, key=str) == sorted(KEYS + ["Pão"], key=str)
    with pytest.raises(TypeError):
        refresh_distinct_keys(spark, source, target, f"{folder}/ck", reset="True")


def test_stream_distinct_survives_restart(spark):
    folder = new_work_dir(spark, "distinct")
    source, sink = unique_table_name("offers"), unique_table_name("distinct")
    tb.create_table(spark, source, _offers(spark, KEYS * 2, 1), f"{folder}/src")
    stream_distinct_keys(spark, source, sink, f"{folder}/ck")
    tb.append(spark, source, _offers(spark, KEYS + ["Novo"], 2))
    stream_distinct_keys(spark, source, sink, f"{folder}/ck")
    got = [r["product"] for r in spark.table(sink).collect()]
    assert sorted(got, key=str) == sorted(KEYS + ["Novo"], key=str)


def test_ingest_takes_each_file_once(spark):
    folder = new_work_dir(spark, "ingest")
    root = folder.replace("file:", "") + "/files"
    # Made-up scraped lines, including a byte-order mark, a bad line and a blank line.
    _write(f"{root}/norte", "norte-w1-20240501-120000.json",
           ['\ufeff{"product": "a", "price": 1.50}', "{'product': 'b'}", "",
            '{"product": "c", "tags": ["x"]}'])
    _write(f"{root}/norte", "norte-w1-20240502-120000.txt", ['{"product": "z"}'])
    _write(f"{root}/norte", "norte-w1-20240503-120000.JSON", ['{"product": "z"}'])
    raw = unique_table_name("raw")
    args = (f"{root}/*", raw, f"{folder}/ck", f"{folder}/schema")
    ingest_offer_files(spark, *args)
    rows = spark.table(raw).collect()
    assert len(rows) == 3
    assert {r["product"] for r in rows} == {"a", None, "c"}
    assert [r["price"] for r in rows if r["product"] == "a"] == ["1.50"]
    assert [r["_rescued_data"] for r in rows if r["product"] is None] == ["{'product': 'b'}"]
    assert load_schema(spark, f"{folder}/schema") == OFFER_SCHEMA
    ingest_offer_files(spark, *args)
    assert spark.table(raw).count() == 3
    _write(f"{root}/sul", "sul-w2-20240504-120000.json", ['{"product": "d"}'])
    ingest_offer_files(spark, *args)
    assert spark.table(raw).count() == 4
    assert {r["DATASOURCE"] for r in spark.table(raw).collect()} == {
        "norte-w1-20240501-120000.json", "sul-w2-20240504-120000.json"}


def test_sql_per_micro_batch_inserts_only_new_keys(spark):
    from enrichflow.streaming.batch_sql import insert_new_keys_sql, run_sql_per_batch
    folder = new_work_dir(spark, "batch_sql")
    source, target = unique_table_name("offers"), unique_table_name("products")
    tb.create_table(spark, source, _offers(spark, KEYS * 2, 1), f"{folder}/src")
    tb.create_table(spark, target, spark.createDataFrame([(None,), ("x",)], "product string"),
                    f"{folder}/tgt")
    stream = spark.readStream.table(source).select("product")
    run_sql_per_batch(stream, insert_new_keys_sql(target, "product"), f"{folder}/ck")
    run_sql_per_batch(stream, insert_new_keys_sql(target, "product"), f"{folder}/ck2")
    spark.catalog.refreshTable(target)
    got = [r["product"] for r in spark.table(target).collect()]
    assert sorted(got, key=str) == sorted(KEYS + ["x"], key=str)


def test_ingest_can_add_processed_time(spark):
    folder = new_work_dir(spark, "ingest_time")
    root = folder.replace("file:", "") + "/files"
    _write(f"{root}/sul", "sul-w2-20240504-120000.json", ['{"product": "d"}'])
    raw = unique_table_name("raw")
    ingest_offer_files(spark, f"{root}/*", raw, f"{folder}/ck", f"{folder}/schema",
                       with_processed_time=True)
    row = spark.table(raw).first()
    assert row["DATASOURCE"] == "sul-w2-20240504-120000.json"
    assert row["PROCESSED_TIME"].strftime("%Y-%m-%d %H:%M:%S") == "2024-05-04 12:00:00"


def test_streaming_dedup_spreads_a_hot_key(spark):
    from enrichflow.streaming.dedup import dedup_stream
    folder = new_work_dir(spark, "skew")
    source, sink = unique_table_name("offers"), unique_table_name("distinct")
    # Made-up offers: one description holds a third of the rows, spread over many stores.
    rows = [("Arroz 5kg", f"loja {i}", i) for i in range(600)] + \
           [(f"produto {i % 400}", f"loja {i}", i) for i in range(1200)]
    tb.create_table(spark, source, spark.createDataFrame(rows, "product string, store string, "
                                                         "load_batch long"), f"{folder}/src")
    stream = dedup_stream(spark.readStream.table(source), ["product"], salt_buckets=16)
    query = (stream.select("product").writeStream.format("parquet")
                   .option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True)
                   .toTable(sink))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert re.search(r"StreamingDeduplicate \[product#\d+, __salt#\d+L?\]", plan)
    assert re.search(r"StreamingDeduplicate \[product#\d+\]", plan)
    spark.catalog.refreshTable(sink)
    got = sorted(r["product"] for r in spark.table(sink).collect())
    assert got == sorted({r[0] for r in rows})


def test_refresh_creates_a_missing_target(spark):
    folder = new_work_dir(spark, "dedup_new")
    source, target = unique_table_name("offers"), unique_table_name("products")
    tb.create_table(spark, source, _offers(spark, KEYS, 1), f"{folder}/src")
    with pytest.raises(ValueError):
        refresh_distinct_keys(spark, source, target, f"{folder}/ck")
    refresh_distinct_keys(spark, source, target, f"{folder}/ck", target_location=f"{folder}/t")
    assert sorted((r["product"] for r in spark.table(target).collect()), key=str) == \
        sorted(KEYS, key=str)


def test_ingest_refuses_a_raw_table_missing_columns(spark):
    folder = new_work_dir(spark, "ingest_closed")
    root = folder.replace("file:", "") + "/files"
    _write(f"{root}/sul", "sul-w2-20240504-120000.json", ['{"product": "d"}'])
    raw = unique_table_name("raw")
    tb.create_table(spark, raw, spark.createDataFrame([("x",)], "product string"),
                    f"{folder}/raw")
    with pytest.raises(ValueError):
        ingest_offer_files(spark, f"{root}/*", raw, f"{folder}/ck", f"{folder}/schema")
    assert spark.table(raw).count() == 1


def test_a_micro_batch_does_not_shuffle_a_bucketed_target(spark, workdir):
    from enrichflow.operators.selection import new_rows

    source, target = unique_table_name("src"), unique_table_name("tgt")
    tb.create_table(spark, source, _offers(spark, KEYS * 2, 1), f"{workdir}/src")
    for checkpoint in ("first", "second", "lost"):
        refresh_distinct_keys(spark, source, target, f"{workdir}/{checkpoint}", buckets=4,
                              target_location=f"{workdir}/tgt")
        tb.append(spark, source, _offers(spark, [f"Novo {checkpoint}"], 2))
    held = spark.table(target)
    assert sorted((r.product for r in held.collect()), key=str) == sorted(
        {*KEYS, "Novo first", "Novo second"}, key=str)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the target were large
    try:
        plan = new_rows(_offers(spark, KEYS, 1), held, ["product"], unique=True)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    physical = plan[plan.index("== Physical Plan =="):]
    join = physical[physical.index("SortMergeJoin"):].split("SortMergeJoin")[1]
    target_side = join[join.rindex("Sort ["):]
    assert "Bucketed: true" in target_side and "Exchange" not in target_side


def test_old_runs_expire_while_the_streams_that_read_them_go_on(spark):
    folder, source = new_work_dir(spark, "expiry"), unique_table_name("offers")
    target, copied = unique_table_name("products"), unique_table_name("copied")
    schema = _offers(spark, ["a"], 1).schema
    tb.create_table_if_absent(spark, source, schema, f"{folder}/s", partition_by="load_batch")
    tb.create_table_if_absent(spark, copied, schema, f"{folder}/c")

    def read_on():
        refresh_distinct_keys(spark, source, target, f"{folder}/ck", target_location=f"{folder}/t")
        # The refresh would hide rows that are read twice; a plain copy shows them.
        append_stream(table_stream(spark, source, None), copied, f"{folder}/copy_ck")
        spark.catalog.refreshTable(copied)
        return sorted(r["product"] for r in spark.table(target).collect()), spark.table(copied).count()

    for run, products in ((1, ["a", "b"]), (2, ["b", "b"]), (4, ["c"])):
        tb.append(spark, source, _offers(spark, products, run))
    assert read_on() == (["a", "b", "c"], 5)
    assert tb.expire_runs(spark, source, keep=3) == 1
    assert sorted(r["load_batch"] for r in spark.table(source).collect()) == [2, 2, 4]
    assert read_on() == (["a", "b", "c"], 5)
    tb.append(spark, source, _offers(spark, ["d", "a"], 5))
    assert read_on() == (["a", "b", "c", "d"], 7)
    assert tb.expire_runs(spark, source, keep=4) == 0
