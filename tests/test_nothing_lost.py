"""Rows that earlier runs, other sources, old files or replays bring are neither lost nor doubled."""

from __future__ import annotations

import os
import time

import pytest

from doubles import GoodModel
from enrichflow.session import new_work_dir, unique_table_name
from enrichflow.sources import tables as tb
from enrichflow.streaming.classify import LabelTables, ModelSettings, label_products
from enrichflow.streaming.dedup import refresh_distinct_keys, table_stream
from enrichflow.streaming.ingest import ingest_offer_files, offer_rows
from enrichflow.streaming.sink import append_batch_once


def drop(folder: str, name: str, line: str, days_old: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as file:
        file.write(line)
    then = time.time() - 86400 * days_old
    os.utime(path, (then, then))


def products(spark, table: str) -> list[str]:
    return sorted(r["product"] for r in spark.table(table).collect())


def test_ingest_keeps_rows_takes_two_sources_old_files_and_batch_appends(spark):
    folder, raw = new_work_dir(spark, "ingest"), unique_table_name("raw")
    north, south = f"{folder}/north", f"{folder}/south"
    first = spark.createDataFrame([("n0.json", '{"product": "batch"}')],
                                  "file_name string, body string")
    tb.create_table(spark, raw, offer_rows(first), f"{folder}/raw")
    drop(north, "n1.json", '{"product": "new"}')
    ingest_offer_files(spark, north, raw, f"{folder}/ck1", f"{folder}/schema")
    drop(north, "n2.json", '{"product": "forty days old"}', days_old=40)
    drop(south, "s1.json", '{"product": "south"}')
    ingest_offer_files(spark, north, raw, f"{folder}/ck1", f"{folder}/schema")
    ingest_offer_files(spark, south, raw, f"{folder}/ck2", f"{folder}/schema")
    tb.append(spark, raw, offer_rows(first))
    assert products(spark, raw) == ["batch", "batch", "forty days old", "new", "south"]


def test_replayed_batch_adds_nothing(spark):
    name, folder = unique_table_name("sink"), new_work_dir(spark, "sink")
    rows = spark.createDataFrame([("a",), ("b",)], "product string").repartition(2)
    tb.create_table(spark, name, rows, folder)
    append_batch_once(rows, name, "stream-0")
    append_batch_once(rows, name, "stream-0")
    append_batch_once(rows, name, "stream-1")
    spark.catalog.refreshTable(name)
    assert products(spark, name) == ["a"] * 3 + ["b"] * 3


def test_numbers_keep_their_text_and_escaped_keys_are_valid(spark):
    # Made-up scraped lines.
    lines = ['{"pr\\u0069ce": 12.90}', '{"promo": {"price": 12.9}, "price": 12.90}',
             '{"price": -1.50e+3, "product": "5.0 \\"x\\" 7"}']
    rows = offer_rows(spark.createDataFrame([("f.json", x) for x in lines],
                                            "file_name string, body string")).collect()
    assert [r["price"] for r in rows] == ["12.90", "12.90", "-1.50e+3"]
    assert rows[2]["product"] == '5.0 "x" 7'


def test_replaced_table_is_empty(spark):
    name, folder = unique_table_name("t"), new_work_dir(spark, "t")
    tb.create_table(spark, name, spark.range(3), folder)
    assert tb.create_table_if_absent(spark, name, spark.range(1).schema, folder, replace=True)
    assert spark.table(name).count() == 0


def test_reused_run_labels_new_products_in_waves_and_keeps_stored_answers(spark):
    tables = LabelTables(*[unique_table_name(x) for x in ("c", "a", "r", "q")],
                         folder=new_work_dir(spark, "labels"))
    settings = ModelSettings(factory=GoodModel(), num_tasks=2, wave_requests=2)
    names = [f"produto {i}" for i in range(40)]

    def label(wanted: list[str]) -> None:
        label_products(spark, spark.createDataFrame([(n,) for n in wanted], "product string"),
                       tables, settings, "same run")

    label(names[:30])
    answered = spark.table(tables.responses).count()
    label(names)
    assert sorted(r["item"] for r in spark.table(tables.classified).collect()) == sorted(names)
    asked = [i for r in spark.table(tables.responses).collect() for i in r["items"]]
    assert sorted(asked) == sorted(names) and answered < spark.table(tables.responses).count()


def test_distinct_rows_by_two_keys_with_nulls_read_only_their_columns(spark):
    folder = new_work_dir(spark, "two_keys")
    source, target = unique_table_name("offers"), unique_table_name("assortment")
    rows = [("a", "x", 1, "u"), ("a", "x", 2, "u"), ("a", None, 3, "u"), (None, None, 4, "u"),
            (None, None, 5, "u"), ("a", "", 6, "u")]
    tb.create_table(spark, source, spark.createDataFrame(
        rows, "product string, store string, ean int, url string"), f"{folder}/source")
    for checkpoint in ("one", "one", "lost"):
        refresh_distinct_keys(spark, source, target, f"{folder}/{checkpoint}",
                              ["product", "store"], target_location=f"{folder}/target",
                              columns=["product", "store", "ean"])
    found = spark.table(target).collect()
    assert {(r.product, r.store) for r in found} == {(r[0], r[1]) for r in rows}
    assert len(found) == 4 and all((r.product, r.store, r.ean) in {x[:3] for x in rows}
                                   for r in found)
    with pytest.raises(ValueError):
        refresh_distinct_keys(spark, source, target, f"{folder}/one", ["product", "store"],
                              columns=["product"])
    assert table_stream(spark, source, None).isStreaming
