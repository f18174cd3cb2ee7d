"""Schema inference and typed ingest, on lines made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

import brute
from enrichflow.session import unique_table_name
from enrichflow.sources.json_types import infer_schema
from enrichflow.sources.offer_files import load_schema, schema_rows, store_schema
from enrichflow.streaming.ingest import ingest_offer_files

LINES = [
    '{"whole": 1, "big": 9223372036854775808, "part": 12.0, "power": 1e2, "flag": true, "text": "12,90"}',
    '{"whole": -9223372036854775808, "part": 3, "flag": null, "mixed": 1, "none": null, "nested": null}',
    '{"mixed": "a", "nested": {"min-price": 1, "a`b": [1, null, 2.5], "deep": {"x": [{"y": true}]}}}',
    '{"nested": {"min-price": 2, "deep": {"x": [{"y": false, "z": []}, 7]}}, "list": []}',
    '{"nested": 5, "list": [[1], [2, 3]], "or": [1], "empty": {}, "twice": "a", "twice": 1, "": 1}',
    '{"or": {"k": "v"}, "whole": 2', "not json", "", "[1]", '{"Whole": "other case", "a.b": 1, "[]": 2}',
]


def _frame(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "body string")


@pytest.mark.parametrize("typed", [False, True])
def test_schema_equals_looking_at_all_values(spark, typed):
    found = schema_rows(spark, infer_schema(_frame(spark, LINES), typed=typed)).collect()
    assert [r.field for r in found] == sorted(r.field for r in found)
    assert {tuple(r) for r in found} == set(brute.schema_of_lines(LINES, typed))


def test_nothing_to_infer_from(spark):
    assert infer_schema(_frame(spark, ["", "x"]), typed=True).fields == []


def test_first_stored_schema_holds(spark, workdir):
    schema = infer_schema(_frame(spark, LINES), typed=True)
    assert load_schema(spark, workdir) is None
    store_schema(spark, workdir, schema)
    store_schema(spark, workdir, infer_schema(_frame(spark, LINES)))
    assert load_schema(spark, workdir) == schema


def test_typed_ingest_reuses_its_schema_and_rescues_what_does_not_fit(spark, workdir):
    files = workdir.removeprefix("file:") + "/files"
    os.makedirs(files)

    def drop(name: str, lines: list[str]) -> None:
        with open(f"{files}/{name}.json", "w", encoding="utf-8") as file:
            file.write("\n".join(lines))

    def ingest() -> dict:
        ingest_offer_files(spark, files, raw, f"{workdir}/ck", f"{workdir}/schema", None, typed=True,
                           location=f"{workdir}/raw")
        return {r.product: r for r in spark.table(raw).collect()}

    raw = unique_table_name("raw")
    drop("a-20240501-120000", [
        '{"product": "a", "stock": 3, "price": 12.50, "promo": {"min-price": 1.5, "on": true}}',
        '{"product": "b", "stock": null, "price": 7, "product": "c"}'])
    rows = ingest()
    assert (rows["a"].stock, rows["a"].price) == (3, 12.5)
    assert rows["a"].promo.asDict() == {"min-price": 1.5, "on": True}
    assert (rows["c"].stock, rows["c"].price, rows["c"]._rescued_data) == (None, 7.0, None)
    drop("a-20240502-120000", ['{"product": "d", "stock": "many", "price": 1, "new": 1}'])
    late = ingest()["d"]
    assert (late.stock, late.price) == (None, 1.0)
    assert json.loads(late._rescued_data) == {"stock": "many", "new": 1}
