"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from enrichflow.functions import json_lines as jl
from enrichflow.functions.text import (file_name_timestamp, json_item_list, md5_hex,
                                       plain_item_list, render_prompt)
from enrichflow.schemas import OFFER_SCHEMA


def _one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_strict_object(spark):
    cases = {
        '{"a": 1}': True, '  {"p": 1}  ': True, '\ufeff{"product": "x"}': True,
        '{"a": 1} junk': False, '{"a": 1}] x [{"b": 1}': False, '{"a":1}{"b":2}': False,
        "{'product': 'x'}": False, '{"product": "x",}': False, "null": False, "[1, 2]": False,
        "": False, '"text"': False, "7": False, "<html><body>503</body></html>": False,
        '{"product": "Café", "price": "1,00"': False, '{"p": NaN}': False,
    }
    df = _one_col(spark, list(cases))
    got = {r["x"]: r["ok"] for r in
           df.select("x", jl.parse_object(F.col("x")).isNotNull().alias("ok")).collect()}
    assert got == cases


def test_field_text_keeps_numbers_as_written(spark):
    line = ('{"product": "x \\"price\\": 5", "price": 12.90, "store": 1e5, "url": -0.0, '
            '"ean": true, "scraped_at": {"a": [1, 2]}, "DI_SEQUENCE_NUMBER": null}')
    df = _one_col(spark, [line])
    row = jl.with_offer_fields(df, "x", OFFER_SCHEMA, []).first().asDict()
    assert row["product"] == 'x "price": 5'
    assert row["price"] == "12.90"
    assert row["store"] == "1e5"
    assert row["url"] == "-0.0"
    assert row["ean"] == "true"
    assert json.loads(row["scraped_at"]) == {"a": [1, 2]}
    assert row["DI_SEQUENCE_NUMBER"] is None and row["ODQ_CHANGEMODE"] is None
    assert row["_rescued_data"] is None


def test_number_text_skips_a_nested_key_of_the_same_name(spark):
    line = '{"promo": {"price": 1.0}, "price": 12.90, "store": 7}'
    row = jl.with_offer_fields(_one_col(spark, [line]), "x", OFFER_SCHEMA, []).first()
    assert (row["price"], row["store"]) == ("12.90", "7")


def test_rescue_keeps_outside_fields_and_bad_lines(spark):
    lines = ['{"product": "a", "z": {"x": 1}}', "{'product': 'a'}", "\ufeff[1, 2]"]
    rows = jl.with_offer_fields(_one_col(spark, lines), "x", OFFER_SCHEMA, []).collect()
    assert json.loads(rows[0]["_rescued_data"]) == {"z": {"x": 1}} and rows[0]["product"] == "a"
    assert rows[1]["_rescued_data"] == "{'product': 'a'}" and rows[1]["product"] is None
    assert rows[2]["_rescued_data"] == "[1, 2]"


def test_md5(spark):
    df = _one_col(spark, ["Pão de Açúcar 500g", "", None])
    got = [r[0] for r in df.select(md5_hex(F.col("x"))).collect()]
    assert got == ["ab01356d460c36db375daa1db9b378ff", "d41d8cd98f00b204e9800998ecf8427e", None]


def test_file_name_timestamps(spark):
    names = {
        "x-w1-20240501-134500.json": dt.datetime(2024, 5, 1, 13, 45),
        "x-w1-20240501-134500123.json": dt.datetime(2024, 5, 1, 13, 45),
        "x-w1.json": None, "x-w1-2024-05-01.json": None, "x-w1-20241301-000000.json": None,
        "offers.json": None, "a-20240532-000000.json": None, "a-20240501-240000.json": None,
    }
    df = _one_col(spark, list(names)).select(
        "x", F.date_format(file_name_timestamp(F.col("x")), "yyyy-MM-dd HH:mm:ss").alias("t"))
    got = {r["x"]: r["t"] for r in df.collect()}
    want = {k: v.strftime("%Y-%m-%d %H:%M:%S") if v else None for k, v in names.items()}
    assert got == want


def test_item_lists_round_trip(spark):
    # Made-up descriptions with separators, quotes, dollar, percent, braces and backslashes.
    items = ['Café, 1kg', 'Sabão "Top" 5un', "$1 de desconto", "100% {oferta}", "a\\b", "Ração"]
    df = spark.createDataFrame([(items,)], "items array<string>")
    template = "Itens: {input_string} (100% {ok})"
    row = df.select(plain_item_list(F.col("items")).alias("p"),
                    json_item_list(F.col("items")).alias("j"),
                    render_prompt(template, json_item_list(F.col("items"))).alias("q")).first()
    assert row["p"] == "[" + ", ".join(items) + "]"
    assert json.loads(row["j"]) == items
    assert "Ração" in row["j"] and ", " not in row["j"].replace("Café, 1kg", "")
    assert row["q"] == template.replace("{input_string}", row["j"])
