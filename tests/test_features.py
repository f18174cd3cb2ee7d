"""Feature snapshot key checks and keyed publishing."""

from __future__ import annotations

import datetime as dt

import pytest

from enrichflow.operators import features
from enrichflow.schemas import CLASSIFIED_SCHEMA
from enrichflow.session import new_work_dir, unique_table_name
from enrichflow.sources import tables as tb

# Rows below are made up: a few classified products and an older serving copy.
OLD = dt.datetime(2024, 1, 1)


def _rows(spark, rows):
    return spark.createDataFrame([r + (None,) * (8 - len(r)) if len(r) < 8 else r for r in rows],
                                 CLASSIFIED_SCHEMA)


def _classified(item, nome, id_):
    return (item, nome, None, None, None, "Alimento", "SIM", id_)


def test_snapshot_rejects_null_ids_and_quarantines_conflicts(spark):
    folder = new_work_dir(spark, "features")
    name, quarantine = unique_table_name("feat"), unique_table_name("quar")
    bad = _rows(spark, [_classified("a", "A", None)])
    with pytest.raises(ValueError):
        features.snapshot_feature_table(spark, bad, name, f"{folder}/f", quarantine,
                                        f"{folder}/q")
    assert not tb.table_exists(spark, name)
    src = _rows(spark, [_classified("a", "A", "1"), _classified("a", "A", "1"),
                        _classified("b", "B", "2"), _classified("b", "B2", "2"),
                        _classified("c", None, "3")])
    out = features.snapshot_feature_table(spark, src, name, f"{folder}/f", quarantine,
                                          f"{folder}/q", tags={"team": "analytics"})
    assert sorted(r["id"] for r in out.collect()) == ["1", "3"]
    assert [r["id"] for r in spark.table(quarantine).collect()] == ["2"]
    props = tb.table_properties(spark, name)
    assert props["team"] == "analytics" and props["primary_key"] == "id"
    assert tb.table_comment(spark, name) == "Products feature table"
    again = features.snapshot_feature_table(spark, src, name, f"{folder}/f", quarantine,
                                            f"{folder}/q")
    assert again.count() == 2


def test_upsert_updates_inserts_and_keeps(spark):
    folder = new_work_dir(spark, "serving")
    serving = unique_table_name("serving")
    cols = "id string, item string, nome string, marca string, tamanho string, " \
           "produto_base string, categoria string, comestivel string, published_at timestamp_ntz"
    tb.create_table(spark, serving, spark.createDataFrame([
        ("1", "a", "A", None, None, None, "Alimento", "SIM", OLD),
        ("2", "b", "B", None, None, None, "Alimento", "SIM", OLD),
        ("9", "z", "Z", None, None, None, "Bebida", "SIM", OLD)], cols), f"{folder}/s")
    src = _rows(spark, [_classified("a", "A", "1"), _classified("b", "B-new", "2"),
                        _classified("c", "C", "3")])
    diff = {r["id"]: (r["change"], list(r["changed_columns"]))
            for r in features.serving_diff(src, spark.table(serving)).collect()}
    assert diff == {"1": ("unchanged", []), "2": ("update", ["nome"]), "3": ("insert", []),
                    "9": ("kept", [])}
    out = {r["id"]: r for r in features.publish_upsert(spark, src, serving).collect()}
    assert set(out) == {"1", "2", "3", "9"}
    assert out["1"]["published_at"] == OLD and out["9"]["published_at"] == OLD
    assert out["2"]["nome"] == "B-new" and out["2"]["published_at"] != OLD
    assert out["3"]["published_at"] is not None


def test_answers_that_complete_each_other_leave_quarantine(spark):
    folder, name = new_work_dir(spark, "merged"), unique_table_name("merged")
    quarantine = name + "_q"
    columns = "item string, nome string, marca string, tamanho string, produto_base string, " \
              "categoria string, comestivel string, id string"
    rows = [("a", "A", None, None, None, "Alimento", "SIM", "1"),
            ("a", None, "M", None, None, "alimento", "SIM", "1"),  # outside the domain: no conflict
            ("b", "B", None, None, None, "Alimento", "SIM", "2"),
            ("b", "B", None, None, None, "Bebida", "SIM", "2"),
            ("c", "C", None, None, None, None, None, "3"),
            ("d", None, None, None, None, None, None, "4"), ("e", None, None, None, None, None, None, "4")]
    source = spark.createDataFrame(rows, columns)
    features.snapshot_feature_table(spark, source, name, f"{folder}/f", quarantine, f"{folder}/q")
    for _ in range(2):
        merged = features.release_merged(spark, source, name, quarantine)
        assert [tuple(r) for r in merged.collect()] == [
            ("a", "A", "M", None, None, "Alimento", "SIM", "1")]
        assert sorted(r["id"] for r in spark.table(name).collect()) == ["1", "3"]
        assert sorted(r["id"] for r in spark.table(quarantine).collect()) == ["2", "4"]
