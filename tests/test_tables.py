"""Table operations: create if absent, schema policy, replace in one step, load-control log."""

from __future__ import annotations

import pytest

from enrichflow.schemas import CLASSIFIED_SCHEMA
from enrichflow.session import unique_table_name
from enrichflow.sources import tables as tb


def test_create_if_absent_leaves_existing_table(spark, workdir):
    name = unique_table_name("classified")
    assert tb.create_table_if_absent(spark, name, CLASSIFIED_SCHEMA, f"{workdir}/a")
    tb.append(spark, name, spark.createDataFrame([("x",) + (None,) * 7], CLASSIFIED_SCHEMA))
    assert not tb.create_table_if_absent(spark, name, CLASSIFIED_SCHEMA, f"{workdir}/b")
    assert spark.table(name).count() == 1
    assert tb.create_table_if_absent(spark, name, CLASSIFIED_SCHEMA, f"{workdir}/c", replace=True)
    assert spark.table(name).count() == 0
    assert spark.table(name).columns == CLASSIFIED_SCHEMA.fieldNames()


def test_closed_and_open_schema(spark, workdir):
    name = unique_table_name("raw")
    tb.create_table(spark, name, spark.createDataFrame([("a",)], "product string"),
                    f"{workdir}/raw")
    extra = spark.createDataFrame([("b", "5")], "product string, stock string")
    with pytest.raises(ValueError):
        tb.append_with_schema_policy(spark, name, extra, allow_new_columns=False)
    tb.append_with_schema_policy(spark, name, extra, allow_new_columns=True)
    rows = sorted(tuple(r) for r in spark.table(name).collect())
    assert rows == [("a", None), ("b", "5")]


def test_replace_contents_while_reading_itself(spark, workdir):
    name = unique_table_name("t")
    tb.create_table(spark, name, spark.createDataFrame([(i,) for i in range(5)], "x int"),
                    f"{workdir}/t")
    tb.replace_contents(spark, name, spark.table(name).where("x % 2 = 0"))
    assert sorted(r["x"] for r in spark.table(name).collect()) == [0, 2, 4]
    tb.empty_table(spark, name)
    assert spark.table(name).count() == 0


def test_load_log_append_and_delete(spark, workdir):
    name = unique_table_name("load_log")
    assert tb.create_load_log(spark, name, f"{workdir}/log")
    assert not tb.create_load_log(spark, name, f"{workdir}/log2")
    # Made-up log entries: a quote, leading spaces, a null message and near-equal names.
    entries = [("tb_products_labelled_snapshot", "arquivo d'agua.json carregado"),
               ("tb_offers_raw", "  sem arquivos novos"), ("tb_offers_raw", None),
               ("TB_OFFERS_RAW", "OK"), ("tb_offers_raw ", "OK")]
    tb.append_load_log(spark, name, entries)
    assert sorted(map(tuple, spark.table(name).collect()), key=str) == sorted(entries, key=str)
    tb.delete_load_log(spark, name, "tb_offers_raw")
    tb.delete_load_log(spark, name, "tb_offers_raw")
    left = sorted(map(tuple, spark.table(name).collect()), key=str)
    assert left == sorted([e for e in entries if e[0] != "tb_offers_raw"], key=str)


def test_deleting_from_a_partitioned_load_log_rewrites_nothing(spark, workdir):
    name = unique_table_name("load_log")
    tb.create_load_log(spark, name, f"{workdir}/log", partitioned=True)
    # Made-up log entries whose names differ little.
    entries = [("raw", "a"), ("raw", None), ("Raw", "b"), ("raw ", "c"), ("", "d"), (None, "e"), ("none", "f")]
    tb.append_load_log(spark, name, entries)
    tb.append_load_log(spark, name, entries[:1])
    files = set(spark.table(name).inputFiles())
    for table_name, left in (("raw", entries[2:]), ("raw", entries[2:]), ("", entries[2:4] + entries[5:])):
        tb.delete_load_log(spark, name, table_name)
        assert sorted(map(tuple, tb.read_load_log(spark, name).collect()), key=str) == sorted(left, key=str)
    assert set(spark.table(name).inputFiles()) < files


def test_sql_string_escapes_quotes():
    assert tb.sql_string("d'agua\\x") == "'d\\'agua\\\\x'"
    assert tb.quote_ident("db.t`x") == "`db`.`t``x`"

