"""Micro-batches that run again after a failure add nothing, on rows made up for the tests."""

from __future__ import annotations

import os

import pytest

from enrichflow.session import unique_table_name
from enrichflow.sources import tables as tb
from enrichflow.streaming.batch_sql import inserting_into, run_sql_per_batch
from enrichflow.streaming.dedup import table_stream
from enrichflow.streaming.sink import append_stream


def _source(spark, workdir) -> str:
    source = unique_table_name("source")
    tb.create_table(spark, source, spark.range(20).repartition(4), f"{workdir}/source")
    return source


def _target(spark, workdir, schema) -> str:
    target = unique_table_name("target")
    tb.create_table_if_absent(spark, target, schema, f"{workdir}/target")
    return target


def _lose_last_commit(checkpoint: str) -> None:
    folder = checkpoint.removeprefix("file:") + "/commits"
    last = max(int(n) for n in os.listdir(folder) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{folder}/{name}"):
            os.remove(f"{folder}/{name}")


def test_sql_of_a_replayed_batch_adds_nothing(spark, workdir):
    source, target = _source(spark, workdir), _target(spark, workdir, spark.range(0).schema)

    def run() -> int:
        # The statement also reads the table it inserts into.
        run_sql_per_batch(table_stream(spark, source, 1), f"INSERT INTO {target} SELECT id + "
                          f"(SELECT count(*) * 0 FROM {target}) FROM fresh", f"{workdir}/ck",
                          view="fresh", target=target)
        return spark.table(target).count()

    assert run() == 20
    _lose_last_commit(f"{workdir}/ck")
    assert run() == 20
    tb.append(spark, source, spark.range(5))
    assert run() == 25


def test_sql_that_fails_halfway_runs_again(spark, workdir):
    source, target = _source(spark, workdir), _target(spark, workdir, spark.range(0).schema)
    for checked, expected in (("raise_error('stop')", 0), ("id", 20)):
        statement = f"INSERT INTO {target} SELECT if(id = 19, {checked}, id) FROM {{batch}}"
        try:
            run_sql_per_batch(table_stream(spark, source, 1000), statement, f"{workdir}/ck", target=target)
        except Exception as error:
            assert "stop" in str(error)
        spark.catalog.refreshTable(target)
        assert spark.table(target).count() == expected


def test_replayed_append_needs_no_success_file(spark, workdir):
    source, target = _source(spark, workdir), _target(spark, workdir, spark.range(0).schema)
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    settings = spark._jsc.hadoopConfiguration()
    settings.set(key, "false")
    try:
        append_stream(table_stream(spark, source, 1000), target, f"{workdir}/ck")
        _lose_last_commit(f"{workdir}/ck")
        append_stream(table_stream(spark, source, 1000), target, f"{workdir}/ck")
    finally:
        settings.unset(key)
    assert spark.table(target).count() == 20


@pytest.mark.parametrize("statement, expected", [
    ("INSERT INTO a.t SELECT * FROM a.t", "INSERT INTO `x` SELECT * FROM a.t"),
    ("insert into table `a`.`t` (id) SELECT 1", "insert into table `x` (id) SELECT 1"),
    ("WITH c AS (SELECT 1) INSERT  INTO a . t SELECT * FROM c",
     "WITH c AS (SELECT 1) INSERT  INTO `x` SELECT * FROM c"),
    ("INSERT INTO a.t2 SELECT 1", None), ("SELECT 1", None)])
def test_only_the_insertion_target_is_replaced(statement, expected):
    if expected is None:
        with pytest.raises(ValueError):
            inserting_into(statement, "a.t", "x")
    else:
        assert inserting_into(statement, "a.t", "x") == expected
