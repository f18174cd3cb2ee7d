"""Labelling runs with model stand-ins: stored answers, rejects, and no repeated calls."""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from doubles import BusyModel, FaultyModel, GoodModel, RefusingModel
from enrichflow.operators.answers import last_tries
from enrichflow.operators.model import Pace, _Caller
from enrichflow.session import new_work_dir, unique_table_name
from enrichflow.streaming.classify import (LabelTables, ModelSettings, label_products,
                                           label_products_stream, take_over_responses)
from enrichflow.sources import tables as tb

# Made-up product descriptions, with repeats, a null and near-duplicates.
PRODUCTS = [f"Produto {i} 500g" for i in range(47)] + ["Café", "café", "Café", None, ""]


def _tables(spark) -> LabelTables:
    return LabelTables(classified=unique_table_name("classified"),
                       responses=unique_table_name("responses"),
                       rejects=unique_table_name("rejects"),
                       requests=unique_table_name("requests"),
                       folder=new_work_dir(spark, "labels"))


def _products(spark):
    return spark.createDataFrame([(p,) for p in PRODUCTS], "product string")


def test_every_pending_product_labelled_once(spark):
    tables = _tables(spark)
    settings = ModelSettings(factory=GoodModel(), num_tasks=4)
    added = label_products(spark, _products(spark), tables, settings, "run-a")
    want = {p for p in PRODUCTS if p is not None}
    assert {r["item"] for r in added.collect()} == want
    assert spark.table(tables.classified).count() == len(want)
    row = spark.table(tables.classified).where(F.col("item") == "Café").first()
    assert row["id"] == hashlib.md5("Café".encode()).hexdigest()
    calls = spark.table(tables.responses).count()
    assert calls == spark.table(tables.requests).count()
    # A rerun finds nothing pending: no new requests, no calls, no rows.
    again = label_products(spark, _products(spark), tables, settings, "run-b")
    assert again.count() == 0
    assert spark.table(tables.responses).count() == calls
    assert spark.table(tables.classified).count() == len(want)


def test_faulty_answers_become_rejects_and_stay_pending(spark):
    tables = _tables(spark)
    settings = ModelSettings(factory=FaultyModel(), num_tasks=4, pace=Pace(2, first_wait=0.01))
    label_products(spark, _products(spark), tables, settings, "run-f")
    done = {r["item"] for r in spark.table(tables.classified).collect()}
    rejected = spark.table(tables.rejects).groupBy("reason").count().collect()
    reasons = {r["reason"] for r in rejected}
    assert reasons <= {"model_error", "bad_json", "unknown_item", "unanswered"}
    asked = {i for r in spark.table(tables.requests).collect() for i in r["items"]}
    assert done <= asked
    # Everything asked is either accepted or has a reject row.
    rej_items = {r["item"] for r in spark.table(tables.rejects).collect()
                 if r["item"] is not None}
    whole = spark.table(tables.rejects).where(F.col("item").isNull()).select("bucket", "batch_no")
    whole_items = {i for r in spark.table(tables.requests).join(whole, ["bucket", "batch_no"])
                   .collect() for i in r["items"]}
    assert asked <= done | rej_items | whole_items
    assert not done & whole_items
    # The same run again makes no calls for requests it already answered, and records no
    # reject or outcome twice.
    calls = spark.table(tables.responses).count()
    kept = (spark.table(tables.rejects).count(), spark.table(tables.outcomes).count())
    label_products(spark, _products(spark), tables, settings, "run-f")
    assert spark.table(tables.responses).count() == calls
    assert (spark.table(tables.rejects).count(), spark.table(tables.outcomes).count()) == kept


def test_stream_labels_new_products_once(spark):
    tables = _tables(spark)
    folder = new_work_dir(spark, "stream")
    products = unique_table_name("products")
    tb.create_table(spark, products, _products(spark), f"{folder}/products")
    settings = ModelSettings(factory=GoodModel(), num_tasks=2)
    label_products_stream(spark, products, tables, settings, f"{folder}/ck", "s")
    tb.append(spark, products, spark.createDataFrame([("Café",), ("Novo",)], "product string"))
    label_products_stream(spark, products, tables, settings, f"{folder}/ck", "s")
    items = [r["item"] for r in spark.table(tables.classified).collect()]
    assert sorted(items) == sorted({p for p in PRODUCTS if p is not None} | {"Novo"})


def test_retry_cap_leaves_out_items_that_failed(spark):
    tables = _tables(spark)
    faulty = ModelSettings(factory=FaultyModel(), num_tasks=4, pace=Pace(1),
                           max_failed_attempts=1)
    label_products(spark, _products(spark), tables, faulty, "run-1")
    failed = {r["item"] for r in spark.table(tables.outcomes).collect() if not r["accepted"]}
    done = {r["item"] for r in spark.table(tables.classified).collect()}
    assert failed and not failed & done
    label_products(spark, _products(spark), tables, faulty, "run-2")
    second = {i for r in spark.table(tables.requests).where(F.col("run_id") == "run-2").collect()
              for i in r["items"]}
    assert not second & failed
    assert second == {p for p in PRODUCTS if p is not None} - done - failed


def test_threads_per_task_give_the_same_labels(spark):
    tables = _tables(spark)
    settings = ModelSettings(factory=GoodModel(), num_tasks=2, threads_per_task=4)
    added = label_products(spark, _products(spark), tables, settings, "run-t")
    assert {r["item"] for r in added.collect()} == {p for p in PRODUCTS if p is not None}
    assert spark.table(tables.responses).where(F.col("error").isNotNull()).count() == 0


def test_rerun_of_a_failed_run_sends_what_it_missed(spark):
    tables = _tables(spark)
    label_products(spark, _products(spark), tables,
                   ModelSettings(factory=FaultyModel(), num_tasks=4, pace=Pace(1)), "run-x")
    failed_requests = spark.table(tables.responses).where(F.col("response").isNull()).count()
    assert failed_requests > 0
    # The same run resumes: the stored plan is kept, answered requests are not sent again,
    # and nothing planned is skipped. Drop the failed answers as if they were never stored.
    kept = spark.table(tables.responses).where(F.col("response").isNotNull())
    tb.replace_contents(spark, tables.responses, kept)
    calls_before = kept.count()
    label_products(spark, _products(spark), tables,
                   ModelSettings(factory=GoodModel(), num_tasks=4), "run-x")
    assert spark.table(tables.responses).count() == calls_before + failed_requests
    assert spark.table(tables.requests).where(F.col("run_id") == "run-x").count() == \
        spark.table(tables.responses).select("bucket", "batch_no").distinct().count()


def _failed_tries(spark, tables) -> dict[str, int]:
    return {r.item: r.n for r in spark.table(tables.outcomes).where("not accepted").groupBy("item")
            .agg(F.count("*").alias("n")).collect()}


def test_failing_products_are_sent_until_the_cap_and_never_after(spark):
    tables = _tables(spark)
    wanted = {p for p in PRODUCTS if p is not None}
    # An earlier job already failed once for one product and twice for another; made up for the test.
    earlier = [(1, "old", "0", 0, 1, ["Café"], None, "timeout"),
               (2, "old", "0", 0, 2, ["Café", "other"], "[]", None),
               (3, "older", "0", 0, 1, ["café"], "no json", None)]
    take_over = spark.createDataFrame(earlier, "response_id long, run_id string, bucket string, "
                                      "batch_no long, attempt int, items array<string>, response string, "
                                      "error string").withColumn("requested_at", F.localtimestamp())
    for _ in range(2):
        take_over_responses(spark, take_over, tables)
    assert _failed_tries(spark, tables) == {"Café": 2, "other": 1, "café": 1}
    for attempts, runs in ((1, 2), (2, 2)):
        settings = ModelSettings(factory=RefusingModel(), num_tasks=4, batch_size=1, max_failed_attempts=3,
                                 pace=Pace(attempts, first_wait=0.01))
        for run in range(runs):
            label_products(spark, _products(spark), tables, settings, f"run-{attempts}-{run}")
            assert max(_failed_tries(spark, tables).values()) <= 3
    assert _failed_tries(spark, tables) == {**dict.fromkeys(wanted, 3), "other": 1}
    # Nothing may be sent any more, not even by a model that would answer.
    calls = spark.table(tables.responses).count()
    last = ModelSettings(factory=GoodModel(), max_failed_attempts=3)
    assert label_products(spark, _products(spark), tables, last, "run-last").count() == 0
    assert spark.table(tables.responses).count() == calls
    assert calls == 3 + 3 * len(wanted) - 3


def test_waiting_between_tries_outlasts_a_busy_model(spark):
    tables = _tables(spark)
    settings = ModelSettings(factory=BusyModel(seconds=2), num_tasks=2, threads_per_task=8,
                             pace=Pace(max_attempts=4))
    added = label_products(spark, _products(spark), tables, settings, "run-busy")
    assert {r.item for r in added.collect()} == {p for p in PRODUCTS if p is not None}
    stored = spark.table(tables.responses)
    assert stored.where("response is null and error like '%busy%'").count() > 0
    assert last_tries(stored).where("response is null").count() == 0
    assert stored.count() > last_tries(stored).count() == spark.table(tables.requests).count()


def test_calls_per_second_are_limited():
    starts = []
    caller = _Caller(lambda prompt, tokens: starts.append(time.monotonic()), 1, Pace(calls_per_second=20))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: caller.tries("x", 1), range(9)))
    assert max(starts) - min(starts) >= 8 / 20 - 0.03


def test_a_run_reads_its_own_answers_only(spark):
    tables = _tables(spark)
    for run in ("run-1", "run-2"):
        label_products(spark, spark.createDataFrame([(run,)], "product string"), tables,
                       ModelSettings(factory=GoodModel()), run)
    own = spark.table(tables.responses).where(F.col("run_id") == "run-2")
    assert all("run_id=run-2" in file for file in own.inputFiles()) and own.count() == 1
    assert spark.table(tables.responses).count() == 2
