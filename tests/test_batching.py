"""Numbering and batching: no gaps, every row once, at most one partial batch per bucket."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from enrichflow.operators import batching


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "product string")


@pytest.mark.parametrize("n,batches", [(0, 0), (1, 1), (9, 1), (10, 1), (11, 2), (25, 3)])
def test_consecutive_batch_counts(spark, n, batches):
    df = batching.consecutive_batches(batching.number_rows(_keys(spark, [f"p{i:03d}" for i in range(n)]),
                                                           ["product"]))
    rows = df.collect()
    assert len({r["batch_no"] for r in rows}) == batches
    assert sorted(r["row_no"] for r in rows) == list(range(1, n + 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=6), unique=True, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_numbering_follows_binary_order(spark, values, parts):
    got = batching.number_rows(_keys(spark, values), ["product"], num_partitions=parts).collect()
    ordered = sorted(values, key=lambda s: s.encode("utf-8"))
    assert sorted((r["row_no"], r["product"]) for r in got) == \
        [(i + 1, v) for i, v in enumerate(ordered)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=8), unique=True, max_size=120),
       st.integers(min_value=1, max_value=6))
def test_bucket_batches(spark, values, parts):
    rows = batching.bucket_batches(_keys(spark, values), num_partitions=parts).collect()
    assert sorted(r["product"] for r in rows) == sorted(values)
    sizes = {}
    for r in rows:
        assert r["bucket"] == hashlib.md5(r["product"].encode("utf-8")).hexdigest()[0]
        sizes.setdefault((r["bucket"], r["batch_no"]), []).append(r["product"])
    for bucket in {b for b, _ in sizes}:
        per = sorted((k, v) for (b, k), v in sizes.items() if b == bucket)
        assert [k for k, _ in per] == list(range(len(per)))
        assert all(len(v) == 10 for _, v in per[:-1]) and 1 <= len(per[-1][1]) <= 10
        flat = [p for _, v in per for p in sorted(v, key=lambda s: s.encode("utf-8"))]
        assert flat == sorted(flat, key=lambda s: s.encode("utf-8"))


def test_requests_and_prompts(spark):
    values = [f"produto {i}, {{x}} 100%" for i in range(37)]
    req = batching.build_requests(_keys(spark, values), "Q: {input_string}").collect()
    assert sum(r["n_items"] for r in req) == 37
    assert all(r["prompt"].startswith("Q: [") for r in req)


def test_numbering_never_sorts_rows_in_one_partition(spark):
    df = batching.number_rows(_keys(spark, [f"p{i}" for i in range(50)]), ["product"],
                              num_partitions=4)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The numbered rows come from a checkpoint that was range-partitioned four ways; only the
    # per-partition offsets (at most four rows) pass through a single-partition exchange.
    assert "ExistingRDD" in plan and plan.count("SinglePartition") <= 1
    assert df.rdd.getNumPartitions() == 4
    assert sorted(r["row_no"] for r in df.collect()) == list(range(1, 51))
