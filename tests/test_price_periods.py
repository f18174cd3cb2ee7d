"""Periods of unchanged prices: what the job sorts, and its results."""

from __future__ import annotations

from decimal import Decimal

from enrichflow.operators import prices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_periods_sort_each_history_once(spark):
    offers = spark.createDataFrame(
        [("rice", "north", run, price) for run, price in
         [(1, "2,00"), (1, "3,00"), (2, "2,00"), (4, "2,50"), (5, None), (6, "2,50"), (7, "2,00")]]
        + [("rice", "south", 3, "9")], "product string, store string, load_batch long, price string")
    periods = prices.price_periods(offers)
    assert _plan(periods).count(" Sort [") == 1
    assert sorted(tuple(r) for r in periods.collect() if r.store == "north") == [
        ("rice", "north", 1, 2, 2, Decimal("2.00"), None),
        ("rice", "north", 4, 6, 2, Decimal("2.50"), Decimal("0.50")),
        ("rice", "north", 7, 7, 1, Decimal("2.00"), Decimal("-0.50"))]
    assert [tuple(r)[2:] for r in periods.collect() if r.store == "south"] == [
        (3, 3, 1, Decimal("9.00"), None)]
