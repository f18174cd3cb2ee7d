"""Physical plans of the library jobs: no cross joins, and no rows funnelled into one task."""

from __future__ import annotations

import re

import pytest

from enrichflow.plans import catalog, offers, responses


def _plan_lines(df) -> list[str]:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString().split("\n")


def test_partial_aggregation_before_shuffle(spark, sf0001):
    # The offers table may hold one description in a large share of its rows; every shuffle
    # feeding an aggregate must carry partial (map-side combined) results, not raw offers.
    for job in (offers.product_first_seen, offers.offer_label_coverage,
                offers.new_products_per_wave, offers.insert_new_products):
        lines = _plan_lines(job(spark, sf0001))
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning" in line and "Aggregate" in lines[i - 1]:
                assert "Aggregate" in lines[i + 1] and "partial_" in lines[i + 1] or \
                    "functions=[]" in lines[i + 1], (job.__name__, lines[i + 1])
