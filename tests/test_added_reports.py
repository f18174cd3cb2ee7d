"""Reports beside the flow itself: like descriptions, predicted labels and late files."""

from __future__ import annotations

from collections import Counter

import pytest

import brute
from enrichflow.operators.label_prediction import with_predicted_label
from enrichflow.plans import catalog, responses


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_near_duplicate_products(spark, tables):
    got = Counter(tuple(r) for r in catalog.near_duplicate_products(spark, tables).collect())
    assert got == Counter(brute.near_duplicates(tables))


def test_group_same_products(spark, tables):
    got = Counter(tuple(r) for r in catalog.group_same_products(spark, tables).collect())
    assert got == Counter(brute.same_articles(tables))


@pytest.mark.parametrize("tables_name", ["sf0001", "sf001", "odd"])
def test_predicted_labels_agree_with_later_answers(spark, request, tables_name):
    tables = request.getfixturevalue(tables_name)
    predicted = {r["product"]: r for r in catalog.predict_pending_labels(spark, tables).collect()}
    assert predicted.keys() == brute.pending(tables)
    assert all(r["categoria"] and r["comestivel"] and 0 <= r["confidence"] <= 1
               for r in predicted.values())
    answers = [r for r in responses.accepted_classifications(spark, tables).collect()
               if r["item"] in predicted]
    for label in ("categoria", "comestivel"):
        known = [r for r in answers if r[label] is not None]
        right = sum(r[label] == predicted[r["item"]][label] for r in known)
        assert right >= 0.95 * len(known)


def test_prediction_without_labels_is_a_guess(spark):
    # Made-up descriptions; none of the labels may be learnt from.
    rows = spark.createDataFrame([(["cafe"], "cafe"), ([], None)], "terms array<string>, kind string")
    guessed = with_predicted_label(rows.select("terms"), rows, "kind", ["food", "drink"])
    assert {(r["kind"], r["kind_confidence"]) for r in guessed.collect()} == {("food", 0.5)}
