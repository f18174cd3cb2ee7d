"""Labels shared through a barcode that very many products carry."""

from __future__ import annotations

from enrichflow.operators import barcodes
from enrichflow.schemas import LABEL_FIELDS


def test_candidates_of_a_crowded_barcode_all_get_its_label(spark):
    offers = spark.createDataFrame(
        [(f"rice {i}", "100") for i in range(40)] + [("salt", "200"), ("sea salt", "200"), ("oil", None)],
        "product string, ean string")
    labels = spark.createDataFrame(
        [("rice 0", *["rice"] * len(LABEL_FIELDS)), ("salt", *["salt"] * len(LABEL_FIELDS))],
        ", ".join(f"{c} string" for c in ("item", *LABEL_FIELDS)))
    twins = barcodes.labels_of_twins(offers, labels, labels, products_together=10)
    assert {(r["item"], r[LABEL_FIELDS[0]]) for r in twins.collect()} == (
        {(f"rice {i}", "rice") for i in range(1, 40)} | {("sea salt", "salt")})
    assert twins.count() == 40
