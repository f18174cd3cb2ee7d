"""Features joined to offers: right for products with many offers, without repeating all versions."""

from __future__ import annotations

import datetime as dt
import hashlib

from enrichflow.operators import history


def test_only_versions_of_crowded_products_are_repeated(spark):
    def version(product, publish_no, day):
        return (publish_no, hashlib.md5(product.encode()).hexdigest(), f"{product} {publish_no}",
                *[None] * 5, dt.datetime(2024, 1, day))

    versions = spark.createDataFrame(
        [version(p, n, day) for p in ("rice", "salt") for n, day in ((1, 1), (2, 3))],
        "publish_no int, id string, nome string, marca string, tamanho string, produto_base string, "
        "categoria string, comestivel string, published_at timestamp_ntz")
    offers = spark.createDataFrame(
        [("rice", f"store {i}", "1", f"2024-01-0{1 + i % 4} 10:00:00") for i in range(40)]
        + [("salt", "north", "1", "2024-01-02 10:00:00"), (None, "north", "1", "2024-01-02 10:00:00")],
        "product string, store string, price string, scraped_at string")
    joined = history.features_at_offer_time(offers, versions, offers_together=10)
    rows = joined.collect()
    assert len(rows) == 42
    for r in rows:
        publish_no = 1 if r.scraped_at < "2024-01-03" else 2
        assert r.nome == (r.product and f"{r.product} {publish_no}")

    # Two versions of each product: those of rice in four parts, those of salt once.
    joined = history.features_at_offer_time(offers, versions, offers_together=10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert joined.count() == 42
        metrics = _rows_made(joined, "Generate")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert metrics == 2 * 4 + 2


def _rows_made(df, operator: str) -> int:
    """Rows that the named operator of the plan gave when the plan ran."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == operator:
            return node.metrics().apply("numOutputRows").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    raise AssertionError(f"no {operator} in the plan")
