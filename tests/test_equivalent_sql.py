"""Library jobs against their equivalent SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from enrichflow.plans import catalog, offers, responses

TABLES = ["offer_lines", "offers_bronze", "products_silver", "products_classified",
          "feature_serving", "model_responses", "load_control", "serving_versions", "publish_sources"]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(params=["sf0001", "sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    yield con
    con.close()


def test_approx_distinct_within_tolerance(spark, tables, duck):
    exact = dict(duck.execute(
        "SELECT split_part(DATASOURCE, '-', 1), count(DISTINCT product) FROM offers_bronze "
        "GROUP BY 1").fetchall())
    got = {r["spider"]: (r["approx_products"], r["approx_calls"])
           for r in offers.approx_distinct_products(spark, tables).collect()}
    assert set(got) == set(exact)
    for spider, n in exact.items():
        est, calls = got[spider]
        assert abs(est - n) <= 0.1 * n
        assert calls == -(-est // 10)
