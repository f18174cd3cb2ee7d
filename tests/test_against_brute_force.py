"""Parse-heavy jobs against plain-Python versions written from their definitions.

Runs on the sf0.01 tables and on the odd copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import json
from collections import Counter

import pytest

import brute
from enrichflow.plans import responses
from enrichflow.schemas import OFFER_SCHEMA
from enrichflow.streaming.ingest import offer_rows
from enrichflow.plans.io import read_table


def _json_key(text):
    if text is None:
        return None
    return json.dumps(brute.parse_canonical(text), sort_keys=True)


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_ingest_rows(spark, tables):
    lines = read_table(spark, tables, "offer_lines").where("file_name like '%.json'")
    got = Counter()
    for r in offer_rows(lines, OFFER_SCHEMA).collect():
        d = r.asDict()
        raw = d["_rescued_data"]
        obj_like = all(d[f] is None for f in brute.OFFER_FIELDS)
        try:
            rescued = ("obj", _json_key(raw)) if raw is not None else None
            if raw is not None and obj_like and brute.strict_object(raw) is None:
                rescued = ("raw", raw)
        except ValueError:
            rescued = ("raw", raw)
        got[tuple(d[f] for f in brute.OFFER_FIELDS) + (rescued, d["DATASOURCE"])] += 1
    want = Counter(brute.ingest_rows(tables))
    assert sum(got.values()) == sum(want.values())
    assert got == want


def test_answer_records(spark, tables):
    parsed = brute.parsed_responses(tables)
    want_el = Counter((r["response_id"], rec["pos"], json.dumps(rec["element"], sort_keys=True))
                      for r in parsed for rec in r.get("records", []))
    got_el = Counter((r["response_id"], r["pos"], _json_key(r["element"]))
                     for r in responses.explode_model_answers(spark, tables).collect())
    assert got_el == want_el
    want = Counter((r["response_id"], rec["pos"], rec["item"], rec["reason"])
                   for r in parsed for rec in r.get("records", []))
    got = Counter(tuple(r) for r in responses.validate_answer_records(spark, tables).collect())
    assert got == want


def test_accepted_and_rejects(spark, tables):
    got = Counter(tuple(r) for r in responses.accepted_classifications(spark, tables).collect())
    assert got == Counter(brute.accepted(tables))
    rej = Counter()
    for r in responses.response_rejects(spark, tables).collect():
        raw = r["raw"]
        if r["pos"] is not None:
            raw = _json_key(raw)
        rej[(r["response_id"], r["run_id"], r["pos"], r["item"], r["reason"], raw)] += 1
    assert rej == Counter(brute.rejects(tables))


def test_run_summaries(spark, tables):
    got = Counter(tuple(r) for r in responses.run_call_summary(spark, tables).collect())
    assert got == Counter(brute.run_summary(tables))
    got = Counter(tuple(r) for r in responses.retry_capped_pending(spark, tables).collect())
    assert got == Counter(brute.retry_capped(tables))


def test_replay_and_echoes(spark, tables):
    got = Counter(tuple(r) for r in responses.replay_response_runs(spark, tables).collect())
    assert got == Counter(brute.replay(tables))
    got = Counter(tuple(r) for r in responses.echo_repair_candidates(spark, tables).collect())
    assert got == Counter(brute.echo_candidates(tables))
