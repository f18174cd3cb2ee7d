"""Model answers for a request of ["a", "b"]: records, reasons and rejects."""

from __future__ import annotations

import datetime as dt

import pytest

from enrichflow.operators import answers as ans

# Made-up model answers for a request of ["a", "b"], each with the records and rejects
# it must give.
CASES = [
    ('[{"item":"a"},{"item":"b"}]', [("a", None), ("b", None)], []),
    ('```json\n[{"item":"a"},{"item":"b"}]\n```', [("a", None), ("b", None)], []),
    ('{"item":"a"}', [("a", None)], ["unanswered"]),
    ('[{"item":"a","extra":1,"id":"x"}]', [("a", None)], ["unanswered"]),
    ('[{"item":"a"},{"item":"b', None, ["bad_json"]),
    ('[{"item":"a"},7]', [("a", None), (None, "not_object")], ["not_object", "unanswered"]),
    ('[{"item":"a","tamanho":5}]', [("a", "bad_type")], ["bad_type", "unanswered"]),
    ('[{"nome":"x"}]', [(None, "missing_item")], ["missing_item", "unanswered", "unanswered"]),
    ('[{"item":null}]', [(None, "missing_item")], ["missing_item", "unanswered", "unanswered"]),
    ('[{"item":"A"}]', [("A", "unknown_item")], ["unknown_item", "unanswered", "unanswered"]),
    ('[{"item":"a","categoria":"Outro"}]', [("a", "bad_domain")], ["bad_domain", "unanswered"]),
    ('[{"item":"a"},{"item":"a"}]', [("a", None), ("a", "duplicate")],
     ["duplicate", "unanswered"]),
    ("[]", [], ["unanswered", "unanswered"]),
    ('Aqui está: [{"item":"a"}]', None, ["bad_json"]),
    ('"just text"', None, ["bad_json"]),
    (None, None, ["model_error"]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "run-1", "0", 0, 1, ["a", "b"], dt.datetime(2024, 1, 1, 0, 0, i), r,
             None if r is not None else "HTTP 500")
            for i, (r, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "response_id long, run_id string, bucket string, "
                               "batch_no long, attempt int, items array<string>, "
                               "requested_at timestamp_ntz, response string, error string")
    return ans.parse_responses(df).cache()


def test_records_and_reasons(parsed):
    recs = {}
    for r in ans.answer_records(parsed).collect():
        recs.setdefault(r["response_id"], []).append((r["pos"], r["item"], r["reason"]))
    for i, (_, want, _) in enumerate(CASES):
        got = [(it, reason) for _, it, reason in sorted(recs.get(i, []))]
        assert got == (want or []), (i, CASES[i][0])


def test_rejects(parsed):
    rej = {}
    for r in ans.rejects(parsed).collect():
        rej.setdefault(r["response_id"], []).append(r["reason"])
    for i, (_, _, want) in enumerate(CASES):
        assert sorted(rej.get(i, [])) == sorted(want), (i, CASES[i][0])


def test_accepted_one_row_per_item_earliest_wins(parsed):
    rows = ans.accepted_classifications(parsed).collect()
    assert sorted(r["item"] for r in rows) == ["a", "b"]
    a = [r for r in rows if r["item"] == "a"][0]
    assert a["id"] == "0cc175b9c0f1b6a831c399e269772661"
    assert a["nome"] is None


def test_extra_keys_dropped_and_id_recomputed(spark):
    df = spark.createDataFrame(
        [(1, "r", "0", 0, 1, ["a"], dt.datetime(2024, 1, 1),
          '[{"item":"a","nome":"N","id":"x","confianca":0.5}]', None)],
        "response_id long, run_id string, bucket string, batch_no long, attempt int, "
        "items array<string>, requested_at timestamp_ntz, response string, error string")
    row = ans.accepted_classifications(ans.parse_responses(df)).first()
    assert (row["item"], row["nome"], row["id"]) == ("a", "N", "0cc175b9c0f1b6a831c399e269772661")
