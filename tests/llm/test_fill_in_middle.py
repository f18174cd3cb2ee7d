"""Fill-in-the-middle samples against plain slicing, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from enrichflow.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "ab", "plain words\nand lines\n", "é日本́ \U0001f600x", "holds <S> here",
         "<P", "S><M", "$1 \\1 < P >", "same", "same", " \n\t", "long " * 3000]


def numbers(doc_id) -> list[int]:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]


def expected(doc_id, text: str | None) -> tuple:
    text = text or ""
    a, b, rate, order = numbers(doc_id)
    n = len(text)
    first, second = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or rate % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if order % 100 < 20:
        return doc_id, n, "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "other", i) for i in range(12 * len(TEXTS))]
    rows += [rows[4], (None, "without an id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n long").repartition(3)


def test_samples_equal_plain_slicing(docs):
    made = fim.with_middle_last(docs)
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = made.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    found = sorted((tuple(r[c] for c in made.columns if c != "text") for r in rows), key=repr)
    assert found == sorted((expected(r.doc_id, r.text) for r in docs.collect()), key=repr)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert all(r.back == (r.text or "") for r in rows)
    assert fim.with_middle_last(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit, ends", [
    (fim.CHARACTER, [1, 2, 3, 4, 5, 6, 7, 8]), (fim.GRAPHEME, [1, 3, 4, 5, 6, 7, 8]),
    (fim.WORD, [3, 6, 8]), (fim.LINE, [5, 7, 8])])
@pytest.mark.parametrize("size", [1, 3, 100])
def test_units(unit, ends, size):
    assert list(fim.unit_ends("ae\u0301 \nx\n ", unit, size)) == ends


def test_units_that_do_not_cover_a_text(spark):
    assert fim.unit_ends("ab1", "[a-z]") is None
    docs = spark.createDataFrame([(i, "ab1") for i in range(9)], "doc_id long, text string")
    assert {(r.n, r.form, r.output) for r in fim.with_middle_last(docs, unit="[a-z]").collect()} == {
        (None, "plain", "ab1")}


def test_markers_that_could_be_confused(docs):
    for markers in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("<P>", ">S", "<M>"), ("", "a", "b")):
        with pytest.raises(ValueError):
            fim.with_middle_last(docs, markers=markers)
