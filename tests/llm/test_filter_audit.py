"""The audit of filter orders against running every order, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from enrichflow.llm import filter_audit
from enrichflow.llm.queries import filter_order_audit


def made_up_documents() -> list[tuple]:
    pick = random.Random(3)
    texts = [None, "", "  "]
    for _ in range(60):
        words = [f"w{pick.randrange(pick.choice((20, 4000)))}" for _ in range(pick.choice((5, 199, 200, 260)))]
        words[0] = pick.choice(("", "A" * 40, "#", "word"))
        texts.append(" ".join(words))
    rows = [(i, pick.choice(texts), pick.choice(("a", "b", "", None)), "x") for i in range(300)]
    return pick.sample(rows, len(rows))


def run_orders(documents: list[tuple], labels: dict[int, tuple]) -> Counter:
    first: dict[str, int] = {}
    for doc_id, text, *_ in documents:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    judged = []
    for doc_id, text, source, _ in documents:
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": re.search("[#$%&*|]", text) is not None, "E": first[text] < doc_id}
        judged.append((source or "", {f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    rows = []
    for part in {p for p, *_ in judged}:
        shapley: Counter = Counter()
        steps = []
        for order in permutations("ABCDE"):
            left = [row for row in judged if row[0] == part]
            for step, f in enumerate(order):
                gone = [row for row in left if f in row[1]]
                failing = sum(row[0] == part and f in row[1] for row in judged)
                left = [row for row in left if f not in row[1]]
                shapley[f] += len(gone)
                steps.append((part, "".join(order), step + 1, len(left), len(gone), failing - len(gone),
                              sum(row[0] == part and row[1] == {f} for row in judged),
                              sum(row[2] == 1 for row in gone), sum(row[3] == 1 for row in gone), f))
        rows += [(*row[:-1], shapley[row[-1]]) for row in steps]
    return Counter(rows)


def test_audit_equals_running_every_order(spark, workdir):
    documents = made_up_documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 300, 3)}
    spark.createDataFrame(documents, "doc_id long, text string, source string, part string").repartition(
        3).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{workdir}/labels.parquet")
    found = Counter(map(tuple, filter_order_audit(spark, workdir).collect()))
    assert found == run_orders(documents, labels)
    assert sum(found.values()) == 3 * 120 * 5


def test_repeated_ids_labels_and_rows(spark):
    # Two rows share the least id and the text, so both pass; labels repeat and disagree.
    docs = spark.createDataFrame([(1, "t"), (1, "t"), (2, "t"), (None, "u"), (0, "u")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(2, 0, 1), (2, 1, None), (2, 1, None)],
                                   "doc_id long, quality int, toxic int")
    from pyspark.sql import functions as F
    judged = filter_audit.judge(docs, labels, {"N": F.lit(None).cast("boolean")}, F.lit("all"), "E")
    rows = {(r.filter_order, r.step): r for r in filter_audit.audit_orders(judged, ["N", "E"]).collect()}
    last = rows["NE", 2]
    assert (last.kept, last.removed, last.good_lost, last.toxic_lost, last.shapley) == (3, 2, 1, 1, 4)
    empty = filter_audit.judge(docs.limit(0), labels, {}, F.lit("all"), "E")
    assert filter_audit.audit_orders(empty, ["E"]).count() == 0


def test_number_of_filters_is_bounded(spark):
    with pytest.raises(ValueError):
        filter_audit.audit_orders(spark.range(1).toDF("part"), list("ABCDEFGH"))
