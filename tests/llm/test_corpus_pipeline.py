"""The corpus pipeline from start to end, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_good_documents_reach_the_sequences(spark, workdir):
    pick = random.Random(11)

    def prose() -> str:
        return "\n".join(" ".join(f"word{pick.randrange(10**6)}" for _ in range(14)) + "."
                         for _ in range(12))

    texts = [prose() for _ in range(6)]
    copy = texts[2].split(" ")
    copy[70] = "changed"
    junk = " | ".join(f"item{i}" for i in range(90))
    rows = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in
            enumerate([*texts, texts[1], " ".join(copy), junk, None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{workdir}/documents.parquet")
    packed = corpus_pipeline.run(spark, workdir).select("doc_id").distinct().collect()
    assert {r.doc_id for r in packed} == set(range(len(texts)))
