"""Corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrichflow.llm import (jaccard, licenses, line_dedup, mixing, nearest, packing, quality,
                            substrings, token_counts, token_files)
from enrichflow.operators.components import component_ids
from enrichflow.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORD = "[^ \t-\r]+"


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, repeated lines, odd characters and blanks."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]

    def line(n: int) -> str:
        return " ".join(pick.choices(vocabulary, k=n)) + "."

    texts = ["\n".join(line(pick.randint(3, 40)) for _ in range(pick.randint(1, 9)))
             for _ in range(60)]
    changed = texts[3].split(" ")
    changed[len(changed) // 2] = "changed"
    extra = texts[4].split(" ")
    extra.insert(5, "extra")
    return [*texts, texts[0], texts[0], " ".join(changed), " ".join(extra), None, "", " \n\t ",
            "one", "a b c d", "a b c d", "  two  spaces \n\n end<|endoftext|> ",
            "日本語 émue\u0085x  y", line(6000), texts[1] + "\n" + texts[2]]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    from pyspark import cloudpickle

    import enrichflow
    cloudpickle.register_pickle_by_value(enrichflow)
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "other")
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def test_quality_counts_equal_plain_counts(docs, texts):
    for row in quality.judge(docs).select("doc_id", "quality.*").collect():
        own = words(texts[row.doc_id])
        windows = list(zip(own, own[1:], own[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (texts[row.doc_id] or "").split("\n") if words(x)]
        assert (row.n_words, row.word_chars) == (len(own), sum(map(len, own)))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(own) < 50 or 2 * len(covered) > len(own))


def test_quality_rejects_debris_and_keeps_prose(spark):
    # Made-up junk: navigation, markup debris and shouting.
    prose = "\n".join(" ".join(f"word{i}of{j}" for i in range(12)) + "." for j in range(6))
    rows = [(1, prose), (2, " | ".join(f"item{i}" for i in range(90))),
            (3, " ".join(f"word{i}###" for i in range(90))),
            (4, " ".join(f"LOUD{i}!!" for i in range(90))), (5, prose + "\nHome | About | Help")]
    kept = {r.doc_id: r.text for r in quality.keep_good(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: prose, 5: prose}


def near(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < line_dedup.MIN_NEAR_WORDS or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return (a[i + 1:] == b[i + 1:] if len(a) == len(b)
            else a[i + 1:] == b[i:] if len(a) > len(b) else a[i:] == b[i + 1:])


def test_line_dedup_equals_comparing_all_lines(docs, texts):
    seen, expected = [], {}
    for doc_id, text in texts.items():
        kept = []
        for line in (text or "").split("\n"):
            own = words(line)
            counts = len(own) >= line_dedup.MIN_WORDS or len(
                line.strip(" ").encode()) >= line_dedup.MIN_BYTES
            if not counts or not any(near(own, x) for x in seen):
                kept.append(line)
            if counts:
                seen.append(own)
        expected[doc_id] = None if text is None else "\n".join(kept)
    found = line_dedup.drop_repeated_lines(docs)
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert found.columns == [*docs.columns, "n_lines", "n_removed"]


def test_line_dedup_finds_near_copies_of_short_lines(spark):
    # Made-up lines; each second one differs from the first in one word.
    pairs = [("a red fox ran home", "a red cat ran home"),
             ("we saw six boats at sea", "we saw boats at sea"),
             ("one two three four five six seven", "one two three four five six seven eight"),
             ("k l m n o p q r", "k l m n x o p q r"),
             ("今天天气很好我们一起去公园散步吧", "今天天气很好我们一起去公园散步吧")]
    different = ["red a fox ran home", "Read more", "Read more", "k l m n"]
    rows = [(1, "\n".join(a for a, _ in pairs)), (2, "\n".join([*(b for _, b in pairs), *different]))]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "\n".join(different)}


def test_token_counts_equal_the_library(docs, texts, library):
    counted = token_counts.with_token_counts(docs, tokenizer_path()).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {
        i: len(library(t)) for i, t in texts.items()}


def test_token_files_round_trip(docs, texts, library, workdir):
    files = token_files.write_token_files(docs, tokenizer_path(), workdir)
    found, start = {r.doc_id: r for r in token_files.read_token_files(files).collect()}, 0
    for doc_id, text in texts.items():
        ids = np.array([*library(text), 0], "<u4").tobytes()
        assert (found[doc_id].start, bytes(found[doc_id].ids)) == (start, ids)
        start += len(ids) // 4


def test_blocks_with_exceptions_round_trip():
    ids = np.random.default_rng(1).integers(0, 60, 5000).astype(np.uint32)
    ids[::97] = 2**32 - 1
    data = list(token_files.encode_blocks(ids))
    starts = np.cumsum([0, *[len(b) for b in data[:-1]]])
    assert (token_files.decode_blocks(b"".join(data), starts)[:len(ids)] == ids).all()
    assert sum(map(len, data)) < len(ids) * 2


def test_packing_places_every_token_once(docs, texts, library):
    pieces = packing.pack(docs, tokenizer_path(), window=256).collect()
    by_document, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        by_document.setdefault(p.doc_id, []).append(bytes(p.ids))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    assert {k: b"".join(v) for k, v in by_document.items()} == {
        i: np.array([*library(t), 1], "<u4").tobytes() for i, t in texts.items()}
    for parts in by_sequence.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 256 and end & (end - 1) == 0


def test_mix_meets_every_target_to_the_word(docs, texts):
    plan = mixing.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, taken = {}, {}
    for r in plan:
        assert r["size"] == len(words(texts[r.doc_id])) and r.taken <= 2 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    targets = {r.source: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 0.5 and r.target <= 2 * sizes[s]
               for s, r in ((r.source, r) for r in plan))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counted = {}
    for r in mixed.collect():
        counted[r.source] = counted.get(r.source, 0) + len(words(r.text))
    assert counted == taken


def test_jaccard_groups_equal_comparing_all_documents(docs, texts):
    sets = {}
    for doc_id, text in texts.items():
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets[doc_id] = ({tuple(own[i:i + 5]) for i in range(len(own) - 4)} if len(own) > 4
                        else {tuple(own)} if own else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = jaccard.link_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_jaccard_fetches_only_sets_that_may_link(spark, monkeypatch):
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(d, passage + "".join(f" own{d}_{i}" for i in range(60))) for d in range(20)]
    rows.append((20, rows[3][1] + " end"))
    fetched, fetch = [], jaccard._elements

    def watched(docs, wanted):
        fetched.extend(r.doc_id for r in wanted.collect())
        return fetch(docs, wanted)

    monkeypatch.setattr(jaccard, "_elements", watched)
    found = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: d for d in range(20)} | {20: 3}
    assert sorted(fetched) == [3, 20]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert {(r.node, r.component) for r in component_ids(links).collect()} == {
        (i, 0) for i in range(301)}


def test_repeated_passages_equal_comparing_all_positions(docs, texts):
    first, expected = {}, {}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], doc_id) < doc_id:
                gone[i:i + 50] = b"\1" * 50
        expected[doc_id] = (sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    found = substrings.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == expected


def test_a_frequent_phrase_is_not_compared_in_one_task(spark, docs, monkeypatch):
    pick = random.Random(4)
    phrase = "the quick brown fox jumps over the lazy dog and runs on to the river"

    def noise() -> str:
        return "".join(pick.choices("abcdefghijklmnop", k=60))

    rows = [(i, f"{noise()}{phrase}{noise()}") for i in range(200)]
    merge_segments = substrings.earliest_passages

    def bounded(strings, firsts):
        assert len(strings) <= 100
        return merge_segments(strings, firsts)

    monkeypatch.setattr(substrings, "BUCKET_SEGMENTS", 50)
    monkeypatch.setattr(substrings, "earliest_passages", bounded)
    found = substrings.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 200
    texts, held = dict(rows), set()
    for row in sorted(found, key=lambda r: r.doc_id):
        text = texts[row.doc_id]
        passages = [text[i:i + 50] for i in range(len(text) - 49)]
        gone = {j for i, p in enumerate(passages) if p in held for j in range(i, i + 50)}
        assert row.kept.decode() == "".join(c for i, c in enumerate(text) if i not in gone)
        held.update(passages)


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((900, 16))
    points[5] = points[6]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 900, 20):
        scores = points @ points[query]
        scores[query] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        own = [r for r in found if r.query_id == query]
        assert sorted(r["rank"] for r in own) == list(range(1, 21))
        hits += len(best & {r.vec_id for r in own})
    assert hits >= 0.9 * 45 * 20
    assert all(r.vec_id < 900 and r.query_id < 900 for r in found)


def test_nearest_neighbours_are_the_true_ones_beside_a_long_vector(spark):
    rng = np.random.default_rng(8)
    points = rng.standard_normal((500, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[7] *= 10
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)],
                                  "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0")).collect()
    for query in range(0, 500, 20):
        scores = points @ points[query]
        scores[query] = -np.inf
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == query)
        assert [v for _, v in own] == np.argsort(-scores)[:20].tolist()


def test_boilerplate_is_matched_as_whole_words_in_four_languages(spark):
    # Made-up lines: prose first, then site furniture.
    prose = ["The catalog in the hall lists every book that the miller ever bought.",
             "The log in the river had been lying there since the long winter ended.",
             "Wir haben den ganzen Tag am Fluss gesessen und über das Wetter geredet."]
    furniture = ["Our web site uses cookies to make your visit as pleasant as it can be.",
                 "Diese Seite verwendet Cookies, damit Ihr Besuch so angenehm wie möglich ist.",
                 "Ce site utilise des cookies pour rendre votre visite aussi agréable que possible.",
                 "© 2020 El Molino del Río y sus dueños. Todos los derechos reservados."]
    docs = spark.createDataFrame([(1, "\n".join([*prose, *furniture]))], "doc_id long, text string")
    cleaned = quality.judge(docs).select("quality.cleaned").first()[0]
    assert cleaned.split("\n") == prose


def test_token_files_reach_s3_under_the_name_spark_uses():
    system, place = token_files.located("s3a://bucket/corpus/part.ids?region=us-east-1")
    assert (system.type_name, place) == ("s3", "bucket/corpus/part.ids")


def test_license_notices_are_found_and_named(spark):
    # Made-up documents around real licence notices.
    rows = [(1, "Some text here.\nReleased under the MIT License.\nMore of it."),
            (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, "The driver holds a licence under the old law."), (4, None),
            (5, licenses.PASSAGES["MIT"][0].replace(", ", ",\n"))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.line_no, r.license) for r in found.collect()} == {
        (1, 1, "MIT"), (2, 0, "GPL-3.0"), (5, 0, "MIT")}


@pytest.mark.parametrize("licence", [*licenses.PASSAGES])
def test_every_licence_passage_is_named_right(licence):
    matcher = licenses.LicenceMatcher(licenses.default_templates(), 0.8)
    for text in licenses.PASSAGES[licence]:
        text = f"Copyright 2020 by the owners of the mill.\n{text}\nWe met at the river."
        (_, near), = matcher.candidates([text.encode()])
        assert [found for _, found, _ in matcher.matches(text, near)] == [licence]


def test_short_and_similar_notices_are_named_right(spark):
    # Made-up lines around real licence names.
    lines = {"Licensed under the Apache License 2.0.": "Apache-2.0", "License: MIT": "MIT",
             "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
             "International License.": "CC-BY-NC-SA-4.0",
             "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
             "Released under the BSD 2-Clause License.": "BSD-2-Clause",
             "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1", "License: Apache-2.0": "Apache-2.0"}
    found = licenses.scan_licenses(spark.createDataFrame([*enumerate(lines)],
                                                         "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [*enumerate(lines.values())]


def test_license_notices_are_found_inside_other_text(spark):
    # Made-up documents around real licence notices.
    filler = "We met at the river and spoke of the work that lay before us all. " * 9
    gpl = ("# This program is free software; you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation; either version 2 of the License, or\n"
           "# (at your option) any later version.\n")
    rows = [(1, "Copyright 2020 Jane Doe. Licensed under the MIT License."),
            (2, f"{filler}\n{filler}This project is released under the MIT License. {filler}"),
            (3, f"import os\n{gpl}{filler}"),
            (4, f"{filler}\n\n" + (licenses.TEXTS / "GPL-3.0.txt").read_text() + filler),
            (5, "This work is licensed under the terms that the owner of the mill set."),
            (6, "Licensed under CC BY 4.0. Licensed under the MIT License."), (7, filler)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.line_no, r.license) for r in found.collect()) == [
        (1, 0, "MIT"), (2, 1, "MIT"), (3, 1, "GPL-2.0"), (4, 2, "GPL-3.0"), (6, 0, "CC-BY-4.0"),
        (6, 0, "MIT")]


def test_empty_tables_give_empty_results(spark, docs, workdir):
    empty = docs.where("doc_id < 0")
    path = tokenizer_path()
    for result in (quality.judge(empty), line_dedup.drop_repeated_lines(empty),
                   token_counts.with_token_counts(empty, path), mixing.plan_mix(empty),
                   mixing.mix(empty), packing.pack(empty, path), jaccard.link_documents(empty),
                   token_files.read_token_files(
                       token_files.write_token_files(empty, path, workdir)),
                   substrings.remove_repeated_passages(empty), licenses.scan_licenses(empty)):
        assert result.count() == 0
