"""Finding licence notices by sliding windows of words over the text.

Texts and templates are lower-cased, rid of punctuation and cut into words; the likeness of a window
and a template is the Dice coefficient of their sets of word pairs. Windows of about a template's size
start at every word pair that the template holds, wherever lines end. Most texts share too few pairs
with any template to hold a notice and are not looked at closer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.words import SEPARATES, ByteHasher, mix64, word_hashes

#: Elements that Creative Commons licences combine, by their abbreviation.
_CC_ELEMENTS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
_CC_LICENCES = {f"CC-{kind}-4.0": (f"CC {kind} 4.0",
                                   "-".join(_CC_ELEMENTS[part] for part in kind.split("-")))
                for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")}
#: Licences by SPDX identifier, with the names that notices use.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons CC0 1.0 Universal"),
} | {licence: (short, f"Creative Commons {elements} 4.0 International License")
     for licence, (short, elements) in _CC_LICENCES.items()}
#: How notices refer to a licence by name. Longer openings would match without any name.
STATEMENTS = ("Licensed under the {}", "Licensed under {}", "Released under the {}")
#: How source files and package descriptions refer to a licence by identifier.
TAGS = ("License-Identifier: {}", "License: {}")

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
        "or (at your option) any later version.")
_GNU_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms "
             "of the GNU {} version {} as published by the Free Software Foundation.")
_CREATIVE_COMMONS = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms "
    "and conditions of this Creative Commons {} 4.0 International Public License (\"Public "
    "License\"). To the extent this Public License may be interpreted as a contract, You are granted "
    "the Licensed Rights in consideration of Your acceptance of these terms and conditions")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the "
        "Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.")
_BSD = ("Redistribution and use in source and binary forms, with or without "
        "modification, are permitted provided that the following conditions are met:")
_BSD_TWO = """
        1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution."""
_BSD_THIRD = """
        3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission."""
_BSD_DISCLAIMER = """
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
        IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
        CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
        THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
        OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE."""
#: Notices that licences ask for, passages that open their texts, and short texts in full.
PASSAGES = {
    "MIT": (_MIT, _MIT + """
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    "ISC": (_ISC, _ISC + """
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
        AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
        OF THIS SOFTWARE."""),
    "BSD-2-Clause": (_BSD + _BSD_TWO, _BSD + _BSD_TWO + _BSD_DISCLAIMER),
    "BSD-3-Clause": (_BSD, _BSD + _BSD_TWO + _BSD_THIRD,
                     _BSD + _BSD_TWO + _BSD_THIRD + _BSD_DISCLAIMER),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License.",),
    "GPL-2.0": (_GNU.format("General Public License", 2),
                _GNU_ONLY.format("General Public License", 2)),
    "GPL-3.0": (_GNU.format("General Public License", 3),
                _GNU_ONLY.format("General Public License", 3)),
    "AGPL-3.0": (_GNU.format("Affero General Public License", 3),
                 _GNU_ONLY.format("Affero General Public License", 3)),
    "LGPL-2.1": (_GNU.format("Lesser General Public License", 2.1),
                 _GNU_ONLY.format("Lesser General Public License", 2.1)),
    "LGPL-3.0": (_GNU.format("Lesser General Public License", 3),
                 _GNU_ONLY.format("Lesser General Public License", 3)),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                "If a copy of the MPL was not distributed with this file, You can obtain one at "
                "http://mozilla.org/MPL/2.0/.",),
} | {licence: (_CREATIVE_COMMONS.format(elements),) for licence, (_, elements) in _CC_LICENCES.items()}
#: Long texts in full, named by licence.
TEXTS = Path(__file__).with_name("license_texts")
#: Window sizes tried per template. Only templates of over 75 words have more that could match; the
#: steps between theirs are below 2 % of their size.
SIZES = 64

_WORD = re.compile(r"[a-z0-9\x80-\U0010ffff]+")
#: ASCII letters, digits and all bytes of other characters form words; the rest separates them.
_BETWEEN_WORDS = SEPARATES | np.array(
    [b < 128 and not chr(b).isalnum() for b in range(256)])


def default_templates() -> list[tuple[str, str]]:
    """Pairs of licence and template text."""
    named = [(licence, statement.format(name)) for licence, names in NAMES.items()
             for name in names for statement in STATEMENTS]
    tagged = [(licence, tag.format(licence)) for licence in NAMES for tag in TAGS]
    passages = [(licence, text) for licence, texts in PASSAGES.items() for text in texts]
    full = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return named + tagged + passages + full


def word_pairs(text: str) -> tuple[list[tuple[str, str]], list[int]]:
    """Neighbouring words of the normalised text in order, and where each pair starts."""
    found = [*_WORD.finditer(re.sub("[A-Z]+", lambda m: m[0].lower(), text))]
    words = [m[0] for m in found]
    return [*zip(words, words[1:])], [m.start() for m in found[:-1]]


class LicenceMatcher:
    """Compares windows of texts with templates; of windows that overlap the best one wins."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float) -> None:
        self._threshold = threshold
        self._licences = [licence for licence, _ in templates]
        pairs = [word_pairs(text)[0] for _, text in templates]
        self._numbers = {pair: i for i, pair in enumerate(dict.fromkeys(sum(pairs, [])))}
        #: Which pairs each template holds; the last column stands for all other pairs.
        self._holds = np.zeros((len(templates), len(self._numbers) + 1), dtype=bool)
        for holds, own in zip(self._holds, pairs):
            holds[[self._numbers[pair] for pair in own]] = True
        self._counts = self._holds.sum(axis=1)
        # |A & B| >= t / (2 - t) * |B| wherever the coefficient reaches t.
        share = threshold / (2 - threshold)
        self._least = np.maximum(self._counts * share - 1e-9, 1)
        self._sizes = []
        for least, own in zip(self._least, pairs):
            low, high = int(np.ceil(least)), max(int(np.ceil(least)), int(len(own) / share + 1e-9))
            self._sizes.append(np.unique(np.linspace(
                low, high, min(SIZES, high - low + 1)).round().astype(np.int64)).tolist())
        self._hasher = ByteHasher()
        hashes, owner = self._pair_hashes([text.encode() for _, text in templates])
        held = np.unique(np.rec.fromarrays([hashes, owner]))
        self._known, self._first, self._spread = np.unique(
            held.f0, return_index=True, return_counts=True)
        self._holders = held.f1

    def _pair_hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of neighbouring words of all texts, and the text of each."""
        hashes, counts = word_hashes(texts, self._hasher, _BETWEEN_WORDS)
        owner = np.repeat(np.arange(len(texts)), counts)
        inside = owner[1:] == owner[:-1]
        return (mix64(hashes[:-1] * np.uint64(3) + hashes[1:])[inside], owner[1:][inside])

    def candidates(self, texts: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Indexes of texts, each with the templates of which it holds enough word pairs."""
        pairs, owner = self._pair_hashes(texts)
        place = np.minimum(np.searchsorted(self._known, pairs), len(self._known) - 1)
        hits = self._known[place] == pairs
        text, pair = np.divmod(np.unique(owner[hits] * len(self._known) + place[hits]),
                               len(self._known))
        spread = self._spread[pair]
        shift = np.repeat(self._first[pair] - np.cumsum(spread) + spread, spread)
        template = self._holders[shift + np.arange(len(shift))]
        shared = np.bincount(np.repeat(text, spread) * len(self._least) + template,
                             minlength=len(texts) * len(self._least)).reshape(len(texts), -1)
        enough = shared >= self._least
        for i in np.flatnonzero(enough.any(axis=1)).tolist():
            yield i, np.flatnonzero(enough[i]).tolist()

    def matches(self, text: str, templates: list[int]) -> list[tuple[int, str, float]]:
        """Line number, licence and likeness of the notices like one of ``templates``."""
        pairs, starts = word_pairs(text)
        numbers = np.array([self._numbers.get(pair, -1) for pair in pairs])
        latest: dict[tuple[str, str], int] = {}
        before = np.empty(len(pairs), dtype=np.int64)
        for i, pair in enumerate(pairs):
            before[i] = latest.get(pair, -1)
            latest[pair] = i
        windows = [window for template in templates
                   for window in self._windows(template, numbers, before)]
        chosen: list[tuple] = []
        for window in sorted(windows, reverse=True):
            if all(window[3] <= start or end <= window[2] for _, _, start, end, _ in chosen):
                chosen.append(window)
        return [(text.count("\n", 0, starts[start]), licence, likeness)
                for _, licence, start, _, likeness in sorted(chosen, key=lambda w: w[2])]

    def _windows(self, template: int, numbers: np.ndarray,
                 before: np.ndarray) -> Iterator[tuple[float, str, int, int, float]]:
        """Weight, licence, start, end and likeness of windows that match the template.

        ``before`` has the place where each pair last stood. A pair counts in a window if that
        place is outside. The weight is the number of shared pairs times the likeness.
        """
        places = np.arange(len(numbers))
        hit = self._holds[template][numbers]
        at = np.flatnonzero(hit)
        best, weight, size = np.zeros(len(at)), np.zeros(len(at)), np.zeros(len(at), np.int64)
        for width in self._sizes[template]:
            since = np.maximum(before, places - width) + 1
            distinct = np.cumsum(np.bincount(since, minlength=len(numbers)))[at] - at
            shared = (np.cumsum(np.bincount(since[hit], minlength=len(numbers)))[at]
                      - np.arange(len(at)))
            likeness = 2 * shared / (distinct + self._counts[template])
            better = likeness > best
            best[better], size[better] = likeness[better], width
            weight[better] = (shared * likeness)[better]
        for i in np.flatnonzero(best >= self._threshold).tolist():
            yield (float(weight[i]), self._licences[template], int(at[i]), int(at[i] + size[i]),
                   float(best[i]))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``line_no`` (from 0), ``license``, ``likeness``.

    A notice may stand anywhere in the text; ``line_no`` is the line it starts on. Documents without
    one, null and empty texts give no rows; repeated rows each give theirs; of templates that match
    equally well the last licence by name is given. Other columns are not read.
    """
    used = templates or default_templates()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(used, threshold)
        for batch in batches:
            texts = batch[1].cast(pa.binary()).to_pylist()
            rows = [(batch[0][i].as_py(), *match)
                    for i, near in matcher.candidates([t or b"" for t in texts])
                    for match in matcher.matches(texts[i].decode(), near)]
            columns = [*zip(*rows)] or [()] * 4
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "line_no", "license", "likeness"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, line_no int, license string, likeness double")
