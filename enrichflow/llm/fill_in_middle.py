"""Fill-in-the-middle samples: a document cut in three, with its middle moved to the end.

The places to cut come from a hash of the document's id, so every run cuts alike. A text is cut between
units: characters by default, or any unit a pattern describes, such as lines. One match of the repeated
unit keeps the end of every repetition, which gives the number of units and both places at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Units that cover every text. Words and lines keep the white space beside them.
CHARACTER = "."
GRAPHEME = r"\X"
WORD = r"\s*+\S++|\s++"
LINE = r"[^\n]*+\n|[^\n]++"

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: Characters matched at once. A match holds about 160 bytes for each, so longer texts take several.
SLICE = 1 << 18


def unit_ends(text: str, unit: str = CHARACTER, size: int = SLICE) -> np.ndarray | None:
    """Where each unit of ``text`` ends; null if units do not cover the text."""
    import regex

    units = regex.compile(f"({unit})*", regex.DOTALL)
    found: list[np.ndarray] = []
    start, length = 0, size
    while start < len(text):
        stop = min(start + length, len(text))
        match = units.fullmatch(text, start, stop)
        ends = np.array(match.ends(1) if match else [], dtype=np.int64)
        if stop < len(text):  # the slice may have cut its last unit
            ends = ends[:-1]
            if not len(ends):
                length *= 2
                continue
        elif not len(ends):
            return None
        found.append(ends)
        start, length = int(ends[-1]), size
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _cutter(unit: str):
    @F.pandas_udf("n long, first long, second long")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, other in batches:
            rows = []
            for text, a, b in zip(texts, one, other):
                ends = unit_ends(text, unit)
                if ends is None:
                    rows.append((None, None, None))
                    continue
                n = len(ends)
                first, second = sorted((int(a) % (n + 1), int(b) % (n + 1)))
                rows.append((n, *(int(ends[k - 1]) if k else 0 for k in (first, second))))
            yield pd.DataFrame(rows, columns=["n", "first", "second"], dtype="Int64")
    return cuts


def _check(markers: tuple[str, str, str]) -> None:
    """Markers must be found again in any output, so none may begin as another, or itself, ends."""
    overlap = any(a.endswith(b[:k]) for a in markers for b in markers
                  for k in range(1, len(b) + (a != b)))
    if overlap or "" in markers or len(set(markers)) < 3:
        raise ValueError(f"the markers {markers} can be confused")


def with_middle_last(docs: DataFrame, key: str = "doc_id", unit: str = CHARACTER,
                     plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1,
                     markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> DataFrame:
    """``docs`` with the sample made of each ``text``, and how it was made.

    New columns: ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. Of all
    documents, ``plain_percent`` stay as they are (form ``plain``); of the others,
    ``suffix_first_percent`` put the suffix before the prefix (``spm``, else ``psm``). Texts that are
    null, empty or hold a marker stay plain, and so do those that the unit does not cover, whose ``n``
    is null. The key alone decides, so rows with equal keys are cut by the same numbers, and null keys
    count as empty ones. Columns with the new names are replaced; an empty table stays empty.
    """
    _check(markers)
    prefix_mark, suffix_mark, middle_mark = map(F.lit, markers)
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = docs.withColumn("__cut", _cutter(unit)(text, h[0], h[1]))
    first, second = F.col("__cut.first").cast("int"), F.col("__cut.second").cast("int")
    stays = ((text == "") | (h[2] % 100 >= 100 - plain_percent) | F.col("__cut.n").isNull())
    for mark in (prefix_mark, suffix_mark, middle_mark):
        stays = stays | F.contains(text, mark)
    form = (F.when(stays, PLAIN).when(h[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
            .otherwise(PREFIX_FIRST))
    prefix = F.substring(text, F.lit(1), first)
    middle = F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    output = (F.when(F.col("__form") == PLAIN, text)
              .when(F.col("__form") == PREFIX_FIRST,
                    F.concat(prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))
              .otherwise(F.concat(suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)))
    moved = F.col("__form") != PLAIN
    made = {"n": F.col("__cut.n"), "form": F.col("__form"), "prefix_chars": F.when(moved, first),
            "middle_chars": F.when(moved, second - first), "output": output}
    kept = [F.col(c) for c in docs.columns if c not in made]
    return cut.withColumn("__form", form).select(*kept, *[
        (c.cast("long") if name.endswith("chars") else c).alias(name) for name, c in made.items()])


def restored(output: Column, form: Column,
             markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that ``output`` was made of."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    return (F.when(form == PLAIN, output)
            .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
