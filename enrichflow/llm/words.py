"""Words: column expressions that count them, and vectorised hashing of them inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and the ASCII controls 9 to 13 separate words.
SEPARATORS = " \t\n\x0b\x0c\r"
SEPARATOR_PATTERN = "[ \\t-\\r]+"
WORD_PATTERN = "[^ \\t-\\r]+"

#: Bytes of text hashed at once; bounds the memory of a task whatever the batch holds.
CHUNK_BYTES = 1 << 21


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_PATTERN), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(words_of(text)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, with the separators between words kept."""
    spaced = F.regexp_extract_all(text, F.lit("[ \\t-\\r]*" + WORD_PATTERN), F.lit(0))
    return F.array_join(F.slice(spaced, F.lit(1), n.cast("int")), "")


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class ByteHasher:
    """Hashes of substrings of a byte buffer from prefix sums of a polynomial modulo 2**64."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self._grow(1 << 16)
        seeds = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
        self._codes = mix64(seeds)

    def _grow(self, size: int) -> None:
        self._powers = self._geometric(self.BASE, size + 1)
        self._inverse = self._geometric(pow(self.BASE, -1, 1 << 64), size + 1)

    @staticmethod
    def _geometric(ratio: int, n: int) -> np.ndarray:
        factors = np.full(n, ratio, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for each pair of ``starts`` and ``ends``."""
        if len(data) >= len(self._powers):
            self._grow(len(data))
        sums = np.empty(len(data) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(self._codes[data] * self._powers[:len(data)], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * self._inverse[starts]
                     + (ends - starts).astype(np.uint64))


SEPARATES = np.zeros(256, dtype=bool)
SEPARATES[[ord(c) for c in SEPARATORS]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEPARATOR = re.compile(rb"[ \t-\r]")


def parts(text: bytes, limit: int) -> Iterator[bytes]:
    """``text`` cut after the first separator past every ``limit`` bytes, so no word is split."""
    at = 0
    while at < len(text):
        found = _SEPARATOR.search(text, at + limit)
        end = found.end() if found else len(text)
        yield text[at:end]
        at = end


def groups(texts: Sequence[bytes], limit: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """The parts of all texts, gathered up to about ``limit`` bytes, with their texts' indexes."""
    rows: list[int] = []
    group: list[bytes] = []
    held = 0
    for row, text in enumerate(texts):
        for part in parts(text, limit):
            if held + len(part) > limit and group:
                yield rows, group
                rows, group, held = [], [], 0
            rows.append(row)
            group.append(part)
            held += len(part) + 1
    if group:
        yield rows, group


def word_hashes(texts: Sequence[bytes], hasher: ByteHasher,
                separates: np.ndarray = SEPARATES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, with A to Z in lower case, and how many of them
    each text has. ``separates`` tells which of the 256 bytes stand between words; it must hold
    at least those of ``SEPARATES``."""
    counts = np.zeros(len(texts), dtype=np.int64)
    found: list[np.ndarray] = []
    for rows, group in groups(texts, CHUNK_BYTES):
        joined = np.frombuffer(b" ".join(group), dtype=np.uint8)
        gaps = separates[joined]
        edges = np.flatnonzero(np.diff(gaps, prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        found.append(hasher.spans(_LOWER[joined], starts, ends))
        limits = np.cumsum([len(g) + 1 for g in group])
        per_piece = np.diff(np.searchsorted(starts, limits), prepend=0)
        np.add.at(counts, rows, per_piece)
    return (np.concatenate(found) if found else np.empty(0, np.uint64)), counts
