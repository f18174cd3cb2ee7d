"""Byte-level BPE of whole texts with each distinct piece of text encoded once per worker.

A byte-level tokenizer always starts a new pre-token at a space before a visible character, so
the text between two such places encodes alike wherever it stands. The pieces of a text are
looked up in a table; only pieces not seen before are merged. The merging engine is the one of
tiktoken, loaded with the vocabulary of the tokenizers file: where merges are listed in the order
of their ids, both libraries give the same ids, and short strings merge many times faster.
"""

from __future__ import annotations

import json
import re
from array import array

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

#: Distinct pieces held by a worker before its table starts afresh; bounds memory only.
TABLE_SIZE = 1_200_000

#: How byte-level tokenizers divide texts into pre-tokens.
PRE_TOKEN_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                     r"|\s+(?!\S)|\s+")

_SPLIT = re.compile(r" (?=\S)")
_IRREGULAR = re.compile(r" (?:\s|$)")


def byte_vocabulary(kind: dict) -> dict[bytes, int]:
    """The vocabulary of a parsed byte-level tokenizer file, as the bytes that tokens stand for.

    Such files write each byte as one printable character: itself if it is printable in Latin-1,
    else the next free character from 256 on.
    """
    splitter = kind.get("pre_tokenizer") or {}
    if (splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True)
            or splitter.get("add_prefix_space") or kind.get("normalizer")):
        raise ValueError("expected a byte-level tokenizer without normalizer or prefix space")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = kind["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in kind["model"]["merges"]]
    ids = [vocabulary[left + right] for left, right in merges]
    if any(later <= earlier for earlier, later in zip(ids, ids[1:])):
        raise ValueError("expected the merges in the order of their ids")
    special = {x["content"] for x in kind.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i
            for token, i in vocabulary.items() if token not in special}


class PieceTable(dict):
    """Maps a piece of text, without the space before it, to what ``measure`` gives for it."""

    def __init__(self, measure) -> None:
        super().__init__()
        self._measure = measure

    def __missing__(self, piece: str):
        found = self[piece] = self._measure(" " + piece)
        return found

    def look_up(self, text: str) -> list:
        """What is found for the pieces of ``text``: it is cut before every space that a visible
        character follows."""
        if len(self) > TABLE_SIZE:
            self.clear()
        if _IRREGULAR.search(text):
            first, *rest = _SPLIT.split(text)
        elif " " in text:
            first, _, others = text.partition(" ")
            rest = others.split(" ")
        else:
            first, rest = text, []
        head = [self._measure(first)] if first else []
        return head + list(map(self.__getitem__, rest))


class TextEncoder:
    """Encodes texts as the tokenizers library does with a byte-level tokenizer file, without
    begin, end or other added special tokens; special strings inside texts become their ids.

    Sent by ``broadcast_once``, it keeps its table of known pieces from task to task.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._table: PieceTable | None = None

    def __getstate__(self) -> str:
        return self._definition

    def __setstate__(self, definition: str) -> None:
        self._definition = definition
        self._table = None

    def _open(self) -> None:
        import tiktoken

        kind = json.loads(self._definition)
        specials = {x["content"]: x["id"] for x in kind.get("added_tokens", [])}
        engine = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN_PATTERN,
                                   mergeable_ranks=byte_vocabulary(kind),
                                   special_tokens=specials)
        self._specials = list(specials)
        self._whole = lambda text: array("I", engine.encode(
            text, allowed_special="all")).tobytes()
        self._merged = engine.encode_ordinary
        self._table = PieceTable(
            lambda piece: array("I", engine.encode_ordinary(piece)).tobytes())

    def merged(self, text: str) -> list[int]:
        """The ids of a text without special strings, merged without the table."""
        if self._table is None:
            self._open()
        return self._merged(text)

    def has_special(self, text: str) -> bool:
        """Whether a special string stands inside ``text``."""
        if self._table is None:
            self._open()
        return any(special in text for special in self._specials)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; null is empty."""
        if not text:
            return b""
        if self.has_special(text):
            return self._whole(text)
        return b"".join(self._table.look_up(text))


def broadcast_once(spark: SparkSession, thing) -> Broadcast:
    """``thing`` sent to all workers, each of which unpacks it once and keeps it between tasks."""
    return spark.sparkContext.broadcast({"packed": cloudpickle.dumps(thing)})


def unpacked(sent: Broadcast):
    """The object behind ``broadcast_once``, inside a task."""
    held = sent.value
    if "object" not in held:
        held["object"] = cloudpickle.loads(held["packed"])
    return held["object"]


def read_encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of a tokenizer file; only the caller needs access to the file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return TextEncoder(file.read())
