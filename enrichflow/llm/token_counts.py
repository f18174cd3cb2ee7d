"""Token counts that look whole tokens up instead of merging them.

Most pre-tokens of ordinary text are vocabulary strings that encode alone as one token. Which
strings do so is proven once, by encoding the whole vocabulary; a pre-token among them counts as
one, and only the others are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.tokens import (PRE_TOKEN_PATTERN, PieceTable, TextEncoder, broadcast_once,
                                   byte_vocabulary, unpacked)


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer encodes alone as exactly one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = []
    for token in byte_vocabulary(json.loads(definition)):
        try:
            texts.append(token.decode())
        except UnicodeDecodeError:  # part of a character: never a pre-token by itself
            continue
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(text for text, found in zip(texts, encoded) if len(found.ids) == 1)


class TokenCounter:
    """Counts tokens as the tokenizers library gives them for a byte-level tokenizer file."""

    def __init__(self, definition: str) -> None:
        self._encoder = TextEncoder(definition)
        self._whole = whole_tokens(definition)
        self._table: PieceTable | None = None

    def _open(self) -> None:
        import regex

        split = regex.compile(PRE_TOKEN_PATTERN).findall
        merged = self._encoder.merged
        whole = self._whole

        def count(piece: str) -> int:
            if piece in whole:
                return 1
            return sum(1 if token in whole else len(merged(token)) for token in split(piece))

        self._table = PieceTable(count)

    def count(self, text: str | None) -> int:
        """Number of tokens of ``text``; 0 for null."""
        if not text:
            return 0
        if self._encoder.has_special(text):
            return len(self._encoder.encode(text)) // 4
        if self._table is None:
            self._open()
        return sum(self._table.look_up(text))


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: Column | None = None,
                      into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` (the column ``text`` unless given).

    Null and empty texts have 0 tokens. Rows are counted alone, so repeated rows count alike and
    an empty table stays empty; a column named like ``into`` is replaced, others pass through.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = broadcast_once(docs.sparkSession, TokenCounter(file.read()))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = unpacked(sent)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return docs.withColumn(into, tokens(F.col("text") if text is None else text))
