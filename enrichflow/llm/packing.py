"""Packing documents into fixed windows beside documents that share their vocabulary.

Each task indexes a shard of its documents by token (BM25 weights). A document opens a window; the
index ranks the shard's unused documents for it, and they fill the window best first. The last
one is cut where the window is full and its remainder opens the next window, so no window has a
gap. What remains when a task has no documents left goes into windows of 1024, 512, ... tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.tokens import broadcast_once, read_encoder, unpacked

#: Documents, and bytes of text beyond which a shard takes no more; bound a task's memory.
SHARD_DOCUMENTS = 512
SHARD_BYTES = 4 << 20
#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


class ShardIndex:
    """An inverted index from tokens to the documents of a shard, with BM25 weights.

    Tokens of more than half of the documents have no weight in BM25 and are left out.
    """

    def __init__(self, documents: list[np.ndarray]) -> None:
        n = len(documents)
        counted = [np.unique(ids, return_counts=True) for ids in documents]
        sizes = np.array([len(terms) for terms, _ in counted])
        terms = np.concatenate([terms for terms, _ in counted]).astype(np.int64)
        counts = np.concatenate([counts for _, counts in counted]).astype(np.float64)
        owner = np.repeat(np.arange(n), sizes)
        order = np.argsort(terms, kind="stable")
        _, first, spread = np.unique(terms[order], return_index=True, return_counts=True)
        useful = (spread > 1) & (2 * spread <= n)
        rarity = np.where(useful, np.log1p((n - spread + 0.5) / (spread + 0.5)), 0.0)
        lengths = np.array([len(ids) for ids in documents], dtype=np.float64)
        shape = K1 * (1 - B + B * lengths / lengths.mean())
        self._docs = owner[order]
        held = counts[order]
        self._weights = (np.repeat(rarity, spread) * held * (K1 + 1)
                         / (held + shape[self._docs]))
        number = np.empty(len(terms), dtype=np.int64)
        number[order] = np.repeat(np.arange(len(spread)), spread)
        ends = np.cumsum(sizes)
        self._terms = [t[useful[t]] for t in np.split(number, ends[:-1])]
        self._first, self._spread, self._n = first, spread, n

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document of the shard for the tokens of document ``seed``."""
        terms = self._terms[seed]
        if not len(terms):
            return np.zeros(self._n)
        spread = self._spread[terms]
        shift = np.repeat(self._first[terms] - np.cumsum(spread) + spread, spread)
        places = shift + np.arange(len(shift))
        return np.bincount(self._docs[places], self._weights[places], self._n)


class Packer:
    """Fills windows with pieces of documents; keeps an unfinished document between shards."""

    def __init__(self, window: int, task: int) -> None:
        self._window = window
        self._next = task << 36
        self._open: list[tuple] = []
        self._used = 0

    def _put(self, document: tuple, start: int, room: int) -> int:
        """Add up to ``room`` tokens of ``document`` from ``start``; where the next piece starts."""
        doc_id, ids = document
        end = min(len(ids), start + room)
        self._open.append((doc_id, start, len(ids), self._next, self._used,
                           ids[start:end].tobytes()))
        self._used += end - start
        return end

    def pack(self, documents: list[tuple]) -> Iterator[tuple]:
        """Pieces of all full windows that ``documents`` give."""
        index = ShardIndex([ids for _, ids in documents])
        unused = np.ones(len(documents), dtype=bool)
        for seed in range(len(documents)):
            if not unused[seed]:
                continue
            current, ranking = seed, None
            while current is not None:
                unused[current] = False
                start = 0
                while start < len(documents[current][1]):
                    start = self._put(documents[current], start, self._window - self._used)
                    if self._used == self._window:
                        yield from self._close()
                        ranking = None
                if not self._used or not unused.any():
                    break
                if ranking is None:
                    scores = index.scores(current)
                    ranking = iter(np.argsort(-scores, kind="stable").tolist())
                current = next((d for d in ranking if unused[d]), None)

    def _close(self) -> Iterator[tuple]:
        yield from self._open
        self._open, self._used = [], 0
        self._next += 1

    def finish(self) -> Iterator[tuple]:
        """The pieces left, in windows whose sizes are powers of two, largest first."""
        left, size = self._open, 1 << self._used.bit_length()
        total, self._open, self._used = self._used, [], 0
        for doc_id, start, n, _, _, data in left:
            at = 0
            while at < len(data):
                if not self._used:
                    size = 1 << (total.bit_length() - 1)
                part = data[at:at + 4 * (size - self._used)]
                self._open.append((doc_id, start + at // 4, n, self._next, self._used, part))
                at += len(part)
                self._used += len(part) // 4
                if self._used == size:
                    total -= size
                    yield from self._close()


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Every token of every document, in exactly one place of one sequence.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``doc_tokens`` (all tokens of the document, with its ``end_id``), ``sequence_id``, ``offset``
    in the sequence, and ``ids`` (binary, unsigned 32-bit little-endian). Sequences hold ``window``
    tokens or a smaller power of two. A null or empty text is its end id alone; repeated rows are
    packed each for itself; an empty table gives no pieces; other columns are not read.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    sent = broadcast_once(docs.sparkSession, read_encoder(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unpacked(sent)
        packer = Packer(window, TaskContext.get().partitionId())
        shard: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                data = encoder.encode(text.as_py()) + end
                shard.append((doc_id, np.frombuffer(data, "<u4")))
                held += len(data)
                if len(shard) == SHARD_DOCUMENTS or held > SHARD_BYTES:
                    yield _pieces(packer.pack(shard))
                    shard, held = [], 0
        if shard:
            yield _pieces(packer.pack(shard))
        yield _pieces(packer.finish())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _pieces(rows: Iterator[tuple]) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * 6
    types = [pa.int64()] * 5 + [pa.binary()]
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
