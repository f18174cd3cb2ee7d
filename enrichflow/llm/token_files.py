"""Token ids in compact binary files: patched frame-of-reference blocks.

A file holds the documents of one range of ids, in order. Its token ids are cut into blocks of
1024. Each block stores its minimum and, for every id, the difference to it in as many bits as
nine in ten of the differences need; the few larger ones stand in a list of exceptions. An index
of the blocks' first bytes and a table of the documents' ids and lengths close the file, so a
reader can start anywhere.

Layout, little-endian: the blocks; then the block index, document ids and document lengths as
64-bit integers; then a footer of five 64-bit integers: number of blocks, documents and token
ids, position of the index, and a mark. A block is its minimum (uint32), width (uint16), number
of exceptions (uint16), packed differences, exception places (uint16) and values (uint32).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichflow.llm.tokens import broadcast_once, read_encoder, unpacked

BLOCK = 1024
#: Ranks of a block's differences that must fit the packed width.
FITTING = BLOCK * 9 // 10
_LANES = 32
_MARK = 0x31524F4650
#: Blocks encoded or decoded at once; bounds memory.
_BATCH = 512


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, in ``width`` words per lane of 32 values."""
    rows = values.reshape(len(values), _LANES, -1)
    packed = np.zeros((len(values), width, rows.shape[2]), dtype=np.uint32)
    for i in range(_LANES if width else 0):
        word, shift = divmod(i * width, 32)
        packed[:, word] |= rows[:, i] << np.uint32(shift)
        if shift + width > 32:
            packed[:, word + 1] |= rows[:, i] >> np.uint32(32 - shift)
    return packed.reshape(len(values), -1)


def unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    """What ``pack_bits`` packed."""
    values = np.zeros((len(packed), _LANES, BLOCK // _LANES), dtype=np.uint32)
    if width:
        words = packed.reshape(len(packed), width, -1)
        mask = np.uint32((1 << width) - 1)
        for i in range(_LANES):
            word, shift = divmod(i * width, 32)
            part = words[:, word] >> np.uint32(shift)
            if shift + width > 32:
                part = part | words[:, word + 1] << np.uint32(32 - shift)
            values[:, i] = part & mask
    return values.reshape(len(packed), -1)


def encode_blocks(ids: np.ndarray) -> Iterator[bytes]:
    """The blocks of ``ids``, whose last block is filled up with its last id."""
    if short := -len(ids) % BLOCK:
        ids = np.concatenate([ids, np.full(short, ids[-1], dtype=np.uint32)])
    for at in range(0, len(ids), BLOCK * _BATCH):
        blocks = ids[at:at + BLOCK * _BATCH].reshape(-1, BLOCK)
        lows = blocks.min(axis=1)
        rest = blocks - lows[:, None]
        fitting = np.partition(rest, FITTING, axis=1)[:, FITTING]
        widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
        limits = ((np.int64(1) << widths) - 1).astype(np.uint32)
        over = rest > limits[:, None]
        packed = {int(w): iter(pack_bits((rest & limits[:, None])[widths == w], int(w)))
                  for w in np.unique(widths)}
        for low, width, block, large in zip(lows, widths, rest, over):
            places = np.flatnonzero(large)
            yield b"".join([low.astype("<u4").tobytes(),
                            np.array([width, len(places)], "<u2").tobytes(),
                            next(packed[int(width)]).astype("<u4").tobytes(),
                            places.astype("<u2").tobytes(),
                            block[places].astype("<u4").tobytes()])


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts`` in ``data``."""
    heads = np.array([(int.from_bytes(data[s:s + 4], "little"), data[s + 4],
                       int.from_bytes(data[s + 6:s + 8], "little")) for s in starts.tolist()],
                     dtype=np.int64).reshape(-1, 3)
    out = np.empty((len(starts), BLOCK), dtype=np.uint32)
    for width in np.unique(heads[:, 1]).tolist():
        rows = np.flatnonzero(heads[:, 1] == width)
        size = width * BLOCK // 8
        words = b"".join([data[s + 8:s + 8 + size] for s in starts[rows].tolist()])
        packed = np.frombuffer(words, "<u4").reshape(len(rows), -1)
        out[rows] = unpack_bits(packed, width)
    for row in np.flatnonzero(heads[:, 2]).tolist():
        n, at = int(heads[row, 2]), int(starts[row]) + 8 + int(heads[row, 1]) * BLOCK // 8
        places = np.frombuffer(data, "<u2", n, at)
        out[row, places] = np.frombuffer(data, "<u4", n, at + 2 * n)
    out += heads[:, :1].astype(np.uint32)
    return out.reshape(-1)


def located(path: str) -> tuple:
    """The Arrow file system that holds ``path``, and the path within it.

    Spark names S3 by ``s3a``, which Arrow knows as ``s3``. Arrow finds its own credentials there: those
    of the environment or the machine, not those of Spark's settings.
    """
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


class TokenFileWriter:
    """Writes documents' ids, in the order given, to one file of any store Arrow can reach."""

    def __init__(self, path: str) -> None:
        system, place = located(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        self._file = system.open_output_stream(place)
        self._pending: list[np.ndarray] = []
        self._held = 0
        self._at = 0
        self._starts: list[int] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids))
        self._pending.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK * _BATCH:
            held = np.concatenate(self._pending)
            whole = len(held) // BLOCK * BLOCK
            self._write(held[:whole])
            self._pending, self._held = [held[whole:]], len(held) - whole

    def _write(self, ids: np.ndarray) -> None:
        for block in encode_blocks(ids):
            self._starts.append(self._at)
            self._file.write(block)
            self._at += len(block)

    def close(self) -> None:
        if self._held:
            self._write(np.concatenate(self._pending))
        index = [self._starts, self.doc_ids, self.lengths,
                 [len(self._starts), len(self.doc_ids), sum(self.lengths), self._at, _MARK]]
        self._file.write(b"".join(np.array(part, "<i8").tobytes() for part in index))
        self._file.close()


#: Stands for a null document id in a file.
_NO_ID = -(1 << 63)


def read_token_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Ids of the documents of a file and their token ids, block batch by block batch."""
    system, place = located(path)
    with system.open_input_file(place) as file:
        size = file.size()
        footer = np.frombuffer(file.read_at(40, size - 40), "<i8").tolist()
        n_blocks, n_docs, _, index_at, mark = footer
        if mark != _MARK:
            raise ValueError(f"not a token file: {path}")
        index = np.frombuffer(file.read_at(size - 40 - index_at, index_at), "<i8")
        starts = index[:n_blocks]
        edges = np.append(starts, index_at)
        doc_ids = index[n_blocks:n_blocks + n_docs].tolist()
        lengths = index[n_blocks + n_docs:].tolist()
        held, next_block = np.empty(0, np.uint32), 0
        for doc_id, length in zip(doc_ids, lengths):
            parts, have = [held], len(held)
            while have < length:
                last = min(next_block + _BATCH, n_blocks)
                first_byte = int(edges[next_block])
                data = file.read_at(int(edges[last]) - first_byte, first_byte)
                parts.append(decode_blocks(data, starts[next_block:last] - first_byte))
                have += len(parts[-1])
                next_block = last
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield None if doc_id == _NO_ID else doc_id, held[:length]
            held = held[length:]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str,
                      end_id: int = 0) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write files in ascending ``doc_id`` order.

    ``folder`` must be reachable from all executors. Returns one row per file: ``path``,
    ``first_id`` (least document id), ``n_documents`` and ``n_tokens``. A null or empty text is
    its end id alone; null ids come first; rows that share an id are ordered by their text. An
    empty table writes no file. A task that runs again writes a new file, and only the files of
    the rows returned count; the rows are kept beside the files, so nothing is written twice.
    """
    spark = docs.sparkSession
    sent = broadcast_once(spark, read_encoder(tokenizer_path))
    end = np.array([end_id], dtype=np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = unpacked(sent), None, f"{folder}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                writer = writer or TokenFileWriter(path)
                ids = np.frombuffer(encoder.encode(text.as_py()), np.uint32)
                writer.add(doc_id, np.concatenate([ids, end]))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "path": [path], "first_id": [writer.doc_ids[0]],
                "n_documents": [len(writer.doc_ids)], "n_tokens": [sum(writer.lengths)]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    files = ordered.mapInArrow(
        write, "path string, first_id long, n_documents long, n_tokens long")
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the files: ``doc_id``, ``start`` (token ids of all documents before it)
    and ``ids`` (binary, unsigned 32-bit little-endian)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                rows: list[tuple] = []
                held = 0
                for doc_id, ids in read_token_file(path):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    held += len(ids)
                    if held >= BLOCK * _BATCH:
                        yield _documents(rows)
                        rows, held = [], 0
                yield _documents(rows)

    # One row per file, so the running sum is short whatever the corpus holds.
    before = F.sum("n_tokens").over(Window.orderBy("first_id", "path").rowsBetween(
        Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    spread = placed.repartition(_task_count(files.sparkSession), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
         pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
