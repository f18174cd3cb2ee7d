"""Removing passages that occur in an earlier document, found by merging suffix orders.

A passage is ``LENGTH`` bytes long and may start anywhere. Each passage is represented by the least
hash of the short strings inside it, so equal passages, wherever they stand, have the same
representative, and only documents that share representatives are looked at again. Runs of passages
with one representative form a segment; equal segments are one.

Where a representative has different segments, their suffixes are compared: shards of segments are
turned into Burrows-Wheeler transforms, and the transforms are merged. The merge refines an
interleaving of the shards one character at a time, by moving every suffix's shard behind its
preceding character, and marks where neighbouring suffixes come to differ. Suffixes that no mark
separates after ``LENGTH`` rounds share their first ``LENGTH`` bytes. No suffix is sorted anew, and
those that have come to differ from all others are left out of later rounds.

A frequent phrase in ever new surroundings can give one representative more segments than a task can
hold. Passages of such segments are grouped by their bytes instead, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.llm.words import CHUNK_BYTES, ByteHasher
from enrichflow.operators.intermediates import kept

LENGTH = 50
#: Bytes of the short strings whose least hash represents a passage.
INNER = 20
#: Segments merged in one task, on average and of one representative at most, and per shard.
BUCKET_SEGMENTS = 20_000
SHARD_SEGMENTS = 10_000


def segments(texts: list[bytes], hasher: ByteHasher) -> pd.DataFrame:
    """Runs of passages with one representative: ``row`` of the text, ``start``, ``passages``
    (how many start in the run) and ``key``. Shorter texts have none."""
    found = []
    rows = [i for i, t in enumerate(texts) if len(t) >= LENGTH]
    while rows:
        taken, held = 0, 0
        while taken < len(rows) and (not taken or held + len(texts[rows[taken]]) <= CHUNK_BYTES):
            held += len(texts[rows[taken]])
            taken += 1
        found.append(_segments([texts[i] for i in rows[:taken]], np.array(rows[:taken]), hasher))
        rows = rows[taken:]
    return pd.concat(found) if found else pd.DataFrame(
        {"row": [], "start": [], "passages": [], "key": []}, dtype="int64")


def _segments(texts: list[bytes], rows: np.ndarray, hasher: ByteHasher) -> pd.DataFrame:
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = np.arange(len(data) - INNER + 1)
    least = hasher.spans(data, at, at + INNER)
    wide, covered = LENGTH - INNER + 1, 1
    while covered < wide:
        step = min(covered, wide - covered)
        least = np.minimum(least[:len(least) - step], least[step:])
        covered += step
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    inside = np.arange(len(least)) - first[owner] <= sizes[owner] - LENGTH
    change = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1])
                                            | (owner[1:] != owner[:-1])
                                            | (inside[1:] != inside[:-1])]))
    lengths = np.diff(np.append(change, len(least)))
    change, lengths = change[inside[change]], lengths[inside[change]]
    return pd.DataFrame({"row": rows[owner[change]], "start": change - first[owner[change]],
                         "passages": lengths, "key": least[change].view(np.int64)})


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of strings, with the string and place of every suffix in order.

    Symbols are byte values plus one (UTF-8 has no byte 255); 0 ends each string, and ends sort by
    their strings.
    """
    sizes = np.array([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).copy() + np.uint8(1)
    ends = np.cumsum(sizes) - 1
    text[ends] = 0
    n = len(text)
    # Order by the first symbols. Suffixes that end within them are told apart by their strings.
    known = 7
    padded = np.concatenate([text, np.zeros(known, np.uint8)])
    key, inside = np.zeros(n, np.int64), np.ones(n, bool)
    for i in range(known):
        symbol = padded[i:i + n]
        inside &= symbol != 0
        key = key * 256 + symbol * inside
    order = np.argsort(key, kind="stable")
    starts = np.concatenate([[True], (np.diff(key[order]) != 0) | ~inside[order[1:]]])
    rank = np.empty(n, np.int64)
    rank[order] = _since(starts)
    # Twice as many symbols each time, for the suffixes that still share a rank.
    tied = order[~(starts & np.append(starts[1:], True))]
    while len(tied):
        key = rank[tied] * n + rank[tied + known]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        old = rank[tied]
        starts = np.concatenate([[True], np.diff(key) != 0])
        rank[tied] = old + _since(starts) - _since(np.concatenate([[True], np.diff(old) != 0]))
        tied = tied[~(starts & np.append(starts[1:], True))]
        known *= 2
    order[rank] = np.arange(n)
    owner = np.repeat(np.arange(len(strings)), sizes)
    place = np.arange(n) - (ends - sizes + 1)[owner]
    before = np.where(place > 0, np.roll(text, 1), np.uint8(0))
    return before[order], owner[order], place[order]


def _since(starts: np.ndarray) -> np.ndarray:
    """For each place, the last one up to it where ``starts`` is set."""
    return np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))


def merge(transforms: list[np.ndarray], rounds: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``rounds`` symbols with another, and their groups' numbers.

    Suffixes are numbered through all transforms. Each round interleaves them by one more symbol:
    behind the symbol before it, every suffix takes its group along. One that differs from all
    others is settled, and so are the longer suffixes it is part of, so both leave the merge.
    """
    offsets = np.cumsum([0, *map(len, transforms)])
    symbols = np.concatenate(transforms)
    longer = np.empty(len(symbols), np.int64)
    for offset, transformed in zip(offsets, transforms):
        longer[offset + np.argsort(transformed, kind="stable")] = offset + np.arange(len(transformed))
    suffixes = np.arange(len(symbols))
    group = np.zeros(len(suffixes), np.int32)
    for _ in range(rounds):
        symbol = symbols[suffixes]
        order = np.argsort(symbol, kind="stable")[np.count_nonzero(symbol == 0):]
        symbol, old, suffixes = symbol[order], group[order], longer[suffixes[order]]
        starts = np.ones(len(order) + 1, bool)
        starts[1:-1] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        shared = ~(starts[:-1] & starts[1:])
        suffixes = suffixes[shared]
        group = np.cumsum(starts[:-1], dtype=np.int32)[shared]
    return suffixes, group


def earliest_passages(strings: list[bytes], firsts: np.ndarray) -> list[np.ndarray]:
    """For each passage of each string, the least of ``firsts`` of the strings that hold it."""
    cuts = range(0, len(strings), SHARD_SEGMENTS)
    shards = [strings[at:at + SHARD_SEGMENTS] for at in cuts]
    made = [transform(shard) for shard in shards]
    suffixes, group = merge([m[0] for m in made])
    owner = np.concatenate([m[1] + at for m, at in zip(made, cuts)])[suffixes]
    place = np.concatenate([m[2] for m in made])[suffixes]
    least = np.full(group.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, firsts[owner])
    passages = np.array([len(s) for s in strings]) - LENGTH + 1
    offsets = np.cumsum(passages) - passages
    earliest = np.repeat(firsts, passages)
    earliest[offsets[owner] + place] = least[group]
    return np.split(earliest, offsets[1:])


def _bytes(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [t or b"" for t in batch[column].cast(pa.binary()).to_pylist()]


def _suspects(texts: DataFrame) -> DataFrame:
    """Segments whose representative another document shares: ``doc_id``, ``start``, ``key``,
    ``segment``."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            found = segments(_bytes(batch, 1), hasher)
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(found["row"], pa.int64())),
                 pa.array(found["key"], pa.int64())], ["doc_id", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            rows = _bytes(batch, 1)
            found = segments(rows, hasher)
            shared = [np.array(k, np.int64) for k in batch[2].to_pylist()]
            parts = [part[np.isin(part["key"].to_numpy(), shared[int(row)])]
                     for row, part in found.groupby("row")]
            chosen = pd.concat(parts) if parts else found
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(chosen["row"], pa.int64())),
                 pa.array(chosen["start"], pa.int64()), pa.array(chosen["key"], pa.int64()),
                 pa.array([rows[r][s:s + n + LENGTH - 1] for r, s, n in
                           zip(chosen["row"], chosen["start"], chosen["passages"])], pa.binary())],
                ["doc_id", "start", "key", "segment"])

    # A window, since Spark would hash all texts again for a join of the keys with themselves.
    same = Window.partitionBy("key")
    wanted = (texts.mapInArrow(keys, "doc_id long, key long")
              .select("doc_id", "key", F.min("doc_id").over(same).alias("a"),
                      F.max("doc_id").over(same).alias("b"))
              .where("a < b").groupBy("doc_id").agg(F.collect_set("key").alias("keys")))
    return kept(texts.join(wanted, "doc_id").select("doc_id", "text", "keys").mapInArrow(
        cut, "doc_id long, start long, key long, segment binary"), "segments")


def _earliest_by_bytes(segments: DataFrame) -> DataFrame:
    """``name`` of segments with passages of an earlier ``first``, and the ``earliest`` of each
    passage."""
    passages = segments.select("name", "first", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("segment") - LENGTH + 1),
        lambda at: F.substring(F.col("segment"), at, F.lit(LENGTH)))).alias("place", "passage"))
    least = (passages.groupBy("passage").agg(F.min("first").alias("least"), F.max("first").alias("most"))
             .where("least < most").select("passage", "least"))
    changed = passages.join(least, "passage").where("least < first")
    found = changed.groupBy("name").agg(F.map_from_entries(F.collect_list(
        F.struct("place", "least"))).alias("found"))
    return segments.join(found, "name").select("name", F.transform(
        F.sequence(F.lit(0), F.octet_length("segment") - LENGTH),
        lambda at: F.coalesce(F.col("found")[at], F.col("first"))).alias("earliest"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``length`` of runs of bytes that an earlier document holds.

    Runs of one document may touch or overlap.
    """
    suspects = _suspects(docs)
    named = suspects.withColumn("name", F.xxhash64("segment"))
    distinct = kept(named.groupBy("name").agg(F.min("doc_id").alias("first"), F.first("key").alias("key")),
                    "distinct")
    varied = (distinct.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
              .select("key", (F.col("members") > BUCKET_SEGMENTS).alias("crowded")))
    several = kept(distinct.join(varied, "key").select("name", "first", "crowded"), "several")
    counts = dict(several.groupBy("crowded").count().collect())
    buckets = -(-counts.get(False, 0) // BUCKET_SEGMENTS) or 1
    texts = named.select("name", "key", "segment").join(several, "name").dropDuplicates(["name"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("name")
        firsts = rows["first"].to_numpy()
        found = earliest_passages(rows["segment"].tolist(), firsts)
        changed = [i for i, least in enumerate(found) if (least < firsts[i]).any()]
        return pd.DataFrame({"name": rows["name"].to_numpy()[changed],
                             "earliest": [found[i] for i in changed]})

    earlier = (texts.where("NOT crowded")
               .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
               .groupBy("bucket").applyInPandas(compare, "name long, earliest array<long>"))
    if True in counts:
        crowded = kept(texts.where("crowded").select("name", "first", "segment"), "crowded")
        earlier = earlier.union(_earliest_by_bytes(crowded))
    earlier = kept(earlier, "earliest")
    known = distinct.select("name", "first").join(earlier, "name", "left")
    size = (F.octet_length("segment") - LENGTH + 1).alias("passages")
    matched = (named.select("doc_id", "start", "name", size).join(known, "name")
               .where((F.col("first") < F.col("doc_id")) | F.col("earliest").isNotNull()))
    places = F.filter(F.sequence(F.lit(0), F.col("passages") - 1),
                      lambda at: F.get("earliest", at) < F.col("doc_id"))
    runs = F.when(F.col("first") < F.col("doc_id"), F.array(F.struct(
        F.col("start"), (F.col("passages") + LENGTH - 1).cast("long").alias("length")))).otherwise(
        F.transform(places, lambda at: F.struct((F.col("start") + at).alias("start"),
                                                F.lit(LENGTH).cast("long").alias("length"))))
    return matched.select("doc_id", F.explode(runs).alias("run")).select("doc_id", "run.*")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that 50-byte passages of earlier documents cover.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, which may end inside a character). A null text is empty. A
    document is earlier if its ``doc_id`` is smaller, so rows that share an id do not affect each
    other, and rows without one keep all. Passages are judged on the texts given, not on what is
    left of them. An empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # All of a later copy of a whole text is repeated; only the first copy is searched.
    copies = (texts.where("doc_id IS NOT NULL").withColumn("copy", F.sha2("text", 256)))
    first = copies.groupBy("copy").agg(F.min("doc_id").alias("first"))
    later = kept(copies.select("doc_id", "copy").join(first, "copy").where("first < doc_id")
             .select("doc_id").distinct(), "copies")
    runs = repeated_passages(texts.where("doc_id IS NOT NULL").join(later, "doc_id", "left_anti"))
    lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("runs"))
    marked = (texts.join(lists, "doc_id", "left")
              .join(later.withColumn("whole", F.lit(True)), "doc_id", "left"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for size in _portions(batch[1]):
                yield _without_runs(batch.slice(at, size))
                at += size

    return marked.mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _portions(texts: pa.Array) -> Iterator[int]:
    """Numbers of texts, in order, that together have about ``CHUNK_BYTES``."""
    taken, held = 0, 0
    for size in pc.binary_length(texts).to_pylist():
        if taken and held + size > CHUNK_BYTES:
            yield taken
            taken, held = 0, 0
        taken, held = taken + 1, held + size
    if taken:
        yield taken


def _without_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts (``doc_id``, ``text``, ``runs``, ``whole``) less the bytes of their runs, all at once."""
    texts = _bytes(batch, 1)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    runs = batch[2].flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(batch[2]).fill_null(0).to_numpy())
    starts = begins[owner] + runs.field("start").to_numpy()
    copied = pc.fill_null(batch[3], False).to_numpy(zero_copy_only=False) & (sizes >= LENGTH)
    # How many runs begin or end before each byte; a byte inside one is gone.
    opened = np.bincount(np.concatenate([starts, begins[copied]]), minlength=len(data) + 1)
    closed = np.bincount(np.concatenate([starts + runs.field("length").to_numpy(), ends[copied]]),
                         minlength=len(data) + 1)
    gone = np.cumsum(opened - closed)[:-1] > 0
    first = np.zeros(len(data) + 1, bool)
    first[begins] = True
    opens = gone & (first[:-1] | ~np.concatenate([[False], gone[:-1]]))

    def per_text(marked: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(marked)])
        return before[ends] - before[begins]

    removed = per_text(gone)
    offsets = np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)
    rest = pa.Array.from_buffers(pa.binary(), len(texts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone].tobytes())])
    return pa.RecordBatch.from_arrays(
        [batch[0], pa.array(sizes), pa.array(removed), pa.array(per_text(opens)), rest],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
