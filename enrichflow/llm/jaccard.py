"""Joining documents whose sets of word 5-grams are alike, exactly, in the Jaccard metric.

The distance of two sets is one minus their Jaccard similarity; documents link within ``RADIUS``.

Regions. Distances between ordinary documents are all close to 1, so documents make poor pivots for
a whole corpus: every region's border would hold everything. The first pivots are therefore single
shingles. A document lies nearest to the pivots it contains, and is filed under the first of them in
one global order, rare shingles first. A document within the radius lacks at most a fifth of the
other's shingles, so each document is also filed under as many further pivots as a neighbour may
lack: that is its border, and linked documents always meet in some region. Regions are then split by the
size of the sets, with the same care for borders: linked sets differ in size by a quarter at most.
Documents that share a passage share many pivots; of regions with the same members one is enough.

Signatures. A set's signature has about one bit per shingle and tells whether an odd number of
shingles fell on it. Two signatures differ in no more bits than the sets do in shingles, so they rule
out most pairs without the sets. Members that nobody in the region can link to leave it; the whole
sets are only fetched for the others.

Inside a region, one document becomes the pivot and all distances to it are computed. Members within
the radius are linked to it, and so to each other. Only members outside are compared with others, and
by the triangle inequality only with those whose distance to the pivot differs by the radius at most.
Equal sets stand for all documents that have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.llm.storage import remove_folder
from enrichflow.llm.tokens import broadcast_once, unpacked
from enrichflow.llm.words import ByteHasher, mix64, word_hashes
from enrichflow.operators.components import component_ids
from enrichflow.operators.intermediates import kept
from enrichflow.session import new_work_dir

#: Words of a shingle, and the least similarity of linked documents in percent.
WORDS = 5
PERCENT = 80
#: Distance within which documents link.
RADIUS = 1 - PERCENT / 100
#: Growth of set sizes from one part of a region to the next: more than linked sets can differ by.
SIZE_STEP = 1.26
#: Counters of shingles, of a fixed number whatever the corpus holds, and the parts they travel in.
COUNTER_BITS = 20
COUNTER_PARTS = 64


def shingle_sets(texts: list[bytes], hasher: ByteHasher) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, in order; few words make one shingle of all."""
    hashes, counts = word_hashes(texts, hasher)
    ends = np.cumsum(counts)
    runs = np.zeros(max(len(hashes) - WORDS + 1, 0), dtype=np.uint64)
    for i in range(WORDS):
        runs = runs * np.uint64(0x2545F4914F6CDD1D) + hashes[i:i + len(runs)]
    runs = mix64(runs)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= WORDS:
            sets.append(np.unique(runs[end - n:end - WORDS + 1]))
        elif n:
            whole = np.uint64(n)
            for h in hashes[end - n:end]:
                whole = mix64(np.array([whole]) * np.uint64(3) + h)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _sets_of(batch: pa.RecordBatch, hasher: ByteHasher) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle set of each document of a batch, some hundred texts at a time."""
    for at in range(0, len(batch), 256):
        texts = batch[1].slice(at, 256).cast(pa.binary()).to_pylist()
        yield from enumerate(shingle_sets([t or b"" for t in texts], hasher), at)


def _set_id(found: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix64(mix64(found).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def signature(found: np.ndarray) -> np.ndarray:
    """For each of about as many bits as the set has members, whether an odd number fall on it.

    The number of bits is a power of two, so that folding in half gives the next shorter one.
    """
    bits = 64
    while bits < len(found):
        bits *= 2
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two signatures differ, the longer one folded to the length of the other."""
    def folded(mine: Column, other: Column) -> Column:
        half = F.floor(F.size(mine) / 2).cast("int")
        return F.when(F.size(mine) > F.size(other), F.zip_with(
            F.slice(mine, F.lit(1), half), F.slice(mine, half + 1, half),
            lambda x, y: x.bitwiseXOR(y))).otherwise(mine)

    return F.aggregate(F.zip_with(folded(a, b), folded(b, a),
                                  lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, n: total + n)


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and signatures of the rows ``a`` and ``b`` allow a link."""
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    return ((100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes))
            & ((100 + PERCENT) * _differing_bits(F.col(f"{a}.signature"), F.col(f"{b}.signature"))
               <= (100 - PERCENT) * (sizes[0] + sizes[1])))


def shingle_counters(docs: DataFrame) -> np.ndarray:
    """Roughly how often shingles occur: counters shared by all shingles with the same last bits.

    They only put shingles in an order, so shared counters cost time and never results.
    """
    size = 1 << COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counters = ByteHasher(), np.zeros(size, dtype=np.int64)
        for batch in batches:
            for _, found in _sets_of(batch, hasher):
                np.add.at(counters, (found & np.uint64(size - 1)).astype(np.int64), 1)
        parts = np.minimum(counters, 2**31 - 1).astype("<u4").reshape(COUNTER_PARTS, -1)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(COUNTER_PARTS), pa.int32()),
            "counters": pa.array([p.tobytes() for p in parts], pa.binary())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(size // COUNTER_PARTS, dtype=np.int64)
        for part in rows["counters"]:
            total += np.frombuffer(part, "<u4")
        data = np.minimum(total, 2**32 - 1).astype("<u4").tobytes()
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "counters": [data]})

    schema = "part int, counters binary"
    parts = (docs.select("doc_id", "text").mapInArrow(count, schema)
             .groupBy("part").applyInPandas(add, schema).collect())
    return np.concatenate([np.frombuffer(p.counters, "<u4") for p in
                           sorted(parts, key=lambda p: p.part)] or [np.zeros(size, "<u4")])


def _filed(docs: DataFrame) -> DataFrame:
    """``doc_id``, size, hash and signature of each document's set, and the pivots it is filed under."""
    sent = broadcast_once(docs.sparkSession, shingle_counters(docs))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counters = ByteHasher(), unpacked(sent)
        mask = np.uint64(len(counters) - 1)
        for batch in batches:
            sizes, ids, signatures, pivots = [], [], [], []
            for _, found in _sets_of(batch, hasher):
                n = len(found)
                lacking = n - (PERCENT * n + 99) // 100
                order = np.lexsort((found, counters[(found & mask).astype(np.int64)]))
                sizes.append(n)
                ids.append(_set_id(found))
                signatures.append(signature(found))
                pivots.append(found[order[:lacking + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(signatures, pa.list_(pa.int64())), pa.array(pivots, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "signature", "pivots"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        file, "doc_id long, n_shingles long, set_id long, signature array<long>, pivots array<long>")


def _elements(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the sets in ``wanted`` (doc_id, set_id), from the documents' texts."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            found = [s for _, s in _sets_of(batch, hasher)]
            own = pa.array([_set_id(s) == i for s, i in zip(found, batch[0].to_pylist())])
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                ["set_id", "shingles"]).filter(own)

    # Rows that share an id may bring another text; its set is not the wanted one.
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("set_id", "text")
    return kept(texts.mapInArrow(hashed, "set_id long, shingles array<long>"), "shingles")


def _distances(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``distance`` and ``linked``, from whole sets."""
    mine = elements.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    others = elements.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    total = F.size("sa") + F.size("sb") - F.col("shared")
    return (pairs.join(mine, "a").join(others, "b").select("a", "b", "sa", "sb",
                                                           shared.alias("shared"))
            .select("a", "b", (1 - F.col("shared") / total).alias("distance"),
                    (100 * F.col("shared") >= PERCENT * total).alias("linked")))


def _members(sets: DataFrame) -> DataFrame:
    """The sets of each region (``pivot``, ``part``) that may link to another one there."""
    # Windows, since a join of the regions with themselves would shuffle them twice.
    region, hashed = Window.partitionBy("pivot"), [F.xxhash64("set_id", F.lit(i)) for i in (0, 1)]
    shared = kept(
        sets.select("set_id", F.explode("pivots").alias("pivot"))
        .select("*", F.min("set_id").over(region).alias("low"), F.max("set_id").over(region).alias("high"),
                *[F.bit_xor(h).over(region).alias(f"all_{i}") for i, h in enumerate(hashed)])
        .where("low < high"), "shared")
    regions = (shared.where("set_id = low").groupBy("low", "high", "all_0", "all_1")
               .agg(F.min("pivot").alias("pivot")).select("pivot"))
    size_class = F.floor(F.log("size") / math.log(SIZE_STEP)).cast("int")
    placed = kept(shared.select("pivot", "set_id").join(regions, "pivot")
                  .join(sets.select("set_id", "size", "signature"), "set_id")
                  .withColumn("part", F.explode(F.array(size_class, size_class + 1))), "placed")
    members = kept(placed.alias("a").join(placed.alias("b"), (
        F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.part") == F.col("b.part"))
        & (F.col("a.set_id") != F.col("b.set_id")) & _may_link("a", "b"), "left_semi"), "members")
    # Without the others, many more regions have the same members.
    alike = members.groupBy("pivot", "part").agg(*[F.bit_xor(h).alias(f"all_{i}")
                                                   for i, h in enumerate(hashed)])
    regions = alike.groupBy("all_0", "all_1").agg(F.min(F.struct("pivot", "part")).alias("region"))
    return members.join(regions.select("region.*"), ["pivot", "part"])


def link_documents(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles`` and ``component_id``.

    The group is named by the least ``doc_id`` that links reach. Documents without words, null
    texts included, link with nothing. Repeated rows appear each for itself, in one group if they
    have words. An empty table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    filing = new_work_dir(spark, "filed")
    _filed(docs).write.parquet(filing)
    with_pivots = spark.read.parquet(filing)
    filed = kept(with_pivots.drop("signature", "pivots"), "filed")
    sets = kept(with_pivots.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
        F.first("signature").alias("signature"), F.first("pivots").alias("pivots")), "sets")
    remove_folder(spark, filing)
    members = _members(sets).withColumn(
        "centre", F.min("set_id").over(Window.partitionBy("pivot", "part")))
    # Kept, so that Spark knows its size and need not shuffle the texts while it is small.
    wanted = kept(members.select("set_id").distinct().join(sets.select("set_id", "doc_id"), "set_id"),
                  "wanted")
    elements = _elements(docs, wanted)
    to_centre = kept(_distances(members.where("set_id <> centre").select(
        F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct(), elements), "distances")
    links = to_centre.where("linked").select("a", "b")

    # Members out of the centre's reach: compare within rings of distances to the centre.
    placed = members.join(to_centre.select(
        F.col("a").alias("set_id"), F.col("b").alias("centre"), "distance", "linked"),
        ["set_id", "centre"])
    grouped = component_ids(links)
    placed = (placed.join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id"))
              .withColumn("ring", F.floor(F.col("distance") / (RADIUS + 1e-6))))
    # Every region that two members share settles whether they link, so the first one is enough.
    placed = placed.withColumn("region", F.xxhash64("pivot", "part"))
    placed = kept(placed.join(placed.groupBy("set_id").agg(F.collect_list("region").alias("regions")),
                              "set_id"), "rings")
    outside = placed.where("NOT linked").withColumn(
        "ring", F.explode(F.array(*[F.col("ring") + i for i in (-1, 0, 1)])))
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    pairs = kept(
        outside.alias("a").join(placed.alias("b"), (
            a("pivot") == b("pivot")) & (a("part") == b("part")) & (a("ring") == b("ring"))
            & (a("component") != b("component")) & (b("linked") | (a("set_id") < b("set_id")))
            & (F.abs(a("distance") - b("distance")) <= RADIUS + 1e-9) & _may_link("a", "b")
            & (F.array_min(F.array_intersect(a("regions"), b("regions"))) == a("region")))
        .select(a("set_id").alias("a"), b("set_id").alias("b")).distinct(), "pairs")
    paired = kept(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "paired")
    links = links.union(_distances(pairs, elements.join(paired, "set_id", "left_semi"))
                        .where("linked").select("a", "b"))

    grouped = component_ids(links).withColumnRenamed("node", "set_id")
    owners = sets.select("set_id", "doc_id").join(grouped, "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    names = owners.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = owners.join(names, "component").select("set_id", "component_id")
    return (filed.select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(named, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id")
                .alias("component_id")))


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that link to one with a smaller ``doc_id``.

    Rows without words and rows without a ``doc_id`` all stay. Rows that share an id are kept or
    dropped together.
    """
    dropped = (link_documents(docs).where("component_id < doc_id").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti")
