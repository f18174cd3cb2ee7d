"""Mixing the documents of several sources so that each contributes a target amount of words.

Within a source, documents are ordered by a hash of their id. Running sums of their sizes in that
order, taken over ranges of the hash so that no source is summed in one task, tell which of them
fit the budget. A source whose target exceeds its size is taken whole as often as it fits, and
the rest of the target comes from the start of the order. The last document is cut so that the
budget is met to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.llm.words import first_words, word_count
from enrichflow.session import ensure_checkpoint_dir

#: Ranges of the hash within which running sums are taken, as a power of two.
RANGE_BITS = 12


def source_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """A weight for each row of ``sizes`` (source, source_size), repeating ``cycle`` over the
    sources in order of their names by code point, null last.

    The table has one row per source, so it is numbered in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.withColumn("weight", F.get(weights, place % len(cycle)))


def source_targets(weighted: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``weighted`` with a column ``target``: ``share`` of all sizes divided by weight.

    No target exceeds ``max_epochs`` times its source's size; what a source cannot give goes to
    the others by weight. Sources are put in the order in which they reach their limit; one is at
    its limit if the amount left by all before it would exceed the limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = weighted.withColumn("__level", level).withColumn("__limit", limit)
    free = levels.withColumn("__level", F.max(F.when(
        F.col("__limit") > F.col("weight") * F.col("__level"), F.col("__level")))
        .over(everything))
    return free.select("source", "source_size", "weight", F.coalesce(F.least(
        F.col("__limit"), F.col("weight") * F.col("__level")), F.col("__limit")).alias("target"))


def hash_key(seed: int) -> Column:
    """The random place of a document in its source's order."""
    return F.xxhash64(F.col("doc_id"), F.lit(seed))


def source_cuts(sized: DataFrame, cycle: tuple[float, ...], share: float,
                max_epochs: float) -> DataFrame:
    """Where the order of each source is cut so that its target is met.

    ``sized`` has ``source``, ``doc_id``, ``key`` and ``size``. Returns one row per source:
    ``source_size``, ``target``, ``epochs`` (how often all of it is taken), and the document at
    which one more pass ends (``cut_key``, ``cut_id``; null if it ends nowhere) with the
    ``cut_words`` taken of it.
    """
    ranged = sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budget = F.floor(F.col("target") + 0.5)
    epochs = F.floor(budget / F.greatest(F.col("source_size"), F.lit(1)))
    targets = (source_targets(source_weights(sizes, cycle), share, max_epochs)
               .withColumn("epochs", epochs)
               .withColumn("rest", budget - F.col("epochs") * F.col("source_size")))

    def before(column: str, *keys: str, order: tuple[str, ...]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order)
        return F.coalesce(F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    t, r, d = targets.alias("t"), ranges.alias("r"), ranged.alias("d")
    cut_ranges = (r.withColumn("start", before("range_size", "source", order=("range",)))
                  .join(t, F.col("r.source").eqNullSafe(F.col("t.source")))
                  .where("start < rest AND rest <= start + range_size")
                  .select("r.source", "range", (F.col("rest") - F.col("start")).alias("left")))
    c = cut_ranges.alias("c")
    cuts = (d.join(c, F.col("d.source").eqNullSafe(F.col("c.source"))
                   & (F.col("d.range") == F.col("c.range")))
            .select("d.source", "key", "doc_id", "size", "left")
            .withColumn("before", before("size", "source", order=("key", "doc_id", "size")))
            .where("before < left AND left <= before + size")
            .select("source", F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"),
                    (F.col("left") - F.col("before")).alias("cut_words"))).alias("k")
    return (t.join(cuts, F.col("t.source").eqNullSafe(F.col("k.source")), "left")
            .select("t.source", "source_size", "target", "epochs", "cut_key", "cut_id",
                    "cut_words"))


#: Whether one more pass takes a document whole, or up to the cut.
_WHOLE = ("key < cut_key OR (key = cut_key AND doc_id < cut_id)")
_CUT = "key = cut_key AND doc_id = cut_id"


def _with_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    s = cuts.withColumnRenamed("source", "cut_source")
    return docs.join(s, F.col("source").eqNullSafe(F.col("cut_source"))).drop("cut_source")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Ids, sources and sizes: a few bytes a document, kept so that texts are read only once."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "source", hash_key(seed).alias("key"),
                       word_count(F.col("text")).alias("size")).checkpoint()


def plan_mix(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``taken``. A null text
    has size 0, and the null source is a source like others. Rows that share an id share their
    place in the order, so if the cut falls on them each gives the same words. An empty table
    gives an empty plan. The plan depends on ids, sizes and ``seed`` alone.
    """
    sized = _sized(docs, seed)
    once_more = (F.when(F.expr(_WHOLE), F.col("size"))
                 .when(F.expr(_CUT), F.least("size", "cut_words")).otherwise(0))
    return _with_cuts(sized, source_cuts(sized, cycle, share, max_epochs)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + once_more).cast("long").alias("taken"))


def mix(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
        max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: each as often as the mix takes it.

    The document at which a source's budget ends comes cut after the last word taken, and with
    its ``n_chars``, where present, counted anew. All else is as in ``plan_mix``.
    """
    columns = docs.columns
    cuts = source_cuts(_sized(docs, seed), cycle, share, max_epochs)
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    placed = _with_cuts(docs.select("doc_id", "source", hash_key(seed).alias("key"), row), cuts)
    copies = F.col("epochs") + F.when(F.expr(f"({_WHOLE}) OR ({_CUT})"), 1).otherwise(0)
    taken = (placed.withColumn("copies", copies.cast("int")).where("copies > 0")
             .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    is_cut = F.expr(f"({_CUT}) AND copy > epochs")
    text = F.when(is_cut, first_words(F.col("row.text"), F.col("cut_words"))).otherwise(
        F.col("row.text"))
    changed = {"text": text}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(is_cut, F.length(text).cast("long")).otherwise(
            F.col("row.n_chars"))
    return taken.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])
