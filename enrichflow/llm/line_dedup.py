"""Removing lines that repeat an earlier line of the corpus, word for word or but for one word.

Two lines are near if one word is changed, added or missing. A line's variants are the line with
one word left out, and the line itself seen as having lost a word at some place; near lines share
a variant. Variants are made at growing detail, and only where another line can still match: a
single edit leaves the first or the last words alone, so a near pair shares one of these ends; of
lines that do, variants without a run of eight words follow; and single words are left out only
inside the runs that found a partner. Lines of few words have few variants and skip the middle step.
Everything is grouped by hashed keys of which only the
earliest line counts, so the work grows with the number of keys and not with the size of groups of
copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.words import let, words_of
from enrichflow.operators.intermediates import kept

#: Lines of fewer words and fewer bytes are never removed: they are too common to be evidence of a
#: copy. Scripts without spaces have sentences of one word, so words alone do not tell.
MIN_WORDS = 3
MIN_BYTES = 30
#: Lines of fewer words only count as copies if they are equal.
MIN_NEAR_WORDS = 5
#: Up to this length, single words are left out everywhere.
SHORT_WORDS = 9
#: Least and most words of lines, and how many first or last words near ones among them share. Lines
#: that differ by a word in length have a row in common.
ENDS = ((MIN_NEAR_WORDS, 7, 2), (7, SHORT_WORDS, 3), (SHORT_WORDS, 17, 4), (17, 1 << 30, 8))
#: Words left out together before single words are.
RUN = 8


def _ends(words: Column, n: Column) -> Column:
    """Hashes of the first and the last words, of which near lines share at least one."""
    def pair(width: int) -> Column:
        return F.array(F.xxhash64(F.lit(width), F.slice(words, 1, width)),
                       F.xxhash64(F.lit(-width), F.slice(words, -width, width)))

    none = F.array().cast("array<bigint>")
    return F.concat(*[F.when(n.between(least, most), pair(width)).otherwise(none)
                      for least, most, width in ENDS])


def _counts(line: Column, n: Column) -> Column:
    """Whether a line of ``n`` words is long enough to be removed."""
    return (n >= MIN_WORDS) | ((n > 0) & (F.octet_length(F.trim(line)) >= MIN_BYTES))


def _described(text: Column) -> Column:
    """Number and hashes of each line of a text, and whether it is long enough to be removed."""
    return F.transform(F.split(text, "\n"), lambda line, i: let(words_of(line), lambda w: F.struct(
        i.alias("line_no"), _counts(line, F.size(w)).alias("counts"), F.xxhash64(w).alias("line_hash"),
        _ends(w, F.size(w)).alias("ends"))))


def run_hashes(words: Column) -> Column:
    """Hashes of whole runs of ``RUN`` words, counted from the ``front`` and from the ``back``."""
    n = F.size(words)
    runs = F.slice(F.sequence(F.lit(0), F.floor(n / RUN).cast("int")), F.lit(1),
                   F.floor(n / RUN).cast("int"))
    return F.struct(
        F.transform(runs, lambda r: F.xxhash64(F.slice(words, r * RUN + 1, F.lit(RUN))))
        .alias("front"),
        F.transform(runs, lambda r: F.xxhash64(F.slice(words, n - (r + 1) * RUN + 1, F.lit(RUN))))
        .alias("back"))


def _around(words: Column, runs: Column, before: Column, after: Column) -> Column:
    """Hash of the first ``before`` and the last ``after`` words, and of ``before``.

    Whole runs enter by their hashes, so long lines cost little more per key than short ones.
    """
    return F.xxhash64(
        before, F.slice(runs["front"], F.lit(1), F.floor(before / RUN).cast("int")),
        F.slice(words, before - before % RUN + 1, before % RUN),
        F.slice(words, F.size(words) - after + 1, after % RUN),
        F.slice(runs["back"], F.lit(1), F.floor(after / RUN).cast("int")))


def run_variants(words: Column) -> Column:
    """Keys of the line without each run of ``RUN`` words, by the number of the run.

    Each run has two keys, whose ends differ by one word, for partners that are a word longer or
    shorter.
    """
    n = F.size(words)

    def keys(hashes: Column) -> Column:
        def key(run: Column, shorter: int) -> Column:
            after = F.greatest(F.lit(0), n - (run + 1) * RUN - shorter)
            return F.struct(run.alias("run"),
                            _around(words, hashes, run * RUN, after).alias("key"))

        runs = F.sequence(F.lit(0), F.floor(n / RUN).cast("int"))
        return F.concat(F.transform(runs, lambda r: key(r, 0)),
                        F.transform(runs, lambda r: key(r, 1)))

    return let(run_hashes(words), keys)


def word_variants(words: Column, runs: Column) -> Column:
    """Keys of the line without each word of the ``runs``, and of the line at each gap there.

    A changed word leaves the key without it alone, and a line that lacks a word has, at that gap,
    the key that the longer line has without the word.
    """
    n = F.size(words)

    def keys(hashes: Column) -> Column:
        def key(place: Column, skipped: int) -> Column:
            return F.struct(place.alias("place"), _around(
                words, hashes, place, n - place - skipped).alias("key"))

        places = F.flatten(F.transform(runs, lambda r: F.sequence(
            r * RUN, F.least(n, r * RUN + (RUN - 1)))))
        return F.concat(F.transform(F.filter(places, lambda p: p < n), lambda p: key(p, 1)),
                        F.transform(places, lambda p: key(p, 0)))

    return let(run_hashes(words), keys)


def within_one_word(a: Column, b: Column, place: Column) -> Column:
    """Whether two word arrays are equal once the longer (both, if equally long) loses the word
    at ``place``."""
    def without(words: Column) -> Column:
        return F.concat(F.slice(words, F.lit(1), place),
                        F.slice(words, place + 2, F.size(words)))

    return (F.when(F.size(a) == F.size(b), without(a) == without(b))
            .when(F.size(a) == F.size(b) + 1, without(a) == b)
            .when(F.size(a) + 1 == F.size(b), a == without(b)).otherwise(False))


def _near_copies(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """First places of the distinct lines that come after a line they are near to."""
    ends = distinct.select("line_hash", "first", F.explode("ends").alias("end"))
    shared = (ends.groupBy("end").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"))
              .where("a < b").select("end"))
    # Kept, so that Spark knows its size and need not shuffle the texts while it is small.
    matchable = kept(ends.join(shared, "end", "left_semi").select("first").distinct()
                     .groupBy(F.col("first.doc_id").alias("doc_id"))
                     .agg(F.collect_list("first.line_no").alias("line_nos")), "matchable")
    lines = kept(texts.join(matchable, "doc_id")
             .select("doc_id", F.split("text", "\n").alias("lines"),
                     F.explode("line_nos").alias("line_no"))
             .select(F.struct("doc_id", "line_no").alias("at"),
                     words_of(F.get("lines", F.col("line_no"))).alias("words")), "lines")
    n = F.size("words")
    by_run = kept(lines.where(n >= SHORT_WORDS).select(F.xxhash64("words").alias("line"),
                               F.explode(run_variants(F.col("words"))).alias("v"))
                  .select("line", "v.run", "v.key"), "runs")
    met = (by_run.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b"))
           .where("a < b").select("key"))
    runs = (by_run.join(met, "key", "left_semi").groupBy("line")
            .agg(F.collect_set("run").alias("runs")))
    all_runs = F.sequence(F.lit(0), F.floor(n / RUN).cast("int"))
    chosen = (lines.where(n > SHORT_WORDS).withColumn("line", F.xxhash64("words")).join(runs, "line")
              .select("at", "words", "runs")
              .union(lines.where(n <= SHORT_WORDS).select("at", "words", all_runs)))
    keyed = (chosen.select("at", F.explode(word_variants(F.col("words"), F.col("runs"))).alias("v"))
             .select("at", "v.place", "v.key"))
    earliest = keyed.groupBy("key").agg(F.min("at").alias("earlier"))
    pairs = (keyed.join(earliest, "key").where("earlier < at")
             .select("at", "earlier", "place").distinct())
    return (pairs.join(lines.withColumnRenamed("words", "mine"), "at")
            .join(lines.select(F.col("at").alias("earlier"), F.col("words").alias("others")),
                  "earlier")
            .where(within_one_word(F.col("mine"), F.col("others"), F.col("place")))
            .select("at.doc_id", "at.line_no").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that come after an equal or near line, by id and place.

    Adds ``n_lines`` and ``n_removed`` (longs) and replaces ``text``; other columns pass through.
    Blank lines always stay, and so do those of under three words and 30 bytes. A null text stays null with 0 lines.
    Rows that share a ``doc_id`` count as one document, so repeated rows keep the same lines; a
    row without an id keeps all of its lines. An empty table gives an empty result.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    described = kept(texts.select("doc_id", F.explode_outer(_described(F.col("text"))).alias("line"))
                 .select("doc_id", "line.*").where("counts").drop("counts"), "described")
    at = F.struct("doc_id", "line_no")
    distinct = described.groupBy("line_hash").agg(F.min(at).alias("first"),
                                                  F.first("ends").alias("ends"))
    equal = (described.join(distinct.select("line_hash", "first"), "line_hash")
             .where(F.col("first") < at).select("doc_id", "line_no"))
    removed = kept(equal.union(_near_copies(texts, distinct)).groupBy("doc_id")
                   .agg(F.collect_set("line_no").alias("__removed")), "removed")
    lines = F.split(F.col("text"), "\n")
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__removed"))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(let(
        lines, lambda all_lines: F.array_join(
            F.transform(staying, lambda i: F.get(all_lines, i)), "\n")))
    return (docs.drop("n_lines", "n_removed").join(removed, "doc_id", "left")
            .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
            .withColumn("n_removed", F.coalesce(F.size("__removed"), F.lit(0)).cast("long"))
            .withColumn("text", text).drop("__removed"))
