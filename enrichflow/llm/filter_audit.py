"""What each filter of a cleaning chain removes, for every order in which the filters could run.

A document is removed by the first filter of an order that it fails. That step is the least position
among the filters it fails: a product of two matrices in which addition takes the place of
multiplication and the minimum that of the sum. Documents count only by the set of filters they fail,
so the table shrinks to one row per part and set before the matrices are used.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Every order is reported, and their number grows with the factorial of the number of filters.
MAX_FILTERS = 7

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and for each the step that removes each set of failed filters.

    Sets are numbered by their bits. Steps start at 0; ``n_filters`` means that a set is kept.
    """
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1)
    sets = np.arange(1 << n_filters)
    steps = np.full((len(orders), len(sets)), n_filters)
    for f in range(n_filters):
        passed = np.where(sets >> f & 1, 0, n_filters)
        np.minimum(steps, positions[:, f, None] + passed, out=steps)
    return orders, steps


def _scattered(steps: np.ndarray, weights: np.ndarray, n_filters: int) -> np.ndarray:
    """Documents removed at each step of each order."""
    removed = np.zeros((len(steps), n_filters + 1), dtype=np.int64)
    np.add.at(removed, (np.arange(len(steps))[:, None], steps), weights)
    return removed[:, :-1]


def _auditor(filters: list[str]):
    n = len(filters)

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        orders, steps = removal_steps(n)
        sets = np.arange(1 << n)
        docs, good, toxic = (np.zeros(1 << n, dtype=np.int64) for _ in range(3))
        for weights, column in ((docs, "docs"), (good, "good"), (toxic, "toxic")):
            weights[counts["failed"]] = counts[column]
        removed = _scattered(steps, docs, n)
        fails = np.array([docs[sets >> f & 1 == 1].sum() for f in range(n)])
        shapley = np.zeros(n, dtype=np.int64)
        np.add.at(shapley, orders, removed)
        return pd.DataFrame({
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
            "kept": (docs.sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": docs[1 << orders].ravel(),
            "good_lost": _scattered(steps, good, n).ravel(),
            "toxic_lost": _scattered(steps, toxic, n).ravel(),
            "shapley": shapley[orders].ravel(),
        })
    return audit


def audit_orders(judged: DataFrame, filters: list[str]) -> DataFrame:
    """Per ``part``, order of the ``filters`` and step: what the step removes.

    ``judged`` has a string ``part``, a boolean column per filter that is true for documents failing it
    (null: passed), and the numbers of documents each row stands for: ``docs`` and, among them, ``good``
    and ``toxic``. Returned per row: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed before), ``unique_fails`` (failing only its filter),
    ``good_lost`` and ``toxic_lost`` by it, and ``shapley``: what its filter removes, summed over all
    orders. A part without documents has no rows. No filter may share its name with another column.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"give 1 to {MAX_FILTERS} filters, not {len(filters)}")
    failed = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)),
                 F.lit(0))
    counts = judged.select("part", failed.alias("failed"), "docs", "good", "toxic").groupBy(
        "part", "failed").agg(*[F.sum(c).cast("long").alias(c) for c in ("docs", "good", "toxic")])
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return counts.groupBy("part").applyInPandas(_auditor(filters), schema)


def judge(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: Column,
          repeats: str) -> DataFrame:
    """Documents judged by ``filters`` and as copies, counted for ``audit_orders``.

    ``filters`` tell which documents fail. A further filter, named ``repeats``, fails documents whose
    ``text`` equals that of a document with a smaller ``doc_id`` (null texts are empty, and a null id is
    the smallest). ``labels`` (``doc_id``, ``quality``, ``toxic``) may lack documents or repeat them; one
    label of 1 is enough. Equal texts are counted before they meet, so many copies of one text are not
    gathered in one task. Rows that share an id and text are copies of each other in no order, so all
    of those with the least id pass.
    """
    marks = labels.groupBy(F.col("doc_id").alias("__id")).agg(
        F.max(F.col("quality") == 1).alias("__good"), F.max(F.col("toxic") == 1).alias("__toxic"))
    signs = docs.select(
        F.col("doc_id").alias("__id"), part.alias("part"),
        *[F.coalesce(c, F.lit(False)).alias(name) for name, c in filters.items()],
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("__text"))
    kind = ["__text", "part", *filters, "__good", "__toxic"]
    per_id = signs.join(marks, "__id", "left").groupBy(*kind, "__id").agg(F.count("*").alias("__n"))
    per_text = per_id.groupBy(*kind).agg(F.sum("__n").alias("__n"),
                                         F.min(F.struct("__id", "__n")).alias("__least"))
    least = F.min("__least").over(Window.partitionBy("__text"))
    originals = F.when(F.col("__least.__id").eqNullSafe(least["__id"]), F.col("__least.__n")).otherwise(0)
    counted = per_text.withColumn("__originals", originals).select("*", F.explode(F.array(
        F.struct(F.lit(False).alias("again"), F.col("__originals").alias("docs")),
        F.struct(F.lit(True).alias("again"), (F.col("__n") - F.col("__originals")).alias("docs"))))
        .alias("__split"))
    count = F.col("__split.docs")
    return counted.select("part", *filters, F.col("__split.again").alias(repeats), count.alias("docs"),
                          F.when(F.col("__good"), count).otherwise(0).alias("good"),
                          F.when(F.col("__toxic"), count).otherwise(0).alias("toxic"))
