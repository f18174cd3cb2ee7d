"""Nearest neighbours by inner product.

Vectors are dealt into blocks and queries into groups of bounded size. Each pair of block and group is
multiplied as two matrices, so every vector is compared with every query; the best of all blocks are
the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows searched together; bound a task's memory.
BLOCK_ROWS = 4096
GROUP_ROWS = 2048
#: Queries multiplied at once.
CHUNK_ROWS = 256

FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all of its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_rows(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
              k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ``k`` rows of ``vectors`` with the largest products, and the products.

    Rows with the query's own id are left out; ties go to the earlier row.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    # A matrix product may round equal vectors differently, by no more than this share of the lengths.
    rounding = 2 * vectors.shape[1] * np.finfo(np.float64).eps
    for at in range(0, len(queries), CHUNK_ROWS):
        chunk = queries[at:at + CHUNK_ROWS]
        products = chunk @ vectors.T
        products[query_ids[at:at + CHUNK_ROWS, None] == ids] = -np.inf
        for point, row in zip(chunk, products):
            slack = rounding * np.linalg.norm(point) * lengths
            near = row > -np.inf
            if k < len(row):
                near &= row + slack >= np.partition(row - slack, -k)[-k]
            near = np.flatnonzero(near)
            # Summed row by row, so that equal vectors score alike.
            scores = (vectors[near] * point).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:k]
            yield near[best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (in double precision), ties to the smaller id; fewer than ``k`` rows
    where there are fewer candidates. A vector is no candidate for the query of its own id.
    Vectors that are null, zero, or hold null or non-finite components take no part; vectors are
    compared with those of their own dimension. Equal vectors are all candidates. An empty table
    gives an empty result.
    """
    usable_vectors = (vectors.select(F.col("vec_id").cast("long"), "embedding")
                      .where(usable(F.col("embedding"))))
    usable_queries = (queries.select(F.col("vec_id").cast("long").alias("query_id"), "embedding")
                      .where(usable(F.col("embedding"))))
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    groups = -(-queries.count() // GROUP_ROWS) or 1

    def dealt(id_column: str, own: int, others: int) -> tuple[Column, Column]:
        return (F.pmod(F.xxhash64(id_column), F.lit(own)).cast("int"),
                F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    block, all_groups = dealt("vec_id", blocks, groups)
    group, all_blocks = dealt("query_id", groups, blocks)
    size = F.size("embedding").alias("size")
    left = usable_vectors.select("*", size, block.alias("block"), all_groups.alias("group"))
    right = usable_queries.select("*", size, group.alias("group"), all_blocks.alias("block"))

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        candidates = candidates.sort_values("vec_id")
        ids = candidates["vec_id"].to_numpy()
        rows = np.stack(candidates["embedding"].to_numpy()).astype(np.float64)
        points = np.stack(asked["embedding"].to_numpy()).astype(np.float64)
        asked_ids = asked["query_id"].to_numpy()
        out = [pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": scores})
               for query, (near, scores) in zip(asked_ids, best_rows(rows, ids, points, asked_ids, k))]
        return pd.concat(out)

    keys = ["size", "block", "group"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
