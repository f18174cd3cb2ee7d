"""Projections, filters and anti-joins that pick the rows each step works on."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.schemas import BOOKKEEPING_COLUMNS


def drop_bookkeeping(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop extractor bookkeeping, rescue and lineage columns; absent names are ignored.

    Change flags (operation type, change mode) are discarded, not applied: rows marked as
    deletes stay.
    """
    return df.drop(*(columns or BOOKKEEPING_COLUMNS))


def distinct_keys(df: DataFrame, key: str = "product", keep_null: bool = True) -> DataFrame:
    """One row per distinct value of ``key`` (binary comparison; null is one value).

    The distinct is a hash aggregate with a map-side partial step, so a key that holds a large
    share of the rows is collapsed before the shuffle.
    """
    keys = df.select(key)
    if not keep_null:
        keys = keys.where(F.col(key).isNotNull())
    return keys.distinct()


def new_keys(source: DataFrame, target: DataFrame, key: str = "product",
             target_key: str | None = None) -> DataFrame:
    """Distinct ``key`` values of ``source`` with no null-safe equal in ``target``.

    Null equals null, so a null key is new only if the target holds none. The join is an
    equi anti-join; Spark picks broadcast or sort-merge from the sizes it sees at run time.
    """
    tk = target_key or key
    src = distinct_keys(source, key)
    tgt = target.select(F.col(tk).alias("__tk")).distinct()
    return src.join(tgt, src[key].eqNullSafe(tgt["__tk"]), "left_anti")


def new_rows(source: DataFrame, target: DataFrame, keys: list[str], unique: bool = False) -> DataFrame:
    """One row of ``source`` per value of ``keys`` that ``target`` lacks; null equals null.

    ``unique`` tells that no two rows of ``source`` share their keys.

    Rows whose keys are all set are compared by plain equality, which lets a target bucketed by its
    key be read without a shuffle. The few with a null are compared with the target's rows alike.
    """
    rows = source if unique else source.dropDuplicates(keys)
    held = target.select(*[F.col(k).alias(f"__t{i}") for i, k in enumerate(keys)])
    pairs = [(rows[k], held[f"__t{i}"]) for i, k in enumerate(keys)]
    complete = reduce(and_, (key.isNotNull() for key, _ in pairs))
    held_complete = reduce(and_, (key.isNotNull() for _, key in pairs))
    return (rows.where(complete).join(held, [a == b for a, b in pairs], "left_anti")
            .union(rows.where(~complete).join(held.where(~held_complete),
                                              [a.eqNullSafe(b) for a, b in pairs], "left_anti")))


def pending_products(products: DataFrame, classified: DataFrame, key: str = "product",
                     item: str = "item") -> DataFrame:
    """Distinct non-null products with no classified row whose item equals them exactly."""
    done = classified.select(F.col(item).alias(key)).where(F.col(key).isNotNull())
    return distinct_keys(products, key, keep_null=False).join(done, key, "left_anti")


def row_range(df: DataFrame, lo: int, hi: int, col: str = "row_no") -> DataFrame:
    """Rows whose ``col`` lies in the inclusive range [lo, hi]."""
    return df.where(F.col(col).between(lo, hi))
