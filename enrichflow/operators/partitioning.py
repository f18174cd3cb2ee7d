"""Partitioning and evaluation helpers: spreading narrow inputs, and keeping costly
expressions from being evaluated twice by filter pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin if it has fewer partitions than the cluster's cores.

    Parsing JSON text costs far more CPU per byte than reading it, and a small input table in
    one file is read by one task. Wide inputs (many files or row groups) are left alone, so on
    a large table this adds no shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def filter_computed(df: DataFrame, condition) -> DataFrame:
    """Filter on columns that are costly to compute, evaluating them only once.

    The optimizer pushes a filter below the projection that computes its columns by
    substituting their expressions, so the costly expression would run in the filter and
    again in the projection. A projection holding a non-deterministic column is never
    crossed by a filter, so this adds one (the partition id, always >= 0), lets the filter
    refer to it so that column pruning keeps it, and drops it afterwards.
    """
    fenced = df.withColumn("__fence", F.spark_partition_id())
    return fenced.where(condition & (F.col("__fence") >= 0)).drop("__fence")


def explode_computed(df: DataFrame, array_col: str, keep: list[str], alias: str) -> DataFrame:
    """One row per element of a computed array column (none for empty or null arrays).

    A plain ``explode`` makes the optimizer infer a ``size(array) > 0`` filter and push it
    below the projection that computes the array, so the whole computation would run twice.
    ``explode_outer`` infers nothing; its null rows for empty arrays are dropped afterwards.
    """
    return (df.select(*keep, F.explode_outer(F.col(array_col)).alias(alias))
              .where(F.col(alias).isNotNull()))
