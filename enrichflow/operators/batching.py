"""Numbering rows and cutting them into model requests without a single-partition sort.

``row_number()`` over a window with no partition key moves every row into one task. Instead,
rows are range-partitioned on the sort key, sorted within each partition, and numbered locally;
each partition's starting offset comes from the per-partition counts (one small row per
partition). The range-partitioned rows are checkpointed first, so the counts and the numbering
see the same split even though range bounds come from sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.text import json_item_list, md5_hex, plain_item_list, render_prompt
from enrichflow.schemas import BATCH_SIZE
from enrichflow.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order_by: list[str], out: str = "row_no",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n without gaps, in ascending (binary) order of ``order_by``.

    Ties get distinct consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc() for c in order_by]
    local = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("__part", F.spark_partition_id())
               .withColumn("__local", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("__part").cast("long"), _LOCAL_BITS)))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a window over it is tiny, and the result is bounded by n rows.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    return (local.join(F.broadcast(offsets), "__part")
                 .withColumn(out, F.col("__offset") + F.col("__local") + F.lit(1))
                 .drop("__part", "__local", "__offset"))


def consecutive_batches(numbered: DataFrame, size: int = BATCH_SIZE, row_no: str = "row_no",
                        out: str = "batch_no") -> DataFrame:
    """Batch k holds rows (k*size, (k+1)*size]; only the last batch may be partial."""
    return numbered.withColumn(out, F.floor((F.col(row_no) - 1) / size).cast("long"))


def hash_bucket(key: Column, digits: int = 1) -> Column:
    """Leading hex digits of the key's MD5: 16 buckets per digit of prefix."""
    return F.substring(md5_hex(key), 1, digits)


def bucket_batches(keys: DataFrame, key: str = "product", size: int = BATCH_SIZE,
                   digits: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Assign each key a (bucket, batch_no): batches of ``size`` in key order within its bucket.

    Each bucket has at most one partial batch, so a run makes at most one extra call per
    bucket compared with consecutive batches, and no step sorts all keys in one task.
    """
    if not 1 <= digits <= 4:
        raise ValueError("digits must lie between 1 and 4")
    with_bucket = keys.withColumn("bucket", hash_bucket(F.col(key), digits))
    numbered = number_rows(with_bucket, ["bucket", key], "__row", num_partitions)
    starts = numbered.groupBy("bucket").agg(F.min("__row").alias("__start"))
    # At most 16**digits rows: small enough to broadcast by construction.
    ranked = numbered.join(F.broadcast(starts), "bucket")
    rank = F.col("__row") - F.col("__start")
    return (ranked.withColumn("batch_no", F.floor(rank / size).cast("long"))
                  .drop("__row", "__start"))


def batch_item_lists(assigned: DataFrame, key: str = "product",
                     group: list[str] | None = None) -> DataFrame:
    """One row per batch: ``items`` sorted in binary order and ``n_items`` (at most the size)."""
    group = group or ["bucket", "batch_no"]
    return (assigned.groupBy(*group)
                    .agg(F.array_sort(F.collect_list(key)).alias("items"))
                    .withColumn("n_items", F.size("items").cast("int")))


def render_item_lists(batches: DataFrame) -> DataFrame:
    """Add ``plain_list`` (``[a, b]``) and ``json_list`` (a JSON array of strings)."""
    return (batches.withColumn("plain_list", plain_item_list(F.col("items")))
                   .withColumn("json_list", json_item_list(F.col("items"))))


def with_prompts(batches: DataFrame, template: str) -> DataFrame:
    """Add ``prompt``: the template with its placeholder replaced by the JSON item list."""
    return batches.withColumn("prompt", render_prompt(template, json_item_list(F.col("items"))))


def build_requests(pending: DataFrame, template: str, key: str = "product",
                   size: int = BATCH_SIZE, digits: int = 1,
                   num_partitions: int | None = None) -> DataFrame:
    """Model requests: ``bucket, batch_no, items, n_items, prompt`` for the pending keys."""
    assigned = bucket_batches(pending, key, size, digits, num_partitions)
    return with_prompts(batch_item_lists(assigned, key), template)
