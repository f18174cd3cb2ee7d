"""Distinct products: keep a table of distinct keys up to date from the raw offers stream.

The raw table is read as a stream; bookkeeping columns are dropped; each key is emitted once
across all micro-batches and restarts by streaming deduplication (state in the checkpoint);
and each micro-batch is merged insert-only into the target: keys the target already holds
(null-safe, so at most one null row) are skipped, nothing is updated or deleted.

Skew: one description may hold a large share of all offers. Plain streaming deduplication
shuffles every row by key, which would send that share to one task. Here the first
deduplication runs on (key, salt), with the salt a hash of the row's place in its file, so the hot
key is spread over ``salt_buckets`` tasks; the second deduplication on the key alone then sees
at most ``salt_buckets`` rows per key over the stream's whole life.

Reset: the checkpoint argument is a root folder; the live checkpoint is its newest generation
subfolder. A reset empties the target and starts a new generation together, so the next run
rereads the whole source with empty state. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from enrichflow.operators.selection import new_rows
from enrichflow.sources.offer_files import ANY_AGE
from enrichflow.sources.tables import (append, create_table_if_absent, empty_table,
                                       ensure_sink_table, table_exists)
from enrichflow.streaming.sink import append_stream

_GENERATIONS = "_generations"
# State store kept off-heap and spilled to local disk: the set of keys never stops growing.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_state_store(spark: SparkSession, provider: str | None) -> None:
    """Select the state store for streams started from now on (None keeps the session's).

    A checkpoint remembers the provider it was created with, so a job must keep using the
    same one for the same checkpoint.
    """
    if provider:
        spark.conf.set(_PROVIDER_KEY, provider)


def current_checkpoint(spark: SparkSession, root: str) -> str:
    """The live checkpoint folder under ``root`` (generation 0 until the first reset)."""
    try:
        rows = spark.read.schema("gen int").json(f"{root}/{_GENERATIONS}") \
                    .agg(F.max("gen")).collect()
        gen = rows[0][0] or 0
    except AnalysisException:
        gen = 0
    return f"{root}/gen-{gen:05d}"


def start_new_checkpoint(spark: SparkSession, root: str) -> str:
    """Record a new generation under ``root`` and return its (empty) checkpoint folder."""
    old = int(current_checkpoint(spark, root).rsplit("-", 1)[1])
    spark.createDataFrame([(old + 1,)], "gen int").coalesce(1) \
         .write.mode("append").json(f"{root}/{_GENERATIONS}")
    return current_checkpoint(spark, root)


def dedup_stream(stream: DataFrame, keys: list[str], columns: list[str] | None = None,
                 salt_buckets: int = 64) -> DataFrame:
    """``columns`` (by default the keys) of a table stream, one row per ``keys`` value ever seen.

    Only these columns are read: the salt that spreads a hot key comes from the row's place in
    its file.
    """
    columns = columns or keys
    if salt_buckets <= 1:
        return stream.select(*columns).dropDuplicates(keys)
    salt = F.pmod(F.xxhash64("_metadata.row_index"), F.lit(salt_buckets))
    return (stream.select(*columns, salt.alias("__salt"))
                  .dropDuplicates(keys + ["__salt"])
                  .dropDuplicates(keys)
                  .drop("__salt"))


def insert_new_keys(spark: SparkSession, target: str, batch: DataFrame, keys: list[str]) -> None:
    """Insert-only merge: append the batch's rows, unique by their keys, that the target lacks."""
    spark.catalog.refreshTable(target)
    append(spark, target, new_rows(batch, spark.table(target), keys, unique=True))


def table_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None) -> DataFrame:
    """The new rows of a file-backed table as a stream, in micro-batches of bounded size."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(table)


def refresh_distinct_keys(spark: SparkSession, source_table: str, target_table: str,
                          checkpoint_root: str, key: str | list[str] = "product",
                          reset: bool = False,
                          salt_buckets: int = 64, query_name: str | None = None,
                          state_store: str | None = ROCKSDB_PROVIDER,
                          max_files_per_trigger: int | None = 1000,
                          target_location: str | None = None,
                          columns: list[str] | None = None, buckets: int = 0) -> None:
    """Bring ``target_table`` up to date with the keys of ``source_table``, then stop.

    ``key`` is one column or a list; ``columns`` (by default the keys) are stored, all taken from
    one source row of each key. A missing target is created empty at ``target_location``. With
    ``buckets`` it is bucketed by the first key, so a micro-batch shuffles only its own new rows, however
    large the target grows; choose as many as suit the target's final size.

    ``reset`` (a real boolean) empties the target and discards the stream's progress first,
    so the whole source is read again. Each micro-batch reads at most
    ``max_files_per_trigger`` files, so a first run over a large table proceeds in bounded
    steps, each committed before the next.
    """
    if not source_table or not target_table or not checkpoint_root:
        raise ValueError("source table, target table and checkpoint folder are required")
    if not isinstance(reset, bool):
        raise TypeError("reset must be a bool")
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns or keys)
    if missing := [k for k in keys if k not in columns]:
        raise ValueError(f"the column list lacks the keys {missing}")
    if not table_exists(spark, target_table):
        if target_location is None:
            raise ValueError(f"table {target_table} does not exist; pass target_location")
        create_table_if_absent(spark, target_table,
                               spark.table(source_table).select(*columns).schema, target_location,
                               bucket_by=keys[0], buckets=buckets)
    if reset:
        empty_table(spark, target_table)
        checkpoint = start_new_checkpoint(spark, checkpoint_root)
    else:
        checkpoint = current_checkpoint(spark, checkpoint_root)
    use_state_store(spark, state_store)
    rows = dedup_stream(table_stream(spark, source_table, max_files_per_trigger), keys, columns,
                        salt_buckets)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        insert_new_keys(batch.sparkSession, target_table, batch, keys)

    writer = (rows.writeStream.foreachBatch(merge)
                  .option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
    spark.catalog.refreshTable(target_table)


def stream_distinct_keys(spark: SparkSession, source_table: str, sink_table: str,
                         checkpoint: str, key: str = "product", salt_buckets: int = 64,
                         state_store: str | None = ROCKSDB_PROVIDER,
                         max_files_per_trigger: int | None = 1000,
                         location: str | None = None) -> None:
    """Append each distinct ``key`` of the source stream to ``sink_table`` once, then stop.

    Deduplication state lives in ``checkpoint``, so a restart emits no key again. The sink
    table is created at ``location`` when given.
    """
    use_state_store(spark, state_store)
    keys = dedup_stream(table_stream(spark, source_table, max_files_per_trigger), [key],
                        salt_buckets=salt_buckets)
    ensure_sink_table(spark, sink_table, keys.schema, location)
    append_stream(keys, sink_table, checkpoint)
