"""Appending micro-batches to a table so that each arrives exactly once.

Rows that the table already holds stay, several streams can feed one table, and batch jobs can
append to it too. A micro-batch is written to a folder of its own under the table first, which is then
marked as whole; its files move into the table under names made from the stream and the batch number.
If the batch runs again after a failure, a whole copy is found and only the rest is moved; a copy that
was cut off is left aside.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from enrichflow.sources.tables import align_to_schema, table_location

_WHOLE = "_whole-"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it created ``checkpoint``."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def write_batch_once(spark: SparkSession, table: str, name: str, write: Callable[[str], None]) -> None:
    """Add the Parquet files that ``write(folder)`` makes to ``table``, unless ``name`` already did.

    The table must be unpartitioned, unbucketed Parquet.
    """
    location = table_location(spark, table)
    staged = f"{location}/_batches/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())

    def names_in(folder: str) -> list[str]:
        if not files.exists(path(folder)):
            return []
        return [status.getPath().getName() for status in files.listStatus(path(folder))]

    whole = min((n[len(_WHOLE):] for n in names_in(staged) if n.startswith(_WHOLE)), default=None)
    if whole is None:
        whole = uuid.uuid4().hex
        write(f"{staged}/{whole}")
        files.create(path(f"{staged}/{_WHOLE}{whole}")).close()
    for part in names_in(f"{staged}/{whole}"):
        if part.startswith("part-") and not files.rename(
                path(f"{staged}/{whole}/{part}"), path(f"{location}/part-{name}-{part[5:]}")):
            raise OSError(f"cannot move {part} of batch {name} into {table}")


def append_batch_once(batch: DataFrame, table: str, name: str) -> None:
    """Append the rows of ``batch`` to ``table``, unless ``name`` already did."""
    spark = batch.sparkSession
    write_batch_once(spark, table, name, lambda folder: align_to_schema(
        batch, spark.table(table).schema).write.parquet(folder))


def append_stream(rows: DataFrame, table: str, checkpoint: str,
                  query_name: str | None = None) -> None:
    """Append all available rows of the stream ``rows`` to ``table``, then stop."""
    def run(batch: DataFrame, batch_id: int) -> None:
        append_batch_once(batch, table, f"{stream_id(batch.sparkSession, checkpoint)}-{batch_id}")

    writer = (rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
    rows.sparkSession.catalog.refreshTable(table)
