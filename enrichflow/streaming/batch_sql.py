"""Running caller-supplied SQL on every micro-batch of a stream.

Each micro-batch is exposed as a temporary view, and the SQL text runs in the micro-batch's session
beside the stored tables. The text names the view as ``{batch}`` or under a name the caller gives:

    INSERT INTO products SELECT DISTINCT b.product FROM {batch} b
    LEFT ANTI JOIN products p ON b.product <=> p.product

Given the name of the table that the statement inserts into, its rows arrive exactly once: they go to a
table made for the micro-batch, whose files then move into the target under the batch's name. A
micro-batch that runs again after a failure finds them and adds nothing.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from enrichflow.session import unique_table_name
from enrichflow.sources.tables import create_table_if_absent, quote_ident
from enrichflow.streaming.sink import stream_id, write_batch_once

BATCH_PLACEHOLDER = "{batch}"


def insert_new_keys_sql(target: str, key: str) -> str:
    """SQL that appends the batch's keys the target lacks (null-safe), like a MERGE that only
    inserts."""
    t = "`" + "`.`".join(target.split(".")) + "`"
    k = "`" + key + "`"
    return (f"INSERT INTO {t} SELECT DISTINCT b.{k} FROM {BATCH_PLACEHOLDER} b "
            f"LEFT ANTI JOIN {t} p ON b.{k} <=> p.{k}")


def inserting_into(statement: str, target: str, other: str) -> str:
    """``statement`` with its rows going to the table ``other`` instead of ``target``.

    Only the name after INSERT INTO is replaced; the statement may read ``target`` as well.
    """
    parts = r"\s*\.\s*".join(f"(?:{re.escape(p)}|{re.escape(quote_ident(p))})" for p in target.split("."))
    found = re.subn(rf"(\bINSERT\s+INTO\s+(?:TABLE\s+)?){parts}(?=[\s(]|$)",
                    lambda m: m[1] + quote_ident(other), statement, count=1, flags=re.IGNORECASE)
    if not found[1]:
        raise ValueError(f"the SQL does not insert into {target}")
    return found[0]


def _insert_once(spark: SparkSession, statement: str, target: str, name: str) -> None:
    def write(folder: str) -> None:
        staging = unique_table_name("batch")
        create_table_if_absent(spark, staging, spark.table(target).schema, folder)
        try:
            spark.sql(inserting_into(statement, target, staging))
        finally:  # the files stay, only the name goes
            spark.sql(f"DROP TABLE {quote_ident(staging)}")

    spark.catalog.refreshTable(target)
    write_batch_once(spark, target, name, write)
    spark.catalog.refreshTable(target)


def run_sql_per_batch(stream: DataFrame, sql: str, checkpoint: str,
                      available_now: bool = True, view: str | None = None,
                      target: str | None = None) -> None:
    """Run ``sql`` on each micro-batch of ``stream``, then stop.

    The statement names the micro-batch as ``{batch}``, or as ``view`` if a name is given. With
    ``target`` (an unpartitioned Parquet table) it must be one INSERT INTO that table, and each
    micro-batch adds its rows once, whatever fails. Without, any statement will do, but one that a
    failure interrupts runs again.
    """
    if BATCH_PLACEHOLDER not in sql and view is None:
        raise ValueError(f"the SQL must name the micro-batch as {BATCH_PLACEHOLDER}")
    view = view or f"batch_{uuid.uuid4().hex[:12]}"
    text = sql.replace(BATCH_PLACEHOLDER, f"`{view}`")
    if target is not None:
        inserting_into(text, target, target)  # refuse other statements before the stream starts

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.createOrReplaceTempView(view)
        if target is None:
            spark.sql(text)
        else:
            _insert_once(spark, text, target, f"{stream_id(spark, checkpoint)}-{batch_id}")

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()
    if target is not None:
        stream.sparkSession.catalog.refreshTable(target)
