"""File ingest: scraped JSON Lines files to the raw offers table, each file exactly once.

The file stream lists the folder, takes only names matching the filter, and records in its
checkpoint which files it has committed, so a rerun with no new files adds nothing and a run
stopped between arrivals resumes where it stopped. ``availableNow`` drains what is there in
bounded micro-batches (``max_files_per_trigger``) and stops. The job is map-only: lines are
parsed where they are read and appended; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.functions.json_lines import is_blank, with_offer_fields
from enrichflow.functions.text import file_name_timestamp
from enrichflow.schemas import OFFER_SCHEMA
from enrichflow.sources.offer_files import (ELIGIBLE_SUFFIX, read_line_files,
                                            stored_or_new_schema)
from enrichflow.sources.tables import ensure_sink_table, table_exists
from enrichflow.streaming.sink import append_stream


def offer_rows(lines: DataFrame, schema: StructType = OFFER_SCHEMA,
               with_processed_time: bool = False) -> DataFrame:
    """Raw-table rows for ``file_name, body`` lines: one per non-blank line.

    Known fields come from strict JSON objects; everything else is kept in ``_rescued_data``;
    ``DATASOURCE`` is the file name. With ``with_processed_time``, ``PROCESSED_TIME`` is the
    stamp in the file name (null when the name has none).
    """
    rows = with_offer_fields(lines.where(~is_blank(F.col("body"))), "body", schema, [],
                             "file_name")
    if with_processed_time:
        rows = rows.withColumn("PROCESSED_TIME", file_name_timestamp(F.col("DATASOURCE")))
    return rows


def _check_closed_schema(spark: SparkSession, table: str, rows: DataFrame) -> None:
    if not table_exists(spark, table):
        return
    have = set(spark.table(table).columns)
    new = [c for c in rows.columns if c not in have]
    if new:
        raise ValueError(f"table {table} is closed to new columns; the files bring {new}")


def ingest_offer_files(spark: SparkSession, path: str, table: str, checkpoint: str,
                       schema_location: str, initial_schema: StructType | None = OFFER_SCHEMA,
                       pattern: str = "*" + ELIGIBLE_SUFFIX,
                       max_files_per_trigger: int | None = 1000,
                       query_name: str | None = None,
                       with_processed_time: bool = False,
                       location: str | None = None,
                       max_file_age: str | None = None,
                       typed: bool = False) -> None:
    """Append every not-yet-seen matching file under ``path`` to ``table``, then stop.

    The schema is read from ``schema_location``; at the first run ``initial_schema`` (or, if
    None, a schema inferred from the files, with typed values if ``typed``) is stored there. The raw table is closed: if it
    lacks a column the stored schema produces, the run fails before writing. The table is
    created on the first run, at ``location`` when given; rows it already holds stay, and several
    folders, each with its own checkpoint, can feed it. Files are taken whatever their age unless
    ``max_file_age`` is given.
    """
    schema = stored_or_new_schema(
        spark, schema_location, initial_schema,
        infer_from=None if initial_schema is not None else
        read_line_files(spark, path, pattern, streaming=False), typed=typed)
    rows = offer_rows(read_line_files(spark, path, pattern, streaming=True,
                                      max_files_per_trigger=max_files_per_trigger,
                                      max_file_age=max_file_age), schema,
                      with_processed_time)
    _check_closed_schema(spark, table, rows)
    ensure_sink_table(spark, table, rows.schema, location)
    append_stream(rows, table, checkpoint, query_name)
