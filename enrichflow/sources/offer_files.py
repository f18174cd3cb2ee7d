"""Scraped JSON Lines files: line frames and the stored schema.

Files are read as text (one row per line) and parsed with the strict JSON expressions of
``functions.json_lines``, so a malformed line never poisons its file and nothing outside the
stored schema is lost: it goes to ``_rescued_data``.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from enrichflow.functions.json_lines import is_blank
from enrichflow.sources.json_types import infer_schema

ELIGIBLE_SUFFIX = ".json"
#: Spark's file streams skip files much older than the newest; this age switches that off.
ANY_AGE = "100000d"


def is_eligible(file_name: Column) -> Column:
    """Files the ingest takes: names ending exactly in ``.json`` (case matters)."""
    return file_name.endswith(ELIGIBLE_SUFFIX)


def usable_lines(lines: DataFrame, body: str = "body", file_name: str = "file_name") -> DataFrame:
    """Non-blank lines of eligible files."""
    return lines.where(is_eligible(F.col(file_name)) & ~is_blank(F.col(body)))


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """``field, data_type`` for every top-level field, types as Spark's simple type strings."""
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields],
                                 "field string, data_type string")


def store_schema(spark: SparkSession, location: str, schema: StructType) -> None:
    """Save the schema where later runs read it. The first schema stored at a location holds."""
    (spark.createDataFrame([(time.time_ns(), schema.json())], "stored_at long, schema string")
          .coalesce(1).write.mode("append").json(location))


def load_schema(spark: SparkSession, location: str) -> StructType | None:
    """The stored schema, or None when none has been stored yet."""
    try:
        first = (spark.read.schema("stored_at long, schema string").json(location)
                 .agg(F.min_by("schema", "stored_at")).first()[0])
    except AnalysisException:
        return None
    return None if first is None else StructType.fromJson(json.loads(first))


def stored_or_new_schema(spark: SparkSession, location: str,
                         initial: StructType | None = None,
                         infer_from: DataFrame | None = None, typed: bool = False) -> StructType:
    """Reuse the stored schema; at the first run store ``initial`` or infer it from lines.

    An inferred schema holds strings only, unless ``typed``. Files without any object give an empty
    schema, which is not stored.
    """
    schema = load_schema(spark, location)
    if schema is not None:
        return schema
    if initial is None:
        if infer_from is None:
            raise ValueError("no stored schema: pass an initial schema or lines to infer from")
        initial = infer_schema(usable_lines(infer_from), typed=typed)
        if not initial.fields:
            return initial
    store_schema(spark, location, initial)
    return load_schema(spark, location)


def read_line_files(spark: SparkSession, path: str, pattern: str = "*" + ELIGIBLE_SUFFIX,
                    streaming: bool = True, max_files_per_trigger: int | None = None,
                    max_file_age: str | None = None) -> DataFrame:
    """Lines of the files under ``path`` (a folder or glob) matching ``pattern``.

    Columns: ``file_name`` (from file metadata) and ``body``. Lines are split on ``\\n`` only,
    so a stray carriage return inside a line does not cut it in two.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("pathGlobFilter", pattern).option("lineSep", "\n")
    if streaming:
        reader = reader.option("maxFileAge", max_file_age or ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
