"""Tables in the session catalog: create, append, replace, widen, and the load-control log.

Stock Spark has no ``MERGE``, ``DELETE`` or primary keys on Parquet tables, so every change that
is not a plain append is written as a new version folder and then switched in one catalog step
(``ALTER TABLE .. SET LOCATION``). Readers see either the old or the new version, never a mix,
and the table being read is never overwritten in place. Old versions stay on disk until an
operator clears them.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from enrichflow.schemas import LOAD_LOG_SCHEMA


def quote_ident(name: str) -> str:
    """Backtick-quote each part of a (possibly qualified) table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_column(name: str) -> str:
    """Backtick-quote a column name, dots included."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal for ``value`` (used only for paths, comments and property values)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = (spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}")
            .where(F.col("col_name") == "Location").select("data_type").collect())
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0][0]


def _next_version_path(location: str) -> str:
    base = re.sub(r"\.v[0-9a-f]{12}$", "", location.rstrip("/"))
    return f"{base}.v{uuid.uuid4().hex[:12]}"


def create_table(spark: SparkSession, name: str, df: DataFrame, location: str,
                 comment: str | None = None, properties: dict[str, str] | None = None,
                 fmt: str = "parquet") -> None:
    """Write ``df`` to ``location`` and register it as table ``name`` (fails if it exists)."""
    df.write.format(fmt).option("path", location).saveAsTable(name)
    set_table_metadata(spark, name, comment, properties)


def set_table_metadata(spark: SparkSession, name: str, comment: str | None,
                       properties: dict[str, str] | None) -> None:
    props = dict(properties or {})
    if comment is not None:
        props["comment"] = comment
    if props:
        body = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {quote_ident(name)} SET TBLPROPERTIES ({body})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"]
            for r in spark.sql(f"SHOW TBLPROPERTIES {quote_ident(name)}").collect()}


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description


def create_table_if_absent(spark: SparkSession, name: str, schema: StructType, location: str,
                           replace: bool = False, fmt: str = "parquet",
                           partition_by: str | None = None, bucket_by: str | None = None,
                           buckets: int = 0) -> bool:
    """Create an empty table with ``schema`` unless it exists; returns True if it was created.

    The table can be partitioned by one column, which then comes last, and bucketed by one.

    With ``replace`` an existing table is dropped from the catalog first and recreated empty, in a
    new version folder beside ``location``, so its old files are neither deleted nor read again.
    """
    if table_exists(spark, name):
        if not replace:
            return False
        spark.sql(f"DROP TABLE {quote_ident(name)}")
        location = _next_version_path(location)
    # A catalog entry over an empty folder: no Spark job is needed to create it.
    layout = f"PARTITIONED BY ({quote_column(partition_by)}) " if partition_by else ""
    if buckets:
        layout += f"CLUSTERED BY ({quote_column(bucket_by)}) INTO {buckets} BUCKETS "
    spark.sql(f"CREATE TABLE {quote_ident(name)} ({schema.toDDL()}) USING {fmt} {layout}"
              f"LOCATION {sql_string(location)}")
    return True


def ensure_sink_table(spark: SparkSession, name: str, schema: StructType,
                      location: str | None) -> None:
    """Create a stream's sink table (metadata only) unless it exists: at ``location``, or in the
    session's warehouse."""
    if not table_exists(spark, name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``df`` in the column order of ``schema``; missing columns read null."""
    present = set(df.columns)
    return df.select([
        (F.col(quote_column(f.name)) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append ``df`` to table ``name``, matching columns by name."""
    target = spark.table(name).schema
    extra = [c for c in df.columns if c not in target.fieldNames()]
    if extra:
        raise ValueError(f"columns {extra} are not in table {name}")
    align_to_schema(df, target).write.mode("append").insertInto(name)
    spark.catalog.refreshTable(name)


def append_with_schema_policy(spark: SparkSession, name: str, df: DataFrame,
                              allow_new_columns: bool) -> None:
    """Append ``df``; new columns raise (closed) or widen the table first (open).

    In open mode new columns are added at the end of the table; older rows read null there.
    """
    target = spark.table(name).schema
    known = set(target.fieldNames())
    new_fields = [f for f in df.schema.fields if f.name not in known]
    if new_fields:
        if not allow_new_columns:
            raise ValueError(
                f"table {name} does not accept new columns {[f.name for f in new_fields]}")
        cols = ", ".join(f"{quote_column(f.name)} {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {quote_ident(name)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    append(spark, name, df)


def replace_contents(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Make ``df`` the new content of table ``name``; returns the new path.

    ``df`` may read from ``name`` itself: it is written to a new version folder first, laid out like
    the table, and only then does the table switch to that folder. Rows that another job appends to
    the old version while this runs are lost, so jobs that replace and jobs that append must take turns.
    Readers see the old or the new version; only a partitioned table lists its partitions anew after
    the switch, so they must wait for that.
    """
    path = _next_version_path(table_location(spark, name))
    table, version = quote_ident(name), quote_ident(f"version_{uuid.uuid4().hex[:12]}")
    partitioned = any(c.isPartition for c in spark.catalog.listColumns(name))
    spark.sql(f"CREATE TABLE {version} LIKE {table} LOCATION {sql_string(path)}")
    try:
        align_to_schema(df, spark.table(name).schema).write.insertInto(version.strip("`"))
    finally:  # the files stay, only the name goes
        spark.sql(f"DROP TABLE {version}")
    if partitioned:
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
            column, value = row[0].split("=", 1)
            spark.sql(f"ALTER TABLE {table} DROP PARTITION "
                      f"({quote_column(column)} = {sql_string(unquote(value))})")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string(path)}")
    if partitioned:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return path


def empty_table(spark: SparkSession, name: str) -> str:
    """Empty table ``name`` by switching it to a new, empty version folder."""
    schema = spark.table(name).schema
    return replace_contents(spark, name, spark.createDataFrame([], schema))


def expire_runs(spark: SparkSession, name: str, keep: int, column: str = "load_batch") -> int:
    """Drop the rows of old ingestion runs from ``name``; returns how many runs went.

    The table must be partitioned by the run's number ``column``. Runs within ``keep`` of the newest stay.
    Only partitions are dropped, so no file that stays is rewritten, and a stream that reads the table
    carries on from its checkpoint without seeing a row twice. Files of a table with an own location stay on
    disk until they are cleared; a stream that starts afresh would still read them.
    """
    if keep < 1:
        raise ValueError("at least the newest run must be kept")
    table = quote_ident(name)
    # One name per run, from the catalog alone.
    listed = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    runs = [int(value) for value in listed if value.lstrip("-").isdigit()]
    old = sorted(run for run in runs if run <= max(runs) - keep)
    if old:
        parts = ", ".join(f"PARTITION ({quote_column(column)} = {run})" for run in old)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")
        spark.catalog.refreshTable(name)
    return len(old)


# Load-control log -------------------------------------------------------------------------------

# Column that files log rows by table, so a table's rows can be dropped without rewriting others.
LOG_PART = "table_key"


def _log_part(table_name: Column) -> Column:
    """A key that is safe in a folder name and differs for null, empty and spaced names."""
    return F.coalesce(F.md5(table_name), F.lit("none"))


def create_load_log(spark: SparkSession, name: str, location: str, partitioned: bool = False) -> bool:
    """Create the load-control log (TABLENAME, MESSAGE as unbounded strings) if absent.

    A ``partitioned`` log has one more column, ``table_key``, that files rows by table. Deleting a table's
    rows then rewrites nothing; ``read_load_log`` leaves the column out.
    """
    if not partitioned:
        return create_table_if_absent(spark, name, LOAD_LOG_SCHEMA, location)
    schema = StructType([*LOAD_LOG_SCHEMA.fields, StructField(LOG_PART, StringType())])
    return create_table_if_absent(spark, name, schema, location, partition_by=LOG_PART)


def read_load_log(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).drop(LOG_PART)


def append_to_load_log(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows of (TABLENAME, MESSAGE); also to a log without partitions."""
    if LOG_PART in spark.table(name).columns:
        rows = rows.withColumn(LOG_PART, _log_part(F.col("TABLENAME")))
    append(spark, name, rows)


def append_load_log(spark: SparkSession, name: str, entries: list[tuple[str, str | None]]) -> None:
    """Append (table name, message) entries as data; nothing is pasted into SQL text."""
    append_to_load_log(spark, name, spark.createDataFrame(entries, LOAD_LOG_SCHEMA))


def delete_load_log(spark: SparkSession, name: str, table_name: str) -> None:
    """Remove every log row whose TABLENAME equals ``table_name`` exactly; keep all others.

    The table's partition is dropped, which rewrites nothing. A log without partitions is rewritten.
    """
    if LOG_PART in spark.table(name).columns:
        key = hashlib.md5(table_name.encode()).hexdigest()
        spark.sql(f"ALTER TABLE {quote_ident(name)} DROP IF EXISTS PARTITION ({LOG_PART} = '{key}')")
        spark.catalog.refreshTable(name)
        return
    log = spark.table(name)
    keep: Column = ~F.col("TABLENAME").eqNullSafe(F.lit(table_name))
    replace_contents(spark, name, log.where(keep))
