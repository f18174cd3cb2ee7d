"""Feature table snapshot, key checks, and keyed publishing into a serving copy.

Primary keys are not enforced by Parquet tables, so the snapshot checks its key with one
aggregate per id (``min`` and ``max`` of the whole row, combined map-side): an id whose
smallest and largest rows are equal holds one distinct row. Conflicting ids go to a quarantine
table instead of the snapshot. Publishing is a full outer join on the key written to a new
version folder, then switched in one catalog step.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.schemas import CATEGORY_VALUES, CLASSIFIED_COLUMNS, EDIBLE_VALUES, LABEL_FIELDS
from enrichflow.sources.tables import (append, create_table, replace_contents, set_table_metadata,
                                       table_exists)

COMPARED_COLUMNS = ["item"] + LABEL_FIELDS


class NullKeyError(ValueError):
    """A primary-key check failed (null key)."""


def _row(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def key_profile(df: DataFrame, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """Per key: ``rows``, and ``lo``/``hi`` = smallest and largest whole row (equal if one)."""
    cols = columns or df.columns
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                               F.min(_row(cols)).alias("lo"), F.max(_row(cols)).alias("hi"))


def duplicate_keys(df: DataFrame, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """Keys on two or more rows: ``rows``, ``distinct_rows`` (nulls equal), ``conflicting``."""
    cols = columns or df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy(key)
                   .agg(F.sum("__n").cast("long").alias("rows"),
                        F.count(F.lit(1)).cast("long").alias("distinct_rows"))
                   .where(F.col("rows") >= 2)
                   .withColumn("conflicting", F.col("distinct_rows") > 1))


def split_by_key(df: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(rows of keys holding one distinct row, keys holding conflicting rows)."""
    cols = df.columns
    prof = key_profile(df, key, cols)
    single = prof.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        *[F.col("lo." + c).alias(c) for c in cols])
    conflicts = prof.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(key, "rows")
    return single, conflicts


def snapshot_feature_table(spark: SparkSession, source: DataFrame, name: str, location: str,
                           quarantine: str, quarantine_location: str, key: str = "id",
                           description: str = "Products feature table",
                           tags: dict[str, str] | None = None) -> DataFrame:
    """Write ``source`` as a keyed feature table; returns the published rows.

    Exact duplicate rows collapse; a null key fails the job before anything is written;
    conflicting keys are written to ``quarantine`` and left out. The table carries the
    description, the tags and its primary key as table properties. A rerun replaces the
    snapshot in one step.
    """
    if source.where(F.col(key).isNull()).limit(1).count() > 0:
        raise NullKeyError(f"the feature table key {key} is null on some rows; nothing written")
    single, conflicts = split_by_key(source, key)
    single = single.checkpoint(eager=True)
    props = dict(tags if tags is not None else {"team": "analytics"})
    props["primary_key"] = key
    _write_or_replace(spark, conflicts, quarantine, quarantine_location, None, None)
    _write_or_replace(spark, single, name, location, description, props)
    return spark.table(name)


def merged_answers(classified: DataFrame) -> DataFrame:
    """One row for each id whose conflicting answers complete each other.

    Nulls and labels outside their domains contradict nothing. What is left must be one value at most per
    attribute, and all rows must name the same item; ids for which this fails give no row.
    """
    allowed = {"categoria": CATEGORY_VALUES, "comestivel": EDIBLE_VALUES}
    values = {c: F.when(F.col(c).isin(allowed[c]), F.col(c)) if c in allowed else F.col(c)
              for c in LABEL_FIELDS}
    row = _row(CLASSIFIED_COLUMNS)
    ranges = classified.groupBy("id").agg(
        (~F.min(row).eqNullSafe(F.max(row))).alias("conflicting"),
        F.min("item").alias("item"), F.max("item").alias("last_item"),
        *[F.min(value).alias(c) for c, value in values.items()],
        *[F.max(value).alias(f"last_{c}") for c, value in values.items()])
    agreed = [F.col(c).eqNullSafe(F.col(f"last_{c}")) for c in COMPARED_COLUMNS]
    return ranges.where(reduce(and_, agreed, F.col("conflicting"))).select(*CLASSIFIED_COLUMNS)


def release_merged(spark: SparkSession, classified: DataFrame, name: str,
                   quarantine: str) -> DataFrame:
    """Move quarantined ids whose answers complete each other into the feature table ``name``.

    Returns the merged rows. Ids that contradict themselves stay in ``quarantine``. A rerun adds nothing,
    and one after a stop between the two writes finishes the second.
    """
    merged = merged_answers(classified).checkpoint()
    append(spark, name, merged.join(spark.table(name).select("id"), "id", "left_anti"))
    held = spark.table(quarantine)
    replace_contents(spark, quarantine, held.join(merged.select("id"), "id", "left_anti"))
    return merged


def _write_or_replace(spark: SparkSession, df: DataFrame, name: str, location: str,
                      comment: str | None, props: dict[str, str] | None) -> None:
    if table_exists(spark, name):
        replace_contents(spark, name, df)
        set_table_metadata(spark, name, comment, props)
    else:
        create_table(spark, name, df, location, comment, props)


def _compare(src: DataFrame, tgt: DataFrame, key: str) -> DataFrame:
    s = src.select(key, *[F.col(c).alias("s_" + c) for c in COMPARED_COLUMNS],
                   F.lit(True).alias("in_s"))
    t = tgt.select(key, *[F.col(c).alias("t_" + c) for c in COMPARED_COLUMNS],
                   F.col("published_at").alias("t_published_at"), F.lit(True).alias("in_t"))
    return s.join(t, key, "full_outer")


def _changed(c: str) -> Column:
    return ~F.col("s_" + c).eqNullSafe(F.col("t_" + c))


def serving_diff(source: DataFrame, serving: DataFrame, key: str = "id") -> DataFrame:
    """Per key in either side: change = insert, kept, unchanged or update, and which columns."""
    j = _compare(source, serving, key)
    names = F.filter(F.array(*[F.when(_changed(c), F.lit(c)) for c in COMPARED_COLUMNS]),
                     lambda x: x.isNotNull())
    both = F.col("in_s").isNotNull() & F.col("in_t").isNotNull()
    change = (F.when(F.col("in_t").isNull(), F.lit("insert"))
               .when(F.col("in_s").isNull(), F.lit("kept"))
               .when(F.size(names) == 0, F.lit("unchanged"))
               .otherwise(F.lit("update")))
    empty = F.array().cast("array<string>")
    return j.select(key, change.alias("change"),
                    F.when(both & (F.size(names) > 0), names).otherwise(empty)
                     .alias("changed_columns"))


def upserted(source: DataFrame, serving: DataFrame, key: str = "id",
             now: Column | None = None) -> DataFrame:
    """The serving copy after a keyed upsert: source wins on a match, others are kept.

    ``published_at`` keeps the target's value for unchanged rows and is ``now`` otherwise.
    """
    now = now if now is not None else F.localtimestamp()
    j = _compare(source, serving, key)
    unchanged = F.col("in_s").isNotNull() & F.col("in_t").isNotNull() & ~F.exists(
        F.array(*[_changed(c) for c in COMPARED_COLUMNS]), lambda x: x)
    cols = [F.when(F.col("in_s").isNotNull(), F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c)
            for c in COMPARED_COLUMNS]
    published = (F.when(F.col("in_s").isNull() | unchanged, F.col("t_published_at"))
                  .otherwise(now.cast("timestamp_ntz")).alias("published_at"))
    return j.select(key, *cols, published)


def publish_upsert(spark: SparkSession, source: DataFrame, serving_table: str,
                   key: str = "id") -> DataFrame:
    """Upsert ``source`` into ``serving_table`` by key, switching readers in one step."""
    new = upserted(source, spark.table(serving_table), key)
    replace_contents(spark, serving_table, new)
    return spark.table(serving_table)


def feature_source(classified: DataFrame) -> DataFrame:
    """Classified rows in the feature table's column order."""
    return classified.select(*CLASSIFIED_COLUMNS)
