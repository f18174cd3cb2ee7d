"""End-to-end jobs over named tables: the three stages of the labelling flow and their chain.

Stage 1 (``ingest``): dropped JSON Lines files to the raw offers table, each file once.
Stage 2 (``distinct_products``): the raw offers stream to the distinct products table.
Stage 3 (``classify``): unlabelled products to the classified table, through the model.
Then the classified table is snapshotted as a keyed feature table and upserted into the
serving copy. Every stage is safe to rerun: reruns read only what is new and write nothing
twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.operators import features
from enrichflow.operators.partitioning import spread
from enrichflow.plans.features import snapshot
from enrichflow.schemas import CLASSIFIED_SCHEMA, OFFER_SCHEMA
from enrichflow.sources.offer_files import is_eligible
from enrichflow.sources.tables import append, append_with_schema_policy, create_table_if_absent
from enrichflow.streaming.classify import LabelTables, ModelSettings, label_products
from enrichflow.streaming.dedup import refresh_distinct_keys
from enrichflow.streaming.ingest import ingest_offer_files, offer_rows

def ensure_classified_table(spark: SparkSession, name: str, location: str,
                            replace: bool = False) -> DataFrame:
    """Create the classified table (eight nullable strings) if absent; return its content.

    An existing table is left untouched unless ``replace`` asks to drop and recreate it empty.
    """
    create_table_if_absent(spark, name, CLASSIFIED_SCHEMA, location, replace=replace)
    return spark.table(name)


def append_classified_once(spark: SparkSession, classified_table: str,
                           accepted: DataFrame) -> DataFrame:
    """Append accepted rows whose id the classified table lacks; existing rows never change."""
    spark.catalog.refreshTable(classified_table)
    fresh = accepted.join(spark.table(classified_table).select("id"), "id", "left_anti")
    append(spark, classified_table, fresh.select(*CLASSIFIED_SCHEMA.fieldNames()))
    return spark.table(classified_table)


def publish_features(spark: SparkSession, classified: DataFrame, serving_table: str,
                     feature_table: str | None = None) -> DataFrame:
    """Snapshot ``classified`` as the feature table, then upsert it into ``serving_table``."""
    snap = snapshot(spark, classified, feature_table)
    return features.publish_upsert(spark, snap, serving_table)


def open_schema_append(spark: SparkSession, table: str, lines: DataFrame,
                       schema: StructType, allow_new_columns: bool = True) -> DataFrame:
    """Append parsed ``file_name, body`` lines to ``table`` under ``schema``.

    In open mode columns the table lacks are added first (older rows read null there); in
    closed mode they raise. New rows get ``load_batch`` one above the table's largest.
    """
    rows = offer_rows(spread(lines.where(is_eligible(F.col("file_name")))), schema)
    if "load_batch" in spark.table(table).columns:
        # One scalar: the number of the last ingestion run.
        top = spark.table(table).agg(F.max("load_batch")).first()[0] or 0
        rows = rows.withColumn("load_batch", F.lit(top + 1).cast("long"))
    append_with_schema_policy(spark, table, rows, allow_new_columns)
    return spark.table(table)


@dataclass
class FlowTables:
    """Table names and folders of the whole flow."""

    raw: str
    products: str
    labels: LabelTables
    serving: str
    feature: str
    folder: str


def files_to_products(spark: SparkSession, files_path: str, raw_table: str,
                      products_table: str, folder: str,
                      schema: StructType = OFFER_SCHEMA) -> DataFrame:
    """Stages 1 and 2: ingest the dropped files, then refresh the distinct products table."""
    ingest_offer_files(spark, files_path, raw_table, f"{folder}/ingest_checkpoint",
                       f"{folder}/offer_schema", schema, location=f"{folder}/{raw_table}")
    refresh_distinct_keys(spark, raw_table, products_table, f"{folder}/products_checkpoint",
                          target_location=f"{folder}/{products_table}")
    return spark.table(products_table)


def offers_to_feature_table(spark: SparkSession, files_path: str, tables: FlowTables,
                            settings: ModelSettings, run_id: str | None = None) -> DataFrame:
    """The whole flow: files, raw offers, distinct products, labels, feature table, serving."""
    files_to_products(spark, files_path, tables.raw, tables.products, tables.folder)
    label_products(spark, spark.table(tables.products), tables.labels, settings, run_id)
    spark.catalog.refreshTable(tables.labels.classified)
    return publish_features(spark, spark.table(tables.labels.classified), tables.serving,
                            tables.feature)
