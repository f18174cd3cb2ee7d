"""Jobs over the raw offers table: bookkeeping removal, new keys and per-product history.

The raw table is the largest, and one description may hold a large share of its rows. Every
aggregate here combines map-side before its shuffle, and joins with the products or labels
run only after the offers are reduced to one row per (group, product), so no task receives
the rows of a hot product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.operators import selection
from enrichflow.plans.io import read_table

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
APPROX_RSD = 0.02


def spider_of(source: Column) -> Column:
    """The scraper a file came from: the part of its name before the first ``-``."""
    return F.substring_index(source, "-", 1)


def offers_without_bookkeeping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw offer row with the six bookkeeping, rescue and lineage columns removed."""
    return selection.drop_bookkeeping(read_table(spark, tables_dir, "offers_bronze"))


def insert_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct offered products the products table lacks (null-safe: one null at most)."""
    offers = read_table(spark, tables_dir, "offers_bronze")
    products = read_table(spark, tables_dir, "products_silver")
    return selection.new_keys(offers, products, "product")


def product_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: first ingestion run, first file in it, number of offers and of files."""
    offers = read_table(spark, tables_dir, "offers_bronze").where(F.col("product").isNotNull())
    per_file = offers.groupBy("product", "DATASOURCE").agg(
        F.count(F.lit(1)).alias("n"), F.min("load_batch").alias("b"))
    first = F.min(F.struct(F.col("b"), F.col("DATASOURCE")))
    return (per_file.groupBy("product")
                    .agg(first.alias("first"), F.sum("n").cast("long").alias("offers"),
                         F.count(F.lit(1)).cast("long").alias("sources"))
                    .select("product", F.col("first.b").alias("first_batch"),
                            F.col("first.DATASOURCE").alias("first_source"),
                            "offers", "sources"))


def new_products_per_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion run: rows, products first seen in it, and rows without a product."""
    offers = read_table(spark, tables_dir, "offers_bronze")
    runs = offers.groupBy("load_batch").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(F.col("product").isNull(), 1)).cast("long").alias("null_rows"))
    firsts = (offers.where(F.col("product").isNotNull())
                    .groupBy("product").agg(F.min("load_batch").alias("load_batch"))
                    .groupBy("load_batch").agg(F.count(F.lit(1)).alias("new_products")))
    return (runs.join(firsts, "load_batch", "left")
                .select("load_batch", "rows",
                        F.coalesce("new_products", F.lit(0)).cast("long").alias("new_products"),
                        "null_rows"))


def approx_distinct_products(spark: SparkSession, tables_dir: str,
                             rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct products and model calls per spider, from one sketch per task."""
    offers = read_table(spark, tables_dir, "offers_bronze")
    est = (offers.groupBy(spider_of(F.col("DATASOURCE")).alias("spider"))
                 .agg(F.approx_count_distinct("product", rsd).cast("long")
                      .alias("approx_products")))
    return est.withColumn("approx_calls", F.ceil(F.col("approx_products") / 10).cast("long"))


def offer_label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spider: offers, offers without product, labelled and unlabelled offers, products."""
    offers = read_table(spark, tables_dir, "offers_bronze")
    per_product = offers.groupBy(spider_of(F.col("DATASOURCE")).alias("spider"), "product") \
                        .agg(F.count(F.lit(1)).alias("n"))
    items = (read_table(spark, tables_dir, "products_classified")
             .select(F.col("item").alias("product")).distinct()
             .withColumn("labelled", F.lit(True)))
    joined = per_product.join(items, "product", "left")
    is_labelled = F.coalesce(F.col("labelled"), F.lit(False))
    return joined.groupBy("spider").agg(
        F.sum("n").cast("long").alias("offers"),
        F.coalesce(F.sum(F.when(F.col("product").isNull(), F.col("n"))), F.lit(0))
         .cast("long").alias("null_product"),
        F.coalesce(F.sum(F.when(is_labelled, F.col("n"))), F.lit(0)).cast("long")
         .alias("labelled"),
        F.coalesce(F.sum(F.when(F.col("product").isNotNull() & ~is_labelled, F.col("n"))),
                   F.lit(0)).cast("long").alias("unlabelled"),
        F.count(F.when(is_labelled, 1)).cast("long").alias("labelled_products"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) -----------------------------

OFFERS_WITHOUT_BOOKKEEPING_SQL = """
SELECT product, price, store, scraped_at, url, ean, load_batch FROM offers_bronze
"""

INSERT_NEW_PRODUCTS_SQL = """
SELECT DISTINCT product FROM offers_bronze o
WHERE NOT EXISTS (SELECT 1 FROM products_silver p WHERE p.product IS NOT DISTINCT FROM o.product)
"""

PRODUCT_FIRST_SEEN_SQL = """
WITH o AS (SELECT * FROM offers_bronze WHERE product IS NOT NULL),
     f AS (SELECT product, min(load_batch) AS fb FROM o GROUP BY product)
SELECT o.product, f.fb AS first_batch,
       min(CASE WHEN o.load_batch = f.fb THEN o.DATASOURCE END) AS first_source,
       count(*) AS offers, count(DISTINCT o.DATASOURCE) AS sources
FROM o JOIN f USING (product) GROUP BY o.product, f.fb
"""

NEW_PRODUCTS_PER_WAVE_SQL = """
WITH f AS (SELECT product, min(load_batch) AS lb FROM offers_bronze
           WHERE product IS NOT NULL GROUP BY product)
SELECT b.load_batch, b.rows, coalesce(n.new_products, 0)::BIGINT AS new_products, b.null_rows
FROM (SELECT load_batch, count(*) AS rows,
             count(*) FILTER (WHERE product IS NULL) AS null_rows
      FROM offers_bronze GROUP BY load_batch) b
LEFT JOIN (SELECT lb AS load_batch, count(*) AS new_products FROM f GROUP BY lb) n
  USING (load_batch)
"""

OFFER_LABEL_COVERAGE_SQL = """
WITH i AS (SELECT DISTINCT item FROM products_classified)
SELECT split_part(DATASOURCE, '-', 1) AS spider, count(*) AS offers,
       count(*) FILTER (WHERE o.product IS NULL) AS null_product,
       count(*) FILTER (WHERE i.item IS NOT NULL) AS labelled,
       count(*) FILTER (WHERE o.product IS NOT NULL AND i.item IS NULL) AS unlabelled,
       count(DISTINCT i.item) AS labelled_products
FROM offers_bronze o LEFT JOIN i ON o.product = i.item
GROUP BY 1
"""
