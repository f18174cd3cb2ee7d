"""Finding which product descriptions mean the same article, by spelling and by barcode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.text import fold_spelling
from enrichflow.operators.barcodes import product_barcodes
from enrichflow.operators.components import component_ids
from enrichflow.operators.intermediates import kept
from enrichflow.operators.partitioning import filter_computed


def group_same_articles(offers: DataFrame) -> DataFrame:
    """``product``, ``master`` and ``members`` for each description offered.

    Descriptions belong together if they differ only in case, accents and white space, or if they are
    offered with the same barcode, over any number of steps. The group's master is the description that
    most stores use; ties go to the smaller one. Null descriptions, and those with nothing but white space,
    are left out.

    Spellings and barcodes are the nodes of one graph, so the descriptions of a common barcode hang on
    it and never meet in pairs.
    """
    stores = (offers.where(F.col("product").isNotNull()).groupBy("product")
              .agg(F.count_distinct("store").alias("stores"))
              .withColumn("folded", fold_spelling(F.col("product"))))
    products = kept(filter_computed(stores, F.col("folded") != "").select(
        "product", "stores", F.md5("folded").alias("spelling")), "products")
    barcodes = product_barcodes(offers).where(F.col("ean").rlike(r"[^\s\p{Z}]"))
    links = (barcodes.join(products, "product")
             .select(F.col("spelling").alias("a"), F.concat(F.lit("ean "), F.md5("ean")).alias("b")))
    groups = component_ids(links).withColumnRenamed("node", "spelling")
    grouped = products.join(groups, "spelling", "left").select(
        "product", "stores", F.coalesce("component", "spelling").alias("group"))
    # Stores count down, so that the least row is the one that most stores use.
    first = F.min(F.struct(-F.col("stores"), "product")).alias("first")
    masters = grouped.groupBy("group").agg(first, F.count("*").alias("members"))
    return grouped.join(masters, "group").select(
        "product", F.col("first.product").alias("master"), "members")
