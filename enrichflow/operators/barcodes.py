"""Labels passed on between products that share a barcode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.text import md5_hex
from enrichflow.schemas import CLASSIFIED_COLUMNS, LABEL_FIELDS

#: Products of one barcode that one task joins with its labels.
PRODUCTS_TOGETHER = 100_000


def product_barcodes(offers: DataFrame) -> DataFrame:
    """Distinct pairs of product and barcode in the offers; blank barcodes name nothing."""
    return (offers.where(F.col("product").isNotNull() & F.col("ean").isNotNull() & (F.col("ean") != ""))
            .select("product", "ean").distinct())


def labels_of_twins(offers: DataFrame, classified: DataFrame, labels: DataFrame,
                    products_together: int = PRODUCTS_TOGETHER) -> DataFrame:
    """Classified rows for unlabelled products whose labelled twins, by barcode, all agree.

    Candidates are offered products without a ``classified`` row. ``labels`` are the rows that may be passed
    on. Whether twins agree shows in the smallest and largest of their labels, kept per barcode and
    then per candidate, so twins and candidates never meet in pairs. A barcode with more than
    ``products_together`` products has its candidates spread in parts of about that many; only its labels
    are repeated, once for each part.
    """
    pairs = product_barcodes(offers)
    # At most one row per ``products_together`` pairs.
    crowded = F.broadcast(pairs.groupBy("ean").count().where(F.col("count") > products_together)
                          .select("ean", F.ceil(F.col("count") / products_together).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    label = F.struct(*LABEL_FIELDS)
    known = labels.select(F.col("item").alias("product"), label.alias("label"))
    per_barcode = (pairs.join(known, "product").groupBy("ean")
                   .agg(F.min("label").alias("low"), F.max("label").alias("high"))
                   .join(crowded, "ean", "left")
                   .select("ean", "low", "high",
                           F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    done = classified.select(F.col("item").alias("product"))
    candidates = pairs.join(done, "product", "left_anti").join(crowded, "ean", "left").select(
        "product", "ean", F.pmod(F.hash("product"), parts).alias("part"))
    agreed = (candidates.join(per_barcode, ["ean", "part"]).groupBy("product")
              .agg(F.min("low").alias("low"), F.max("high").alias("high"))
              .where(F.col("low").eqNullSafe(F.col("high"))))
    return agreed.select(F.col("product").alias("item"), "low.*",
                         md5_hex(F.col("product")).alias("id")).select(*CLASSIFIED_COLUMNS)
