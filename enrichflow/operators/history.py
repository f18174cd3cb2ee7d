"""Rows as they stood at a point in time: features served when an offer was scraped, and offers that
still stand once all recorded changes are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.text import file_name_local_time, md5_hex
from enrichflow.schemas import LABEL_FIELDS

#: Offers of one product that one task joins with its features.
OFFERS_TOGETHER = 100_000


def local_time(text: Column) -> Column:
    """The date and time that open ``text``, as written; null if they are not valid.

    A space or ``T`` stands between them. What follows, such as an offset, is ignored.
    """
    start = F.substring(text, 1, 19)
    written = start.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(written, start.try_cast("timestamp_ntz"))


def features_at_offer_time(offers: DataFrame, versions: DataFrame,
                           offers_together: int = OFFERS_TOGETHER) -> DataFrame:
    """Each offer with the product features that were served when it was scraped.

    ``versions`` holds the serving copy as each publish left it. Of rows published at the same time the
    one of the first publish counts. Each version of a product is valid until the next, so an offer meets
    one at most, and none that was published later. Offers without a version get null features.
    A product with more than ``offers_together`` offers has them spread in parts of about that many; only
    its versions are repeated, once for each part.
    """
    # At most one row per ``offers_together`` offers.
    crowded = F.broadcast(
        offers.groupBy("product").count().where(F.col("count") > offers_together)
        .select(F.col("product").alias("crowded"), F.ceil(F.col("count") / offers_together).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    served = F.min(F.struct("publish_no", *LABEL_FIELDS)).alias("served")
    by_id = Window.partitionBy("id").orderBy("published_at")
    # Ids are compared as bytes, half as long as their text. Other texts than digests name no product.
    valid = (versions.where(F.col("id").rlike(r"\A[0-9a-f]{32}\z") & F.col("published_at").isNotNull())
             .groupBy("id", "published_at").agg(served)
             .withColumn("until", F.lead("published_at").over(by_id))
             # Null-safe like the join below, so that both read one count.
             .join(crowded, F.col("id").eqNullSafe(md5_hex(F.col("crowded"))), "left")
             .select(F.unhex("id").alias("digest"), "published_at", "until",
                     *[f"served.{c}" for c in LABEL_FIELDS],
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    timed = offers.select("product", "store", "price", "scraped_at").join(
        crowded, F.col("product").eqNullSafe(F.col("crowded")), "left").select(
        "product", "store", "price", "scraped_at", F.unhex(md5_hex(F.col("product"))).alias("offer_digest"),
        local_time(F.col("scraped_at")).alias("at"),
        F.pmod(F.hash("scraped_at", "store", "price"), parts).alias("offer_part"))
    then = ((F.col("offer_digest") == F.col("digest")) & (F.col("offer_part") == F.col("part"))
            & (F.col("published_at") <= F.col("at"))
            & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    return timed.join(valid, then, "left").select(
        "product", "store", "price", "scraped_at", *LABEL_FIELDS, "published_at")


def standing_offers(offers: DataFrame) -> DataFrame:
    """The offers that remain after all inserts, updates and deletes that the extractor flagged.

    An offer is a page in a store. Its last change decides, by the time in the file's name, then file and
    sequence number, so neither the order of loading nor repeated loads matter. Of changes that tie a
    delete wins. Rows without a store, a known flag or a sequence number of up to 18 digits are no changes.
    """
    flag, number = F.col("DI_OPERATION_TYPE"), F.col("DI_SEQUENCE_NUMBER")
    changes = offers.where(F.col("store").isNotNull() & flag.isin("I", "U", "D")
                           & number.rlike(r"\A[0-9]{1,18}\z"))
    # Compared field by field, nulls first.
    change = F.struct(file_name_local_time(F.col("DATASOURCE")).alias("time"), "DATASOURCE",
                      number.try_cast("long").alias("number"), (flag == "D").alias("deleted"),
                      "product", "price")
    last = changes.groupBy("url", "store").agg(F.max(change).alias("last"))
    return last.where(~F.col("last.deleted")).select(
        "url", "store", "last.product", "last.price", "last.DATASOURCE")
