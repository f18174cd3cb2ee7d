"""Prices of products in stores, read from the raw offers.

Offers are first reduced to one row per product, store and ingestion run, combined in the tasks that
read them, so a product offered very often costs one row per store and run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An optional currency sign, one to nine digits, up to two decimals, an optional unit.
_SPACE = r"[\s\p{Z}]*"
PRICE_PATTERN = (rf"^{_SPACE}(?:R\$)?{_SPACE}([0-9]{{1,9}})(?:[.,]([0-9]{{1,2}}))?"
                 rf"{_SPACE}(?:un)?{_SPACE}$")
PRICE_TYPE = "decimal(12,2)"


def price_value(text: Column) -> Column:
    """The price that a scraped text states, exactly; null if it states none."""
    digits = F.regexp_replace(text, PRICE_PATTERN, "$1.$20")
    return F.when(text.rlike(PRICE_PATTERN), digits.cast(PRICE_TYPE))


def run_prices(offers: DataFrame) -> DataFrame:
    """The lowest price of each product in each store per ingestion run that offers it with one."""
    priced = offers.select("product", "store", "load_batch", price_value(F.col("price")).alias("price"))
    return (priced.where(F.col("product").isNotNull() & F.col("store").isNotNull()
                         & F.col("price").isNotNull())
            .groupBy("product", "store", "load_batch").agg(F.min("price").alias("price")))


def current_prices(offers: DataFrame) -> DataFrame:
    """Per product and store, the price in the newest run that offers it with one."""
    newest = F.max_by("price", "load_batch").alias("price")
    return run_prices(offers).groupBy("product", "store").agg(newest)


def price_periods(offers: DataFrame) -> DataFrame:
    """The periods in which a product's price in a store stayed the same, in ingestion runs.

    Runs that do not offer the product in the store are skipped and end no period. ``change`` is the
    step from the period before, null for the first.
    """
    # Only windows over one order, so each task sorts its rows once and holds them once.
    history = Window.partitionBy("product", "store").orderBy("load_batch")
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    goes_on = F.lead("price").over(history) == F.col("price")
    # A missing run number sorts first and names a period only if nothing else does.
    first = F.coalesce("load_batch", F.when(goes_on, F.lead("load_batch").over(history)))
    runs = run_prices(offers).select(
        "product", "store", "price", first.alias("from_batch"), F.row_number().over(history).alias("place"),
        F.lag("price").over(history).alias("before"), F.lag("load_batch").over(history).alias("ended"),
        F.last("load_batch").over(whole).alias("last_batch"), F.count("*").over(whole).alias("runs"),
        "load_batch")
    starts = runs.where(F.col("before").isNull() | (F.col("before") != F.col("price")))
    next_place = F.lead("place").over(history)
    return starts.select(
        "product", "store", "from_batch",
        F.when(next_place.isNull(), F.col("last_batch")).otherwise(F.lead("ended").over(history))
        .alias("to_batch"),
        (F.coalesce(next_place, F.col("runs") + 1) - F.col("place")).alias("batches"), "price",
        (F.col("price") - F.col("before")).cast("decimal(13,2)").alias("change"))


def compare_like_products(prices: DataFrame, labels: DataFrame) -> DataFrame:
    """Per generic product and size, the price range and the cheapest offer over brands and stores.

    ``prices`` has one price per product and store; ``labels`` say what a product (``item``) is. Products
    without a label, a generic name or a size are left out. Equal prices go to the smaller product, then
    store.
    """
    kinds = labels.where(F.col("produto_base").isNotNull() & F.col("tamanho").isNotNull()).select(
        F.col("item").alias("product"), "produto_base", "tamanho").distinct()
    # One row per product before the join: stores are compared within a product first.
    per_product = prices.groupBy("product").agg(
        F.count("*").alias("offers"), F.min(F.struct("price", "store")).alias("low"),
        F.max("price").alias("high"))
    cheapest = F.min(F.struct("low.price", "product", "low.store")).alias("cheapest")
    return (per_product.join(kinds, "product").groupBy("produto_base", "tamanho")
            .agg(F.sum("offers").alias("offers"), F.count("*").alias("products"), cheapest,
                 F.max("high").alias("max_price"))
            .select("produto_base", "tamanho", "offers", "products",
                    F.col("cheapest.price").alias("min_price"), "max_price",
                    F.col("cheapest.product").alias("cheapest_product"),
                    F.col("cheapest.store").alias("cheapest_store")))


def weekly_prices(offers: DataFrame) -> DataFrame:
    """The lowest price above 0 of each product in each store per week, named by its Monday."""
    day = F.substring("scraped_at", 1, 10)
    date = F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))
    priced = offers.select("product", "store", F.trunc(date, "week").alias("week"),
                           price_value(F.col("price")).alias("price"))
    return (priced.where(F.col("product").isNotNull() & F.col("store").isNotNull()
                         & F.col("week").isNotNull() & (F.col("price") > 0))
            .groupBy("product", "store", "week").agg(F.min("price").alias("price")))


def price_index(weekly: DataFrame, labels: DataFrame) -> DataFrame:
    """How prices moved per category from week to week, 100 in its first week.

    Only products priced in the same store in both weeks count; ``link`` is the geometric mean of their
    price ratios, and the index chains these. A week without such a pair leaves the index as it was.
    """
    history = Window.partitionBy("product", "store").orderBy("week")
    follows = F.lag("week").over(history) == F.date_sub("week", 7)
    step = F.ln(F.col("price").cast("double")) - F.ln(F.lag("price").over(history).cast("double"))
    # One row per product and week before the join: stores are summed within a product first.
    per_product = (weekly.withColumn("step", F.when(follows, step)).groupBy("product", "week")
                   .agg(F.count("step").alias("matched"), F.sum("step").alias("steps")))
    kinds = labels.where(F.col("categoria").isNotNull()).select(
        F.col("item").alias("product"), "categoria").distinct()
    linked = (per_product.join(kinds, "product").groupBy("categoria", "week")
              .agg(F.sum("matched").alias("matched"), F.sum("steps").alias("steps"))
              .withColumn("mean", F.col("steps") / F.nullif("matched", F.lit(0))))
    # One row per week and category is left, whatever the number of offers.
    so_far = Window.partitionBy("categoria").orderBy("week")
    index = F.lit(100.0) * F.exp(F.coalesce(F.sum("mean").over(so_far), F.lit(0.0)))
    return linked.select("categoria", "week", "matched", F.exp("mean").alias("link"),
                         index.alias("price_index"))
