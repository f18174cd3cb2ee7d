"""Jobs over the products and classified tables: what is pending, how it is batched, and how
the labelled catalogue looks. Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.text import md5_hex, register_md5_function
from enrichflow.operators import batching, selection
from enrichflow.operators.features import duplicate_keys
from enrichflow.operators.label_prediction import terms, with_predicted_label
from enrichflow.operators.same_articles import group_same_articles
from enrichflow.plans.io import read_table
from enrichflow.schemas import (BATCH_SIZE, CATEGORY_VALUES, CLASSIFIED_COLUMNS, EDIBLE_VALUES)
from enrichflow.sources.tables import create_table
from enrichflow.session import new_work_dir, unique_table_name

# Template used by the prompt-rendering job; it carries other braces and a percent sign that
# must stay literal.
EXAMPLE_TEMPLATE = "Classifique os itens e responda em JSON: {input_string} (100% {ok})"


def _pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.pending_products(read_table(spark, tables_dir, "products_silver"),
                                      read_table(spark, tables_dir, "products_classified"))


def pending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null products with no classified row of exactly the same text."""
    return _pending(spark, tables_dir)


def pending_call_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending products, and model calls for consecutive batches and for 16 hash buckets."""
    per_bucket = (_pending(spark, tables_dir)
                  .groupBy(batching.hash_bucket(F.col("product")).alias("bucket"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return per_bucket.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("pending"),
        F.ceil(F.coalesce(F.sum("n"), F.lit(0)) / BATCH_SIZE).cast("long").alias("calls"),
        F.coalesce(F.sum(F.ceil(F.col("n") / BATCH_SIZE)), F.lit(0)).cast("long")
         .alias("bucket_calls"))


def number_pending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending products numbered 1..n in binary order, without a single-task sort."""
    return batching.number_rows(_pending(spark, tables_dir), ["product"]).select(
        "product", "row_no")


def pending_batch_slice(spark: SparkSession, tables_dir: str, lo: int = 11,
                        hi: int = 20) -> DataFrame:
    """One consecutive batch: numbered pending products with lo <= row_no <= hi."""
    return selection.row_range(number_pending_products(spark, tables_dir), lo, hi)


def consecutive_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending products in consecutive batches of ten, in product order."""
    return batching.consecutive_batches(number_pending_products(spark, tables_dir)).select(
        "product", "batch_no")


def hash_bucket_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending products in batches of at most ten within 16 MD5 buckets."""
    return batching.bucket_batches(_pending(spark, tables_dir)).select(
        "product", "bucket", "batch_no")


def batch_item_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bucketed batch's products as one sorted list."""
    return batching.batch_item_lists(hash_bucket_batches(spark, tables_dir)).select(
        "bucket", "batch_no", "items", "n_items")


def render_item_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's items as plain bracketed text and as a JSON array."""
    return batching.render_item_lists(batch_item_lists(spark, tables_dir)).select(
        "bucket", "batch_no", "plain_list", "json_list")


def render_batch_prompts(spark: SparkSession, tables_dir: str,
                         template: str = EXAMPLE_TEMPLATE) -> DataFrame:
    """Each batch's prompt: the template with the JSON item list in place of its placeholder."""
    return batching.with_prompts(batch_item_lists(spark, tables_dir), template).select(
        "bucket", "batch_no", "prompt")


def build_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the model requests (bucket, batch_no, items, n_items) as a table and return it."""
    requests = batch_item_lists(spark, tables_dir)
    name = unique_table_name("requests")
    create_table(spark, name, requests, new_work_dir(spark, "requests"))
    return spark.table(name)


def product_md5_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The MD5 id of every distinct non-null product."""
    products = selection.distinct_keys(read_table(spark, tables_dir, "products_silver"),
                                       keep_null=False)
    return products.select("product", md5_hex(F.col("product")).alias("id"))


def md5_named_function(spark: SparkSession, tables_dir: str,
                       function_name: str = "product_md5") -> DataFrame:
    """Register a session SQL function for MD5 and apply it by name to every product row."""
    register_md5_function(spark, function_name)
    view = unique_table_name("products_view")
    read_table(spark, tables_dir, "products_silver").createOrReplaceTempView(view)
    return spark.sql(f"SELECT product, {function_name}(product) AS id FROM `{view}`")


def orphan_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified items matching no product, with their row count and id."""
    classified = read_table(spark, tables_dir, "products_classified")
    products = (read_table(spark, tables_dir, "products_silver")
                .where(F.col("product").isNotNull()).select(F.col("product").alias("item")))
    per_item = classified.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    return (per_item.join(products, "item", "left_anti")
                    .select("item", md5_hex(F.col("item")).alias("id"), "rows"))


def classification_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: products, classified, pending, orphan items and duplicate ids.

    Products, classified items and ids are tagged and unioned, counted per (kind, key) in one
    aggregate, and totalled in a second; no join is needed.
    """
    classified = read_table(spark, tables_dir, "products_classified")
    products = read_table(spark, tables_dir, "products_silver").where(
        F.col("product").isNotNull())
    tagged = (products.select(F.lit("text").alias("kind"), F.col("product").alias("key"),
                              F.lit(1).alias("in_p"), F.lit(0).alias("in_c"))
              .unionByName(classified.select(F.lit("text").alias("kind"),
                                             F.col("item").alias("key"),
                                             F.lit(0).alias("in_p"), F.lit(1).alias("in_c")))
              .unionByName(classified.select(F.lit("id").alias("kind"), F.col("id").alias("key"),
                                             F.lit(0).alias("in_p"), F.lit(1).alias("in_c"))))
    per_key = tagged.groupBy("kind", "key").agg(
        F.max("in_p").alias("p"), F.max("in_c").alias("c"), F.sum("in_c").alias("rows"))
    text = F.col("kind") == "text"
    totals = per_key.agg(
        F.count(F.when(text & (F.col("p") == 1), 1)).alias("products"),
        F.count(F.when(text & (F.col("p") == 1) & (F.col("c") == 1), 1)).alias("classified"),
        F.count(F.when(text & (F.col("p") == 0), 1)).alias("orphan_items"),
        F.count(F.when((F.col("kind") == "id") & (F.col("rows") > 1), 1)).alias("duplicate_ids"))
    return totals.select(
        F.col("products").cast("long"), F.col("classified").cast("long"),
        (F.col("products") - F.col("classified")).cast("long").alias("pending"),
        F.col("orphan_items").cast("long"), F.col("duplicate_ids").cast("long"))


def classified_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct items per (categoria, comestivel) exactly as written."""
    classified = read_table(spark, tables_dir, "products_classified")
    per_item = classified.groupBy("categoria", "comestivel", "item").agg(
        F.count(F.lit(1)).alias("n"))
    return per_item.groupBy("categoria", "comestivel").agg(
        F.sum("n").cast("long").alias("rows"), F.count("item").cast("long").alias("items"))


def classified_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified rows whose category or edibility is outside the allowed values."""
    classified = read_table(spark, tables_dir, "products_classified")
    bad_cat = F.col("categoria").isNotNull() & ~F.col("categoria").isin(CATEGORY_VALUES)
    bad_edible = F.col("comestivel").isNotNull() & ~F.col("comestivel").isin(EDIBLE_VALUES)
    field = (F.when(bad_cat & bad_edible, F.lit("both")).when(bad_cat, F.lit("categoria"))
              .otherwise(F.lit("comestivel")))
    return classified.where(bad_cat | bad_edible).select(
        "item", "id", "categoria", "comestivel", field.alias("field"))


def duplicate_classified_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more classified rows, telling exact repeats from conflicting answers."""
    classified = read_table(spark, tables_dir, "products_classified").select(*CLASSIFIED_COLUMNS)
    return duplicate_keys(classified, "id").select("id", "rows", "distinct_rows", "conflicting")


# Equivalent SQL (DuckDB dialect, tables as views under their names) -----------------------------

PENDING_PRODUCTS_SQL = """
SELECT DISTINCT product FROM products_silver p
WHERE product IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products_classified c WHERE c.item = p.product)
"""

PENDING_CALL_COUNT_SQL = f"""
WITH p AS ({PENDING_PRODUCTS_SQL}),
     b AS (SELECT substr(md5(product), 1, 1) AS bucket, count(*) AS n FROM p GROUP BY 1)
SELECT (SELECT count(*) FROM p)::BIGINT AS pending,
       ceil((SELECT count(*) FROM p) / 10.0)::BIGINT AS calls,
       coalesce((SELECT sum(ceil(n / 10.0)) FROM b), 0)::BIGINT AS bucket_calls
"""

NUMBER_PENDING_PRODUCTS_SQL = f"""
SELECT product, row_number() OVER (ORDER BY product) AS row_no FROM ({PENDING_PRODUCTS_SQL})
"""

PENDING_BATCH_SLICE_SQL = f"""
SELECT * FROM ({NUMBER_PENDING_PRODUCTS_SQL}) WHERE row_no BETWEEN 11 AND 20
"""

CONSECUTIVE_BATCHES_SQL = f"""
SELECT product, (row_no - 1) // 10 AS batch_no FROM ({NUMBER_PENDING_PRODUCTS_SQL})
"""

HASH_BUCKET_BATCHES_SQL = f"""
SELECT product, bucket,
       (row_number() OVER (PARTITION BY bucket ORDER BY product) - 1) // 10 AS batch_no
FROM (SELECT product, substr(md5(product), 1, 1) AS bucket FROM ({PENDING_PRODUCTS_SQL}))
"""

BATCH_ITEM_LISTS_SQL = f"""
SELECT bucket, batch_no, list(product ORDER BY product) AS items, count(*)::INT AS n_items
FROM ({HASH_BUCKET_BATCHES_SQL}) GROUP BY bucket, batch_no
"""

RENDER_ITEM_LISTS_SQL = f"""
SELECT bucket, batch_no, '[' || array_to_string(items, ', ') || ']' AS plain_list,
       to_json(items)::VARCHAR AS json_list
FROM ({BATCH_ITEM_LISTS_SQL})
"""

RENDER_BATCH_PROMPTS_SQL = f"""
SELECT bucket, batch_no,
       replace('Classifique os itens e responda em JSON: {{input_string}} (100% {{ok}})',
               '{{input_string}}', json_list) AS prompt
FROM ({RENDER_ITEM_LISTS_SQL})
"""

PRODUCT_MD5_IDS_SQL = """
SELECT DISTINCT product, md5(product) AS id FROM products_silver WHERE product IS NOT NULL
"""

MD5_NAMED_FUNCTION_SQL = "SELECT product, md5(product) AS id FROM products_silver"

ORPHAN_CLASSIFICATIONS_SQL = """
SELECT item, md5(item) AS id, count(*) AS rows FROM products_classified c
WHERE NOT EXISTS (SELECT 1 FROM products_silver p WHERE p.product = c.item)
GROUP BY item
"""

CLASSIFICATION_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT product FROM products_silver WHERE product IS NOT NULL),
     i AS (SELECT DISTINCT item FROM products_classified)
SELECT (SELECT count(*) FROM p)::BIGINT AS products,
       (SELECT count(*) FROM p WHERE product IN (SELECT item FROM i))::BIGINT AS classified,
       (SELECT count(*) FROM p WHERE product NOT IN (SELECT item FROM i))::BIGINT AS pending,
       (SELECT count(*) FROM i WHERE item NOT IN (SELECT product FROM p))::BIGINT
         AS orphan_items,
       (SELECT count(*) FROM (SELECT id FROM products_classified GROUP BY id
                              HAVING count(*) > 1))::BIGINT AS duplicate_ids
"""

CLASSIFIED_CATEGORY_COUNTS_SQL = """
SELECT categoria, comestivel, count(*) AS rows, count(DISTINCT item) AS items
FROM products_classified GROUP BY categoria, comestivel
"""

CLASSIFIED_DOMAIN_VIOLATIONS_SQL = """
SELECT item, id, categoria, comestivel,
       CASE WHEN bc AND be THEN 'both' WHEN bc THEN 'categoria' ELSE 'comestivel' END AS field
FROM (SELECT *,
        coalesce(categoria NOT IN ('Alimento', 'Bebida', 'Não Alimento'), false) AS bc,
        coalesce(comestivel NOT IN ('SIM', 'NÃO'), false) AS be
      FROM products_classified)
WHERE bc OR be
"""

DUPLICATE_CLASSIFIED_IDS_SQL = """
SELECT id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT item, nome, marca, tamanho, produto_base, categoria, comestivel, id,
             count(*) AS n
      FROM products_classified
      GROUP BY item, nome, marca, tamanho, produto_base, categoria, comestivel, id)
GROUP BY id HAVING sum(n) >= 2
"""


def folded_description(product):
    """Comparison key that ignores case, accents, Unicode form and runs of white space.

    Uses Spark's ICU collation ``UNICODE_CI_AI`` (case- and accent-insensitive) after
    trimming and collapsing spaces, so grouping and joining on it stay inside the JVM.
    """
    return F.collate(F.regexp_replace(F.trim(product), r"\s+", " "), "UNICODE_CI_AI")


def predict_pending_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and edibility of the pending products as learnt from the labelled ones.

    ``confidence`` is the probability of the category: products with a low one are worth a model call.
    """
    labelled = read_table(spark, tables_dir, "products_classified").select(
        terms(F.col("item")).alias("terms"), "categoria", "comestivel")
    predicted = _pending(spark, tables_dir).withColumn("terms", terms(F.col("product")))
    for label, domain in (("categoria", CATEGORY_VALUES), ("comestivel", EDIBLE_VALUES)):
        predicted = with_predicted_label(predicted, labelled, label, domain)
    return predicted.select("product", "categoria", "comestivel",
                            F.col("categoria_confidence").alias("confidence"))


def group_same_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offered descriptions mean the same article, each with the master of its group."""
    return group_same_articles(read_table(spark, tables_dir, "offers_bronze"))


def near_duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products that have other spellings differing only in case, accents or spaces.

    Matching stays exact elsewhere, so each such variant is sent to the model and labelled on
    its own; this sizes that cost. One row per variant: its group's first spelling (binary
    order), the number of variants in the group, and whether this variant is labelled. Groups
    are counted with an aggregate and joined back, so no group is gathered in one place.
    """
    products = selection.distinct_keys(read_table(spark, tables_dir, "products_silver"),
                                       keep_null=False)
    keyed = products.withColumn("__key", folded_description(F.col("product")))
    groups = (keyed.groupBy("__key")
                   .agg(F.count(F.lit(1)).cast("long").alias("variants"),
                        F.min(F.col("product").cast("string")).alias("first_spelling"))
                   .where(F.col("variants") > 1))
    labelled = (read_table(spark, tables_dir, "products_classified")
                .select(F.col("item").alias("product")).distinct()
                .withColumn("labelled", F.lit(True)))
    return (keyed.join(groups, "__key").join(labelled, "product", "left")
                 .select("product", "first_spelling", "variants",
                         F.coalesce(F.col("labelled"), F.lit(False)).alias("labelled")))
