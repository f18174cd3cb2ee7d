"""Jobs on the prices of offered products, and on labels shared through barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichflow.operators import barcodes, features, prices
from enrichflow.plans.features import CREATE_PRODUCT_FEATURE_TABLE_SQL
from enrichflow.plans.io import read_table


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified rows whose id holds one answer only."""
    classified = read_table(spark, tables_dir, "products_classified")
    return features.split_by_key(features.feature_source(classified))[0]


def compare_base_product_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current prices of like products: the cheapest offer and the range, per name and size."""
    current = prices.current_prices(read_table(spark, tables_dir, "offers_bronze"))
    return prices.compare_like_products(current, _labels(spark, tables_dir))


def store_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each product's price moved in each store, as periods without a change."""
    return prices.price_periods(read_table(spark, tables_dir, "offers_bronze"))


def weekly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How prices moved per category from week to week, same products in same stores only."""
    weekly = prices.weekly_prices(read_table(spark, tables_dir, "offers_bronze"))
    return prices.price_index(weekly, _labels(spark, tables_dir))


def reuse_labels_by_barcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels for unlabelled products from products with the same barcode, saving their model calls."""
    return barcodes.labels_of_twins(
        read_table(spark, tables_dir, "offers_bronze"),
        read_table(spark, tables_dir, "products_classified"), _labels(spark, tables_dir))


# Equivalent SQL (DuckDB dialect, tables as views under their names) -----------------------------

_RUN_PRICES = r"""
parsed AS (SELECT product, store, load_batch, regexp_extract(price,
             '^[\s\pZ]*(?:R\$)?[\s\pZ]*([0-9]{1,9}(?:[.,][0-9]{1,2})?)[\s\pZ]*(?:un)?[\s\pZ]*$', 1) AS p
           FROM offers_bronze WHERE product IS NOT NULL AND store IS NOT NULL),
run_prices AS (SELECT product, store, load_batch, min(CAST(replace(p, ',', '.') AS DECIMAL(12,2))) AS price
               FROM parsed WHERE p <> '' GROUP BY ALL)
"""

COMPARE_BASE_PRODUCT_PRICES_SQL = f"""
WITH {_RUN_PRICES},
     now AS (SELECT product, store, price FROM run_prices
             QUALIFY load_batch = max(load_batch) OVER (PARTITION BY product, store)),
     labels AS ({CREATE_PRODUCT_FEATURE_TABLE_SQL}),
     joined AS (SELECT l.produto_base, l.tamanho, n.* FROM now n JOIN labels l ON l.item = n.product
                WHERE l.produto_base IS NOT NULL AND l.tamanho IS NOT NULL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY produto_base, tamanho
                                             ORDER BY price, product, store) AS place FROM joined)
SELECT produto_base, tamanho, count(*), count(DISTINCT product), min(price), max(price),
       max(product) FILTER (place = 1), max(store) FILTER (place = 1)
FROM ranked GROUP BY produto_base, tamanho
"""

STORE_PRICE_PERIODS_SQL = f"""
WITH {_RUN_PRICES},
     marked AS (SELECT *, price IS DISTINCT FROM lag(price) OVER w AS starts FROM run_prices
                WINDOW w AS (PARTITION BY product, store ORDER BY load_batch)),
     numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY product, store ORDER BY load_batch) AS k
                  FROM marked),
     periods AS (SELECT product, store, k, min(load_batch) AS from_batch, max(load_batch) AS to_batch,
                        count(*) AS batches, min(price) AS price FROM numbered GROUP BY ALL)
SELECT product, store, from_batch, to_batch, batches, price,
       price - lag(price) OVER (PARTITION BY product, store ORDER BY k) AS change
FROM periods
"""

REUSE_LABELS_BY_BARCODE_SQL = f"""
WITH labels AS ({CREATE_PRODUCT_FEATURE_TABLE_SQL}),
     pairs AS (SELECT DISTINCT product, ean FROM offers_bronze WHERE product IS NOT NULL AND ean <> ''),
     twins AS (SELECT DISTINCT c.product, l.nome, l.marca, l.tamanho, l.produto_base, l.categoria,
                      l.comestivel
               FROM pairs c JOIN pairs t ON t.ean = c.ean JOIN labels l ON l.item = t.product
               WHERE c.product NOT IN (SELECT item FROM products_classified))
SELECT *, md5(product) FROM twins QUALIFY count(*) OVER (PARTITION BY product) = 1
"""

WEEKLY_PRICE_INDEX_SQL = rf"""
WITH parsed AS (SELECT product, store, regexp_extract(price,
                  '^[\s\pZ]*(?:R\$)?[\s\pZ]*([0-9]{{1,9}}(?:[.,][0-9]{{1,2}})?)[\s\pZ]*(?:un)?[\s\pZ]*$',
                  1) AS p,
                CASE WHEN regexp_full_match(substr(scraped_at, 1, 10), '\d{{4}}-\d\d-\d\d')
                     THEN TRY_CAST(substr(scraped_at, 1, 10) AS DATE) END AS day
                FROM offers_bronze WHERE product IS NOT NULL AND store IS NOT NULL),
     weekly AS (SELECT product, store, date_trunc('week', day)::DATE AS week,
                       min(CAST(replace(p, ',', '.') AS DECIMAL(12,2))) AS price
                FROM parsed WHERE p <> '' AND day IS NOT NULL
                  AND CAST(replace(nullif(p, ''), ',', '.') AS DECIMAL(12,2)) > 0 GROUP BY ALL),
     kinds AS (SELECT DISTINCT item, categoria FROM ({CREATE_PRODUCT_FEATURE_TABLE_SQL})
               WHERE categoria IS NOT NULL),
     linked AS (SELECT k.categoria, a.week, count(b.price) AS matched,
                       exp(avg(ln(a.price::DOUBLE / b.price::DOUBLE))) AS link
                FROM weekly a JOIN kinds k ON k.item = a.product
                LEFT JOIN weekly b ON b.product = a.product AND b.store = a.store AND b.week = a.week - 7
                GROUP BY ALL)
SELECT categoria, week, matched, link,
       100 * product(coalesce(link, 1)) OVER (PARTITION BY categoria ORDER BY week) AS price_index
FROM linked
"""
