"""Jobs on the history of offers and of the features served for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichflow.operators import history
from enrichflow.plans.io import read_table


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw offer with the features served when it was scraped, free of later knowledge."""
    return history.features_at_offer_time(read_table(spark, tables_dir, "offers_bronze"),
                                          read_table(spark, tables_dir, "serving_versions"))


def apply_offer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offers that still stand after the extractor's inserts, updates and deletes."""
    return history.standing_offers(read_table(spark, tables_dir, "offers_bronze"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) -----------------------------

BUILD_TRAINING_SET_SQL = r"""
WITH o AS (SELECT row_number() OVER () AS n, product, store, price, scraped_at,
                  CASE WHEN regexp_full_match(substr(scraped_at, 1, 19),
                                              '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                       THEN try_strptime(replace(substr(scraped_at, 1, 19), 'T', ' '),
                                         '%Y-%m-%d %H:%M:%S') END AS at
           FROM offers_bronze),
     best AS (SELECT o.n, v.* FROM o JOIN serving_versions v
                ON v.id = md5(o.product) AND v.published_at <= o.at
              QUALIFY row_number() OVER (PARTITION BY o.n
                                         ORDER BY v.published_at DESC, v.publish_no) = 1)
SELECT o.product, o.store, o.price, o.scraped_at, b.nome, b.marca, b.tamanho, b.produto_base,
       b.categoria, b.comestivel, b.published_at
FROM o LEFT JOIN best b ON b.n = o.n
"""

APPLY_OFFER_CHANGES_SQL = r"""
WITH c AS (SELECT *, string_split(DATASOURCE, '-') AS parts FROM offers_bronze
           WHERE store IS NOT NULL AND DI_OPERATION_TYPE IN ('I', 'U', 'D')
             AND regexp_full_match(DI_SEQUENCE_NUMBER, '[0-9]{1,18}')),
     s AS (SELECT *, substr(parts[-2] || regexp_replace(parts[-1], '\.json$', ''), 1, 14) AS stamp
           FROM c),
     t AS (SELECT *, CASE WHEN len(parts) >= 2 AND regexp_full_match(stamp, '[0-9]{14}')
                          THEN try_strptime(stamp, '%Y%m%d%H%M%S') END AS named_time FROM s),
     last AS (SELECT * FROM t QUALIFY row_number() OVER (
                PARTITION BY url, store
                ORDER BY named_time DESC NULLS LAST, DATASOURCE DESC, DI_SEQUENCE_NUMBER::BIGINT DESC,
                         DI_OPERATION_TYPE = 'D' DESC, product DESC NULLS LAST,
                         price DESC NULLS LAST) = 1)
SELECT url, store, product, price, DATASOURCE FROM last WHERE DI_OPERATION_TYPE <> 'D'
"""
