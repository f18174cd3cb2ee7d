"""Feature-table jobs: snapshot the classified products under a key, and preview a publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichflow.operators import features
from enrichflow.plans.io import read_table
from enrichflow.schemas import LABEL_FIELDS
from enrichflow.session import new_work_dir, unique_table_name

FEATURE_DESCRIPTION = "Products feature table"
FEATURE_TAGS = {"team": "analytics"}


def snapshot(spark: SparkSession, classified: DataFrame, name: str | None = None,
             quarantine: str | None = None) -> DataFrame:
    """Write the keyed feature snapshot of ``classified`` (and its quarantine); return it."""
    name = name or unique_table_name("products_features")
    quarantine = quarantine or name + "_quarantine"
    folder = new_work_dir(spark, "features")
    return features.snapshot_feature_table(
        spark, features.feature_source(classified), name, f"{folder}/{name}",
        quarantine, f"{folder}/{quarantine}", "id", FEATURE_DESCRIPTION, FEATURE_TAGS)


def create_product_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of the classified products keyed by id; conflicting ids quarantined."""
    return snapshot(spark, read_table(spark, tables_dir, "products_classified"))


def merge_conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose conflicting answers complete each other, as added to the feature table."""
    classified = read_table(spark, tables_dir, "products_classified")
    name = unique_table_name("products_features")
    quarantine = name + "_quarantine"
    snapshot(spark, classified, name, quarantine)
    return features.release_merged(spark, features.feature_source(classified), name, quarantine)


def feature_serving_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing the snapshot would do to each serving key: insert, update, kept, unchanged."""
    source, _ = features.split_by_key(
        features.feature_source(read_table(spark, tables_dir, "products_classified")))
    return features.serving_diff(source, read_table(spark, tables_dir, "feature_serving"))


# Equivalent SQL (DuckDB dialect, tables as views under their names) -----------------------------

CREATE_PRODUCT_FEATURE_TABLE_SQL = """
WITH d AS (SELECT DISTINCT item, nome, marca, tamanho, produto_base, categoria, comestivel, id
           FROM products_classified)
SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
"""

FEATURE_SERVING_DIFF_SQL = f"""
WITH s AS ({CREATE_PRODUCT_FEATURE_TABLE_SQL}),
     j AS (SELECT coalesce(s.id, t.id) AS id, s.id IS NOT NULL AS in_s, t.id IS NOT NULL AS in_t,
                  list_filter([
                    CASE WHEN s.item IS DISTINCT FROM t.item THEN 'item' END,
                    CASE WHEN s.nome IS DISTINCT FROM t.nome THEN 'nome' END,
                    CASE WHEN s.marca IS DISTINCT FROM t.marca THEN 'marca' END,
                    CASE WHEN s.tamanho IS DISTINCT FROM t.tamanho THEN 'tamanho' END,
                    CASE WHEN s.produto_base IS DISTINCT FROM t.produto_base
                         THEN 'produto_base' END,
                    CASE WHEN s.categoria IS DISTINCT FROM t.categoria THEN 'categoria' END,
                    CASE WHEN s.comestivel IS DISTINCT FROM t.comestivel THEN 'comestivel' END
                  ], lambda x: x IS NOT NULL) AS diff
           FROM s FULL OUTER JOIN feature_serving t ON s.id = t.id)
SELECT id,
       CASE WHEN NOT in_t THEN 'insert' WHEN NOT in_s THEN 'kept'
            WHEN len(diff) = 0 THEN 'unchanged' ELSE 'update' END AS change,
       CASE WHEN in_s AND in_t THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j
"""


def serving_publish_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish run, how many serving keys it inserted, updated, kept and left unchanged.

    Each version is compared with the one before it. Keys that the run brought without a change are
    ``unchanged``; keys that it did not bring are ``kept``.
    """
    content = F.struct("item", *LABEL_FIELDS)
    by_id = Window.partitionBy("id").orderBy("publish_no")
    versions = read_table(spark, tables_dir, "serving_versions")
    # One row per publish run: each points to the run before it.
    runs = versions.select("publish_no").distinct().withColumn(
        "before", F.lag("publish_no").over(Window.orderBy("publish_no")))
    compared = (versions.select("publish_no", "id", content.alias("content"))
                .withColumn("last_no", F.lag("publish_no").over(by_id))
                .withColumn("last", F.lag("content").over(by_id))
                .join(runs, "publish_no"))
    brought = read_table(spark, tables_dir, "publish_sources").select(
        "publish_no", "id", F.lit(True).alias("brought")).distinct()
    inserted = ~F.coalesce(F.col("last_no") == F.col("before"), F.lit(False))
    outcome = (F.when(inserted, "inserted")
               .when(~F.col("content").eqNullSafe(F.col("last")), "updated")
               .when(F.col("brought"), "unchanged").otherwise("kept"))
    counted = compared.join(brought, ["publish_no", "id"], "left").withColumn("outcome", outcome)
    return counted.groupBy("publish_no").agg(*[
        F.count(F.when(F.col("outcome") == name, 1)).alias(name)
        for name in ("inserted", "updated", "kept", "unchanged")])


SERVING_PUBLISH_HISTORY_SQL = """
WITH runs AS (SELECT publish_no, lag(publish_no) OVER (ORDER BY publish_no) AS before
              FROM (SELECT DISTINCT publish_no FROM serving_versions)),
     pairs AS (SELECT v.publish_no, p.id IS NULL AS fresh, s.id IS NOT NULL AS brought,
                      row(v.item, v.nome, v.marca, v.tamanho, v.produto_base, v.categoria, v.comestivel)
                        IS DISTINCT FROM
                      row(p.item, p.nome, p.marca, p.tamanho, p.produto_base, p.categoria, p.comestivel)
                        AS differs
               FROM serving_versions v JOIN runs r USING (publish_no)
               LEFT JOIN serving_versions p ON p.publish_no = r.before AND p.id = v.id
               LEFT JOIN (SELECT DISTINCT publish_no, id FROM publish_sources) s
                 ON s.publish_no = v.publish_no AND s.id = v.id)
SELECT publish_no, count(*) FILTER (fresh), count(*) FILTER (NOT fresh AND differs),
       count(*) FILTER (NOT fresh AND NOT differs AND NOT brought),
       count(*) FILTER (NOT fresh AND NOT differs AND brought)
FROM pairs GROUP BY publish_no
"""


MERGE_CONFLICTING_LABELS_SQL = """
WITH d AS (SELECT DISTINCT * FROM products_classified),
     v AS (SELECT id, item, nome, marca, tamanho, produto_base,
                  CASE WHEN categoria IN ('Alimento', 'Bebida', 'Não Alimento') THEN categoria END AS categoria,
                  CASE WHEN comestivel IN ('SIM', 'NÃO') THEN comestivel END AS comestivel FROM d)
SELECT any_value(item), any_value(nome), any_value(marca), any_value(tamanho), any_value(produto_base),
       any_value(categoria), any_value(comestivel), id
FROM v GROUP BY id
HAVING count(*) > 1 AND count(DISTINCT item) = 1 AND count(DISTINCT nome) <= 1
   AND count(DISTINCT marca) <= 1 AND count(DISTINCT tamanho) <= 1 AND count(DISTINCT produto_base) <= 1
   AND count(DISTINCT categoria) <= 1 AND count(DISTINCT comestivel) <= 1
"""
