"""Jobs over stored model responses: parsed records, checks, accepted labels, rejects, and
per-run monitoring. None of them calls the model; all derive from the stored answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichflow.functions.text import fold_echo, md5_hex
from enrichflow.operators import answers as ans
from enrichflow.operators.selection import pending_products
from enrichflow.operators.partitioning import spread
from enrichflow.plans.io import read_table
from enrichflow.schemas import LABEL_FIELDS, MAX_FAILED_ATTEMPTS
from enrichflow.session import new_work_dir, unique_table_name
from enrichflow.sources.tables import create_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.parse_responses(spread(read_table(spark, tables_dir, "model_responses")))


def explode_model_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every parsable stored answer: position and JSON text."""
    return ans.answer_records(_parsed(spark, tables_dir)).select("response_id", "pos", "element")


def validate_answer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed record with its item and the reason it is refused (null if accepted)."""
    return ans.answer_records(_parsed(spark, tables_dir)).select(
        "response_id", "pos", "item", "reason")


def accepted_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified rows from the stored answers: one per item, earliest response wins."""
    return ans.accepted_classifications(_parsed(spark, tables_dir))


def response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ans.rejects(_parsed(spark, tables_dir)).select(
        "response_id", "run_id", "pos", "item", "reason", "raw")


def model_response_rejects(spark: SparkSession, tables_dir: str,
                           rejects_table: str | None = None) -> DataFrame:
    """Write everything asked but not accepted to a reject table, with a reason; return it."""
    name = rejects_table or unique_table_name("rejects")
    create_table(spark, name, response_rejects(spark, tables_dir), new_work_dir(spark, "rejects"))
    return spark.table(name)


def latest_attempt_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request of each run: attempts, and the last try (which decides success)."""
    mr = read_table(spark, tables_dir, "model_responses")
    last = F.max(F.struct("attempt", "requested_at", "response_id",
                          F.col("response").isNull().alias("failed")))
    return (mr.groupBy("run_id", "bucket", "batch_no")
              .agg(F.count(F.lit(1)).cast("long").alias("attempts"), last.alias("last"))
              .select("run_id", "bucket", "batch_no", "attempts",
                      F.col("last.response_id").alias("response_id"),
                      F.col("last.failed").alias("failed")))


def run_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: calls, distinct requests, retries, failures, bad answers, items asked/accepted."""
    parsed = _parsed(spark, tables_dir)
    calls = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_distinct("bucket", "batch_no").cast("long").alias("requests"),
        F.count(F.when(F.col("status") == ans.STATUS_MODEL_ERROR, 1)).cast("long")
         .alias("failed_calls"),
        F.count(F.when(F.col("status") == ans.STATUS_BAD_JSON, 1)).cast("long")
         .alias("bad_json"))
    requested = (parsed.select("run_id", F.explode("items").alias("item")).distinct()
                       .groupBy("run_id").agg(F.count(F.lit(1)).cast("long")
                                              .alias("items_requested")))
    accepted = (ans.accepted_records(parsed).select("run_id", "item").distinct()
                   .groupBy("run_id").agg(F.count(F.lit(1)).cast("long")
                                          .alias("items_accepted")))
    return (calls.join(requested, "run_id", "left").join(accepted, "run_id", "left")
                 .select("run_id", "calls", "requests",
                         (F.col("calls") - F.col("requests")).alias("retries"),
                         "failed_calls", "bad_json",
                         F.coalesce("items_requested", F.lit(0)).cast("long")
                          .alias("items_requested"),
                         F.coalesce("items_accepted", F.lit(0)).cast("long")
                          .alias("items_accepted")))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and reason: number of rejects and of distinct items."""
    rej = response_rejects(spark, tables_dir)
    per_item = rej.groupBy("run_id", "reason", "item").agg(F.count(F.lit(1)).alias("n"))
    return per_item.groupBy("run_id", "reason").agg(
        F.sum("n").cast("long").alias("rejects"), F.count("item").cast("long").alias("items"))


def retry_capped_pending(spark: SparkSession, tables_dir: str,
                         max_failed: int = MAX_FAILED_ATTEMPTS) -> DataFrame:
    """Pending products to send next: those with fewer than ``max_failed`` failed calls."""
    pending = pending_products(read_table(spark, tables_dir, "products_silver"),
                               read_table(spark, tables_dir, "products_classified"))
    fails = ans.failed_attempts(ans.item_outcomes(_parsed(spark, tables_dir))) \
               .withColumnRenamed("item", "product")
    return (pending.join(fails, "product", "left")
                   .select("product", F.coalesce("failed_attempts", F.lit(0)).cast("long")
                           .alias("failed_attempts"))
                   .where(F.col("failed_attempts") < max_failed))


def replay_response_runs(spark: SparkSession, tables_dir: str,
                         max_failed: int = MAX_FAILED_ATTEMPTS) -> DataFrame:
    """Replay the stored runs in order: which run adds each item, with its labels.

    Runs are ordered by their first request (ties by run id). An item already classified is
    never eligible. Otherwise each run that requests it without accepting it counts one
    failure, and after ``max_failed`` failures the item is no longer eligible. So an item is
    added by its first accepting run when fewer than ``max_failed`` of the runs that requested
    it come before that run; the record comes from that run's earliest accepting response
    (ties: smaller response_id). This gives the run-by-run result in one pass, without a loop
    over runs on the driver.
    """
    parsed = _parsed(spark, tables_dir)
    runs = parsed.groupBy("run_id").agg(F.min("requested_at").alias("run_start"))
    asked = parsed.select("run_id", F.explode("items").alias("item")).distinct()
    order = F.struct("requested_at", "response_id", *[F.col(f) for f in LABEL_FIELDS])
    took = (ans.accepted_records(parsed).groupBy("run_id", "item")
            .agg(F.min(order).alias("rec")))
    done = read_table(spark, tables_dir, "products_classified").select("item").distinct()
    per_run = (asked.join(done, "item", "left_anti")
                    .join(runs, "run_id")
                    .join(took, ["run_id", "item"], "left"))
    w = Window.partitionBy("item").orderBy("run_start", "run_id")
    ranked = per_run.withColumn("k", F.row_number().over(w))
    first_ok = (ranked.where(F.col("rec").isNotNull())
                      .groupBy("item").agg(F.min(F.struct("k", "run_id", "rec")).alias("f")))
    added = first_ok.where(F.col("f.k") <= max_failed)
    return added.select("item", *[F.col("f.rec." + c).alias(c) for c in LABEL_FIELDS],
                        md5_hex(F.col("item")).alias("id"), F.col("f.run_id").alias("run_id"))


def echo_repair_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records refused as unknown items, matched by folded text to the requested item."""
    recs = ans.answer_records(_parsed(spark, tables_dir)).where(
        F.col("reason") == "unknown_item")
    unknown = recs.select("response_id", "pos", F.col("item").alias("echoed"), "items")
    options = (unknown.select("response_id", "pos", "echoed",
                              F.explode(F.array_distinct("items")).alias("requested"))
                      .withColumn("f_req", fold_echo(F.col("requested")))
                      .withColumn("f_echo", fold_echo(F.col("echoed")))
                      .where(F.col("f_req") == F.col("f_echo")))
    matches = options.groupBy("response_id", "pos").agg(
        F.count(F.lit(1)).cast("long").alias("matches"), F.min("requested").alias("only"))
    return (unknown.join(matches, ["response_id", "pos"], "left")
                   .select("response_id", "pos", "echoed",
                           F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                           F.when(F.col("matches") == 1, F.col("only")).alias("requested")))



# Equivalent SQL (DuckDB dialect, tables as views under their names) -----------------------------

LATEST_ATTEMPT_PER_BATCH_SQL = """
SELECT run_id, bucket, batch_no, attempts, response_id, response IS NULL AS failed
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, bucket, batch_no) AS attempts,
             row_number() OVER (PARTITION BY run_id, bucket, batch_no
                                ORDER BY attempt DESC, requested_at DESC,
                                         response_id DESC) AS rn
      FROM model_responses)
WHERE rn = 1
"""
