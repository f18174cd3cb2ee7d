"""Labelling products with a language model, in batch or as products arrive.

One run: find the products with no classification, cut them into requests of at most ten
items in hash buckets, call the model on executors, **store every try first**, then
derive accepted labels and rejects from the stored copy only. Accepted rows are appended
insert-only on ``id``, so replays and task retries never duplicate a row, and products whose
answers were refused stay pending for a later run. Nothing is collected to the driver. Requests go out
in waves, so the number of Spark jobs grows with that of waves only. Stored tries, rejects and
outcomes are partitioned by run, and a run reads its own.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from enrichflow.functions.text import DEFAULT_PROMPT_TEMPLATE
from enrichflow.operators.answers import (accepted_classifications, failed_attempts,
                                         item_outcomes, parse_responses, rejects)
from enrichflow.operators.batching import build_requests
from enrichflow.operators.model import ModelFactory, Pace, invoke_model, unanswered_requests
from enrichflow.operators.selection import pending_products
from enrichflow.schemas import BATCH_SIZE, CLASSIFIED_SCHEMA, MAX_OUTPUT_TOKENS
from enrichflow.session import ensure_checkpoint_dir
from enrichflow.sources.tables import append, create_table_if_absent
from enrichflow.streaming.dedup import table_stream

STORED_RESPONSE_SCHEMA = StructType([
    StructField("response_id", LongType(), True),
    StructField("run_id", StringType(), True),
    StructField("bucket", StringType(), True),
    StructField("batch_no", LongType(), True),
    StructField("attempt", IntegerType(), True),
    StructField("items", ArrayType(StringType()), True),
    StructField("prompt", StringType(), True),
    StructField("requested_at", TimestampNTZType(), True),
    StructField("response", StringType(), True),
    StructField("error", StringType(), True),
])

REJECT_SCHEMA = StructType([
    StructField("response_id", LongType(), True),
    StructField("run_id", StringType(), True),
    StructField("bucket", StringType(), True),
    StructField("batch_no", LongType(), True),
    StructField("pos", IntegerType(), True),
    StructField("item", StringType(), True),
    StructField("reason", StringType(), True),
    StructField("raw", StringType(), True),
])

OUTCOME_SCHEMA = StructType([
    StructField("response_id", LongType(), True),
    StructField("run_id", StringType(), True),
    StructField("item", StringType(), True),
    StructField("accepted", BooleanType(), True),
])

REQUEST_SCHEMA = StructType([
    StructField("run_id", StringType(), True),
    StructField("bucket", StringType(), True),
    StructField("batch_no", LongType(), True),
    StructField("items", ArrayType(StringType()), True),
    StructField("n_items", IntegerType(), True),
    StructField("prompt", StringType(), True),
])


@dataclass
class LabelTables:
    """Tables of a labelling job and the folder new ones are created in."""

    classified: str
    responses: str
    rejects: str
    requests: str
    folder: str
    outcomes: str = ""

    def __post_init__(self) -> None:
        self.outcomes = self.outcomes or f"{self.responses}_outcomes"

    def all(self) -> tuple[str, ...]:
        return (self.classified, self.responses, self.rejects, self.requests, self.outcomes)

    def refresh(self, spark: SparkSession) -> None:
        for name in self.all():
            spark.catalog.refreshTable(name)

    def ensure(self, spark: SparkSession) -> None:
        for name, schema in ((self.classified, CLASSIFIED_SCHEMA),
                             (self.responses, STORED_RESPONSE_SCHEMA),
                             (self.rejects, REJECT_SCHEMA),
                             (self.requests, REQUEST_SCHEMA),
                             (self.outcomes, OUTCOME_SCHEMA)):
            create_table_if_absent(
                spark, name, schema, f"{self.folder}/{name}",
                partition_by="run_id" if "run_id" in schema.fieldNames() else None)


@dataclass
class ModelSettings:
    """How to call the model: factory, prompt and limits, all caller-supplied."""

    factory: ModelFactory
    template: str = DEFAULT_PROMPT_TEMPLATE
    max_tokens: int = MAX_OUTPUT_TOKENS
    pace: Pace = Pace()
    num_tasks: int = 16
    threads_per_task: int = 1
    batch_size: int = BATCH_SIZE
    bucket_digits: int = 1
    check_domains: bool = True
    # Requests whose answers are stored before the next ones are sent.
    wave_requests: int = 10_000
    # Never try an item again once this many stored tries failed to label it (None: send all).
    max_failed_attempts: int | None = None


def _with_tries_left(requests: DataFrame, outcomes: DataFrame, cap: int) -> DataFrame:
    """``requests`` that may still be tried, with ``max_tries`` by their item with most failures."""
    key = ["bucket", "batch_no"]
    failed = (requests.select(*key, F.explode("items").alias("item"))
              .join(failed_attempts(outcomes), "item").groupBy(*key)
              .agg(F.max("failed_attempts").alias("__failed")))
    left = F.lit(cap) - F.coalesce("__failed", F.lit(0))
    return (requests.join(failed, key, "left").withColumn("max_tries", left.cast("int"))
            .where(F.col("max_tries") > 0).drop("__failed"))


def store_responses(spark: SparkSession, requests: DataFrame, tables: LabelTables,
                    settings: ModelSettings, run_id: str) -> None:
    """Call the model for the run's requests not answered yet and append the raw answers.

    Requests go out in waves of about ``wave_requests``, and each wave is stored before the next,
    so a run that dies keeps the answers it paid for and a rerun sends only the rest. Under a cap on
    failures, a request is tried as often as the item closest to the cap allows.
    """
    if settings.max_failed_attempts:
        spark.catalog.refreshTable(tables.outcomes)
        requests = _with_tries_left(requests, spark.table(tables.outcomes),
                                    settings.max_failed_attempts).checkpoint()
    spark.catalog.refreshTable(tables.responses)
    waves = -(-unanswered_requests(requests, spark.table(tables.responses), run_id).count()
              // settings.wave_requests)
    wave_of = F.pmod(F.xxhash64("bucket", "batch_no"), F.lit(waves or 1))
    for wave in range(waves):
        spark.catalog.refreshTable(tables.responses)
        todo = unanswered_requests(requests.where(wave_of == wave), spark.table(tables.responses),
                                   run_id)
        answers = invoke_model(todo, settings.factory, run_id, settings.num_tasks,
                               settings.max_tokens, settings.pace, settings.threads_per_task)
        append(spark, tables.responses, answers.withColumn(
            "response_id", F.xxhash64("run_id", "bucket", "batch_no", "attempt")))


def _not_yet_recorded(spark: SparkSession, rows: DataFrame, table: str, run_id: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    seen = (spark.table(table).where(F.col("run_id") == F.lit(run_id))
            .select("response_id").distinct())
    return rows.join(seen, "response_id", "left_anti")


def record_answers(spark: SparkSession, tables: LabelTables, run_id: str,
                   check_domains: bool = True) -> DataFrame:
    """Record what became of every item in the stored tries of a run; returns the parsed tries.

    A rerun derives the same again, so only rows of tries not recorded yet are added.
    """
    spark.catalog.refreshTable(tables.responses)
    stored = spark.table(tables.responses).where(F.col("run_id") == F.lit(run_id))
    parsed = parse_responses(stored, check_domains).checkpoint(eager=True)
    append(spark, tables.rejects, _not_yet_recorded(spark, rejects(parsed), tables.rejects, run_id))
    append(spark, tables.outcomes,
           _not_yet_recorded(spark, item_outcomes(parsed), tables.outcomes, run_id))
    return parsed


def take_over_responses(spark: SparkSession, responses: DataFrame, tables: LabelTables,
                        check_domains: bool = True) -> None:
    """Store the tries of earlier jobs, so that their failures count towards a cap.

    ``responses`` has the columns of the stored tries (``prompt`` may lack), with a ``response_id`` unique
    among all. Runs stored before are left as they are.
    """
    tables.ensure(spark)
    spark.catalog.refreshTable(tables.responses)
    known = spark.table(tables.responses).select("run_id").distinct()
    new = responses.join(known, "run_id", "left_anti").checkpoint()
    append(spark, tables.responses, new)
    parsed = parse_responses(new, check_domains).checkpoint()
    append(spark, tables.rejects, rejects(parsed))
    append(spark, tables.outcomes, item_outcomes(parsed))


def label_products(spark: SparkSession, products: DataFrame, tables: LabelTables,
                   settings: ModelSettings, run_id: str | None = None) -> DataFrame:
    """Run one labelling pass over ``products``; returns the classified rows it appended.

    ``products`` has a ``product`` column (any rows; nulls and repeats are ignored). The
    returned frame reads a materialised copy, so evaluating it calls nothing again.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    ensure_checkpoint_dir(spark)
    tables.ensure(spark)
    spark.catalog.refreshTable(tables.classified)
    classified = spark.table(tables.classified)
    spark.catalog.refreshTable(tables.requests)
    # A run that already planned requests keeps them, so those answered before are recognised and
    # only the rest are sent. Pending products that the plan doesn't cover are planned after it.
    planned = spark.table(tables.requests).where(F.col("run_id") == F.lit(run_id))
    last = planned.agg(F.max("batch_no")).first()[0]
    pending = pending_products(products, classified)
    if last is not None:
        covered = planned.select(F.explode("items").alias("product"))
        pending = pending.join(covered, "product", "left_anti")
    if settings.max_failed_attempts:
        spark.catalog.refreshTable(tables.outcomes)
        capped = (failed_attempts(spark.table(tables.outcomes))
                  .where(F.col("failed_attempts") >= settings.max_failed_attempts)
                  .select(F.col("item").alias("product")))
        pending = pending.join(capped, "product", "left_anti")
    added = build_requests(pending, settings.template, size=settings.batch_size,
                           digits=settings.bucket_digits)
    first_free = 0 if last is None else last + 1
    added = (added.withColumn("batch_no", F.col("batch_no") + first_free)
             .withColumn("run_id", F.lit(run_id)).checkpoint(eager=True))
    append(spark, tables.requests, added)
    requests = spark.table(tables.requests).where(F.col("run_id") == F.lit(run_id))
    store_responses(spark, requests, tables, settings, run_id)

    parsed = record_answers(spark, tables, run_id, settings.check_domains)
    spark.catalog.refreshTable(tables.classified)
    known_ids = spark.table(tables.classified).select("id")
    fresh = (accepted_classifications(parsed).join(known_ids, "id", "left_anti")
             .select(*CLASSIFIED_SCHEMA.fieldNames()).checkpoint(eager=True))
    append(spark, tables.classified, fresh)
    return fresh


def label_products_stream(spark: SparkSession, products_table: str, tables: LabelTables,
                          settings: ModelSettings, checkpoint: str, run_prefix: str,
                          max_files_per_trigger: int | None = 100) -> None:
    """Label products as they arrive in ``products_table`` (read as a stream), then stop.

    Each micro-batch is one labelling pass with run id ``<run_prefix>-<batch id>``; a replayed
    micro-batch reuses its run id, so requests already answered are not sent again, and items
    already in the classified table (from any earlier batch) are never sent.
    """
    tables.ensure(spark)

    def run(batch: DataFrame, batch_id: int) -> None:
        label_products(batch.sparkSession, batch, tables, settings, f"{run_prefix}-{batch_id}")

    (table_stream(spark, products_table, max_files_per_trigger).select("product")
          .writeStream.foreachBatch(run)
          .option("checkpointLocation", checkpoint)
          .trigger(availableNow=True)
          .start().awaitTermination())
    # Micro-batches write through the stream's own session; refresh this one's file listings.
    tables.refresh(spark)


def classified_since(spark: SparkSession, classified_table: str, before_ids: DataFrame) -> DataFrame:
    """Rows of the classified table whose id was not among ``before_ids``."""
    spark.catalog.refreshTable(classified_table)
    return spark.table(classified_table).join(before_ids.select("id").distinct(), "id",
                                              "left_anti").select(*CLASSIFIED_SCHEMA.fieldNames())

