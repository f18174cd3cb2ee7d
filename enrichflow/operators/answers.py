"""From stored model responses to accepted labels and rejects, without calling the model.

Input rows follow the stored-responses layout: ``response_id, run_id, bucket, batch_no,
attempt, items, requested_at, response, error``. Parsing and checks are row-local (see
``functions.answers``); only picking one record per item across responses shuffles, and that
aggregate combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.answers import elements_of, strip_code_fence, with_checked_records
from enrichflow.functions.json_lines import parse_single_value
from enrichflow.functions.text import md5_hex
from enrichflow.operators.partitioning import explode_computed, filter_computed
from enrichflow.schemas import CLASSIFIED_COLUMNS, LABEL_FIELDS

STATUS_MODEL_ERROR = "model_error"
STATUS_BAD_JSON = "bad_json"
STATUS_PARSED = "parsed"


def parse_responses(responses: DataFrame, check_domains: bool = True) -> DataFrame:
    """Add ``status`` (model_error, bad_json, parsed) and checked ``records`` to each response.

    The answer is parsed once into a column and the elements are taken from that column, so
    later steps never parse it again.
    """
    with_value = responses.withColumn(
        "__answer", parse_single_value(strip_code_fence(F.col("response"))))
    with_elements = with_value.withColumn("elements", elements_of(F.col("__answer"))) \
                              .drop("__answer")
    checked = with_checked_records(with_elements, "elements", "items", "records", check_domains)
    status = (F.when(F.col("response").isNull(), F.lit(STATUS_MODEL_ERROR))
               .when(F.col("elements").isNull(), F.lit(STATUS_BAD_JSON))
               .otherwise(F.lit(STATUS_PARSED)))
    return checked.withColumn("status", status).drop("elements")


def answer_records(parsed: DataFrame) -> DataFrame:
    """One row per element of each parsed answer, with the response's columns beside it."""
    keep = ["response_id", "run_id", "bucket", "batch_no", "attempt", "items", "requested_at"]
    exploded = explode_computed(filter_computed(parsed, F.col("status") == STATUS_PARSED),
                                "records", keep, "r")
    return exploded.select("*", "r.*").drop("r")


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Accepted elements: the item and six labels, with the response they came from."""
    return answer_records(parsed).where(F.col("reason").isNull())


def first_accepted_per_item(accepted: DataFrame) -> DataFrame:
    """Per item, the accepted record of the earliest response (ties: smaller response_id)."""
    order = F.struct("requested_at", "response_id", "pos",
                     *[F.col(f) for f in LABEL_FIELDS])
    best = accepted.groupBy("item").agg(F.min(order).alias("best"))
    return best.select("item", *[F.col("best." + f).alias(f) for f in LABEL_FIELDS],
                       F.col("best.requested_at").alias("requested_at"),
                       F.col("best.response_id").alias("response_id"))


def to_classified(records: DataFrame) -> DataFrame:
    """Fit records to the eight classified columns; ``id`` is always recomputed from item."""
    return records.select(*[F.col(c) for c in CLASSIFIED_COLUMNS[:7]],
                          md5_hex(F.col("item")).alias("id"))


def accepted_classifications(parsed: DataFrame) -> DataFrame:
    """One classified row per accepted item (earliest response wins)."""
    return to_classified(first_accepted_per_item(accepted_records(parsed)))


def rejects(parsed: DataFrame) -> DataFrame:
    """Everything asked but not accepted, with a reason.

    Kinds: model_error (raw = error), bad_json (raw = response), each refused element (its
    pos, item, reason and JSON text) and, for parsed answers, each requested item no element
    carries (``unanswered``, raw null). All kinds are built per response and exploded once,
    so the answers are parsed a single time.
    """
    base = ["response_id", "run_id", "bucket", "batch_no"]

    def reject(pos, item, reason, raw):
        return F.struct(pos.cast("int").alias("pos"), item.cast("string").alias("item"),
                        reason.alias("reason"), raw.cast("string").alias("raw"))

    none = F.lit(None)
    refused = F.transform(F.filter(F.col("records"), lambda r: r["reason"].isNotNull()),
                          lambda r: reject(r["pos"], r["item"], r["reason"], r["element"]))
    missing = F.filter(F.col("items"), lambda x: ~F.exists(F.col("records"),
                                                          lambda r: r["item"].eqNullSafe(x)))
    unanswered = F.transform(missing, lambda x: reject(none, x, F.lit("unanswered"), none))
    kinds = (F.when(F.col("status") == STATUS_MODEL_ERROR,
                    F.array(reject(none, none, F.lit(STATUS_MODEL_ERROR), F.col("error"))))
              .when(F.col("status") == STATUS_BAD_JSON,
                    F.array(reject(none, none, F.lit(STATUS_BAD_JSON), F.col("response"))))
              .otherwise(F.concat(refused, unanswered)))
    out = explode_computed(parsed.withColumn("__rejects", kinds), "__rejects", base, "j")
    return out.select(*base, "j.pos", "j.item", "j.reason", "j.raw")


def last_tries(responses: DataFrame) -> DataFrame:
    """The last try of each request of each run, which decides whether it was answered."""
    rest = [c for c in responses.columns if c not in ("run_id", "bucket", "batch_no")]
    last = F.max_by(F.struct(*rest), "attempt").alias("last")
    return responses.groupBy("run_id", "bucket", "batch_no").agg(last).select(
        "run_id", "bucket", "batch_no", "last.*")


def item_outcomes(parsed: DataFrame) -> DataFrame:
    """Per stored response and distinct requested item: was the item accepted in it?

    A failed call or an unparsable answer fails every item it asked for. This small table
    (one row per item asked) is all a retry cap needs, so later runs never parse old answers.
    """
    accepted_items = F.transform(F.filter(F.col("records"), lambda r: r["reason"].isNull()),
                                 lambda r: r["item"])
    outcome = F.transform(F.array_distinct(F.col("items")), lambda x: F.struct(
        x.alias("item"),
        F.coalesce(F.array_contains(accepted_items, x), F.lit(False)).alias("accepted")))
    out = explode_computed(parsed.withColumn("__outcomes", outcome), "__outcomes",
                           ["response_id", "run_id"], "o")
    return out.select("response_id", "run_id", "o.item", "o.accepted")


def failed_attempts(outcomes: DataFrame) -> DataFrame:
    """Per item, the number of stored responses that asked for it without accepting it."""
    return outcomes.groupBy("item").agg(
        F.count(F.when(~F.col("accepted"), 1)).cast("long").alias("failed_attempts"))
