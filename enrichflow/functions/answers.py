"""Column expressions that parse and check a model's answer, one response row at a time.

An answer is meant to be a JSON array of flat objects with the keys ``item``, ``nome``,
``marca``, ``tamanho``, ``produto_base``, ``categoria`` and ``comestivel``. Real answers come in
code fences, as a lone object, cut off, with prose around them, with numbers where strings
belong, with echoed items that differ from the request, and so on.

All checks work on the array of elements of one response with higher-order functions, so no
step needs a shuffle: a response and its elements stay in the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.json_lines import parse_single_value, variant_kind
from enrichflow.schemas import ANSWER_FIELDS, CATEGORY_VALUES, EDIBLE_VALUES, LABEL_FIELDS

# Reasons a record is not accepted, in the order they are tested.
REASONS = ["not_object", "missing_item", "bad_type", "unknown_item", "bad_domain", "duplicate"]


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_code_fence(response: Column) -> Column:
    """Trim; if the text opens a code fence, drop that first line and a closing fence line."""
    t = _trim_ws(response)
    no_first = F.regexp_replace(t, r"^[^\n]*(\n|$)", "")
    no_last = F.regexp_replace(no_first, r"(^|\n)```$", "")
    return F.when(t.startswith("```"), _trim_ws(no_last)).otherwise(t)


def answer_elements(response: Column) -> Column:
    """``array<variant>`` of the answer's records; null when the text is not usable JSON.

    An array gives its elements (an empty array gives none); a lone object is one record;
    anything else (invalid, cut off, prose around the JSON, a bare string, number or null)
    gives null, which callers report as ``bad_json``.
    """
    return elements_of(parse_single_value(strip_code_fence(response)))


def elements_of(answer: Column) -> Column:
    """Records of a parsed answer (a variant): an array's elements, or a lone object."""
    kind = variant_kind(answer)
    return (F.when(kind.startswith("ARRAY"), answer.try_cast("array<variant>"))
            .when(kind.startswith("OBJECT"), F.array(answer)))


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _field_kind(field: str) -> str:
    return f"schema_of_variant(try_variant_get(e, '$.{field}', 'variant'))"


def with_checked_records(df: DataFrame, elements: str = "elements", items: str = "items",
                         out: str = "records", check_domains: bool = True) -> DataFrame:
    """Add ``out``: per element its position, JSON text, item, labels and refusal reason.

    ``out`` is ``array<struct<pos, element, item, nome, .., comestivel, reason>>``; ``reason``
    is null for an accepted record. Reasons, first that applies: not_object, missing_item,
    bad_type (one of the seven fields holds neither a string nor null), unknown_item (the item
    is not exactly one of the requested ``items``), bad_domain (category or edibility outside
    the allowed values, when ``check_domains``), duplicate (an earlier element of the same
    answer with the same item was accepted). Null ``elements`` give a null ``out``.
    """
    bad_type = " OR ".join(
        f"coalesce({_field_kind(f)} NOT IN ('STRING', 'VOID'), false)" for f in ANSWER_FIELDS)
    bad_domain = (
        f"(try_variant_get(e, '$.categoria', 'string') NOT IN ({_sql_list(CATEGORY_VALUES)})"
        f" OR try_variant_get(e, '$.comestivel', 'string') NOT IN ({_sql_list(EDIBLE_VALUES)}))"
    )
    if not check_domains:
        bad_domain = "false"
    labels = ", ".join(f"'{f}', try_variant_get(e, '$.{f}', 'string')" for f in LABEL_FIELDS)
    first_pass = f"""
      transform(`{elements}`, (e, i) -> named_struct(
        'pos', i,
        'element', to_json(e),
        'item', CASE WHEN startswith(schema_of_variant(e), 'OBJECT')
                      AND {_field_kind('item')} = 'STRING'
                     THEN try_variant_get(e, '$.item', 'string') END,
        {labels},
        'pre', CASE
          WHEN NOT coalesce(startswith(schema_of_variant(e), 'OBJECT'), false) THEN 'not_object'
          WHEN coalesce({_field_kind('item')}, 'VOID') = 'VOID' THEN 'missing_item'
          WHEN {bad_type} THEN 'bad_type'
          WHEN NOT coalesce(array_contains(`{items}`, try_variant_get(e, '$.item', 'string')),
                            false) THEN 'unknown_item'
          WHEN coalesce({bad_domain}, false) THEN 'bad_domain'
        END))
    """
    label_copy = ", ".join(f"'{f}', r.{f}" for f in LABEL_FIELDS)
    second_pass = f"""
      transform(`__first`, r -> named_struct(
        'pos', r.pos, 'element', r.element, 'item', r.item, {label_copy},
        'reason', CASE
          WHEN r.pre IS NULL AND exists(`__first`, q -> q.pos < r.pos AND q.pre IS NULL
                                                     AND q.item = r.item) THEN 'duplicate'
          ELSE r.pre END))
    """
    return (df.withColumn("__first", F.expr(first_pass))
              .withColumn(out, F.expr(second_pass))
              .drop("__first"))
