"""Column expressions for scraped JSON Lines: strict object test, field values, rescued data.

Everything here runs inside the JVM on Spark's variant type; no line goes through Python.

Spark's ``try_parse_json`` stops at the end of the first JSON value and ignores what follows,
so ``{"a": 1} junk`` would pass. To accept only text that is exactly one JSON value, the text
is wrapped as ``[<text>,"<end marker>"]``: the wrapper parses to a two-element array ending in
the marker only when the text is one complete value with nothing after it.

An object may repeat a key; the last value counts. Spark refuses such text unless its session says
otherwise, so parsing sets that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# A JSON string that closes the wrapper; \u0001 cannot occur raw in valid JSON text.
_END_MARKER = "\u0001enrichflow-end\u0001"
_END_MARKER_JSON = '"\\u0001enrichflow-end\\u0001"'

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Up to the next number outside strings, then the number: quoting every match keeps numbers as text.
_NEXT_NUMBER = (r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)')


def strip_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "^\ufeff", "")


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return F.regexp_like(line, F.lit(r"^\s*$"))


def parse_single_value(text: Column) -> Column:
    """Variant of ``text`` if it is exactly one strict JSON value (RFC 8259), else null."""
    SparkSession.active().conf.set(_REPEATED_KEYS, "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARKER_JSON + "]")))
    complete = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def variant_kind(v: Column) -> Column:
    """Spark's type name of a variant value: OBJECT<..>, ARRAY<..>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(variant_kind(v).startswith("OBJECT"), F.lit(False))


def parse_object(line: Column) -> Column:
    """Variant of the line (less a leading BOM) if it is one strict JSON object, else null."""
    v = parse_single_value(strip_bom(line))
    return F.when(is_object(v), v)


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def with_quoted_numbers(json: Column) -> Column:
    """Valid JSON text with every number turned into a string of the characters it is written in."""
    return F.regexp_replace(json, _NEXT_NUMBER, '$1"$2"')


def value_text(value: Column, quoted: Column) -> Column:
    """Text of a variant value; ``quoted`` is the same value with numbers kept as strings.

    Variants normalise numbers (``12.90`` becomes ``12.9``), so a number's text comes from
    ``quoted``. Booleans give ``true``/``false``; objects and arrays their JSON; null stays null.
    """
    kind = variant_kind(value)
    return (F.when(value.isNull() | (kind == F.lit("VOID")), F.lit(None).cast("string"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(value))
            .otherwise(F.try_variant_get(quoted, "$", "string")))


def outside_fields_json(obj: Column, known: list[str], misfits: Column | None = None) -> Column:
    """JSON object of the top-level keys of ``obj`` not in ``known``; null if there are none.

    Known keys listed in the array ``misfits`` are kept too.
    """
    as_map = obj.try_cast("map<string,variant>")
    extra = F.map_filter(as_map, lambda k, _v: ~k.isin(known) if misfits is None else
                         ~k.isin(known) | F.array_contains(misfits, k))
    return F.when(F.size(extra) > 0, F.to_json(extra))


def outside_field_names(obj: Column, known: list[str]) -> Column:
    """Sorted array of the top-level keys of ``obj`` that are not in ``known``."""
    keys = F.map_keys(obj.try_cast("map<string,variant>"))
    return F.array_sort(F.filter(keys, lambda k: ~k.isin(known)))


def with_offer_fields(df: DataFrame, line: str, schema: StructType, keep: list[str],
                      source: str | None = None) -> DataFrame:
    """Columns of one scraped line under the stored ``schema``, plus rescue (and lineage).

    A strict JSON object gives its known fields and, in ``_rescued_data``, a JSON object of the
    keys outside the schema and of values that do not fit their type (null if none). Any other line gives null fields and the raw line
    (less a leading BOM) as rescued data, so no input is lost. ``keep`` columns are carried
    along; ``source`` (a column name) becomes ``DATASOURCE``.

    The work is laid out in stacked projections: the line is parsed once into a column, each
    field's value is taken once from that column, and only then turned into text. Written as
    one nested expression, every use would parse the line again.
    """
    known = schema.fieldNames()
    carry = keep + ([source] if source else [])
    parsed = df.select(*carry, strip_bom(F.col(line)).alias("__body"),
                       parse_single_value(strip_bom(F.col(line))).alias("__v"))
    objs = parsed.select(*carry, "__body",
                         F.when(is_object(F.col("__v")), F.col("__v")).alias("__obj"))
    quoted = objs.select("*", F.when(F.col("__obj").isNotNull(), F.try_parse_json(
        with_quoted_numbers(F.col("__body")))).alias("__quoted"))
    values = quoted.select(
        *carry, "__body", "__obj",
        *[F.try_variant_get(F.col("__quoted"), _path(f.name), "variant").alias(f"__q{i}")
          for i, f in enumerate(schema.fields)],
        *[F.try_variant_get(F.col("__obj"), _path(f.name), "variant").alias(f"__f{i}")
          for i, f in enumerate(schema.fields)])
    cols, misfits = [], []
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, StringType):
            cols.append(value_text(F.col(f"__f{i}"), F.col(f"__q{i}")).alias(f.name))
            continue
        typed = F.col(f"__q{i}").try_cast(f.dataType)
        cols.append(typed.alias(f.name))
        has_value = variant_kind(F.col(f"__f{i}")) != F.lit("VOID")
        misfits.append(F.when(has_value & typed.isNull(), F.lit(f.name)))
    rescued = F.when(F.col("__obj").isNull(), F.col("__body")).otherwise(outside_fields_json(
        F.col("__obj"), known, F.array_compact(F.array(*misfits)) if misfits else None))
    out = values.select(*keep, *cols, rescued.alias("_rescued_data"),
                        *([F.col(source).alias("DATASOURCE")] if source else []))
    return out
