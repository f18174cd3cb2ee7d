"""The schema of JSON lines, from the kinds of value that each key holds.

Every key, nested ones included, gets a small summary: which kinds of value it ever held. Tasks merge
summaries before they meet, so one pass over the lines is enough for each level of nesting, and only
objects and arrays go on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, LongType, StringType,
                               StructField, StructType)

from enrichflow.functions.json_lines import parse_object, variant_kind
from enrichflow.operators.partitioning import explode_computed, filter_computed
from enrichflow.session import ensure_checkpoint_dir

# Kinds of value, as bits of a summary. Numbers count as whole if written without fraction or
# exponent and if they fit 64 bits.
BOOLEAN, WHOLE, NUMBER, STRING, OBJECT, ARRAY = (1 << i for i in range(6))

# Steps of a path: a key follows a dot, so none is mistaken for the elements of an array.
_KEY, _ELEMENTS = ".", "[]"


def _kind_bit(value: Column) -> Column:
    kind = variant_kind(value)
    return (F.when(kind.startswith("OBJECT"), OBJECT).when(kind.startswith("ARRAY"), ARRAY)
            .when(kind == "STRING", STRING).when(kind == "BIGINT", WHOLE)
            .when(kind == "BOOLEAN", BOOLEAN)
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), NUMBER).otherwise(0))


def _inside(values: DataFrame) -> DataFrame:
    """The values inside the objects and arrays of ``values`` (``path``, ``value``)."""
    keys = F.transform(F.map_entries(F.col("value").try_cast("map<string,variant>")), lambda e: F.struct(
        F.concat(F.lit(_KEY), e["key"]).alias("step"), e["value"].alias("value")))
    elements = F.transform(F.col("value").try_cast("array<variant>"), lambda e: F.struct(
        F.lit(_ELEMENTS).alias("step"), e.alias("value")))
    parts = F.when(variant_kind(F.col("value")).startswith("OBJECT"), keys).otherwise(elements)
    return explode_computed(values.select("path", parts.alias("parts")), "parts", ["path"], "part").select(
        F.concat("path", F.array("part.step")).alias("path"), F.col("part.value").alias("value"))


def value_kinds(lines: DataFrame, body: str = "body") -> dict[tuple[str, ...], int]:
    """The kinds of value ever held at each path of the lines that are strict JSON objects."""
    ensure_checkpoint_dir(lines.sparkSession)
    objects = lines.select(F.array().cast("array<string>").alias("path"),
                           parse_object(F.col(body)).alias("value"))
    values = _inside(filter_computed(objects, F.col("value").isNotNull()))
    found: dict[tuple[str, ...], int] = {}
    while True:
        # One row per distinct path: as many as the schema has fields.
        level = values.groupBy("path").agg(F.bit_or(_kind_bit(F.col("value"))).alias("kinds")).collect()
        found |= {tuple(row.path): row.kinds for row in level}
        if not any(row.kinds & (OBJECT | ARRAY) for row in level):
            return found
        nested = _kind_bit(F.col("value")).isin(OBJECT, ARRAY)
        values = _inside(filter_computed(values, nested).checkpoint())


def _type_at(path: tuple[str, ...], kinds: dict, inside: dict, typed: bool) -> DataType:
    held = kinds.get(path, 0)
    if held & OBJECT:
        return StructType([StructField(step[len(_KEY):], _type_at((*path, step), kinds, inside, typed))
                           for step in sorted(inside.get(path, ())) if step != _ELEMENTS])
    if held & ARRAY:
        return ArrayType(_type_at((*path, _ELEMENTS), kinds, inside, typed))
    if typed and held == BOOLEAN:
        return BooleanType()
    if typed and held == WHOLE:
        return LongType()
    if typed and held and not held & ~(WHOLE | NUMBER):
        return DoubleType()
    return StringType()


def infer_schema(lines: DataFrame, body: str = "body", typed: bool = False) -> StructType:
    """The schema of the lines that are strict JSON objects, fields sorted by name.

    Single values are strings. If ``typed``, keys that only hold booleans or numbers keep these types:
    ``bigint`` for whole numbers that fit, ``double`` for other numbers; strings are never read as
    numbers. A key that holds different kinds is an object rather than an array, and either of these
    rather than a single value. Nulls say nothing about a type.
    """
    kinds = value_kinds(lines, body)
    inside: dict[tuple[str, ...], list[str]] = {}
    for path in kinds:
        inside.setdefault(path[:-1], []).append(path[-1])
    return _type_at((), {**kinds, (): OBJECT}, inside, typed)
