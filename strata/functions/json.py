"""Strict parsing of JSON text into typed fields, with a rescued-data column.

Payloads are parsed once with ``try_parse_json`` into a VARIANT and read as a
map of members.  Each declared field takes its member's value only when the
JSON type fits the field type (a number written as a string does not fit a
numeric field, a number does not fit a text field); anything else is NULL.
Members that do not fit are kept, with their original JSON values, in a
rescued-data object, so no input is lost.  All of this runs as built-in
expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.scalar import iso_timestamp

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _fits(kind: Column, dtype: T.DataType) -> Column:
    """Whether a member whose variant type is ``kind`` fits a field of ``dtype``."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return kind.isin(*_INTEGER_KINDS)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    if isinstance(dtype, T.BooleanType):
        return kind == "BOOLEAN"
    if isinstance(dtype, (T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType)):
        return kind == "STRING"
    return F.lit(True)


def _value(member: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return iso_timestamp(F.try_variant_get(member, "$", "string"))
    return F.try_variant_get(member, "$", dtype.simpleString())


def members(text: str | Column) -> Column:
    """The members of a JSON object as ``map<string, variant>``; NULL for
    empty, truncated or non-object text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.try_variant_get(F.try_parse_json(t), "$", "map<string,variant>")


def typed_fields(text: str | Column, schema: T.StructType) -> list[Column]:
    """One column per declared field; NULL when missing, JSON null or of the wrong type."""
    return fields_of_members(members(text), schema)


def fields_of_members(m: Column, schema: T.StructType) -> list[Column]:
    """Declared fields read from a ``map<string, variant>`` of members.

    Parse the text into members once in an earlier projection and pass that
    column here, so every field reads the same parsed value.
    """
    out = []
    for f in schema.fields:
        member = m[f.name]
        out.append(F.when(_fits(F.schema_of_variant(member), f.dataType), _value(member, f.dataType))
                   .cast(f.dataType).alias(f.name))
    return out


def rescued_data(text: str | Column, schema: T.StructType) -> Column:
    """What did not fit the schema, as JSON text.

    For an object: the members that are not declared fields, or whose
    non-null value has the wrong type, with their original values (NULL when
    there are none).  For text that is not a complete JSON object: the whole
    text (NULL when empty).
    """
    t = F.col(text) if isinstance(text, str) else text
    return rescued_from_members(t, members(t), schema)


def rescued_from_members(t: Column, m: Column, schema: T.StructType) -> Column:
    """``rescued_data`` from the text and its already-parsed members."""
    names = [f.name for f in schema.fields]

    def misfit(k: Column, x: Column) -> Column:
        kind = F.schema_of_variant(x)
        fits = F.lit(False)
        for f in schema.fields:
            fits = F.when(k == F.lit(f.name), _fits(kind, f.dataType)).otherwise(fits)
        return ~k.isin(*names) | ((kind != F.lit("VOID")) & ~fits)

    rest = F.map_filter(m, misfit)
    return (F.when(m.isNull(), F.when(t != F.lit(""), t))
            .when(F.size(rest) > 0, F.to_json(rest)))


def schema_from_sample(spark: SparkSession, sample: str) -> T.StructType:
    """The schema Spark infers from one sample JSON document (integers BIGINT,
    decimals DOUBLE, text STRING), in the sample's member order."""
    ddl = spark.range(1).select(F.schema_of_json(F.lit(sample))).first()[0]
    inferred = T._parse_datatype_string(ddl)
    order = list(spark.range(1).select(F.json_object_keys(F.lit(sample))).first()[0])
    by_name = {f.name: f for f in inferred.fields}
    return T.StructType([by_name[n] for n in order])
