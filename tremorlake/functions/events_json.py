"""JSON event messages: three members, ``region`` (string), ``year`` (integer) and
``magnitude`` (number).

Decoding is strict standard JSON. Each member is parsed as a variant so that its JSON type is
known: a member of the wrong type (a quoted number, a fractional or exponent year, a numeric
region) gives null for that member alone, while text that is not a JSON object, or an object
naming one of the three members twice, gives null for all three.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_MEMBERS = ("region", "year", "magnitude")

# Strict parsing: double quotes only and no bare NaN or Infinity tokens.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                       "mode": "PERMISSIVE"}

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def encode_event(region: Column, year: Column, magnitude: Column) -> Column:
    """A JSON object with exactly the members region, year and magnitude."""
    return F.to_json(F.struct(region.cast("string").alias("region"), year.cast("int").alias("year"),
                              magnitude.cast("double").alias("magnitude")))


def _json_type(member: Column) -> Column:
    return F.call_function("schema_of_variant", member)


def _variant_as(member: Column, type_name: str) -> Column:
    return F.call_function("try_variant_get", member, F.lit("$"), F.lit(type_name))


def parse_event(value: Column) -> Column:
    """First step of decoding: the three members as variants, the object's member names, and
    whether the whole text is one JSON value. Parsers stop behind the first value; wrapped in a
    list and in an object, text that follows it shows.

    Kept as its own column so the text is parsed once per message; ``event_from_parsed``
    then reads every field from it.
    """
    members = F.from_json(value, ", ".join(f"{m} VARIANT" for m in EVENT_MEMBERS),
                          STRICT_JSON_OPTIONS)
    whole = ((F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1)
             & F.json_object_keys(F.concat(F.lit('{"m":'), value, F.lit("}"))).isNotNull())
    return F.struct(members.alias("members"), F.json_object_keys(value).alias("keys"),
                    F.coalesce(whole, F.lit(False)).alias("whole"))


def event_from_parsed(parsed: Column) -> Column:
    """Second step of decoding: ``struct<region string, year int, magnitude double>``.

    A member is kept only with the right JSON type: region a string, year an integer literal
    within signed 32 bits, magnitude a number finite as a double. An object naming one of
    the three members more than once, or with text behind it, gives null for all three.
    """
    keys = parsed.getField("keys")
    repeated = F.lit(False)
    for name in EVENT_MEMBERS:
        repeated = repeated | ((F.size(keys) - F.size(F.array_remove(keys, name))) > 1)
    usable = parsed.getField("whole") & ~F.coalesce(repeated, F.lit(False))

    members = parsed.getField("members")
    region_v, year_v, mag_v = (members.getField(m) for m in EVENT_MEMBERS)
    region = F.when(usable & (_json_type(region_v) == "STRING"), _variant_as(region_v, "string"))
    year = F.when(usable & _json_type(year_v).rlike(_INTEGER_TYPES), _variant_as(year_v, "int"))
    magnitude_raw = _variant_as(mag_v, "double")
    magnitude = F.when(usable & _json_type(mag_v).rlike(_NUMBER_TYPES)
                       & ~F.isnan(magnitude_raw)
                       & (F.abs(magnitude_raw) != F.lit(float("inf"))), magnitude_raw)
    return F.struct(region.alias("region"), year.alias("year"), magnitude.alias("magnitude"))


def decode_event(value: Column) -> Column:
    """Parse message text into ``struct<region string, year int, magnitude double>`` in one
    expression; over a DataFrame, projecting ``parse_event`` first and ``event_from_parsed``
    second parses each message only once."""
    return event_from_parsed(parse_event(value))
