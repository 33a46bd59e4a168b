"""Column expressions shared by the batch, serving, ingest, speed and query layers.

Each function takes and returns ``pyspark.sql.Column`` objects built only from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from tremorlake.functions.catalog import (
    cast_integer, cast_magnitude, derive_region, derive_year, event_millis, is_four_digit_year,
)
from tremorlake.functions.keys import composite_key, key_region, key_year
from tremorlake.functions.numbers import leading_decimal, leading_integer
from tremorlake.functions.events_json import decode_event, encode_event, event_from_parsed, parse_event
from tremorlake.functions.display import to_fixed

__all__ = [
    "cast_integer", "event_millis", "cast_magnitude", "derive_region", "derive_year", "is_four_digit_year",
    "composite_key", "key_region", "key_year", "leading_decimal", "leading_integer",
    
    "decode_event", "encode_event", "event_from_parsed", "parse_event", "to_fixed",
]
