"""Derivations over raw catalog text: year, region and magnitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may follow the last comma of a place: space, tab, line feed, vertical tab,
# form feed and carriage return. The no-break space U+00A0 is not among them.
_LEADING_SPACE = r"^[ \t\n\x0B\f\r]+"

# Text a magnitude may hold: optional surrounding white space, an optional sign, then digits
# with an optional fraction and exponent, or one of the words NaN and Infinity.
MAGNITUDE_TEXT = (
    r"^[ \t\n\x0B\f\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$"
)

# A catalog year is exactly four ASCII digits.
FOUR_DIGIT_YEAR = r"^[0-9]{4}$"


def derive_year(event_time: Column) -> Column:
    """The first four characters of the time text; no parsing, no time zone, no check."""
    return F.substring(event_time, 1, 4)


def is_four_digit_year(year: Column) -> Column:
    """True when the derived year is four ASCII digits, false otherwise (never null)."""
    return F.coalesce(year.rlike(FOUR_DIGIT_YEAR), F.lit(False))


def derive_region(place: Column) -> Column:
    """The region named by a place text.

    With a comma, the text after the last comma minus its leading white space; without, the
    whole place. Spaces (U+0020 only) are then trimmed at both ends. Case, accents and Unicode
    form are kept, so differently spelled regions stay different groups.
    """
    after_last_comma = F.regexp_replace(F.substring_index(place, ",", -1), _LEADING_SPACE, "")
    raw = F.when(F.instr(place, ",") > 0, after_last_comma).otherwise(place)
    return F.trim(raw)


def cast_magnitude(mag: Column) -> Column:
    """The magnitude text read as a double; any other text, empty text or null gives null.

    The text is checked against the accepted number forms before the cast, so the result does
    not depend on whether the session runs with ANSI casts, and forms the JVM parser would
    also take (such as a trailing ``d``) are rejected.
    """
    return F.when(mag.rlike(MAGNITUDE_TEXT), mag.try_cast("double"))


# A whole number with an optional sign, white space around it allowed.
INTEGER_TEXT = r"^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$"

# The catalog's time format: UTC with milliseconds.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"


def cast_integer(text: Column) -> Column:
    """A text of ASCII digits read as an integer; null for other text or outside 32 bits."""
    return F.when(text.rlike(INTEGER_TEXT), F.btrim(text, F.lit(" \t\n\x0b\f\r")).try_cast("int"))


def event_millis(event_time: Column) -> Column:
    """Milliseconds since 1970 of a time text like ``2019-03-01T04:05:06.789Z``; null for any other
    text and for times that don't exist."""
    return F.when(event_time.rlike(EVENT_TIME_TEXT), F.unix_millis(event_time.try_cast("timestamp")))
