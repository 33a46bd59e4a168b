"""Lenient reading of numbers typed into a form: the leading number of the text counts.

A year reads like a decimal integer prefix (``'2019.7'`` gives 2019) and a magnitude like a
decimal floating-point prefix (``'5.8xyz'`` gives 5.8), after any leading white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space skipped before a number: the ASCII spaces and controls, every Unicode
# space separator, the line and paragraph separators, and the byte-order mark U+FEFF.
_LEADING_WS = r"^[\s\x0B\p{Zs}\x{2028}\x{2029}\x{FEFF}]*"

INTEGER_PREFIX = _LEADING_WS + r"([+-]?[0-9]+)"
DECIMAL_PREFIX = _LEADING_WS + r"([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def leading_integer(text: Column) -> Column:
    """The leading signed ASCII-digit integer of the text; null if none or outside 32 bits."""
    digits = F.regexp_extract(text, INTEGER_PREFIX, 1)
    return F.when(digits != "", digits.try_cast("int"))


def leading_decimal(text: Column) -> Column:
    """The leading decimal number of the text as a double; null if none or infinite."""
    number = F.regexp_extract(text, DECIMAL_PREFIX, 1)
    value = F.when(number != "", number.try_cast("double"))
    return F.when(~F.abs(value).eqNullSafe(F.lit(float("inf"))), value)
