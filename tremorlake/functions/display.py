"""Fixed-decimal display of report numbers.

The value shown is the exact binary value of the double rounded to ``digits`` decimals, with
exact ties going away from zero, no grouping separators, and a minus sign kept on negative
values that round to zero. ``format_number`` rounds the exact binary value but sends ties to
even, and ``format_string`` rounds ties away from zero but starts from the shortest decimal
text; a tie is exact only when ``x * 2^(digits + 1)`` is an odd integer, so each formatter is
used where it is right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.functions.cells import bytes_to_long, double_to_bytes

NOT_AVAILABLE = "N/A"


# From 2^49 on every double is a multiple of 1/8, so x * 8 is an integer and the exact value
# can be rebuilt in decimal arithmetic from two exact 32-bit halves; both formatters would
# print only the shortest decimal digits there. Up to 10^21 the halves stay exact.
_EIGHTHS_FROM = float(2 ** 49)
_EIGHTHS_UNTIL = 1e21
_HALF = float(2 ** 32)

# Beyond, a double is a 53-bit integer doubled many times. That is written out in groups of nine decimal
# digits, which leave room in a long for 29 doublings at once.
_GROUP = 10 ** 9
_DOUBLINGS = 29


def _exact_large(x: Column, digits: int) -> Column:
    eighths = x * 8.0
    high = F.floor(eighths / _HALF)
    low = (eighths - high * _HALF).cast("bigint")
    exact = ((high.cast("bigint").cast("decimal(38,0)") * F.lit(_HALF).cast("decimal(11,0)")
              + low.cast("decimal(38,0)")) * F.lit(0.125).cast("decimal(4,3)"))
    return F.round(exact, digits).cast("string")


def _divided(value: Column) -> Column:
    """A long divided by the size of a group, rounded down; a decimal quotient has all its digits."""
    return F.floor(value.cast("decimal(19,0)") / F.lit(_GROUP).cast("decimal(10,0)")).cast("bigint")


def _exact_huge(x: Column, digits: int) -> Column:
    bits = bytes_to_long(double_to_bytes(F.abs(x)))
    mantissa = bits.bitwiseAND(F.lit(2 ** 52 - 1)) + F.lit(2 ** 52)
    doublings = (F.shiftright(bits, 52) - 1075).cast("int")

    def grown(groups: Column, factor: Column) -> Column:
        """The groups, least first, times a factor."""
        start = F.struct(F.lit(0).cast("bigint").alias("carry"), F.array().cast("array<bigint>").alias("groups"))

        def step(done: Column, group: Column) -> Column:
            value = group * factor + done["carry"]
            return F.struct(_divided(value).alias("carry"), F.array_append(done["groups"], value % _GROUP).alias("groups"))

        return F.aggregate(groups, start, step, lambda done: F.array_append(done["groups"], done["carry"]))

    steps = F.transform(F.sequence(F.lit(0), F.floor(doublings / _DOUBLINGS).cast("int")),
                        lambda i: F.least(F.lit(_DOUBLINGS), doublings - i * _DOUBLINGS))
    powers = F.transform(steps, lambda n: F.pow(F.lit(2.0), n).cast("bigint"))
    groups = F.aggregate(powers, F.array(mantissa % _GROUP, _divided(mantissa)), grown)
    text = F.array_join(F.transform(F.reverse(groups), lambda g: F.lpad(g.cast("string"), 9, "0")), "")
    return F.concat(F.when(x < 0, "-").otherwise(""), F.ltrim(text, F.lit("0")), F.lit("." + "0" * digits))


def to_fixed(x: Column, digits: int) -> Column:
    """Text of ``x`` with ``digits`` decimals; NaN, infinities and null get their own words."""
    x = x.cast("double")
    unsigned_zero = F.when(x == 0, F.lit(0.0)).otherwise(x)
    exact_tie = (F.abs(unsigned_zero * float(2 ** (digits + 1))) % 2) == 1
    large = (F.abs(x) >= _EIGHTHS_FROM) & (F.abs(x) < _EIGHTHS_UNTIL)
    text = (F.when(large, _exact_large(x, digits))
            .when(F.abs(x) >= _EIGHTHS_UNTIL, _exact_huge(x, digits))
            .when(exact_tie, F.format_string(f"%.{digits}f", unsigned_zero))
            .otherwise(F.regexp_replace(F.format_number(unsigned_zero, digits), ",", "")))
    return (F.when(x.isNull(), F.lit(NOT_AVAILABLE))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .otherwise(text))
