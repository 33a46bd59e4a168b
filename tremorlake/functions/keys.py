"""The composite serving key, region + '_' + year, shared by all three layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "_"


def composite_key(region: Column, year: Column) -> Column:
    """region + '_' + year with no escaping; null when either part is null.

    ``concat`` (not ``concat_ws``) propagates nulls. An integer year is written in plain
    decimal, so -5 gives ``R_-5``.
    """
    return F.concat(region, F.lit(KEY_SEPARATOR), year.cast("string"))


def key_region(key: Column) -> Column:
    """The text before the last underscore of a key; a year never holds one."""
    return F.regexp_extract(key, r"(?s)^(.*)_[^_]*$", 1)


def key_year(key: Column) -> Column:
    """The text after the last underscore of a key."""
    return F.regexp_extract(key, r"(?s)^.*_([^_]*)$", 1)
