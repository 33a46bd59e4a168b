"""Which names mean the same region, in whatever spelling they reach the catalog, live topic or lookups."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_LENGTH = 5  # shorter names are too alike for typing errors to be told
_ACCENTS = re.compile("[̀-ͯ]")


@F.pandas_udf(T.StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(lambda name: _ACCENTS.sub("", unicodedata.normalize("NFKD", name)).casefold())


def name_form(name: Column) -> Column:
    """A name without accents, case and punctuation: letters, marks and numbers with single spaces between."""
    return F.trim(F.regexp_replace(_folded(name), r"[^\p{L}\p{M}\p{N}]+", " "))


def _stems(form: Column) -> Column:
    """A form and all that is left of it when one character is taken out. Two forms that are one character apart
    have one of these in common."""
    cut = F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))
    return F.array_distinct(F.concat(F.array(form), cut))


def official_names(catalog: DataFrame, names: DataFrame) -> DataFrame:
    """(name, official_name) of every distinct name in ``names`` (name) and ``catalog`` (name, num_quakes).

    The official name is the catalog's most used spelling of the same form. A form of five or more characters that
    the catalog lacks goes with the catalog's most used form that is one character away. Ties go to the first name.
    Other names, and those without letters and numbers, have none.
    """
    known = catalog.groupBy("name").agg(F.sum("num_quakes").alias("n"))
    every = known.unionByName(names.select("name", F.lit(0).cast("bigint").alias("n"))).where("name <> ''").groupBy("name").agg(F.max("n").alias("n"))
    every = every.withColumn("form", name_form(F.col("name")))
    best = Window.partitionBy("form").orderBy(F.desc("n"), "name")
    forms = (every.where("n > 0 AND form <> ''").withColumn("total", F.sum("n").over(Window.partitionBy("form")))
             .withColumn("place", F.row_number().over(best)).where("place = 1").select("form", F.col("name").alias("official"), "total"))
    lacking = every.select("form").distinct().join(forms, "form", "left_anti").where(F.length("form") >= LEAST_LENGTH)
    close = (lacking.select("form", F.explode(_stems(F.col("form"))).alias("stem"))
             .join(forms.select(F.col("form").alias("near"), "official", "total", F.explode(_stems(F.col("form"))).alias("stem")), "stem")
             .where(F.levenshtein("form", "near") == 1).groupBy("form")
             .agg(F.min(F.struct((-F.col("total")).alias("t"), "official"))["official"].alias("official")))
    found = forms.select("form", "official").unionByName(close)
    return every.join(found, "form", "left").select("name", F.col("official").alias("official_name"))
