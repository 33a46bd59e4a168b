"""The ingest layer: sort posted event reports into accepted and rejected, and turn accepted
ones into JSON event messages.

The form fields arrive untyped. The year reads as the leading integer of its text and the
magnitude as the leading decimal number, after any leading white space; the region is kept
exactly as typed and only needs to be non-empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.events_json import encode_event
from tremorlake.functions.keys import composite_key
from tremorlake.functions.numbers import leading_decimal, leading_integer
from tremorlake.operators.clean import is_named_region
from tremorlake.schemas import STRONG_THRESHOLD

# Fields checked in this order; the first that fails is the rejection reason.
SUBMISSION_FIELDS = ("region", "year", "magnitude")


def unique_submissions(submissions: DataFrame) -> DataFrame:
    """One row per ``submission_id``: rows repeating an id are copies of one submission."""
    return submissions.dropDuplicates(["submission_id"])


def coerce_submission_numbers(submissions: DataFrame) -> DataFrame:
    """The year and magnitude each submission's text reads as, null where none can be read."""
    return unique_submissions(submissions).select(
        "submission_id",
        leading_integer(F.col("year")).alias("year"),
        leading_decimal(F.col("magnitude")).alias("magnitude"))


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission with the values read, ``accepted``, and the first failing field."""
    coerced = unique_submissions(submissions).select(
        "submission_id", "region",
        leading_integer(F.col("year")).alias("year"),
        leading_decimal(F.col("magnitude")).alias("magnitude"))
    reason = (F.when(~is_named_region(F.col("region")), F.lit("region"))
              .when(F.col("year").isNull(), F.lit("year"))
              .when(F.col("magnitude").isNull(), F.lit("magnitude")))
    return coerced.select("submission_id", "region", "year", "magnitude",
                          reason.isNull().alias("accepted"), reason.alias("reason"))


def encode_events_json(validated: DataFrame) -> DataFrame:
    """One JSON event message per accepted submission."""
    return (validated.where(F.col("accepted"))
            .select("submission_id",
                    encode_event(F.col("region"), F.col("year"), F.col("magnitude")).alias("value")))


def ingest_outcome(validated: DataFrame) -> DataFrame:
    """Each submission's verdict together with the message published for it (null if rejected)."""
    value = F.when(F.col("accepted"), encode_event(F.col("region"), F.col("year"), F.col("magnitude")))
    return validated.select("submission_id", "accepted", "reason", value.alias("value"))


def submission_counts(validated: DataFrame, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """The live counters the accepted submissions alone would produce, per region_year."""
    return (validated.where(F.col("accepted"))
            .groupBy(composite_key(F.col("region"), F.col("year")).alias("region_year"))
            .agg(F.count(F.lit(1)).alias("num_quakes"),
                 F.count_if(F.col("magnitude") >= F.lit(threshold)).alias("num_strong_quakes")))
