"""Live quakes stronger than any on record for their region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.keys import KEY_SEPARATOR, key_region
from tremorlake.operators.clean import is_named_region
from tremorlake.operators.counters import split_messages


def region_names(serving: DataFrame) -> DataFrame:
    """Serving rows with their ``region``: the label or, without one, what the key says before its year."""
    key = F.col("region_year")
    from_key = F.when(F.instr(key, KEY_SEPARATOR) > 0, key_region(key)).otherwise(key)
    return serving.withColumn("region", F.when(is_named_region(F.col("region")), F.col("region")).otherwise(from_key))


def region_records(serving: DataFrame) -> DataFrame:
    """(region, record_mag): the largest magnitude of each region over all years; NaN ranks highest."""
    return (region_names(serving).groupBy("region").agg(F.max("max_mag").alias("record_mag"))
            .where(F.col("record_mag").isNotNull()))


def record_alerts(messages: DataFrame, records: DataFrame) -> DataFrame:
    """One row per valid message whose magnitude beats its region's record.

    Works on a stream as on a table: each message is judged by the stored records alone, so order, micro-batches
    and restarts don't matter. Regions without a record raise no alert.
    """
    events = split_messages(messages).where("accepted").drop("accepted")
    return (events.join(records, "region").where(F.col("magnitude") > F.col("record_mag"))
            .select("msg_id", "region", "year", "magnitude", "record_mag"))
