"""Live counters: events and strong events per region_year, from decoded topic messages.

The same expressions count a micro-batch of the stream and a whole topic in one batch, so the
running counters always equal a one-pass count of the messages they have seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.events_json import event_from_parsed, parse_event
from tremorlake.functions.keys import composite_key
from tremorlake.schemas import COUNTER_COLUMNS, STRONG_THRESHOLD


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Each message's JSON text as ``region``, ``year`` and ``magnitude`` (null where unusable)."""
    parsed = messages.select(*keep, parse_event(F.col("value")).alias("parsed"))
    return (parsed.select(*keep, event_from_parsed(F.col("parsed")).alias("event"))
            .select(*keep, "event.region", "event.year", "event.magnitude"))


def split_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Decoded messages with ``accepted``: true when all three members are usable.

    Rejected records keep null fields; they never stop the stream or affect other records.
    """
    decoded = decode_messages(messages, keep)
    accepted = (F.col("region").isNotNull() & F.col("year").isNotNull()
                & F.col("magnitude").isNotNull())
    return decoded.select(
        *keep, accepted.alias("accepted"),
        *[F.when(accepted, F.col(c)).alias(c) for c in ("region", "year", "magnitude")])


def count_by_key(events: DataFrame, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """Counts per region_year of accepted events; an empty region or a short year still keys."""
    # Counted by flag: a filter would be pushed below the parsing and repeat it for every field.
    return (events.groupBy(composite_key(F.col("region"), F.col("year")).alias("region_year"))
            .agg(F.count_if("accepted").alias("num_quakes"),
                 F.count_if(F.col("accepted") & (F.col("magnitude") >= F.lit(threshold))).alias("num_strong_quakes"))
            .where(F.col("num_quakes") > 0))


def live_counters(messages: DataFrame, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    """Counters over a whole topic table in one batch pass.

    This equals the speed layer's counter table once it has caught up with the same messages,
    however they fell into micro-batches.
    """
    return count_by_key(split_messages(messages, keep=()), threshold)


def add_counters(*tables: DataFrame) -> DataFrame:
    """Key-wise sums of counter tables; a missing key or a null counter counts as 0.

    A union followed by one aggregate shuffles each table once, with a partial sum per task.
    """
    rows = None
    for t in tables:
        t = t.select(*COUNTER_COLUMNS)
        rows = t if rows is None else rows.unionByName(t)
    return (rows.groupBy("region_year")
            .agg(F.coalesce(F.sum("num_quakes"), F.lit(0)).cast("bigint").alias("num_quakes"),
                 F.coalesce(F.sum("num_strong_quakes"), F.lit(0)).cast("bigint").alias("num_strong_quakes")))
