"""How active each region is hour by hour on the live topic, late messages included.

Messages of a topic partition come in order of their offset, and an hour closes there once a message
arrives that was published ten minutes after the hour's end or later. What comes afterwards for that hour is late: it
still counts, and is reported apart. The stream's state is one time per topic partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tremorlake.operators.counters import split_messages
from tremorlake.schemas import STRONG_THRESHOLD

HOUR = 3_600_000_000  # microseconds
PATIENCE = 600_000_000

LATE_MARKED = "msg_id long, region string, hour long, strong boolean, late boolean"


def _mark_late(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Marks the messages of one topic partition in a micro-batch; needs them together, to go by their offsets."""
    rows = pd.concat(list(parts)).sort_values("msg_offset")
    latest = rows["published"].cummax()
    before = latest.shift(1)
    if state.exists:
        earlier, = state.get
        before = before.fillna(earlier).clip(lower=earlier)
        state.update((max(earlier, int(latest.iloc[-1])),))
    else:
        state.update((int(latest.iloc[-1]),))
    rows["late"] = (before >= (rows["hour"] + 1) * HOUR + PATIENCE).fillna(False)
    yield rows.loc[rows["accepted"], ["msg_id", "region", "hour", "strong", "late"]]


def marked_messages(messages: DataFrame) -> DataFrame:
    """Valid messages of a stream with their hour, and whether they came late. A message without a time is left out."""
    keep = ("msg_id", "topic_partition", "msg_offset", "published_at")
    events = split_messages(messages, keep=keep).where("published_at IS NOT NULL")
    published = F.unix_micros("published_at")
    slim = events.select("msg_id", "topic_partition", "msg_offset", "accepted", "region", published.alias("published"),
                         F.floor(published / HOUR).alias("hour"), F.coalesce(F.col("magnitude") >= STRONG_THRESHOLD, F.lit(False)).alias("strong"))
    marked = slim.groupBy("topic_partition").applyInPandasWithState(_mark_late, LATE_MARKED, "latest long", "append", GroupStateTimeout.NoTimeout)
    return marked.select("msg_id", "region", F.timestamp_micros(F.col("hour") * HOUR).alias("window_start"), "strong", "late")


def hourly_activity(marked: DataFrame) -> DataFrame:
    """(region, window_start, num_quakes, num_strong_quakes, num_late) of the messages marked so far."""
    return marked.groupBy("region", "window_start").agg(
        F.count("*").alias("num_quakes"), F.count_if("strong").alias("num_strong_quakes"), F.count_if("late").alias("num_late"))
