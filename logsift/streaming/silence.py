"""Keys that have gone silent, found from the session windows of a stream.

A key's events without a long pause form one window, so the state of a key is its open window however many
events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.streaming.jobs import event_ts


def silences(events: DataFrame, key: str, time_col: str, pause_ms: int, lateness: str) -> DataFrame:
    """(key, last_event): times of events that no event of the same key follows within ``pause_ms``.

    ``events`` is a stream with a TIMESTAMP_NTZ ``time_col``.  A silence is reported as soon as the watermark
    shows that no event in time can end it; a key that returns can fall silent again.
    """
    timed = events.where(F.col(key).isNotNull()).select(key, event_ts(time_col).alias("at")).withWatermark("at", lateness)
    spells = timed.groupBy(key, F.session_window("at", f"{pause_ms} milliseconds")).agg(F.max("at").alias("last"))
    return spells.select(key, F.col("last").cast("timestamp_ntz").alias("last_event"))
