"""One copy of every event, whatever the topic holds of it.

Retries and re-sent slices put an event into the topic more than once, under
new offsets. Copies agree in match id and event id; of each event the record
published first stays, and ties go by topic, partition and offset. Events
without an id can't be told apart, so each of their records stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ("topic", "partition", "offset")


def first_copies(events: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per event: the key of its first record, `match_id`, `event_id`, `copies` and the given columns of that record.

    `events` are valid events with the `topic`, `partition`, `offset` and
    `record_time` of their records. Copies are combined before the shuffle, and
    events without an id are grouped by their record, so no group is large.
    """
    identity = ["match_id", "event_id"]
    record = F.when(F.col("event_id") == "", F.struct(*RECORD_KEY)).alias("record")
    kept = [c for c in columns if c not in identity]
    grouped = events.groupBy(*identity, record).agg(
        F.min(F.struct("record_time", *RECORD_KEY, *kept)).alias("first"), F.count("*").alias("copies")
    )
    return grouped.select(*(F.col("first")[c].alias(c) for c in RECORD_KEY), *identity, "copies", *(F.col("first")[c].alias(c) for c in kept))
