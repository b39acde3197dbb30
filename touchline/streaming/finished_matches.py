"""Reports when a match's feed has ended.

A match's records form sessions, parted by silence. A session is finished once
the feed as a whole is further ahead than that silence; it is then written once
and its state dropped. Events that come later form a session of their own.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.feed import DEFAULT_TRIGGER, UNKNOWN_MATCH_KEY

#: Longer than half-time.
SILENCE = timedelta(minutes=60)
FINISHED_DDL = "match_id string, first_publish timestamp, last_publish timestamp, records bigint"


def finished_sessions(records: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """One row per finished session of a record stream in order of publish time.

    The watermark follows the records of all keys, those without a match
    included. A session window ends before its gap is over, so the gap is a
    microsecond longer than the silence that a session may still contain.
    """
    gap = f"{silence // timedelta(microseconds=1) + 1} microseconds"
    keyed = records.select(F.col("key").cast("string").alias("match_id"), "timestamp").withWatermark("timestamp", "0 seconds")
    sessions = keyed.groupBy("match_id", F.session_window("timestamp", gap)).agg(
        F.min("timestamp").alias("first_publish"), F.max("timestamp").alias("last_publish"), F.count("*").alias("records"),
        # As an aggregate, since Spark would move a filter on the key before the watermark.
        F.bool_and(F.col("match_id") != UNKNOWN_MATCH_KEY).alias("known"),
    )
    return sessions.where("known").select("match_id", "first_publish", "last_publish", "records")


def start_finished_matches(records: DataFrame, path: str, checkpoint: str, silence: timedelta = SILENCE, available_now: bool = False) -> StreamingQuery:
    """Append finished sessions to a Parquet table; a restart with the same checkpoint neither loses nor repeats one."""
    writer = finished_sessions(records, silence).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": DEFAULT_TRIGGER}
    return writer.trigger(**trigger).start(path)
