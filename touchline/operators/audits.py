"""Audits of the event topic: replayed events, late arrivals and feed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.feed import decode_events, value_text

# Offsets per block in the late-arrival scan; bounds the rows any one window task holds.
OFFSET_BLOCK = 100_000


def replayed_event_audit(records: DataFrame) -> DataFrame:
    """Per key: records, distinct event ids, re-sent copies, records without an id, first and last publish.

    The event id is the value's `id` when it is a non-empty string. Law:
    records = events + repeated_records + unidentified.
    """
    decoded = decode_events(records, value_text(), ["key", "timestamp"], "id string")
    parsed = decoded.select(F.col("key").cast("string").alias("key"), F.nullif("id", F.lit("")).alias("eid"), "timestamp")
    return parsed.groupBy("key").agg(
        F.count("*").alias("records"),
        F.count_distinct("eid").alias("events"),
        (F.count("eid") - F.count_distinct("eid")).alias("repeated_records"),
        F.count(F.when(F.col("eid").isNull(), 1)).alias("unidentified"),
        F.min("timestamp").alias("first_publish"),
        F.max("timestamp").alias("last_publish"),
    )


def out_of_order_audit(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per key: records, records that arrive after a later event, and the largest index gap.

    Within a topic partition records are in offset order. A record is late
    when its index is below the greatest index of an earlier record with the
    same key. The running maximum is computed in two levels so that no task
    holds a whole key: a window inside each block of `block` offsets, plus
    the maximum of all earlier blocks (one row per block).
    """
    parsed = decode_events(records, value_text(), ["topic", "partition", "offset", "key"], "index int").select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("index").alias("idx"),
        (F.col("offset") / F.lit(block)).cast("bigint").alias("block"),
    )
    lane = ["topic", "partition", "key"]
    inside = Window.partitionBy(*lane, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = parsed.withColumn("local_max", F.max("idx").over(inside))
    blocks = parsed.groupBy(*lane, "block").agg(F.max("idx").alias("block_max"))
    before = Window.partitionBy(*lane).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select(*lane, "block", F.max("block_max").over(before).alias("earlier_max"))
    scanned = local.join(earlier, [*lane, "block"], "left")
    prev_max = F.greatest("local_max", "earlier_max")
    late = F.coalesce(F.col("idx") < prev_max, F.lit(False))
    flagged = scanned.select("key", late.alias("late"), F.when(late, prev_max - F.col("idx")).alias("gap"))
    return flagged.groupBy("key").agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("late"), 1)).alias("late_records"),
        F.max("gap").cast("int").alias("max_index_gap"),
    )
