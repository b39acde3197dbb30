"""Events that never arrived: gaps in each match's numbering.

The numbers of a match are cut into blocks. Gaps inside a block and gaps between
neighbouring blocks are found separately, so that no task has to hold a whole
match, however many records carry its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS_PER_BLOCK = 10_000


def _gap(last_seen: Column, next_seen: Column) -> Column:
    return F.struct((last_seen + 1).alias("first_index"), (next_seen - 1).alias("last_index"))


def feed_gaps(numbers: DataFrame, block: int = NUMBERS_PER_BLOCK) -> DataFrame:
    """(match_id, first_index, last_index, missing): each unbroken run of missing numbers from 1 to the match's greatest.

    `numbers` has (match_id, event_index), in any order and with repeats.
    """
    seen = numbers.distinct().withColumn("block", F.floor((F.col("event_index") - 1) / block))
    inside = Window.partitionBy("match_id", "block").orderBy("event_index")
    within = seen.select("match_id", F.lag("event_index").over(inside).alias("before"), F.col("event_index").alias("after"))
    blocks = seen.groupBy("match_id", "block").agg(F.min("event_index").alias("least"), F.max("event_index").alias("greatest"))
    across = Window.partitionBy("match_id").orderBy("block")
    between = blocks.select("match_id", F.coalesce(F.lag("greatest").over(across), F.lit(0)).alias("before"), F.col("least").alias("after"))
    gaps = within.union(between).where("after - before > 1").select("match_id", _gap(F.col("before"), F.col("after")).alias("gap"))
    return gaps.select("match_id", "gap.*", (F.col("gap.last_index") - F.col("gap.first_index") + 1).cast("bigint").alias("missing"))
