"""Consecutive 1-based sequence numbers in a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_root

# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def with_sequence(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add `name` = 1-based position of each row in `order`, which must be a total order.

    The rows are range-partitioned and sorted by Spark, each row gets its
    position inside its partition, and a table of partition sizes (one row
    per partition) turns those into global positions. The sorted rows are
    checkpointed first so the numbering is computed from one fixed layout,
    also if an executor is lost afterwards.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    numbered = ordered.join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, F.col("_start") + local + 1).drop("_part", "_row", "_start")
