"""Intermediate tables in the session's shared folder.

A stage table cuts a long lineage: after the loss of an executor only the
steps behind the last stage run again. It lives under `spark.checkpoint.dir`,
which every executor can read, and goes away when the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.session import work_dir


def stage_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, removed when the application ends."""
    path = work_dir(spark, name)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet and read back."""
    path = stage_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
