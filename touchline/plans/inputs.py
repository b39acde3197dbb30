"""Inputs of the batch jobs: named Parquet tables in one folder, and the event layers built on them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.clean import flatten_events, valid_events
from touchline.operators.enrich import enrich_events
from touchline.operators.lineups import extract_lineups
from touchline.operators.metrics import (
    event_rollup,
    interval_intensity,
    interval_intensity_from_rollup,
    player_metrics,
    player_metrics_from_rollup,
    team_metrics,
    team_metrics_from_rollup,
)
from touchline.operators.replays import RECORD_KEY, first_copies
from touchline.session import checkpoint_root
from touchline.sources.feed import decode_records


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table `name` of a folder holding one `<name>.parquet` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer splits than task slots.

    A large export stored as one unsplittable row group would otherwise be
    parsed by a single task. A feed of many files already scans in parallel
    and is returned unchanged, so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


class MatchFeed:
    """The layers of the event topic, built lazily from a folder of tables.

    raw (decoded records) -> clean (65 columns) -> valid -> enriched
    (profiles joined) -> team, player and interval metrics; lineups come
    straight from the raw layer. Nothing is computed until a job acts.

    With `reuse=True` the events are pre-aggregated once at the grain of all
    three metric tables and that table, like the lineups, is checkpointed to
    the session's shared checkpoint folder: jobs that read the metrics many
    times (summaries, context, reports) then roll up a small stored table
    instead of re-deriving it from the topic, and their plans stay short.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, reuse: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.reuse = reuse

    def _stored(self, df: DataFrame) -> DataFrame:
        if not self.reuse:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def records(self) -> DataFrame:
        return spread(self.table("feed_records"))

    @cached_property
    def raw(self) -> DataFrame:
        return decode_records(self.records)

    @cached_property
    def clean(self) -> DataFrame:
        return flatten_events(self.raw)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_events(self.clean)

    @cached_property
    def recorded(self) -> DataFrame:
        """Valid events with the topic, partition, offset and `record_time` of their records."""
        record = (*RECORD_KEY, "record_time")
        raw = decode_records(self.records.withColumnRenamed("timestamp", "record_time"), record)
        return valid_events(flatten_events(raw, record))

    def replay_free(self, *columns: str) -> DataFrame:
        """The given columns of valid events, one row per event however often it was sent."""
        return self._stored(first_copies(self.recorded, columns).select(*columns))

    @cached_property
    def teams(self) -> DataFrame:
        return self.table("team_profiles")

    @cached_property
    def players(self) -> DataFrame:
        return self.table("player_profiles")

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_events(self.valid, self.teams, self.players)

    @cached_property
    def rollup(self) -> DataFrame:
        """Pre-aggregated events at the grain of all three metric tables, stored once."""
        return self._stored(event_rollup(self.enriched))

    @cached_property
    def team_metrics(self) -> DataFrame:
        if self.reuse:
            return team_metrics_from_rollup(self.rollup)
        return team_metrics(self.enriched)

    @cached_property
    def player_metrics(self) -> DataFrame:
        if self.reuse:
            return player_metrics_from_rollup(self.rollup)
        return player_metrics(self.enriched)

    @cached_property
    def intensity(self) -> DataFrame:
        if self.reuse:
            return interval_intensity_from_rollup(self.rollup)
        return interval_intensity(self.enriched)

    @cached_property
    def lineups(self) -> DataFrame:
        return self._stored(extract_lineups(self.raw))
