"""Runs of the live consumer over an exported topic folder, returning what each output stored.

The export (`feed_records.parquet`, one file or a folder of files) is read as a
file stream with the same columns a Kafka source gives, every output drains what
is available and stops, and the stored tables are read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.inputs import MatchFeed, read_table
from touchline.schemas import (
    CLEAN_COLUMNS,
    INTERVAL_DDL,
    LINEUP_COLUMNS,
    PLAYER_METRICS_DDL,
    PROFILE_COLUMNS,
    TEAM_KEYS,
    TEAM_METRICS_DDL,
)
from touchline.session import work_dir
from touchline.sources.feed import read_event_stream
from touchline.sources.stores import read_lineups, read_snapshot, read_upserts, restore_keys
from touchline.streaming import consumer
from touchline.streaming.finished_matches import FINISHED_DDL, start_finished_matches

SNAPSHOT_SCHEMAS = {
    "team_metrics": TEAM_METRICS_DDL,
    "player_metrics": PLAYER_METRICS_DDL,
    "intensity": INTERVAL_DDL,
}


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported topic as one micro-batch, since its files need not be in order of publish time.

    A stream takes a single file only from a pattern, which a folder matches as well.
    """
    return read_event_stream(spark, f"{tables_dir.rstrip('/')}/{{feed_records.parquet}}", fmt="parquet", max_per_trigger=None)


def run_live_consumer(
    spark: SparkSession, tables_dir: str, outputs: Sequence[str] = consumer.OUTPUTS
) -> tuple[consumer.LiveConsumer, str]:
    """Drain the exported topic through the named outputs; returns the consumer and its folder."""
    base = work_dir(spark, "live")
    teams = read_table(spark, tables_dir, "team_profiles")
    players = read_table(spark, tables_dir, "player_profiles")
    live = consumer.start_live_consumer(
        _records(spark, tables_dir), teams, players, f"{base}/out", f"{base}/checkpoints", available_now=True, outputs=outputs
    )
    live.await_all()
    return live, base


def _stored_enriched(spark: SparkSession, tables_dir: str, live: consumer.LiveConsumer) -> DataFrame:
    """The appended events, read with their own schema so that match ids stay text."""
    schema = MatchFeed(spark, tables_dir).enriched.select(*CLEAN_COLUMNS, *PROFILE_COLUMNS).schema
    return restore_keys(spark.read.schema(schema).parquet(live.paths["enriched_events"]))


def stream_enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events appended by the live consumer."""
    live, _ = run_live_consumer(spark, tables_dir, ["enriched_events"])
    stored = _stored_enriched(spark, tables_dir, live)
    return stored.select(
        "event_id", "match_id", "team", "player", "event_type", "minute", *PROFILE_COLUMNS
    )


def stream_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineup rows appended by the live consumer."""
    live, _ = run_live_consumer(spark, tables_dir, ["lineups"])
    return read_lineups(spark, live.paths["lineups"]).select(*LINEUP_COLUMNS)


def _snapshot(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    live, _ = run_live_consumer(spark, tables_dir, [name])
    return read_snapshot(spark, live.paths[name], SNAPSHOT_SCHEMAS[name])


def stream_team_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team metrics snapshot after the stream is drained."""
    return _snapshot(spark, tables_dir, "team_metrics")


def stream_player_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player metrics snapshot after the stream is drained."""
    return _snapshot(spark, tables_dir, "player_metrics")


def stream_interval_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-minute intensity snapshot after the stream is drained."""
    return _snapshot(spark, tables_dir, "intensity")


def live_feed_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start the five outputs together, drain the topic, and count each output's final rows."""
    live, _ = run_live_consumer(spark, tables_dir)
    counts = [
        ("stream_enriched_events", spark.read.parquet(live.paths["enriched_events"]).count()),
        ("stream_lineups", read_lineups(spark, live.paths["lineups"]).count()),
        ("stream_team_metrics", read_snapshot(spark, live.paths["team_metrics"], TEAM_METRICS_DDL).count()),
        ("stream_player_metrics", read_snapshot(spark, live.paths["player_metrics"], PLAYER_METRICS_DDL).count()),
        ("stream_interval_intensity", read_snapshot(spark, live.paths["intensity"], INTERVAL_DDL).count()),
    ]
    return spark.createDataFrame(counts, "output string, rows bigint")


def upsert_team_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team metrics kept current from the changed groups of every micro-batch."""
    base = work_dir(spark, "upsert")
    query = consumer.start_team_upsert(
        _records(spark, tables_dir),
        read_table(spark, tables_dir, "team_profiles"),
        read_table(spark, tables_dir, "player_profiles"),
        f"{base}/team_metrics",
        f"{base}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return read_upserts(spark, f"{base}/team_metrics", TEAM_METRICS_DDL, TEAM_KEYS)


def stream_finished_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each match's feed began and ended, as written while the topic was read."""
    base = work_dir(spark, "finished")
    start_finished_matches(_records(spark, tables_dir), f"{base}/matches", f"{base}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(FINISHED_DDL).parquet(f"{base}/matches")


__all__ = [
    "CLEAN_COLUMNS",
    "live_feed_service",
    "stream_enriched_events",
    "stream_finished_matches",
    "stream_interval_intensity",
    "stream_lineups",
    "stream_player_metrics",
    "stream_team_metrics",
    "upsert_team_metrics",
]
