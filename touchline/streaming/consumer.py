"""The live consumer: the batch transforms applied to a stream of event records.

Five outputs, each with its own checkpoint so a restart resumes every one of
them exactly where it stopped:

- enriched events, appended to Parquet partitioned by match and team;
- lineup rows, appended the same way;
- running team, player and interval metrics (stateful aggregations with no
  watermark: late records always count and state is kept for every match),
  whose snapshot gets a new version after every micro-batch that has rows.

`start_team_upsert` is the alternative for long histories: update mode emits
only the groups a batch changed, and readers take the newest row of each.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.clean import flatten_events, valid_events
from touchline.operators.enrich import enrich_events
from touchline.operators.lineups import extract_lineups
from touchline.operators.metrics import interval_intensity, player_metrics, team_metrics
from touchline.schemas import (
    CLEAN_COLUMNS,
    INTERVAL_COLUMNS,
    PLAYER_METRICS_COLUMNS,
    PROFILE_COLUMNS,
    TEAM_METRICS_COLUMNS,
)
from touchline.sources.feed import DEFAULT_TRIGGER, decode_records
from touchline.sources.stores import mark_missing_keys
from touchline.sources.versions import VersionedTables

#: A reader may take as many triggers as this to read a snapshot.
KEPT_SNAPSHOTS = 10
OUTPUTS = ("enriched_events", "lineups", "team_metrics", "player_metrics", "intensity")


def stream_enriched(records: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Decode, validate and enrich a record stream (stream-static joins; profiles read once at start)."""
    clean = valid_events(flatten_events(decode_records(records)))
    return enrich_events(clean, teams, players).select(*CLEAN_COLUMNS, *PROFILE_COLUMNS)


def stream_lineups(records: DataFrame) -> DataFrame:
    """Lineup rows of the Starting XI events of a record stream."""
    return extract_lineups(decode_records(records))


def stream_metrics(enriched: DataFrame) -> dict[str, DataFrame]:
    """Running team, player and interval metrics of an enriched stream."""
    return {
        "team_metrics": team_metrics(enriched).select(*TEAM_METRICS_COLUMNS),
        "player_metrics": player_metrics(enriched).select(*PLAYER_METRICS_COLUMNS),
        "intensity": interval_intensity(enriched).select(*INTERVAL_COLUMNS),
    }


def snapshot_writer(path: str):
    """A `foreachBatch` function that stores each non-empty batch as the newest version of the table at `path`.

    Of the versions that this run wrote, the latest stay for those who still read them.
    """
    folder, name = path.rsplit("/", 1)
    own: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        versions = VersionedTables(batch.sparkSession, folder, [name])
        own.append(versions.next_number())
        batch.write.parquet(versions.folder(name, own[-1]))
        if len(own) > KEPT_SNAPSHOTS:
            versions.delete(name, own.pop(0))

    return write


def upsert_writer(path: str):
    """A `foreachBatch` function that appends each batch's changed groups to the table at `path`.

    Nothing stored is read or rewritten: of each group the newest row counts.
    A replayed batch appends the same rows again and so changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            batch.withColumn("written", F.current_timestamp()).write.mode("append").parquet(path)

    return write


@dataclass
class LiveConsumer:
    """The running queries of the live consumer and where they write."""

    queries: dict[str, StreamingQuery]
    paths: dict[str, str]
    checkpoints: dict[str, str] = field(default_factory=dict)

    def await_any(self, timeout: float | None = None) -> None:
        """Return control when any of these outputs stops; a failed one raises its error."""
        end = None if timeout is None else time.monotonic() + timeout
        while all(q.isActive for q in self.queries.values()) and (end is None or time.monotonic() < end):
            time.sleep(0.2)
        for q in self.queries.values():
            if not q.isActive:
                q.awaitTermination()

    def await_all(self) -> None:
        for q in self.queries.values():
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries.values():
            q.stop()


def start_live_consumer(
    records: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    out: str,
    checkpoints: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    shuffle_partitions: int | None = None,
    outputs: Sequence[str] = OUTPUTS,
) -> LiveConsumer:
    """Start the five outputs, or those named, over a record stream.

    `out` receives one table per output and `checkpoints` one checkpoint
    folder per output. The shuffle partition count is frozen into a
    checkpoint, so it is a parameter here. With `available_now`, every
    output processes what is available and stops.
    """
    spark: SparkSession = records.sparkSession
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    enriched = stream_enriched(records, teams, players)
    paths = {name: f"{out}/{name}" for name in OUTPUTS}
    cps = {name: f"{checkpoints}/{name}" for name in OUTPUTS}

    def triggered(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)

    queries: dict[str, StreamingQuery] = {}
    for name, frame in (("enriched_events", enriched), ("lineups", mark_missing_keys(stream_lineups(records)))):
        if name not in outputs:
            continue
        writer = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .partitionBy("match_id", "team")
            .option("checkpointLocation", cps[name])
            .option("path", paths[name])
            .queryName(f"touchline_{name}")
        )
        queries[name] = triggered(writer).start()
    for name, frame in stream_metrics(enriched).items():
        if name not in outputs:
            continue
        writer = (
            frame.writeStream.outputMode("complete")
            .foreachBatch(snapshot_writer(paths[name]))
            .option("checkpointLocation", cps[name])
            .queryName(f"touchline_{name}")
        )
        queries[name] = triggered(writer).start()
    return LiveConsumer(queries, paths, cps)


def start_team_upsert(
    records: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep a stored team metrics table current by merging only the groups each batch changed."""
    metrics = team_metrics(stream_enriched(records, teams, players)).select(*TEAM_METRICS_COLUMNS)
    writer = (
        metrics.writeStream.outputMode("update")
        .foreachBatch(upsert_writer(path))
        .option("checkpointLocation", checkpoint)
        .queryName("touchline_team_upsert")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
