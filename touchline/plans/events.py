"""Jobs over the event topic: clean and enriched events, lineups, quarantine and feed audits.

Each job takes a session and the folder of input tables and returns a
DataFrame; jobs whose product is a stored table write it under the session's
shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import audits
from touchline.operators.clean import quarantine_reason
from touchline.operators.enrich import dimension_key_audit as key_audit
from touchline.operators.enrich import unknown_members
from touchline.operators.feed_gaps import feed_gaps
from touchline.operators.lineups import lineup_coverage
from touchline.operators.name_links import link_names
from touchline.operators.replays import first_copies
from touchline.plans.inputs import MatchFeed
from touchline.schemas import CLEAN_COLUMNS, FLAG_COLUMNS, LINEUP_COLUMNS, PROFILE_COLUMNS
from touchline.session import work_dir
from touchline.sources.feed import decode_records, is_json_object
from touchline.sources.stores import mark_missing_keys, read_lineups, restore_keys, write_table

VALID_COLUMNS = [
    "event_id", "match_id", "event_index", "period", "minute", "second", "event_type",
    "team", "player", "position", "x", "y", "end_x", "end_y",
]


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded, trimmed and validated events: the base rows of every metric."""
    return MatchFeed(spark, tables_dir).valid.select(*VALID_COLUMNS)


def event_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pitch zone, event value and the eighteen 0/1 flags of every valid event."""
    return MatchFeed(spark, tables_dir).valid.select(
        "event_id", "match_id", "event_index", "location_zone", "event_value", *FLAG_COLUMNS
    )


def enriched_events(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean events with club and player profiles, stored partitioned by match and team.

    The stored table has all 65 clean columns and the 5 profile columns; the
    result shows identity and profile columns of what was stored.
    """
    feed = MatchFeed(spark, tables_dir)
    path = output or work_dir(spark, "enriched_events")
    write_table(feed.enriched.select(*CLEAN_COLUMNS, *PROFILE_COLUMNS), path, ["match_id", "team"])
    stored = spark.read.schema(feed.enriched.select(*CLEAN_COLUMNS, *PROFILE_COLUMNS).schema).parquet(path)
    return restore_keys(stored).select("event_id", "match_id", "team", "player", "event_type", *PROFILE_COLUMNS)


def match_lineups(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per starting player of every Starting XI event, stored partitioned by match and team."""
    path = output or work_dir(spark, "lineups")
    write_table(mark_missing_keys(MatchFeed(spark, tables_dir).lineups), path, ["match_id", "team"])
    return read_lineups(spark, path).select(*LINEUP_COLUMNS)


def quarantine_feed_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Records that cannot become valid clean events, with the first failed check, stored for review."""
    feed = MatchFeed(spark, tables_dir)
    decoded = decode_records(
        feed.records.withColumn("is_object", is_json_object(F.col("value").cast("string"))),
        keep=("partition", "offset", "key", "value", "is_object"),
    )
    checked = decoded.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.trim("id").alias("event_id"),
        F.trim("match_id").alias("match_id"),
        F.trim("team.name").alias("team"),
        F.trim("type.name").alias("event_type"),
        "minute",
        "is_object",
    )
    rejected = checked.select(
        "partition", "offset", "key", "value", quarantine_reason(F.col("is_object")).alias("reason")
    ).filter(F.col("reason").isNotNull())
    path = output or work_dir(spark, "quarantine")
    write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def replayed_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed key: records, distinct events, re-sent copies and unidentified records."""
    return audits.replayed_event_audit(MatchFeed(spark, tables_dir).records)


def out_of_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed key: records that arrive after a later event of the same match."""
    return audits.out_of_order_audit(MatchFeed(spark, tables_dir).records)


def replay_free_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record to keep of every valid event, and how many copies of it the topic holds."""
    return first_copies(MatchFeed(spark, tables_dir).recorded)


def match_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event numbers that no record of a match carries, as runs: what to publish again.

    A record counts as arrived whatever else is wrong with its event.
    """
    numbers = MatchFeed(spark, tables_dir).raw.select(F.trim("match_id").alias("match_id"), F.col("index").alias("event_index"))
    return feed_gaps(numbers.where("match_id != '' and event_index >= 1"))


def dimension_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile keys that repeat exactly or after trimming and case-folding."""
    feed = MatchFeed(spark, tables_dir)
    return key_audit(feed.teams, feed.players)


def unknown_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs and players of valid events without a profile row."""
    feed = MatchFeed(spark, tables_dir)
    return unknown_members(feed.valid, feed.teams, feed.players)


def link_unknown_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest profile names of clubs and players that have no profile under their exact name."""
    feed = MatchFeed(spark, tables_dir)
    return link_names(unknown_members(feed.valid, feed.teams, feed.players), feed.teams, feed.players)


def lineup_event_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and team: starters, starters with events and substitutes who played."""
    feed = MatchFeed(spark, tables_dir)
    return lineup_coverage(feed.lineups, feed.valid)
