"""Jobs for the metric snapshots and the season tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import metrics
from touchline.plans.inputs import MatchFeed
from touchline.schemas import INTERVAL_COLUMNS, PLAYER_METRICS_COLUMNS, TEAM_METRICS_COLUMNS

SEASON_LEADERS = 20
# Groups whose estimate is below this are counted exactly, so small counts carry no sketch error.
EXACT_BELOW = 1000


def team_match_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each match, how each team performed: volume, passing, shooting, defending and value."""
    return MatchFeed(spark, tables_dir).team_metrics.select(*TEAM_METRICS_COLUMNS)


def player_match_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each match, each player's totals by position."""
    return MatchFeed(spark, tables_dir).player_metrics.select(*PLAYER_METRICS_COLUMNS)


def interval_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute intensity per match and team on the match clock."""
    return MatchFeed(spark, tables_dir).intensity.select(*INTERVAL_COLUMNS)


def season_team_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season table per club across all matches."""
    return metrics.season_team_table(MatchFeed(spark, tables_dir).valid).select(
        "team", "matches", "events", "passes", "successful_passes", "shots", "goals", "xg_total", "pass_success_rate"
    )


def season_player_leaders(spark: SparkSession, tables_dir: str, k: int = SEASON_LEADERS) -> DataFrame:
    """The season's top `k` players by total event value; a global top-k, merged from per-task top-k."""
    totals = metrics.season_player_totals(MatchFeed(spark, tables_dir).valid)
    order = [F.desc("contribution"), F.asc("team"), F.asc("player")]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "team", "player", "matches", "events", "contribution",
    )


def team_intensity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club, the mean number of events per match in each five-minute bucket."""
    return metrics.team_intensity_profile(MatchFeed(spark, tables_dir).valid)


def player_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players in more than one position within a match."""
    return metrics.player_position_changes(MatchFeed(spark, tables_dir).valid)


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per club over the season.

    A HyperLogLog++ sketch gives every club's estimate in one pass; clubs
    whose estimate is small are then counted exactly (their distinct ids are
    few by construction), so small counts are exact and large ones cost a
    bounded sketch per club.
    """
    clean = MatchFeed(spark, tables_dir).valid.filter(F.col("player_id").isNotNull())
    estimate = metrics.approx_distinct_players(clean)
    small = estimate.filter(F.col("players") < EXACT_BELOW).select("team")
    exact = (
        clean.join(small, "team", "left_semi")
        .select("team", "player_id")
        .distinct()
        .groupBy("team")
        .agg(F.count("*").alias("exact_players"))
    )
    return estimate.join(exact, "team", "left").select(
        "team", F.coalesce("exact_players", "players").alias("players")
    )


def approx_event_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of event value per event type."""
    return metrics.approx_event_value_quantiles(MatchFeed(spark, tables_dir).valid)
