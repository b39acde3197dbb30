"""Jobs that show how matches were played. All but the heatmap count each event once, however often it was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import patterns, strength
from touchline.plans.inputs import MatchFeed


def match_possessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possession of every match: length, passes, shots, goals, xG and whether it reached the final third."""
    columns = ["match_id", "team", "possession", "possession_team", "minute", "second", "is_pass", "is_shot", "is_goal", "shot_xg"]
    return patterns.possessions(MatchFeed(spark, tables_dir).replay_free(*columns, "is_final_third_event", "is_attacking_third_entry"))


def match_pass_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who passes to whom in each match."""
    columns = ["match_id", "team", "player", "pass_recipient", "is_pass", "is_successful_pass", "is_shot_assist", "event_value"]
    return patterns.pass_network(MatchFeed(spark, tables_dir).replay_free(*columns))


def match_player_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each player acted. Replays count again, as in the report's other metrics."""
    return patterns.player_heatmap(MatchFeed(spark, tables_dir).valid)


def player_action_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's offensive and defensive events per match."""
    return patterns.action_balance(MatchFeed(spark, tables_dir).replay_free("match_id", "team", "player", "event_type"))


def player_xg_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chances that came of the possessions each player took part in."""
    columns = ["match_id", "team", "player", "possession", "possession_team", "shot_xg", "is_shot", "is_shot_assist", "is_goal_assist"]
    return patterns.xg_chain(MatchFeed(spark, tables_dir).replay_free(*columns))


def pressure_regains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each team's pressing wins the ball. Events are read once and stored, as both sides of a join need them."""
    columns = ["match_id", "team", "possession_team", "period", "minute", "second", "event_index", "location_zone", "is_pressure"]
    return patterns.pressure_regains(MatchFeed(spark, tables_dir, reuse=True).replay_free(*columns))


def club_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each club's attack and defence in xG against an average club."""
    return strength.club_strength(MatchFeed(spark, tables_dir).replay_free("match_id", "team", "shot_xg"))
