"""Jobs that value actions by the goal threat of pitch zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import threat
from touchline.plans.inputs import MatchFeed

ACTION_COLUMNS = ("match_id", "team", "player", "event_type", "is_successful_pass", "shot_xg", "x", "y", "end_x", "end_y")


def zone_threat_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much goal threat the ball has in each pitch zone, learned from all matches."""
    return threat.zone_threat(MatchFeed(spark, tables_dir).replay_free(*ACTION_COLUMNS))


def player_threat_gained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and player, the goal threat added by passes and carries. Events are read once and stored for both steps."""
    events = MatchFeed(spark, tables_dir, reuse=True).replay_free(*ACTION_COLUMNS)
    return threat.threat_gained(events, threat.zone_threat(events))
