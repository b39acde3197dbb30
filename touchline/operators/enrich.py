"""Enrichment of clean events with club and player profiles, and audits of the profile keys.

Profile tables are dimension tables. Spark broadcasts them as long as their size
in bytes allows, and sorts and merges beyond that, with adaptive skew splitting
for a hot club. Keys are exact: names are neither trimmed nor case-folded, so a
key listed n times repeats the event n times and an unmatched event is kept once
with `unknown` attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schemas import PLAYER_PROFILE_COLUMNS, TEAM_PROFILE_COLUMNS

UNKNOWN = "unknown"


def conform(table: DataFrame, columns: list[str]) -> DataFrame:
    """Select `columns` as strings; a missing column becomes a null string."""
    present = set(table.columns)
    return table.select(
        *[(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def enrich_events(clean: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Clean events plus `coach, tactical_style, historical_context, position_group, player_profile`."""
    team_dim = conform(teams, TEAM_PROFILE_COLUMNS)
    player_dim = conform(players, PLAYER_PROFILE_COLUMNS)
    joined = clean.join(team_dim, "team", "left").join(player_dim, ["player", "team"], "left")
    filled = {
        c: F.coalesce(F.col(c), F.lit(UNKNOWN))
        for c in ["coach", "tactical_style", "historical_context", "position_group", "player_profile"]
    }
    return joined.select(*clean.columns, *[v.alias(k) for k, v in filled.items()])


def dimension_key_audit(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Profile keys held by more than one row, exactly or after trimming and lower-casing.

    `rows` counts the rows sharing a normalized key and `spellings` their
    distinct exact keys: 1 is an exact repeat, more are variants that an
    exact join treats as different clubs or players.
    """
    ws = "^[\\p{IsWhite_Space}\\x1c-\\x1f]+|[\\p{IsWhite_Space}\\x1c-\\x1f]+$"

    def norm(c):
        return F.lower(F.regexp_replace(c, ws, ""))

    team_keys = teams.filter(F.col("team").isNotNull()).select(
        F.lit("team_profiles").alias("source"),
        F.col("team").alias("exact_key"),
        norm(F.col("team")).alias("norm_key"),
    )
    player_keys = players.filter(F.col("player").isNotNull() & F.col("team").isNotNull()).select(
        F.lit("player_profiles").alias("source"),
        F.concat_ws(" | ", "player", "team").alias("exact_key"),
        F.concat_ws(" | ", norm(F.col("player")), norm(F.col("team"))).alias("norm_key"),
    )
    return (
        team_keys.unionByName(player_keys)
        .groupBy("source", "norm_key")
        .agg(F.count("*").alias("rows"), F.count_distinct("exact_key").alias("spellings"))
        .filter(F.col("rows") > 1)
    )


def unknown_members(valid: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Clubs and (club, player) pairs of valid events with no profile row, with their event counts."""
    team_counts = valid.groupBy("team").agg(F.count("*").alias("events"))
    known_teams = teams.select("team").distinct()
    unknown_teams = team_counts.join(known_teams, "team", "left_anti").select(
        F.lit("team").alias("kind"), "team", F.lit(None).cast("string").alias("player"), "events"
    )
    player_counts = valid.filter(F.col("player").isNotNull()).groupBy("team", "player").agg(F.count("*").alias("events"))
    known_players = players.select("player", "team").distinct()
    unknown_players = player_counts.join(known_players, ["team", "player"], "left_anti").select(
        F.lit("player").alias("kind"), "team", "player", "events"
    )
    return unknown_teams.unionByName(unknown_players)
