"""Starting lineups from `Starting XI` events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schemas import LINEUP_DDL, ddl_fields

STARTING_XI = "starting xi"


def extract_lineups(raw: DataFrame) -> DataFrame:
    """One row per starting player of every `Starting XI` event.

    No other validation applies: a missing match id, team or minute keeps
    the rows. A null or empty lineup gives none, and a replayed event gives
    its rows again.
    """
    starting = raw.filter(F.lower(F.trim(F.col("type.name"))) == STARTING_XI)
    exploded = starting.select(
        F.trim("match_id").alias("match_id"),
        F.col("team.id").alias("team_id"),
        F.trim("team.name").alias("team"),
        F.col("tactics.formation").alias("formation"),
        F.explode("tactics.lineup").alias("slot"),
    )
    return exploded.select(
        "match_id",
        "team_id",
        "team",
        "formation",
        F.col("slot.player.id").alias("player_id"),
        F.trim("slot.player.name").alias("player"),
        F.col("slot.position.id").alias("position_id"),
        F.trim("slot.position.name").alias("position"),
        F.col("slot.jersey_number").alias("jersey_number"),
    ).select(*[F.col(name).cast(kind) for name, kind in ddl_fields(LINEUP_DDL)])


def lineup_coverage(lineups: DataFrame, clean: DataFrame) -> DataFrame:
    """Per match and team: starters, starters who produced events, and other players with events.

    Lineup rows need a match id and a player id, events a player id; teams
    match on the exact `(match_id, team)`. Replays change nothing, since only
    distinct players are counted.
    """
    starters = (
        lineups.filter(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())
        .select("match_id", "team", "player_id")
        .distinct()
        .withColumn("starter", F.lit(True))
    )
    actors = (
        clean.filter(F.col("player_id").isNotNull())
        .select("match_id", "team", "player_id")
        .distinct()
        .withColumn("acted", F.lit(True))
    )
    both = starters.join(actors, ["match_id", "team", "player_id"], "full_outer")
    starter = F.coalesce(F.col("starter"), F.lit(False))
    acted = F.coalesce(F.col("acted"), F.lit(False))
    return both.groupBy("match_id", "team").agg(
        F.count(F.when(starter, 1)).alias("starters"),
        F.count(F.when(starter & acted, 1)).alias("starters_with_events"),
        F.count(F.when(~starter & acted, 1)).alias("others_with_events"),
    )
