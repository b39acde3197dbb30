"""How a match was played: possessions, who passes to whom, where players act, and what for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import EXACT_TYPE, exact, exact_sum, round_exact

OFFENSIVE = ("pass", "shot", "carry", "dribble", "foul won")
DEFENSIVE = ("pressure", "ball recovery", "interception", "clearance", "duel", "foul committed")
#: Within this many seconds after a pressure, winning the ball counts as its success.
REGAIN_SECONDS = 5


def possessions(events: DataFrame) -> DataFrame:
    """Each possession's length and what its own team made of it; events of both teams count towards its length."""
    own = F.col("event_team") == F.col("team")
    clock = F.col("minute") * 60 + F.col("second")
    rows = events.where("possession is not null and possession_team is not null").withColumnsRenamed({"team": "event_team", "possession_team": "team"})
    counts = {"passes": "is_pass", "shots": "is_shot", "goals": "is_goal"}
    forward = F.bool_or(own & ((F.col("is_final_third_event") == 1) | (F.col("is_attacking_third_entry") == 1)))
    return rows.groupBy("match_id", "possession", "team").agg(
        F.count("*").alias("events"),
        (F.max(clock) - F.min(clock)).cast("bigint").alias("duration_seconds"),
        *(F.sum(F.when(own, F.col(flag)).otherwise(0)).alias(name) for name, flag in counts.items()),
        exact_sum(F.when(own, F.col("shot_xg")), 3).alias("xg_total"),
        forward.alias("reached_final_third"),
    )


def pass_network(events: DataFrame) -> DataFrame:
    """Passes from every player to every team-mate, in each direction."""
    passes = events.where("is_pass = 1 and player is not null and pass_recipient is not null")
    return passes.withColumnsRenamed({"player": "passer", "pass_recipient": "recipient"}).groupBy("match_id", "team", "passer", "recipient").agg(
        F.count("*").alias("passes"),
        F.sum("is_successful_pass").alias("completed"),
        F.sum("is_shot_assist").alias("shot_assists"),
        exact_sum(F.col("event_value"), 3).alias("pass_value"),
    )


def player_heatmap(events: DataFrame) -> DataFrame:
    """Events and their value by player and pitch zone."""
    rows = events.where("player is not null").withColumnRenamed("location_zone", "zone")
    return rows.groupBy("match_id", "team", "player", "zone").agg(
        F.count("*").alias("events"), exact_sum(F.col("event_value"), 3).alias("event_value")
    )


def action_balance(events: DataFrame) -> DataFrame:
    """Each player's offensive and defensive events; those of neither kind, such as ball receipts, count in `events` only."""
    kind = F.col("event_type")
    return events.where("player is not null").groupBy("match_id", "team", "player").agg(
        F.count("*").alias("events"),
        F.count_if(kind.isin(*OFFENSIVE)).alias("offensive_events"),
        F.count_if(kind.isin(*DEFENSIVE)).alias("defensive_events"),
    )


def xg_chain(events: DataFrame) -> DataFrame:
    """Each player's possessions and the xG that these produced, with and without those that the player shot or assisted in.

    Only events of the team in possession count. Rows are first summed by
    player within a possession, so what is gathered for one possession is one
    entry for each player in it.
    """
    own = events.where("possession is not null and possession_team = team")
    finished = F.max(F.greatest("is_shot", "is_shot_assist", "is_goal_assist")) == 1
    xg = F.sum(F.coalesce(exact(F.col("shot_xg")), F.lit(0).cast(EXACT_TYPE)))
    by_player = own.groupBy("match_id", "team", "possession", "player").agg(xg.alias("xg"), finished.alias("finished"))
    chains = by_player.groupBy("match_id", "team", "possession").agg(
        F.sum("xg").alias("xg"), F.collect_list(F.when(F.col("player").isNotNull(), F.struct("player", "finished"))).alias("players")
    )
    return chains.select("match_id", "team", "xg", F.inline("players")).groupBy("match_id", "team", "player").agg(
        F.count("*").alias("possessions"),
        round_exact(F.sum("xg"), 3).alias("xg_chain"),
        round_exact(F.sum(F.when(F.col("finished"), 0).otherwise(F.col("xg"))), 3).alias("xg_buildup"),
    )


def pressure_regains(events: DataFrame, within: int = REGAIN_SECONDS) -> DataFrame:
    """Pressures on the team in possession by pitch zone, and how many won the ball within so many seconds.

    For each second of a period and each team, the last event number at which
    it has the ball is enough to tell whether a later event follows. These
    numbers are spread over the seconds before them, so pressures find theirs
    by an equi-join with one row at most. There are more such seconds than
    events, too many to send them whole to every task, so it is a merge join.
    """
    timed = events.withColumn("clock", F.col("minute") * 60 + F.col("second"))
    place = ["match_id", "period", "team", "clock"]
    held = timed.where("possession_team is not null").select("match_id", "period", F.col("possession_team").alias("team"), "clock", "event_index")
    last = held.groupBy(*place).agg(F.max("event_index").alias("last")).where("clock is not null and period is not null")
    seconds = F.explode(F.sequence(F.col("clock") - within, F.col("clock")))
    ahead = last.select("match_id", "period", "team", seconds.alias("clock"), "last").groupBy(*place).agg(F.max("last").alias("last"))
    pressures = timed.where("is_pressure = 1 and possession_team != team").select(*place, "event_index", F.col("location_zone").alias("zone"))
    return pressures.join(ahead.hint("merge"), place, "left").groupBy("match_id", "team", "zone").agg(
        F.count("*").alias("pressures"), F.count_if(F.col("last") > F.col("event_index")).alias("regains")
    )
