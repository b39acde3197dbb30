"""Metric snapshots and season tables built from enriched or valid events.

Every measure is a sum of 0/1 flags or an exact decimal sum, so each table
is one hash aggregation with map-side partial aggregation: a club that owns
a large share of the events is pre-aggregated in every task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import EXACT_TYPE, exact, exact_avg, exact_sum, percent, round_exact
from touchline.schemas import INTERVAL_KEYS, PLAYER_KEYS, TEAM_KEYS

INTERVAL_WIDTH = 5


def _flag_sum(flag: str, name: str):
    return F.sum(F.col(flag)).cast("bigint").alias(name)


def team_metrics(enriched: DataFrame) -> DataFrame:
    """One row per `(match_id, team, coach, tactical_style)` with 21 measures."""
    agg = enriched.groupBy(*TEAM_KEYS).agg(
        F.count("*").alias("total_events"),
        _flag_sum("is_pass", "passes"),
        _flag_sum("is_successful_pass", "successful_passes"),
        _flag_sum("is_shot", "shots"),
        _flag_sum("is_goal", "goals"),
        exact_sum(F.col("shot_xg"), 3).alias("xg_total"),
        _flag_sum("is_foul_committed", "fouls_committed"),
        _flag_sum("is_foul_won", "fouls_won"),
        _flag_sum("is_ball_recovery", "ball_recoveries"),
        _flag_sum("is_pressure", "pressures"),
        _flag_sum("is_interception", "interceptions"),
        _flag_sum("is_clearance", "clearances"),
        _flag_sum("is_carry", "carries"),
        _flag_sum("is_dribble", "dribbles"),
        _flag_sum("is_successful_dribble", "successful_dribbles"),
        _flag_sum("is_final_third_event", "final_third_events"),
        _flag_sum("is_attacking_third_entry", "attacking_third_entries"),
        exact_avg(F.col("x"), 2).alias("avg_event_x"),
        exact_sum(F.col("event_value"), 3).alias("event_value_total"),
        exact_sum(F.col("obv_total_net"), 3).alias("obv_total_net"),
    )
    return agg.withColumn("pass_success_rate", percent(F.col("successful_passes"), F.col("passes")))


def player_metrics(enriched: DataFrame) -> DataFrame:
    """One row per `(match_id, team, player, position, position_group, player_profile)`.

    Events without a player are dropped. Position is part of the key, so a
    player who changes position has one row per position.
    """
    agg = (
        enriched.filter(F.col("player").isNotNull())
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.count("*").alias("participation_total"),
            _flag_sum("is_pass", "passes"),
            _flag_sum("is_successful_pass", "successful_passes"),
            _flag_sum("is_shot", "shots"),
            _flag_sum("is_goal", "goals"),
            exact_sum(F.col("shot_xg"), 3).alias("xg_total"),
            _flag_sum("is_shot_assist", "shot_assists"),
            _flag_sum("is_goal_assist", "goal_assists"),
            _flag_sum("is_ball_recovery", "ball_recoveries"),
            _flag_sum("is_pressure", "pressures"),
            _flag_sum("is_interception", "interceptions"),
            _flag_sum("is_clearance", "clearances"),
            _flag_sum("is_successful_dribble", "successful_dribbles"),
            _flag_sum("is_foul_committed", "fouls_committed"),
            _flag_sum("is_foul_won", "fouls_won"),
            exact_avg(F.col("x"), 2).alias("avg_event_x"),
            exact_sum(F.col("event_value"), 3).alias("game_contribution"),
            exact_sum(F.col("obv_total_net"), 3).alias("obv_total_net"),
        )
    )
    return agg.withColumn("pass_success_rate", percent(F.col("successful_passes"), F.col("passes")))


def interval_start(minute, width: int = INTERVAL_WIDTH):
    """Start of the match-clock bucket of a minute; the period is ignored."""
    return (F.floor(minute / F.lit(width)) * width).cast("bigint")


def interval_intensity(enriched: DataFrame, width: int = INTERVAL_WIDTH) -> DataFrame:
    """Per match, team and `width`-minute bucket of the match clock: 8 measures; empty buckets are absent."""
    start = interval_start(F.col("minute"), width)
    bucketed = enriched.withColumn("minute_interval_start", start).withColumn(
        "minute_interval_end", start + F.lit(width).cast("bigint")
    )
    return bucketed.groupBy(*INTERVAL_KEYS).agg(
        F.count("*").alias("events_in_interval"),
        _flag_sum("is_pass", "passes_in_interval"),
        _flag_sum("is_shot", "shots_in_interval"),
        _flag_sum("is_goal", "goals_in_interval"),
        _flag_sum("is_ball_recovery", "recoveries_in_interval"),
        _flag_sum("is_pressure", "pressures_in_interval"),
        exact_sum(F.col("shot_xg"), 3).alias("xg_in_interval"),
        exact_sum(F.col("event_value"), 3).alias("interval_value"),
    )


def season_team_table(valid: DataFrame) -> DataFrame:
    """Season totals per club over all its matches (no profile join)."""
    agg = valid.groupBy("team").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count("*").alias("events"),
        _flag_sum("is_pass", "passes"),
        _flag_sum("is_successful_pass", "successful_passes"),
        _flag_sum("is_shot", "shots"),
        _flag_sum("is_goal", "goals"),
        exact_sum(F.col("shot_xg"), 3).alias("xg_total"),
    )
    return agg.withColumn("pass_success_rate", percent(F.col("successful_passes"), F.col("passes")))


def season_player_totals(valid: DataFrame) -> DataFrame:
    """Season contribution, matches and events per `(team, player)`, positions not split."""
    return (
        valid.filter(F.col("player").isNotNull())
        .groupBy("team", "player")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.count("*").alias("events"),
            exact_sum(F.col("event_value"), 3).alias("contribution"),
        )
    )


def team_intensity_profile(valid: DataFrame, width: int = INTERVAL_WIDTH) -> DataFrame:
    """Per club and bucket of the match clock: events over the season and their mean per match played."""
    bucketed = valid.select("team", "match_id", interval_start(F.col("minute"), width).alias("bucket"))
    per_bucket = bucketed.groupBy("team", "bucket").agg(F.count("*").alias("events"))
    matches = bucketed.groupBy("team").agg(F.count_distinct("match_id").alias("matches"))
    joined = per_bucket.join(matches, "team")
    per_match = round_exact(exact(F.col("events")) / F.col("matches").cast("decimal(20,0)"), 3)
    return joined.select("team", "bucket", "matches", "events", per_match.alias("per_match"))


def player_position_changes(valid: DataFrame) -> DataFrame:
    """Players seen in two or more positions within one match, with their sorted positions."""
    return (
        valid.filter(F.col("player").isNotNull())
        .groupBy("match_id", "team", "player")
        .agg(F.array_sort(F.collect_set("position")).alias("positions"), F.count("*").alias("events"))
        .filter(F.size("positions") >= 2)
    )


def approx_distinct_players(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct player ids each club used (mergeable sketch, no shuffle of ids)."""
    return (
        clean.filter(F.col("player_id").isNotNull())
        .groupBy("team")
        .agg(F.approx_count_distinct("player_id", relative_error).alias("players"))
    )


def approx_event_value_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of event value per event type.

    `percentile_approx` keeps a bounded quantile summary per group and task,
    so a dominant event type is never gathered in one place; its rank error
    is at most 1 / accuracy of the group's rows and it returns observed values.
    """
    return valid.groupBy("event_type").agg(
        F.count("*").alias("events"),
        F.percentile_approx("event_value", [0.5, 0.9], accuracy).alias("q"),
    ).select("event_type", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Grain of the shared pre-aggregation: every key of the three snapshot tables.
ROLLUP_KEYS = [
    "match_id", "team", "coach", "tactical_style", "player", "position", "position_group", "player_profile",
    "minute_interval_start",
]
_ROLLUP_FLAGS = [
    "is_pass", "is_successful_pass", "is_shot", "is_goal", "is_foul_committed", "is_foul_won", "is_ball_recovery",
    "is_pressure", "is_interception", "is_clearance", "is_carry", "is_dribble", "is_successful_dribble",
    "is_final_third_event", "is_attacking_third_entry", "is_shot_assist", "is_goal_assist",
]


def event_rollup(enriched: DataFrame, width: int = INTERVAL_WIDTH) -> DataFrame:
    """One pass over enriched events at the finest grain of all three snapshot tables.

    Counts, flag sums and exact decimal sums add up exactly, so the team,
    player and interval tables can all be rolled up from this one small
    table instead of three passes over the events.
    """
    zero = F.lit(0).cast(EXACT_TYPE)
    return (
        enriched.withColumn("minute_interval_start", interval_start(F.col("minute"), width))
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.count("*").alias("n"),
            *[F.sum(f).cast("bigint").alias(f) for f in _ROLLUP_FLAGS],
            F.sum(F.coalesce(exact(F.col("shot_xg")), zero)).alias("xg"),
            F.sum(exact(F.col("event_value"))).alias("value"),
            F.sum(F.coalesce(exact(F.col("obv_total_net")), zero)).alias("obv"),
            F.sum(exact(F.col("x"))).alias("x_sum"),
            F.count("x").alias("x_n"),
        )
    )


def _mean(total: str, count: str, places: int):
    return F.when(F.sum(count) > 0, round_exact(F.sum(total) / F.sum(count).cast("decimal(20,0)"), places))


def team_metrics_from_rollup(rollup: DataFrame) -> DataFrame:
    """`team_metrics` rolled up from `event_rollup`."""
    s = _flag_sum
    agg = rollup.groupBy(*TEAM_KEYS).agg(
        F.sum("n").cast("bigint").alias("total_events"),
        s("is_pass", "passes"), s("is_successful_pass", "successful_passes"), s("is_shot", "shots"),
        s("is_goal", "goals"), round_exact(F.sum("xg"), 3).alias("xg_total"),
        s("is_foul_committed", "fouls_committed"), s("is_foul_won", "fouls_won"),
        s("is_ball_recovery", "ball_recoveries"), s("is_pressure", "pressures"),
        s("is_interception", "interceptions"), s("is_clearance", "clearances"), s("is_carry", "carries"),
        s("is_dribble", "dribbles"), s("is_successful_dribble", "successful_dribbles"),
        s("is_final_third_event", "final_third_events"), s("is_attacking_third_entry", "attacking_third_entries"),
        _mean("x_sum", "x_n", 2).alias("avg_event_x"),
        round_exact(F.sum("value"), 3).alias("event_value_total"),
        round_exact(F.sum("obv"), 3).alias("obv_total_net"),
    )
    return agg.withColumn("pass_success_rate", percent(F.col("successful_passes"), F.col("passes")))


def player_metrics_from_rollup(rollup: DataFrame) -> DataFrame:
    """`player_metrics` rolled up from `event_rollup` (events without a player are dropped)."""
    s = _flag_sum
    agg = (
        rollup.filter(F.col("player").isNotNull())
        .groupBy(*PLAYER_KEYS)
        .agg(
            F.sum("n").cast("bigint").alias("participation_total"),
            s("is_pass", "passes"), s("is_successful_pass", "successful_passes"), s("is_shot", "shots"),
            s("is_goal", "goals"), round_exact(F.sum("xg"), 3).alias("xg_total"),
            s("is_shot_assist", "shot_assists"), s("is_goal_assist", "goal_assists"),
            s("is_ball_recovery", "ball_recoveries"), s("is_pressure", "pressures"),
            s("is_interception", "interceptions"), s("is_clearance", "clearances"),
            s("is_successful_dribble", "successful_dribbles"), s("is_foul_committed", "fouls_committed"),
            s("is_foul_won", "fouls_won"),
            _mean("x_sum", "x_n", 2).alias("avg_event_x"),
            round_exact(F.sum("value"), 3).alias("game_contribution"),
            round_exact(F.sum("obv"), 3).alias("obv_total_net"),
        )
    )
    return agg.withColumn("pass_success_rate", percent(F.col("successful_passes"), F.col("passes")))


def interval_intensity_from_rollup(rollup: DataFrame, width: int = INTERVAL_WIDTH) -> DataFrame:
    """`interval_intensity` rolled up from `event_rollup`."""
    s = _flag_sum
    return (
        rollup.groupBy("match_id", "team", "minute_interval_start")
        .agg(
            F.sum("n").cast("bigint").alias("events_in_interval"),
            s("is_pass", "passes_in_interval"), s("is_shot", "shots_in_interval"), s("is_goal", "goals_in_interval"),
            s("is_ball_recovery", "recoveries_in_interval"), s("is_pressure", "pressures_in_interval"),
            round_exact(F.sum("xg"), 3).alias("xg_in_interval"),
            round_exact(F.sum("value"), 3).alias("interval_value"),
        )
        .withColumn("minute_interval_end", F.col("minute_interval_start") + F.lit(width).cast("bigint"))
    )
