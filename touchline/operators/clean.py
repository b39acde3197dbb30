"""Raw events to clean events: one projection, then validation.

`flatten_events` lifts the nested raw fields into the 65 clean columns in a
single `select` (one projection for Catalyst, instead of a chain of
`withColumn`s), `valid_events` keeps the rows every metric is built from and
`quarantine_reasons` labels the rows it rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.events import event_value, flag, pitch_zone
from touchline.schemas import CLEAN_COLUMNS

MIN_MINUTE = 0
MAX_MINUTE = 130


def _name(field: str) -> Column:
    return F.trim(F.col(f"{field}.name"))


def _lower_name(field: str) -> Column:
    return F.lower(F.trim(F.col(f"{field}.name")))


def _true(c: Column) -> Column:
    return F.coalesce(c == F.lit(True), F.lit(False))


def flatten_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 65 clean columns of every raw event, without validation.

    Names are trimmed of spaces; only the event type and the pass, shot and
    dribble outcomes are also lower-cased. `x, y` come from `location`, and
    `end_x, end_y` from the first non-null end location of pass, carry, shot;
    a short array gives null.
    """
    end_location = F.coalesce(F.col("pass.end_location"), F.col("carry.end_location"), F.col("shot.end_location"))
    base = raw.select(
        *keep,
        F.trim("id").alias("event_id"),
        F.trim("match_id").alias("match_id"),
        F.col("index").alias("event_index"),
        "period",
        "timestamp",
        "minute",
        "second",
        _lower_name("type").alias("event_type"),
        _name("type").alias("event_type_raw"),
        "possession",
        F.col("possession_team.id").alias("possession_team_id"),
        _name("possession_team").alias("possession_team"),
        _name("play_pattern").alias("play_pattern"),
        F.col("team.id").alias("team_id"),
        _name("team").alias("team"),
        F.col("player.id").alias("player_id"),
        _name("player").alias("player"),
        F.col("position.id").alias("position_id"),
        _name("position").alias("position"),
        F.try_element_at("location", F.lit(1)).alias("x"),
        F.try_element_at("location", F.lit(2)).alias("y"),
        F.try_element_at(end_location, F.lit(1)).alias("end_x"),
        F.try_element_at(end_location, F.lit(2)).alias("end_y"),
        "duration",
        _lower_name("pass.outcome").alias("pass_outcome"),
        _name("pass.height").alias("pass_height"),
        _name("pass.type").alias("pass_type"),
        _name("pass.recipient").alias("pass_recipient"),
        F.col("pass.length").alias("pass_length"),
        F.col("pass.angle").alias("pass_angle"),
        _true(F.col("pass.shot_assist")).alias("pass_shot_assist"),
        _true(F.col("pass.goal_assist")).alias("pass_goal_assist"),
        F.col("shot.statsbomb_xg").alias("shot_xg"),
        _lower_name("shot.outcome").alias("shot_outcome"),
        _name("shot.body_part").alias("shot_body_part"),
        _name("shot.type").alias("shot_type"),
        _lower_name("dribble.outcome").alias("dribble_outcome"),
        _name("duel.type").alias("duel_type"),
        _name("duel.outcome").alias("duel_outcome"),
        _name("foul_committed.card").alias("foul_card"),
        _name("interception.outcome").alias("interception_outcome"),
        _name("ball_receipt.outcome").alias("ball_receipt_outcome"),
        _name("goalkeeper.type").alias("keeper_type"),
        _name("goalkeeper.outcome").alias("keeper_outcome"),
        "obv_total_net",
    )
    return with_flags(base).select(*keep, *CLEAN_COLUMNS)


def with_flags(events: DataFrame) -> DataFrame:
    """Add `location_zone`, `event_value` and the eighteen 0/1 flags."""
    t = F.col("event_type")
    is_pass = t == "pass"
    flags = {
        "is_pass": is_pass,
        "is_successful_pass": is_pass & F.col("pass_outcome").isNull(),
        "is_shot": t == "shot",
        "is_goal": ((t == "shot") & (F.col("shot_outcome") == "goal")) | (t == "own goal against"),
        "is_foul_committed": t == "foul committed",
        "is_foul_won": t == "foul won",
        "is_ball_recovery": t == "ball recovery",
        "is_pressure": t == "pressure",
        "is_interception": t == "interception",
        "is_clearance": t == "clearance",
        "is_carry": t == "carry",
        "is_dribble": t == "dribble",
        "is_successful_dribble": (t == "dribble") & (F.col("dribble_outcome") == "complete"),
        "is_duel": t == "duel",
        "is_final_third_event": F.col("x") >= 80,
        "is_attacking_third_entry": t.isin("pass", "carry") & (F.col("end_x") >= 80),
        "is_shot_assist": is_pass & F.col("pass_shot_assist"),
        "is_goal_assist": is_pass & F.col("pass_goal_assist"),
    }
    return events.select(
        "*",
        pitch_zone(F.col("x")).alias("location_zone"),
        event_value(F.col("obv_total_net"), F.col("shot_xg"), t).alias("event_value"),
        *[flag(cond).alias(name) for name, cond in flags.items()],
    )


def validity() -> Column:
    """The validation rule: identity, match, team and type present; minute 0 to 130."""
    return (
        F.col("event_id").isNotNull()
        & F.col("match_id").isNotNull()
        & F.col("team").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("minute").between(MIN_MINUTE, MAX_MINUTE)
    )


def valid_events(clean: DataFrame) -> DataFrame:
    """Keep rows with event id, match id, team and type (empty text passes) and minute 0-130."""
    return clean.filter(validity())


def quarantine_reason(parsed_object: Column) -> Column:
    """The first failed check of a decoded record, or null when it is a valid event.

    Expects the trimmed clean columns and a boolean telling whether the value
    was one JSON object.
    """
    minute = F.col("minute")
    return (
        F.when(~parsed_object, F.lit("unparseable"))
        .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("match_id").isNull(), F.lit("missing_match_id"))
        .when(F.col("team").isNull(), F.lit("missing_team"))
        .when(F.col("event_type").isNull(), F.lit("missing_event_type"))
        .when(minute.isNull() | ~minute.between(MIN_MINUTE, MAX_MINUTE), F.lit("minute_out_of_range"))
    )
