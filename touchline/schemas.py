"""Fixed schemas of the match-event data model, as DDL strings.

The raw event schema is declared once and used by every decoder (topic
records, match files, streams), so unknown JSON fields are ignored and a
field of the wrong JSON type decodes as null without losing its siblings.
"""

from __future__ import annotations

# `{id, name}` pairs used throughout the event format.
NAMED = "struct<id:int,name:string>"

# The 36 top-level fields of a raw event, in the order of the event format.
RAW_EVENT_DDL = ", ".join(
    [
        "id string",
        "match_id string",
        "index int",
        "period int",
        "timestamp string",
        "minute int",
        "second int",
        f"type {NAMED}",
        "possession int",
        f"possession_team {NAMED}",
        f"play_pattern {NAMED}",
        f"team {NAMED}",
        f"player {NAMED}",
        f"position {NAMED}",
        "location array<double>",
        "duration double",
        "obv_for_after double",
        "obv_for_before double",
        "obv_for_net double",
        "obv_against_after double",
        "obv_against_before double",
        "obv_against_net double",
        "obv_total_net double",
        f"tactics struct<formation:int,lineup:array<struct<player:{NAMED},position:{NAMED},jersey_number:int>>>",
        "pass struct<"
        f"recipient:{NAMED},length:double,angle:double,height:{NAMED},end_location:array<double>,"
        f"body_part:{NAMED},type:{NAMED},outcome:{NAMED},technique:{NAMED},"
        "cross:boolean,switch:boolean,cut_back:boolean,through_ball:boolean,deflected:boolean,"
        "shot_assist:boolean,goal_assist:boolean,assisted_shot_id:string>",
        "shot struct<"
        "statsbomb_xg:double,end_location:array<double>,key_pass_id:string,"
        f"outcome:{NAMED},body_part:{NAMED},type:{NAMED},technique:{NAMED},"
        "first_time:boolean,one_on_one:boolean,open_goal:boolean,follows_dribble:boolean>",
        "carry struct<end_location:array<double>>",
        f"dribble struct<outcome:{NAMED},overrun:boolean,nutmeg:boolean>",
        f"duel struct<type:{NAMED},outcome:{NAMED}>",
        f"foul_committed struct<card:{NAMED},type:{NAMED},penalty:boolean,advantage:boolean>",
        "foul_won struct<defensive:boolean,penalty:boolean>",
        f"interception struct<outcome:{NAMED}>",
        f"ball_receipt struct<outcome:{NAMED}>",
        "ball_recovery struct<offensive:boolean,recovery_failure:boolean>",
        f"clearance struct<body_part:{NAMED},aerial_won:boolean>",
        f"goalkeeper struct<type:{NAMED},outcome:{NAMED},position:{NAMED},technique:{NAMED}>",
    ]
)

RAW_EVENT_SCHEMA = RAW_EVENT_DDL

# The eighteen 0/1 flags that the metric tables add up.
FLAG_COLUMNS = [
    "is_pass",
    "is_successful_pass",
    "is_shot",
    "is_goal",
    "is_foul_committed",
    "is_foul_won",
    "is_ball_recovery",
    "is_pressure",
    "is_interception",
    "is_clearance",
    "is_carry",
    "is_dribble",
    "is_successful_dribble",
    "is_duel",
    "is_final_third_event",
    "is_attacking_third_entry",
    "is_shot_assist",
    "is_goal_assist",
]

# The 65 columns of a clean event, in storage order.
CLEAN_COLUMNS = [
    "event_id",
    "match_id",
    "event_index",
    "period",
    "timestamp",
    "minute",
    "second",
    "event_type",
    "event_type_raw",
    "possession",
    "possession_team_id",
    "possession_team",
    "play_pattern",
    "team_id",
    "team",
    "player_id",
    "player",
    "position_id",
    "position",
    "x",
    "y",
    "end_x",
    "end_y",
    "location_zone",
    "duration",
    "pass_outcome",
    "pass_height",
    "pass_type",
    "pass_recipient",
    "pass_length",
    "pass_angle",
    "pass_shot_assist",
    "pass_goal_assist",
    "shot_xg",
    "shot_outcome",
    "shot_body_part",
    "shot_type",
    "dribble_outcome",
    "duel_type",
    "duel_outcome",
    "foul_card",
    "interception_outcome",
    "ball_receipt_outcome",
    "keeper_type",
    "keeper_outcome",
    "obv_total_net",
    "event_value",
    *FLAG_COLUMNS,
]

TEAM_PROFILE_COLUMNS = ["team", "coach", "tactical_style", "historical_context"]
PLAYER_PROFILE_COLUMNS = ["player", "team", "position_group", "player_profile"]
PROFILE_COLUMNS = ["coach", "tactical_style", "historical_context", "position_group", "player_profile"]

LINEUP_DDL = (
    "match_id string, team_id int, team string, formation int, player_id int, "
    "player string, position_id int, position string, jersey_number int"
)

TEAM_METRICS_DDL = (
    "match_id string, team string, coach string, tactical_style string, total_events bigint, "
    "passes bigint, successful_passes bigint, shots bigint, goals bigint, xg_total double, "
    "fouls_committed bigint, fouls_won bigint, ball_recoveries bigint, pressures bigint, "
    "interceptions bigint, clearances bigint, carries bigint, dribbles bigint, "
    "successful_dribbles bigint, final_third_events bigint, attacking_third_entries bigint, "
    "avg_event_x double, event_value_total double, obv_total_net double, pass_success_rate double"
)

PLAYER_METRICS_DDL = (
    "match_id string, team string, player string, position string, position_group string, "
    "player_profile string, participation_total bigint, passes bigint, successful_passes bigint, "
    "shots bigint, goals bigint, xg_total double, shot_assists bigint, goal_assists bigint, "
    "ball_recoveries bigint, pressures bigint, interceptions bigint, clearances bigint, "
    "successful_dribbles bigint, fouls_committed bigint, fouls_won bigint, avg_event_x double, "
    "game_contribution double, obv_total_net double, pass_success_rate double"
)

INTERVAL_DDL = (
    "match_id string, team string, minute_interval_start bigint, minute_interval_end bigint, "
    "events_in_interval bigint, passes_in_interval bigint, shots_in_interval bigint, "
    "goals_in_interval bigint, recoveries_in_interval bigint, pressures_in_interval bigint, "
    "xg_in_interval double, interval_value double"
)



def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """`(name, type)` pairs of a flat DDL schema string."""
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a flat DDL schema string."""
    return [name for name, _ in ddl_fields(ddl)]


TEAM_METRICS_COLUMNS = ddl_columns(TEAM_METRICS_DDL)
PLAYER_METRICS_COLUMNS = ddl_columns(PLAYER_METRICS_DDL)
INTERVAL_COLUMNS = ddl_columns(INTERVAL_DDL)
LINEUP_COLUMNS = ddl_columns(LINEUP_DDL)

# Grouping keys of the three metric tables.
TEAM_KEYS = ["match_id", "team", "coach", "tactical_style"]
PLAYER_KEYS = ["match_id", "team", "player", "position", "position_group", "player_profile"]
INTERVAL_KEYS = ["match_id", "team", "minute_interval_start", "minute_interval_end"]

# Kafka-shaped record of the event topic.
FEED_RECORD_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestamp_type int"
)
