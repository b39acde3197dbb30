"""A hand-worked ten-event match: every team measure checked against values worked out by hand.

The match, clubs and players are made up for the test.
"""

import json

import pytest

from touchline.operators.clean import flatten_events, valid_events
from touchline.operators.enrich import enrich_events
from touchline.operators.lineups import extract_lineups
from touchline.operators.metrics import interval_intensity, player_metrics, team_metrics
from touchline.sources.feed import decode_records


def named(i, name):
    return {"id": i, "name": name}


def event(index, minute, team, kind, player=None, x=None, obv=None, **extra):
    e = {"id": f"e{index}", "match_id": "m1", "index": index, "period": 1 if minute < 45 else 2,
         "minute": minute, "second": 0, "type": named(index, kind), "team": named(1 if team == "Home" else 2, team)}
    if player:
        e["player"] = named(index, player)
        e["position"] = named(1, "Center Forward")
    if x is not None:
        e["location"] = [x, 40.0]
    if obv is not None:
        e["obv_total_net"] = obv
    e.update(extra)
    return e


def lineup(team, formation):
    slots = [{"player": named(i, f"{team.lower()}{i}"), "position": named(i, "Pos"), "jersey_number": i} for i in range(1, 5)]
    return {"formation": formation, "lineup": slots}


EVENTS = [
    event(1, 0, "Home", "Starting XI", tactics=lineup("Home", 4231)),
    event(2, 0, "Away", "Starting XI", tactics=lineup("Away", 4141)),
    event(3, 0, "Home", "Pass", "home1", 35.2, 0.012, **{"pass": {"end_location": [56.8, 30.0]}}),
    event(4, 2, "Home", "Ball Receipt*", "home2", 58.1, 0.004),
    event(5, 12, "Home", "Shot", "home3", 105.0, 0.091,
          shot={"statsbomb_xg": 0.18, "end_location": [120.0, 40.0, 1.0], "outcome": named(1, "Saved")}),
    event(6, 18, "Away", "Ball Recovery", "away1", 41.5, 0.032),
    event(7, 23, "Away", "Pass", "away2", 61.0, -0.018,
          **{"pass": {"end_location": [92.0, 20.0], "outcome": named(9, "Incomplete")}}),
    event(8, 36, "Away", "Shot", "away3", 109.5, 0.425,
          shot={"statsbomb_xg": 0.31, "end_location": [120.0, 38.0], "outcome": named(2, "Goal")}),
    event(9, 44, "Home", "Foul Committed", "home2", 72.0, -0.021),
    event(10, 63, "Home", "Dribble", "home2", 87.0, 0.044, dribble={"outcome": named(8, "Complete")}),
]


@pytest.fixture(scope="module")
def enriched(spark):
    records = spark.createDataFrame([(json.dumps(e).encode(),) for e in EVENTS], "value binary")
    teams = spark.createDataFrame([("Home", "Coach H", "press", "ctx")], "team string, coach string, tactical_style string, historical_context string")
    players = spark.createDataFrame(
        [(p, t, "delantero", "x") for p, t in [("home1", "Home"), ("home2", "Home"), ("home3", "Home"), ("away1", "Away"), ("away2", "Away")]],
        "player string, team string, position_group string, player_profile string",
    )
    raw = decode_records(records)
    return raw, enrich_events(valid_events(flatten_events(raw)), teams, players)


def test_team_measures(enriched):
    _, rows = enriched
    got = {r["team"]: r.asDict() for r in team_metrics(rows).collect()}
    home, away = got["Home"], got["Away"]
    assert (home["total_events"], away["total_events"]) == (6, 4)
    assert (home["passes"], home["successful_passes"], home["pass_success_rate"]) == (1, 1, 100.0)
    assert (away["passes"], away["successful_passes"], away["pass_success_rate"]) == (1, 0, 0.0)
    assert (home["shots"], home["goals"], home["xg_total"]) == (1, 0, 0.18)
    assert (away["shots"], away["goals"], away["xg_total"]) == (1, 1, 0.31)
    assert (home["fouls_committed"], away["ball_recoveries"]) == (1, 1)
    assert (home["dribbles"], home["successful_dribbles"]) == (1, 1)
    assert (home["final_third_events"], home["attacking_third_entries"]) == (2, 0)
    assert (away["final_third_events"], away["attacking_third_entries"]) == (1, 1)
    assert (home["avg_event_x"], away["avg_event_x"]) == (71.46, 70.67)
    assert (home["event_value_total"], home["obv_total_net"]) == (0.13, 0.13)
    assert (away["event_value_total"], away["obv_total_net"]) == (0.439, 0.439)
    assert home["coach"] == "Coach H" and away["coach"] == "unknown"


def test_players_intervals_and_lineups(enriched):
    raw, rows = enriched
    players = player_metrics(rows).collect()
    assert len(players) == 6
    top = max(players, key=lambda r: r["participation_total"])
    assert (top["player"], top["participation_total"]) == ("home2", 3)
    away3 = [r for r in players if r["player"] == "away3"][0]
    assert away3["position_group"] == "unknown" and away3["game_contribution"] == 0.425
    buckets = interval_intensity(rows).collect()
    assert len(buckets) == 8
    peak = max(buckets, key=lambda r: r["events_in_interval"])
    assert (peak["team"], peak["minute_interval_start"], peak["events_in_interval"]) == ("Home", 0, 3)
    assert extract_lineups(raw).count() == 8
