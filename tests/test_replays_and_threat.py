"""Replays, gaps in the numbering and goal threat: SQL statements, hand-worked cases and plain searches. All events are made up for the tests."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from touchline.operators.feed_gaps import feed_gaps
from touchline.operators.replays import first_copies
from touchline.operators.threat import solve_threat, threat_gained, zone_threat
from touchline.plans import events, threat
from test_metrics_oracle import SQL, duck

RECORDS = "topic string, partition int, offset long, record_time timestamp, match_id string, event_id string, x double"
ACTIONS = "match_id string, team string, player string, event_type string, is_successful_pass int, shot_xg double, x double, y double, end_x double, end_y double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["replay_free_events", "match_feed_gaps"])
def test_event_jobs_match_sql(spark, data_dir, folder, name):
    expected = duck(f"{data_dir}/{folder}").execute((SQL / f"{name}.sql").read_text())
    columns = [c[0] for c in expected.description]
    found = getattr(events, name)(spark, f"{data_dir}/{folder}").select(columns).collect()
    rows = expected.fetchall()
    assert rows and sorted(map(tuple, found)) == sorted(rows)


def test_first_record_of_each_event_stays(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [
        ("b", 0, 1, early, "m", "e", 1.0), ("a", 1, 9, early, "m", "e", 2.0), ("a", 1, 8, early, "m", "e", 3.0), ("a", 0, 0, late, "m", "e", 4.0),
        ("a", 0, 1, early, "n", "e", 5.0), ("a", 0, 2, early, "m", "", 6.0), ("a", 0, 3, early, "m", "", None), ("a", 0, 4, early, "", "E", 7.0),
    ]
    found = first_copies(spark.createDataFrame(rows, RECORDS), ["match_id", "x"]).collect()
    assert {(r.topic, r.partition, r.offset, r.match_id, r.event_id, r.copies, r.x) for r in found} == {
        ("a", 1, 8, "m", "e", 4, 3.0), ("a", 0, 1, "n", "e", 1, 5.0), ("a", 0, 2, "m", "", 1, 6.0), ("a", 0, 3, "m", "", 1, None), ("a", 0, 4, "", "E", 1, 7.0),
    }


@pytest.mark.parametrize("block", [1, 3, 10_000])
def test_gaps_equal_a_plain_search(spark, block):
    random.seed(4)
    seen = {"a": {1, 2, 3}, "b": {9}, "c": set(random.sample(range(1, 200), 90)), "007": {1, 40_001}}
    rows = [(m, i) for m, found in seen.items() for i in [*found, *found]]
    expected = set()
    for match, found in seen.items():
        start = 1
        for i in sorted(found):
            if i > start:
                expected.add((match, start, i - 1, i - start))
            start = i + 1
    got = feed_gaps(spark.createDataFrame(rows, "match_id string, event_index int"), block).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_threat_of_three_zones_by_hand(spark):
    # Zone (0, 0): half the actions reach (11, 7), half are lost. Zone (11, 7): a shot of 0.4, one without xG, one pass back.
    rows = [
        ("m", "t", "p", "carry", 0, None, 0.0, 0.0, 130.0, 80.0), ("m", "t", "p", "pass", 0, None, 9.9, 9.9, 115.0, 75.0),
        ("m", "t", "p", "shot", 0, 0.4, 120.0, 80.0, 120.0, 40.0), ("m", "t", "q", "shot", 0, None, 111.0, 71.0, None, None),
        ("m", "t", "q", "pass", 1, None, 111.0, 71.0, -3.0, 2.0), ("m", "t", "q", "pass", 1, None, 115.0, None, 1.0, 1.0),
        ("m", "t", "q", "carry", 0, None, 55.0, 45.0, 58.0, 41.0), ("m", "t", None, "pass", 1, None, 50.0, 40.0, None, 1.0),
        ("m", "t", "q", "dribble", 0, None, 1.0, 1.0, 2.0, 2.0),
    ]
    moves = spark.createDataFrame(rows, ACTIONS)
    zones = zone_threat(moves)
    # a = b / 2 and b = (0.4 + a) / 3 give a = 0.08 and b = 0.16.
    assert {(r.zone_x, r.zone_y): (r.actions, round(r.threat, 12)) for r in zones.collect()} == {(0, 0): (2, 0.08), (11, 7): (3, 0.16), (5, 4): (2, 0.0)}
    gained = {r.player: (r.moves, round(r.threat_gained, 12)) for r in threat_gained(moves, zones).collect()}
    assert gained == {"p": (1, 0.08), "q": (2, 0.0)}


def test_threat_is_the_smallest_solution():
    random.seed(6)
    for _ in range(50):
        flows = [(a, random.choice([None, *range(12)]), random.randint(1, 9), 0.0) for a in range(10) for _ in range(random.randint(0, 3))]
        flows += [(random.randrange(10), None, 2, random.random()) for _ in range(2)]
        found = solve_threat(flows)
        value = dict.fromkeys(found, 0.0)
        for _ in range(20_000):  # from 0 upwards the steps lead to the smallest solution
            new = {z: sum(xg + n * value.get(end, 0.0) for start, end, n, xg in flows if start == z) / found[z][0] for z in value}
            if new == value:
                break
            value = new
        assert all(abs(value[z] - threat) < 1e-10 for z, (_, threat) in found.items())


def test_rare_shots_keep_their_digits():
    # Two zones feed each other a billion times for each shot of 0.3: both are worth 0.3.
    found = solve_threat([("a", "b", 10**9, 0.0), ("b", "a", 10**9, 0.0), ("b", None, 1, 0.3)])
    assert all(abs(threat - 0.3) < 1e-15 for _, threat in found.values())


def test_players_gain_only_between_zones(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    gained = threat.player_threat_gained(spark, tables).agg(F.count("*"), F.min("threat_gained"), F.sum("threat_gained"), F.min("moves")).first()
    assert gained[0] > 50 and gained[1] >= 0 and gained[2] > 0 and gained[3] >= 1
