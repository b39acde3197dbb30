"""xG chains, pressing, club ratings, name links, number checks, field profiles and finished matches on made-up rows."""

import random
from datetime import datetime, timedelta

import numpy as np

from touchline.operators import commentary_check, name_links, patterns, strength
from touchline.session import checkpoint_root
from touchline.streaming.finished_matches import FINISHED_DDL, start_finished_matches


def rows(table):
    found = [tuple(r) for r in table.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_xg_chain_by_hand(spark):
    events = spark.createDataFrame(
        [
            ("m", "A", "p", 1, "A", None, 0, 0, 0),
            ("m", "A", "p", 1, "A", None, 0, 0, 0),
            ("m", "A", "q", 1, "A", 0.1005, 1, 0, 0),
            ("m", "A", None, 1, "A", 0.2, 1, 0, 0),
            ("m", "B", "r", 1, "A", 0.7, 1, 0, 0),
            ("m", "A", "p", 2, "A", None, 0, 1, 0),
            ("m", "A", "q", 2, "A", 0.05, 1, 0, 0),
            ("m", "A", "s", 3, None, 0.5, 1, 0, 0),
        ],
        "match_id string, team string, player string, possession int, possession_team string, shot_xg double, is_shot int, is_shot_assist int, is_goal_assist int",
    )
    assert rows(patterns.xg_chain(events)) == {("m", "A", "p", 2, 0.351, 0.301), ("m", "A", "q", 2, 0.351, 0.0)}


def test_regains_equal_a_search_of_all_later_events(spark):
    dice = random.Random(3)
    some = lambda *values: dice.choice(values)
    events = [
        (some("m", ""), some("A", "B"), some("A", "B", None), some(1, 2, None), some(0, 1), some(*range(0, 60, 3), None), some(i, i, None), some("x", "y"), some(0, 1))
        for i in range(400)
    ]
    ddl = "match_id string, team string, possession_team string, period int, minute int, second int, event_index int, location_zone string, is_pressure int"
    expected = {}
    for match, team, holder, period, minute, second, index, zone, pressure in events:
        if not pressure or holder in (None, team):
            continue
        known = None not in (period, second, index)
        won = known and any(
            e[0] == match and e[3] == period and e[2] == team and None not in (e[5], e[6]) and e[6] > index and 0 <= e[4] * 60 + e[5] - minute * 60 - second <= 5
            for e in events
        )
        n, regains = expected.get((match, team, zone), (0, 0))
        expected[match, team, zone] = (n + 1, regains + won)
    assert any(regains for _, regains in expected.values())
    assert rows(patterns.pressure_regains(spark.createDataFrame(events, ddl))) == {(*key, *counts) for key, counts in expected.items()}


def test_seconds_with_the_ball_are_never_sent_whole_to_every_task(spark):
    checkpoint_root(spark)
    ddl = "match_id string, team string, possession_team string, period int, minute int, second int, event_index int, location_zone string, is_pressure int"
    # Stored events look small to Spark, whatever number of seconds they span.
    stored = spark.createDataFrame([("m", "A", "B", 1, 0, 3, 1, "x", 1), ("m", "A", "A", 1, 0, 5, 2, "x", 0)], ddl).checkpoint()
    found = patterns.pressure_regains(stored)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == {("m", "A", "x", 1, 1)}


def test_ratings_minimise_the_penalised_errors(spark):
    matches = [("1", "A", 2.0, "B", 0.5), ("2", "B", 1.0, "C", 1.5), ("3", "A", 0.25, "C", 0.0), ("4", "A", 3.0, "B", 1.0)]
    events = [(m, t, x) for m, a, xa, b, xb in matches for t, x in ((a, xa), (a, None), (b, xb))]
    # No id, and one or three teams: these don't count.
    events += [("", "A", 9.0), ("", "B", 9.0), ("5", "A", 9.0), *(("6", t, 9.0) for t in "ABC")]
    found = {r.team: r for r in strength.club_strength(spark.createDataFrame(events, "match_id string, team string, shot_xg double"), weight=0.5).collect()}
    # Least squares over the matches, with the penalty as further rows.
    at = {"A": 0, "B": 1, "C": 2}
    design, reached = [], []
    for _, a, xa, b, xb in matches:
        for own, rival, xg in ((a, b, xa), (b, a, xb)):
            row = np.zeros(7)
            row[at[own]], row[3 + at[rival]], row[6] = 1, -1, 1
            design.append(row)
            reached.append(xg)
    design += list(np.eye(7)[:6] * 0.5**0.5)
    best = np.linalg.lstsq(np.array(design), np.array(reached + [0.0] * 6), rcond=None)[0]
    assert {t: r.matches for t, r in found.items()} == {"A": 3, "B": 3, "C": 2}
    for team, i in at.items():
        assert np.allclose((found[team].attack, found[team].defence), (best[6] + best[i], best[6] - best[3 + i]), atol=1e-12)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_links_equal_a_comparison_of_all_names(spark):
    dice = random.Random(5)
    names = sorted({"".join(dice.choice("abÁ ") for _ in range(dice.randint(1, 6))) for _ in range(60)})
    unknown, profiles = names[::2], [*names[1::2], names[1]]
    members = [("team", n, None) for n in unknown] + [("player", "Club Á", n) for n in unknown]
    found = name_links.link_names(
        spark.createDataFrame(members, "kind string, team string, player string"),
        spark.createDataFrame([(n,) for n in profiles], "team string"),
        spark.createDataFrame([(n, "club  a") for n in profiles] + [(n, "other") for n in unknown] + [(None, "club a")], "player string, team string"),
    )
    expected = set()
    for name in unknown:
        distance = {p: edits(name_links.plain_name(name), name_links.plain_name(p)) for p in profiles}
        if (least := min(distance.values())) <= 2:
            near = [p for p, d in distance.items() if d == least]
            expected |= {("team", name, None, p, None, least) for p in near} | {("player", "Club Á", name, "club  a", p, least) for p in near}
    assert rows(found) == expected


def test_numbers_are_compared_at_their_own_precision(spark):
    facts = spark.createDataFrame([("m", ["0.125", "12", "0"])], "match_id string, facts array<string>").selectExpr(
        "match_id", "transform(facts, f -> cast(f as decimal(28,12))) facts"
    )
    # Replies made up for the test.
    texts = [(1, "m", "xG 0,13, 0.125 and 0.12; 12-0, 12.0, 13 and 0.1250000000000001"), (2, "x", "12 passes"), (3, "m", None), (4, "m", "none"), (5, "m", "1.2.12 " + "9" * 60)]
    found = rows(commentary_check.check_numbers(spark.createDataFrame(texts, "reply_id bigint, match_id string, text string"), facts))
    assert found == {
        (1, "m", "0,13", True), (1, "m", "0.125", True), (1, "m", "0.12", False), (1, "m", "12", True), (1, "m", "0", True), (1, "m", "12.0", True),
        (1, "m", "13", False), (1, "m", "0.1250000000000001", False), (2, "x", "12", False), (5, "m", "1.2", False), (5, "m", "12", True), (5, "m", "9" * 60, False),
    }


def test_each_finished_match_is_written_once_across_restarts(spark, scratch):
    start = datetime(2026, 8, 15, 20)
    minutes = {"a": [0, 10, 70, 131, 400], "b": [5, 65, 126], "unknown_match": [900]}
    records = sorted((start + timedelta(minutes=m), key) for key, times in minutes.items() for m in times)
    for i in range(0, len(records), 3):
        batch = spark.createDataFrame([(key.encode(), at) for at, key in records[i : i + 3]], "key binary, timestamp timestamp")
        batch.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        stream = spark.readStream.schema(batch.schema).parquet(f"{scratch}/feed")
        start_finished_matches(stream, f"{scratch}/out", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    minute = "unix_seconds({}) div 60"
    stored = spark.read.schema(FINISHED_DDL).parquet(f"{scratch}/out")
    found = rows(stored.selectExpr("match_id", minute.format("first_publish"), minute.format("last_publish"), "records"))
    zero = min(first for _, first, _, _ in found)
    assert {(m, first - zero, last - zero, n) for m, first, last, n in found} == {("a", 0, 70, 3), ("a", 131, 131, 1), ("a", 400, 400, 1), ("b", 5, 65, 2), ("b", 126, 126, 1)}
