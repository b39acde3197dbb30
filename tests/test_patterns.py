"""Possessions, passes, zones and kinds of events on a few made-up events worked out by hand."""

from touchline.operators import patterns

EVENTS = (
    "match_id string, team string, player string, pass_recipient string, possession int, possession_team string, minute int, second int, event_type string, "
    "location_zone string, event_value double, shot_xg double, is_pass int, is_successful_pass int, is_shot int, is_goal int, is_shot_assist int, "
    "is_final_third_event int, is_attacking_third_entry int"
)
ROWS = [
    ("m", "A", "p", "q", 1, "A", 0, 58, "pass", "middle_third", 0.1, None, 1, 1, 0, 0, 1, 0, 0),
    ("m", "A", "p", "q", 1, "A", 1, None, "pass", "middle_third", 0.2, None, 1, 0, 0, 0, 0, 0, 0),
    ("m", "B", "r", None, 1, "A", 1, 3, "pressure", "final_third", 0.0, 0.9, 0, 0, 0, 0, 0, 1, 0),
    ("m", "A", "q", None, 2, "A", 2, None, "shot", "final_third", 0.3005, 0.3005, 0, 0, 1, 1, 0, 1, 0),
    ("m", "A", "q", "p", None, "A", 2, 1, "pass", "unknown", 0.0, None, 1, 1, 0, 0, 0, 0, 0),
    ("m", "B", None, "r", 2, None, 2, 1, "pass", "unknown", 0.0, None, 1, 1, 0, 0, 0, 0, 0),
]


def rows(table):
    return {tuple(r) for r in table.collect()}


def test_patterns_by_hand(spark):
    events = spark.createDataFrame(ROWS, EVENTS)
    assert rows(patterns.possessions(events)) == {("m", 1, "A", 3, 5, 2, 0, 0, 0.0, False), ("m", 2, "A", 1, None, 0, 1, 1, 0.301, True)}
    assert rows(patterns.pass_network(events)) == {("m", "A", "p", "q", 2, 1, 1, 0.3), ("m", "A", "q", "p", 1, 1, 0, 0.0)}
    assert rows(patterns.player_heatmap(events)) == {
        ("m", "A", "p", "middle_third", 2, 0.3), ("m", "B", "r", "final_third", 1, 0.0), ("m", "A", "q", "final_third", 1, 0.301), ("m", "A", "q", "unknown", 1, 0.0),
    }
    assert rows(patterns.action_balance(events)) == {("m", "A", "p", 2, 2, 0), ("m", "B", "r", 1, 0, 1), ("m", "A", "q", 2, 2, 0)}


def test_every_club_has_a_coverage(spark, data_dir):
    from touchline.plans import context, events

    tables = f"{data_dir}/odd"
    found = {r.team: (r.documents, r.chunks) for r in context.club_document_coverage(spark, tables).collect()}
    assert set(found) == {r.team for r in events.valid_events(spark, tables).select("team").distinct().collect()}
    assert any(chunks for _, chunks in found.values()) and all(documents <= chunks for documents, chunks in found.values())
