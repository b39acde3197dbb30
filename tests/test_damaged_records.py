"""Damaged records, made up for these tests: invalid JSON and absurd numbers."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from touchline.operators import audits
from touchline.operators.clean import flatten_events, valid_events
from touchline.operators.metrics import team_metrics
from touchline.sources.feed import decode_records, is_json_object

BROKEN = [
    '{"id":"1"}]',
    '{"id":"1"}}',
    '{"id":"1"} more',
    '{"id":"1"},{"id":"2"}',
    "{'id':'1'}",
    '{"id":"a\tb"}',
    '{"id":"1"',
    '["id"]',
    "",
    None,
]


@pytest.mark.parametrize("tail", ["", "  "])
def test_only_whole_objects_are_decoded(spark, tail):
    texts = [*BROKEN, '{"id":"ok"}' + tail]
    records = spark.createDataFrame([(i, None if t is None else t.encode()) for i, t in enumerate(texts)], "n int, value binary")
    whole = records.select("n", is_json_object(records.value.cast("string")).alias("whole")).where("whole").collect()
    assert [r.n for r in whole] == [len(BROKEN)]
    decoded = decode_records(records, keep=["n"]).where("id is not null").select("n", "id").collect()
    assert [tuple(r) for r in decoded] == [(len(BROKEN), "ok")]


def test_one_absurd_number_leaves_other_groups_right(spark):
    def event(i: int, team: str, value: float) -> tuple[bytes]:
        fields = {"id": str(i), "match_id": "1", "team": {"name": team}, "type": {"name": "Pass"}, "minute": 1, "period": 1}
        return (json.dumps(fields | {"obv_total_net": value}).encode(),)

    records = spark.createDataFrame([event(1, "A", 1e13), event(2, "B", 0.25), event(3, "B", 0.5), event(4, "C", 1e30)], "value binary")
    no_profile = {c: F.lit(None).cast("string") for c in ("coach", "tactical_style")}
    events = valid_events(flatten_events(decode_records(records))).withColumns(no_profile)
    found = {r.team: r.obv_total_net for r in team_metrics(events).collect()}
    assert found == {"A": 1e13, "B": 0.75, "C": 0.0}


def test_text_fields_hold_json_strings_only(spark):
    texts = ['{"id":7,"match_id":"m","team":{"name":5},"minute":3}', '{"id":"a","id":"b","team":{"name":"T"},"type":"Pass","minute":"x"}']
    rows = decode_records(spark.createDataFrame([(t.encode(),) for t in texts], "value binary")).select("id", "match_id", "team.name", "type.name", "minute")
    assert sorted(map(tuple, rows.collect()), key=str) == [("b", None, "T", None, None), (None, "m", None, None, 3)]


def test_audits_read_whole_events_only(spark):
    texts = ['{"id":"9","index":5}', '{"id":"9"} more', '{"id":9,"index":3}', '{"id":"","index":9} x', "{"]
    rows = [("t", 0, i, b"k", t.encode(), datetime(2024, 1, 1)) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    replayed = audits.replayed_event_audit(records).first()
    assert (replayed.records, replayed.events, replayed.repeated_records, replayed.unidentified) == (5, 1, 0, 4)
    late = audits.out_of_order_audit(records).first()
    assert (late.records, late.late_records, late.max_index_gap) == (5, 1, 2)
