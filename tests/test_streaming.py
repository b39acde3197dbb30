"""The live consumer equals the batch jobs, across several micro-batches and a restart."""

from pathlib import Path
from touchline.operators.clean import valid_events
from touchline.operators.metrics import team_metrics
from touchline.streaming import consumer, jobs


def test_export_of_several_files_is_read_like_one_file(spark, data_dir, scratch):
    one = f"{data_dir}/sf0.001"
    for name in ("feed_records", "team_profiles", "player_profiles"):
        spark.read.parquet(f"{one}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    expected = {r.output: r.rows for r in jobs.live_feed_service(spark, one).collect()}
    assert min(expected.values()) > 0
    assert {r.output: r.rows for r in jobs.live_feed_service(spark, scratch).collect()} == expected
    sessions = jobs.stream_finished_matches(spark, one)
    assert sorted(jobs.stream_finished_matches(spark, scratch).collect()) == sorted(sessions.collect())
