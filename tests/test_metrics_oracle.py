"""Team metrics and validation compared with independent SQL statements run by DuckDB."""

from pathlib import Path

import duckdb
import pytest

from touchline.plans import events, metrics

SQL = Path(__file__).resolve().parents[1] / "touchline" / "plans" / "sql"
KEYS = ["match_id", "team", "coach", "tactical_style"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in ["feed_records", "team_profiles", "player_profiles"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute("CREATE VIEW clean_events AS " + (SQL / "clean_events.sql").read_text())
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_team_metrics_match_sql(spark, data_dir, folder):
    tables = str(Path(data_dir) / folder)
    expected = duck(tables).execute((SQL / "team_match_metrics.sql").read_text()).fetchdf()
    got = metrics.team_match_metrics(spark, tables).toPandas()
    assert len(got) == len(expected)
    merged = expected.merge(got, on=KEYS, suffixes=("_e", "_g"))
    assert len(merged) == len(expected)
    for column in expected.columns:
        if column in KEYS:
            continue
        a, b = merged[f"{column}_e"], merged[f"{column}_g"]
        assert ((a == b) | (a.isna() & b.isna())).all(), column


def test_valid_event_count_matches_sql(spark, data_dir):
    tables = str(Path(data_dir) / "sf0.01")
    expected = duck(tables).execute("SELECT count(*) FROM clean_events").fetchall()[0][0]
    assert events.valid_events(spark, tables).count() == expected


def test_interval_events_add_up_to_team_events(spark, data_dir):
    tables = str(Path(data_dir) / "sf0.01")
    teams = metrics.team_match_metrics(spark, tables).groupBy("match_id", "team").sum("total_events")
    buckets = metrics.interval_intensity(spark, tables).groupBy("match_id", "team").sum("events_in_interval")
    joined = teams.join(buckets, ["match_id", "team"], "full_outer").collect()
    assert joined
    assert all(r["sum(total_events)"] == r["sum(events_in_interval)"] for r in joined)


def test_quarantine_and_valid_split_the_feed(spark, data_dir):
    tables = str(Path(data_dir) / "sf0.01")
    total = spark.read.parquet(f"{tables}/feed_records.parquet").count()
    assert events.valid_events(spark, tables).count() + events.quarantine_feed_records(spark, tables).count() == total


@pytest.mark.parametrize("name,job", [("valid_events", events.valid_events), ("event_flags", events.event_flags)])
def test_event_rows_match_sql(spark, data_dir, name, job):
    tables = str(Path(data_dir) / "sf0.01")
    expected = duck(tables).execute((SQL / f"{name}.sql").read_text()).fetchdf()
    got = job(spark, tables).toPandas()[list(expected.columns)]
    cols = list(expected.columns)
    e = expected.astype(str).sort_values(cols).reset_index(drop=True)
    g = got.astype(str).sort_values(cols).reset_index(drop=True)
    assert len(e) == len(g)
    assert (e == g).all().all()
