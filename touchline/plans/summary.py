"""Jobs for match summaries, leaders, ranked lists and metric questions, all matches in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import summary as S
from touchline.operators.questions import answer_questions
from touchline.operators.metrics import interval_intensity_from_rollup, player_metrics_from_rollup, team_metrics_from_rollup
from touchline.plans.inputs import MatchFeed
from touchline.schemas import TEAM_METRICS_COLUMNS, TEAM_METRICS_DDL
from touchline.session import work_dir
from touchline.sources.stores import coerce_stored, read_stored, write_table


def match_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match-level totals summed over the team rows."""
    return S.match_totals(MatchFeed(spark, tables_dir).team_metrics)


def team_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the leading team row by events, recoveries, xG and pass success."""
    leaders = S.team_leaders(MatchFeed(spark, tables_dir).team_metrics)
    return leaders.select("match_id", "leader", "row.team", "row.coach", "row.tactical_style", "value")


def player_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the leading player row by participation, contribution and xG."""
    leaders = S.player_leaders(MatchFeed(spark, tables_dir).player_metrics)
    return leaders.select(
        "match_id", "leader", "row.team", "row.player", "row.position", "row.position_group", "row.player_profile", "value"
    )


def peak_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the team five-minute bucket with the most events."""
    return S.peak_interval(MatchFeed(spark, tables_dir).intensity)


def team_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team row ranked within its match by total events."""
    return S.team_ranking(MatchFeed(spark, tables_dir).team_metrics).select(
        "match_id", F.col("rank").cast("int").alias("rank"), "team", "coach", "tactical_style", "total_events"
    )


def top_players(spark: SparkSession, tables_dir: str, k: int = S.TOP_PLAYERS) -> DataFrame:
    """The `k` most involved player rows of each match."""
    return S.top_players(MatchFeed(spark, tables_dir).player_metrics, k).select(
        "match_id", F.col("rank").cast("int").alias("rank"), "team", "player", "position",
        "position_group", "player_profile", "participation_total",
    )


def top_intervals(spark: SparkSession, tables_dir: str, k: int = S.TOP_INTERVALS) -> DataFrame:
    """The `k` busiest team buckets of each match."""
    return S.top_intervals(MatchFeed(spark, tables_dir).intensity, k).select(
        "match_id", F.col("rank").cast("int").alias("rank"), "team",
        "minute_interval_start", "minute_interval_end", "events_in_interval",
    )


def lineup_sheet(spark: SparkSession, tables_dir: str, k: int = S.LINEUP_ROWS) -> DataFrame:
    """The first `k` lineup rows of each match."""
    return S.lineup_sheet(MatchFeed(spark, tables_dir).lineups, k).select(
        "match_id", F.col("rank").cast("int").alias("rank"), "team", "jersey_number", "player",
        "player_id", "position", "formation",
    )


def team_order(feed: MatchFeed) -> DataFrame:
    """Each match's teams in summary order (`match_id, team_index, team`)."""
    return S.match_team_order(
        S.team_ranking(feed.team_metrics),
        S.lineup_sheet(feed.lineups),
        S.team_leaders(feed.team_metrics),
        S.peak_interval(feed.intensity),
    ).select("match_id", F.col("team_index").cast("int").alias("team_index"), "team")


def match_team_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's teams in the order that drives context queries and report sections."""
    return team_order(MatchFeed(spark, tables_dir, reuse=True))


def summaries(feed: MatchFeed) -> DataFrame:
    """The nested summary of every match."""
    return S.match_summary(feed.team_metrics, feed.player_metrics, feed.intensity, feed.lineups)


def match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested summary row per match."""
    return summaries(MatchFeed(spark, tables_dir, reuse=True))


def compact_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortened summary used in commentary prompts."""
    return S.compact_summary(summaries(MatchFeed(spark, tables_dir, reuse=True)))


def pooled_summary(feed: MatchFeed) -> DataFrame:
    """One summary over all matches, with one team row for each club."""
    rollup, lineups = (t.withColumn("match_id", F.lit("all matches")) for t in (feed.rollup, feed.lineups))
    return S.match_summary(
        team_metrics_from_rollup(rollup), player_metrics_from_rollup(rollup), interval_intensity_from_rollup(rollup), lineups
    )


def answer_metric_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every metric question from its match's summary; a null match id pools all matches."""
    feed = MatchFeed(spark, tables_dir, reuse=True)
    return answer_questions(feed.table("metric_questions"), summaries(feed), pooled_summary(feed))


def reload_match_metrics(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store team metrics partitioned by match, then read back the matches that questions ask about.

    The stored table is read with its declared schema, so match ids stay
    text; the empty id, which partitioning stores as null, is restored.
    """
    feed = MatchFeed(spark, tables_dir)
    path = store or work_dir(spark, "team_metrics")
    write_table(feed.team_metrics.select(*TEAM_METRICS_COLUMNS), path, ["match_id"])
    stored = read_stored(spark, path, TEAM_METRICS_DDL).withColumn("match_id", F.coalesce("match_id", F.lit("")))
    requested = feed.table("metric_questions").select("match_id").filter(F.col("match_id").isNotNull()).distinct()
    return coerce_stored(stored.join(requested, "match_id", "left_semi"), TEAM_METRICS_DDL)
