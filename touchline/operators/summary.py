"""Per-match summaries computed for every match in one job.

Leaders are `min_by` aggregations (one hash aggregation, partial before the
shuffle); ranked lists are `row_number` windows partitioned by match, which
Spark plans as a group limit before and after the shuffle. Ties are broken by
the grouping keys in string order, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import exact, round_exact
from touchline.schemas import PLAYER_KEYS, TEAM_KEYS

# Leader names and the measure each one maximises.
TEAM_LEADERS = [
    ("top_team_by_total_events", "total_events"),
    ("top_team_by_recoveries", "ball_recoveries"),
    ("top_team_by_xg", "xg_total"),
    ("top_team_by_pass_success", "pass_success_rate"),
]
PLAYER_LEADERS = [
    ("top_player_by_participation", "participation_total"),
    ("top_player_by_contribution", "game_contribution"),
    ("top_player_by_xg", "xg_total"),
]

TOP_PLAYERS = 10
TOP_INTERVALS = 10
LINEUP_ROWS = 30


def select_match(table: DataFrame, match_id: str | None) -> DataFrame:
    """Rows of one match (exact string equality); no id means no filter."""
    return table if match_id is None else table.filter(F.col("match_id") == F.lit(match_id))


def coerce_metrics(table: DataFrame, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Make the listed columns numeric where present: null or unparseable becomes 0."""
    types = types or {}
    out = table
    for c in columns:
        if c in table.columns:
            target = types.get(c, "double")
            out = out.withColumn(c, F.coalesce(F.col(c).try_cast(target), F.lit(0).cast(target)))
    return out


def match_totals(team_metrics: DataFrame) -> DataFrame:
    """Sums of the team rows per match; the two doubles add already-rounded values and round again."""
    counts = ["passes", "successful_passes", "shots", "goals", "fouls_committed", "ball_recoveries", "pressures"]
    return team_metrics.groupBy("match_id").agg(
        F.sum("total_events").cast("bigint").alias("events"),
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        round_exact(F.sum(exact(F.col("xg_total"))), 3).alias("xg_total"),
        round_exact(F.sum(exact(F.col("obv_total_net"))), 3).alias("obv_total_net"),
    ).select(
        "match_id", "events", "passes", "successful_passes", "shots", "goals", "xg_total",
        "fouls_committed", "ball_recoveries", "pressures", "obv_total_net",
    )


def _leaders(table: DataFrame, leaders: list[tuple[str, str]], tie_keys: list[str]) -> DataFrame:
    """Per match, the whole winning row of each measure: `(match_id, leader, row, value)`."""
    row = F.struct(*[F.col(c) for c in table.columns if c != "match_id"])
    aggs = []
    for name, measure in leaders:
        order = F.struct(F.negative(F.col(measure).cast("double")), *[F.col(k) for k in tie_keys])
        winner = F.struct(row.alias("row"), F.col(measure).cast("double").alias("value"))
        aggs.append(F.min_by(winner, order).alias(name))
    per_match = table.groupBy("match_id").agg(*aggs)
    stacked = F.array(
        *[F.struct(F.lit(name).alias("leader"), F.col(name)["row"].alias("row"), F.col(name)["value"].alias("value"))
          for name, _ in leaders]
    )
    return per_match.select("match_id", F.inline(stacked))


def team_leaders(team_metrics: DataFrame) -> DataFrame:
    """Four leading team rows per match: by events, recoveries, xG and pass success."""
    return _leaders(team_metrics, TEAM_LEADERS, TEAM_KEYS[1:])


def player_leaders(player_metrics: DataFrame) -> DataFrame:
    """Three leading player rows per match: by participation, contribution and xG."""
    return _leaders(player_metrics, PLAYER_LEADERS, PLAYER_KEYS[1:])


def peak_interval(intensity: DataFrame) -> DataFrame:
    """Per match, the team bucket with most events; ties to the earliest bucket, then the smallest team."""
    row = F.struct("team", "minute_interval_start", "minute_interval_end", "events_in_interval")
    order = F.struct(F.negative("events_in_interval"), "minute_interval_start", "team")
    return intensity.groupBy("match_id").agg(F.min_by(row, order).alias("peak")).select("match_id", "peak.*")


def ranked(table: DataFrame, order: list[Column], k: int | None = None) -> DataFrame:
    """Add a 1-based `rank` within each match; keep ranks up to `k` when given."""
    w = Window.partitionBy("match_id").orderBy(*order)
    out = table.withColumn("rank", F.row_number().over(w))
    return out.filter(F.col("rank") <= k) if k is not None else out


def _team_order() -> list[Column]:
    return [F.desc("total_events"), *[F.asc(k) for k in TEAM_KEYS[1:]]]


def team_ranking(team_metrics: DataFrame) -> DataFrame:
    """Every team row of a match ranked by total events, ties by team, coach, style."""
    return ranked(team_metrics, _team_order())


def top_players(player_metrics: DataFrame, k: int = TOP_PLAYERS) -> DataFrame:
    """The `k` most involved player rows of each match across both teams."""
    order = [F.desc("participation_total"), *[F.asc_nulls_last(c) for c in PLAYER_KEYS[1:]]]
    return ranked(player_metrics, order, k)


def top_intervals(intensity: DataFrame, k: int = TOP_INTERVALS) -> DataFrame:
    """The `k` busiest team buckets of each match."""
    order = [F.desc("events_in_interval"), F.asc("minute_interval_start"), F.asc("team")]
    return ranked(intensity, order, k)


def lineup_sheet(lineups: DataFrame, k: int = LINEUP_ROWS) -> DataFrame:
    """The first `k` lineup rows of each match by team, shirt number and player (nulls last)."""
    order = [
        F.asc_nulls_last("team"),
        F.asc_nulls_last("jersey_number"),
        F.asc_nulls_last("player"),
        F.asc_nulls_last("player_id"),
        F.asc_nulls_last("position"),
    ]
    return ranked(lineups.filter(F.col("match_id").isNotNull()), order, k)


def match_team_order(
    ranking: DataFrame,
    sheet: DataFrame,
    leaders: DataFrame,
    peak: DataFrame,
) -> DataFrame:
    """Each match's distinct non-empty team names in summary order, as `team_index` from 0.

    Order: the team ranking, then the lineup sheet, then the four team
    leaders, then the peak interval's team.
    """
    leader_slot = F.create_map(*[x for i, (name, _) in enumerate(TEAM_LEADERS) for x in (F.lit(name), F.lit(i))])
    candidates = (
        ranking.select("match_id", F.lit(1).alias("src"), F.col("rank").alias("pos"), "team")
        .unionByName(sheet.select("match_id", F.lit(2).alias("src"), F.col("rank").alias("pos"), "team"))
        .unionByName(
            leaders.select(
                "match_id", F.lit(3).alias("src"), leader_slot[F.col("leader")].alias("pos"), F.col("row.team").alias("team")
            )
        )
        .unionByName(peak.select("match_id", F.lit(4).alias("src"), F.lit(0).alias("pos"), "team"))
        .filter(F.col("team").isNotNull() & (F.col("team") != ""))
    )
    first_seen = candidates.groupBy("match_id", "team").agg(F.min(F.struct("src", "pos")).alias("first"))
    w = Window.partitionBy("match_id").orderBy("first")
    return first_seen.select(
        "match_id", (F.row_number().over(w) - 1).alias("team_index"), "team"
    )


def _sorted_list(table: DataFrame, name: str, drop: tuple[str, ...] = ("match_id",)) -> DataFrame:
    fields = ["rank"] + [c for c in table.columns if c not in drop and c != "rank"]
    return table.groupBy("match_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def match_summary(
    team_metrics: DataFrame,
    player_metrics: DataFrame,
    intensity: DataFrame,
    lineups: DataFrame,
    team_rows: int | None = None,
) -> DataFrame:
    """One nested row per match with metrics or lineups.

    Columns: `match_id`, `status` (`ok`, or `no_metrics_found` when the match
    has no team, player or interval rows), `totals`, the seven leaders and
    `highest_intensity_interval` as structs, and the ranked lists
    `team_metrics`, `player_metrics_top10`, `intensity_top10` and
    `lineups_top30` (arrays of structs in rank order). Every list is bounded
    by the match's own rows or by its k; `team_rows` also bounds the team
    list, for summaries that pool many matches into one row.
    """
    totals = match_totals(team_metrics).select("match_id", F.struct(F.col("*")).dropFields("match_id").alias("totals"))
    t_lead = team_leaders(team_metrics).groupBy("match_id").pivot("leader", [n for n, _ in TEAM_LEADERS]).agg(F.first("row"))
    p_lead = player_leaders(player_metrics).groupBy("match_id").pivot("leader", [n for n, _ in PLAYER_LEADERS]).agg(F.first("row"))
    peak = peak_interval(intensity).select(
        "match_id", F.struct("team", "minute_interval_start", "minute_interval_end", "events_in_interval").alias("highest_intensity_interval")
    )
    lists = [
        _sorted_list(ranked(team_metrics, _team_order(), team_rows), "team_metrics"),
        _sorted_list(top_players(player_metrics), "player_metrics_top10"),
        _sorted_list(top_intervals(intensity), "intensity_top10"),
        _sorted_list(lineup_sheet(lineups), "lineups_top30"),
    ]
    has_metrics = (
        team_metrics.select("match_id")
        .unionByName(player_metrics.select("match_id"))
        .unionByName(intensity.select("match_id"))
        .distinct()
        .withColumn("has_metrics", F.lit(True))
    )
    matches = has_metrics.select("match_id").unionByName(
        lineups.filter(F.col("match_id").isNotNull()).select("match_id")
    ).distinct()
    out = matches.join(has_metrics, "match_id", "left")
    for part in [totals, t_lead, p_lead, peak, *lists]:
        out = out.join(part, "match_id", "left")
    empty = {c: F.coalesce(F.col(c), F.array()) for c in ["team_metrics", "player_metrics_top10", "intensity_top10", "lineups_top30"]}
    status = F.when(F.col("has_metrics"), F.lit("ok")).otherwise(F.lit("no_metrics_found"))
    return out.select(
        "match_id",
        status.alias("status"),
        "totals",
        *[n for n, _ in TEAM_LEADERS],
        *[n for n, _ in PLAYER_LEADERS],
        "highest_intensity_interval",
        *[v.alias(c) for c, v in empty.items()],
    )


def compact_summary(summary: DataFrame, teams: int = 4, players: int = 6, intervals: int = 5) -> DataFrame:
    """A shorter summary for prompts: id, status, totals, leaders and short lists; no lineups."""
    return summary.select(
        "match_id",
        "status",
        "totals",
        *[n for n, _ in TEAM_LEADERS],
        *[n for n, _ in PLAYER_LEADERS],
        "highest_intensity_interval",
        F.slice("team_metrics", 1, teams).alias("team_metrics"),
        F.slice("player_metrics_top10", 1, players).alias("player_metrics_top10"),
        F.slice("intensity_top10", 1, intervals).alias("intensity_top10"),
    )
