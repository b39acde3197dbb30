"""Keyword routing of metric questions to the matching part of a match summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Routing rules in priority order: substrings of the lower-cased question and the answer they select.
QUESTION_RULES = [
    (("recuper", "recovery"), "top_team_by_recoveries"),
    (("particip", "intervino"), "top_player_by_participation"),
    (("contrib", "obv", "destacado"), "top_player_by_contribution"),
    (("xg", "expected"), "top_team_by_xg"),
    (("pase", "pass"), "top_team_by_pass_success"),
    (("intens", "tramo", "interval"), "highest_intensity_interval"),
    (("tiro", "shot"), "total_shots"),
    (("falta", "foul"), "total_fouls_committed"),
    (("gol", "goal"), "total_goals"),
    (("alineacion", "lineup", "starting"), "lineups"),
]
FALLBACK_ANSWER = "full_match_summary"


def route_question(question: Column) -> Column:
    """The answer type of a question: the first rule with a keyword in it, else the full summary."""
    q = F.lower(F.coalesce(question, F.lit("")))
    routed = None
    for keywords, answer in QUESTION_RULES:
        cond = None
        for k in keywords:
            cond = q.contains(k) if cond is None else (cond | q.contains(k))
        routed = F.when(cond, F.lit(answer)) if routed is None else routed.when(cond, F.lit(answer))
    return routed.otherwise(F.lit(FALLBACK_ANSWER))


def _payload(answer_type: Column) -> Column:
    totals = F.col("totals")
    shots = F.struct(
        F.coalesce(totals["shots"], F.lit(0)).alias("shots"),
        F.coalesce(totals["xg_total"], F.lit(0.0)).alias("xg_total"),
    )
    cases = {
        "top_team_by_recoveries": F.struct(F.col("top_team_by_recoveries").alias("data")),
        "top_player_by_participation": F.struct(F.col("top_player_by_participation").alias("data")),
        "top_player_by_contribution": F.struct(F.col("top_player_by_contribution").alias("data")),
        "top_team_by_xg": F.struct(F.col("top_team_by_xg").alias("data"), totals.alias("totals")),
        "top_team_by_pass_success": F.struct(F.col("top_team_by_pass_success").alias("data"), totals.alias("totals")),
        "highest_intensity_interval": F.struct(F.col("highest_intensity_interval").alias("data")),
        "total_shots": F.struct(shots.alias("data")),
        "total_fouls_committed": F.struct(
            F.struct(F.coalesce(totals["fouls_committed"], F.lit(0)).alias("fouls_committed")).alias("data")
        ),
        "total_goals": F.struct(F.struct(F.coalesce(totals["goals"], F.lit(0)).alias("goals")).alias("data")),
        "lineups": F.struct(F.col("lineups_top30").alias("data")),
    }
    json = None
    for name, payload in cases.items():
        value = F.to_json(payload)
        json = F.when(answer_type == name, value) if json is None else json.when(answer_type == name, value)
    return json.otherwise(F.to_json(F.struct(F.col("summary").alias("data"))))


def answer_questions(questions: DataFrame, summary: DataFrame, pooled: DataFrame | None = None) -> DataFrame:
    """One answer per question: `question_id, match_id, status, answer_type, answer`.

    The question's match id is compared exactly; a null id is answered from
    `pooled` (a one-row summary over all matches) when it is given. When the
    scope has no team, player or interval metrics the status is
    `no_metrics_found`, the answer type is null and the answer is the bare
    summary.
    """
    summary_cols = [c for c in summary.columns if c != "match_id"]
    packed = summary.select(
        F.col("match_id").alias("scope_id"),
        F.struct(F.col("match_id"), *[F.col(c) for c in summary_cols]).alias("summary"),
        *summary_cols,
    )
    per_match = questions.join(packed, questions["match_id"] == packed["scope_id"], "left").drop("scope_id")
    if pooled is not None:
        pooled_packed = pooled.select(
            F.struct(F.lit(None).cast("string").alias("match_id"), *[F.col(c) for c in summary_cols]).alias("summary"),
            *summary_cols,
        )
        answered = per_match.filter(F.col("match_id").isNotNull()).unionByName(
            questions.filter(F.col("match_id").isNull()).join(F.broadcast(pooled_packed), F.lit(True), "left")
        )
    else:
        answered = per_match
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    status = F.when(ok, F.lit("ok")).otherwise(F.lit("no_metrics_found"))
    answer_type = F.when(ok, route_question(F.col("question")))
    bare = F.when(F.col("summary").isNull(), F.to_json(F.struct("match_id", "status"))).otherwise(
        F.to_json(F.col("summary"))
    )
    parts = [c for c in summary_cols if c != "status"]
    out = answered.select(
        "question_id", "match_id", status.alias("status"), answer_type.alias("answer_type"), "summary", *parts
    )
    return out.select(
        "question_id",
        "match_id",
        "status",
        "answer_type",
        F.when(F.col("answer_type").isNull(), bare).otherwise(_payload(F.col("answer_type"))).alias("answer"),
    )
