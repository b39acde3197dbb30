"""Checks the numbers in commentary against the metrics of its match.

A number is supported if a metric shown to the writer equals it once rounded to
the decimals that the number has. Signs and units are left aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from touchline.functions.numeric import EXACT_TYPE, exact
from touchline.operators import summary

NUMBER = r"[0-9]+(?:[.,][0-9]+)?"
#: Metrics have no more decimals than this, and bounds need one more.
DECIMALS = 12
BOUND_TYPE = f"decimal(30,{DECIMALS + 1})"
#: How much of the ranked lists a writer is shown.
SHOWN_TEAMS, SHOWN_PLAYERS, SHOWN_INTERVALS = 4, 6, 5


def _values(rows: DataFrame, row: str | None = None) -> DataFrame:
    """(match_id, facts): the numeric columns of each row, or of a struct column in it, null as 0."""
    flat = rows.select("match_id", f"{row}.*") if row else rows
    numbers = [f.name for f in flat.schema.fields if isinstance(f.dataType, NumericType) and f.name != "rank"]
    return flat.select("match_id", F.array(*(F.abs(F.coalesce(exact(F.col(c)), F.lit(0).cast(EXACT_TYPE))) for c in numbers)).alias("facts"))


def match_facts(teams: DataFrame, players: DataFrame, intervals: DataFrame) -> DataFrame:
    """(match_id, facts): the distinct numbers in a match's totals, leaders and shown ranks. The busiest interval is the first of its list."""
    parts = [
        _values(summary.match_totals(teams)),
        _values(summary.team_leaders(teams), "row"),
        _values(summary.team_ranking(teams).where(F.col("rank") <= SHOWN_TEAMS)),
        _values(summary.player_leaders(players), "row"),
        _values(summary.top_players(players, SHOWN_PLAYERS)),
        _values(summary.top_intervals(intervals, SHOWN_INTERVALS)),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("match_id").agg(F.array_distinct(F.flatten(F.collect_list("facts"))).alias("facts"))


def equals_rounded(facts: Column, number: Column) -> Column:
    """Whether a fact, rounded half away from zero to the decimals of a number's text, equals it."""
    fraction = F.regexp_extract(number, "[.,]([0-9]+)$", 1)
    digits = F.least(F.length(fraction), F.lit(DECIMALS))
    # No metric has digits behind the last decimal kept, so only zeros may stand there.
    fits = ~F.regexp_like(fraction, F.lit(f"^[0-9]{{{DECIMALS}}}[0-9]*[1-9]"))
    value = F.regexp_replace(number, ",", ".").try_cast(BOUND_TYPE)
    half = F.concat(F.lit("0."), F.repeat(F.lit("0"), digits), F.lit("5")).cast(BOUND_TYPE)
    return fits & F.coalesce(F.exists(facts, lambda fact: (fact >= value - half) & (fact < value + half)), F.lit(False))


def check_numbers(replies: DataFrame, facts: DataFrame) -> DataFrame:
    """`reply_id, match_id, number, supported` for each distinct number of a reply, as written."""
    found = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(NUMBER), F.lit(0)))).alias("number")
    numbers = replies.select("reply_id", "match_id", found)
    return numbers.join(facts, "match_id", "left").select("reply_id", "match_id", "number", equals_rounded(F.col("facts"), F.col("number")).alias("supported"))
