"""Club ratings from the xG of matches, adjusted for the opponents met.

A team is expected to reach `mean + attack - defence of its opponent`. The
ratings minimise the squared errors over all matches, plus a penalty that
draws clubs with few matches towards the average.

Matches are summed by pair of clubs in Spark. That table grows with the clubs,
not with the matches, and the driver solves one equation for each rating.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import EXACT_TYPE, exact

RATINGS_DDL = "team string, matches bigint, attack double, defence double"


def club_pairs(events: DataFrame) -> DataFrame:
    """(team, rival, matches, xg): what each team reached against each rival, over matches with an id and exactly two teams."""
    xg = F.sum(F.coalesce(exact(F.col("shot_xg")), F.lit(0).cast(EXACT_TYPE))).alias("xg")
    sides = events.where("match_id != ''").groupBy("match_id", "team").agg(xg)
    side = F.struct("team", "xg")
    matches = sides.groupBy("match_id").agg(F.min(side).alias("a"), F.max(side).alias("b"), F.count("*").alias("teams")).where("teams = 2")
    views = [F.struct(F.col(own)["team"].alias("team"), F.col(rival)["team"].alias("rival"), F.col(own)["xg"].alias("xg")) for own, rival in ("ab", "ba")]
    return matches.select(F.inline(F.array(*views))).groupBy("team", "rival").agg(F.count("*").alias("matches"), F.sum("xg").cast("double").alias("xg"))


def solve_strength(pairs: Sequence[tuple[str, str, int, float]], weight: float = 1.0) -> list[tuple[str, int, float, float]]:
    """(team, matches, attack, defence) from (team, rival, matches, xg); a weight above 0 makes the solution unique."""
    if weight <= 0:
        raise ValueError("weight must be above 0")
    teams = sorted({team for team, *_ in pairs})
    if not teams:
        return []
    n = len(teams)
    at = {team: i for i, team in enumerate(teams)}
    # Unknowns: attack of each team, then defence of each team, then the mean.
    left, right = np.diag([weight] * 2 * n + [0.0]), np.zeros(2 * n + 1)
    played = np.zeros(n, dtype=int)
    for team, rival, matches, xg in pairs:
        terms = ((at[team], 1), (n + at[rival], -1), (2 * n, 1))
        played[at[team]] += matches
        for i, sign in terms:
            right[i] += sign * xg
            for j, other in terms:
                left[i, j] += sign * other * matches
    found = np.linalg.solve(left, right)
    mean = found[-1]
    return [(team, int(played[i]), float(mean + found[i]), float(mean - found[n + i])) for team, i in at.items()]


def club_strength(events: DataFrame, weight: float = 1.0) -> DataFrame:
    """`team, matches, attack, defence`: the xG a club would reach against an average one, and concede to it."""
    pairs = [tuple(r) for r in club_pairs(events).collect()]
    return events.sparkSession.createDataFrame(solve_strength(pairs, weight), RATINGS_DDL)
