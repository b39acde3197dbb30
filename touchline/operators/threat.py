"""Goal threat by pitch zone, learned from the events themselves.

From each zone the ball is shot, moved on to another zone, or lost. A shot is
worth its xG, a carry or a successful pass the threat of the zone it ends in,
and anything else nothing. The threat of a zone is the mean worth of the actions
that start there, which makes one equation per zone over all zones.

Events are counted by start and end zone in Spark. That table has 96 times 97
rows at most, however many matches there are, and the driver solves it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Zone = TypeVar("Zone", bound=Hashable)

ZONE_SIZE = 10
ZONES_X, ZONES_Y = 12, 8
ZONES_DDL = "zone_x int, zone_y int, actions bigint, threat double"
#: Smaller gains, losses included, count as none.
LEAST_GAIN = 0.000001


def zone(x: Column, y: Column) -> Column:
    """The 10 by 10 zone of a point as (zone_x, zone_y), null without both coordinates; points off the pitch go to its edge."""

    def part(c: Column, zones: int) -> Column:
        return F.least(F.greatest(F.floor(c / ZONE_SIZE), F.lit(0)), F.lit(zones - 1)).cast("int")

    return F.when(x.isNotNull() & y.isNotNull(), F.struct(part(x, ZONES_X).alias("zone_x"), part(y, ZONES_Y).alias("zone_y")))


def _moves_ball() -> Column:
    return (F.col("event_type") == "carry") | (F.col("is_successful_pass") == 1)


def zone_flows(events: DataFrame) -> DataFrame:
    """(start, end, actions, xg): passes, carries and shots by the zones they link; `end` is null where the ball goes no further."""
    actions = events.where(F.col("event_type").isin("pass", "carry", "shot")).select(
        zone(F.col("x"), F.col("y")).alias("start"),
        F.when(_moves_ball(), zone(F.col("end_x"), F.col("end_y"))).alias("end"),
        F.when(F.col("event_type") == "shot", F.coalesce("shot_xg", F.lit(0.0))).otherwise(0.0).alias("xg"),
    )
    return actions.where("start is not null").groupBy("start", "end").agg(F.count("*").alias("actions"), F.sum("xg").alias("xg"))


def solve_threat(flows: Iterable[tuple[Zone, Zone | None, int, float]]) -> dict[Zone, tuple[int, float]]:
    """(actions, threat) of each start zone, from (start, end, actions, xg).

    Zones are eliminated one by one. Every step adds and divides non-negative
    numbers only, so nothing cancels out and the result is exact to a few last
    digits, even where a shot is one action in a billion. Zones from which no
    shot can follow, such as two that only feed each other, get 0: the smallest
    of the solutions that they allow.
    """
    moves: dict[Zone, dict[Zone, float]] = defaultdict(lambda: defaultdict(float))
    ended, worth = defaultdict(float), defaultdict(float)
    actions: dict[Zone, int] = defaultdict(int)
    flows = list(flows)
    starts = {start for start, _, _, _ in flows}
    for start, end, n, xg in flows:
        actions[start] += n
        worth[start] += xg
        if end in starts:
            moves[start][end] += n
        else:
            ended[start] += n
    order = sorted(starts)
    total = {}
    for i, gone in enumerate(order):
        later = order[i + 1 :]
        total[gone] = ended[gone] + sum(moves[gone][z] for z in later)
        for z in later:
            if share := moves[z].pop(gone, 0.0):
                if not total[gone]:
                    ended[z] += share
                    continue
                share /= total[gone]
                ended[z] += share * ended[gone]
                worth[z] += share * worth[gone]
                for end in later:
                    moves[z][end] += share * moves[gone][end]
    threat: dict[Zone, float] = {}
    for i in range(len(order) - 1, -1, -1):
        z = order[i]
        gained = worth[z] + sum(moves[z][end] * threat[end] for end in order[i + 1 :])
        threat[z] = gained / total[z] if total[z] else 0.0
    return {z: (actions[z], threat[z]) for z in order}


def zone_threat(events: DataFrame) -> DataFrame:
    """`zone_x, zone_y, actions, threat` of every zone in which an action starts."""
    flows = [(tuple(r.start), r.end and tuple(r.end), r.actions, r.xg) for r in zone_flows(events).collect()]
    rows = [(*z, n, value) for z, (n, value) in solve_threat(flows).items()]
    return events.sparkSession.createDataFrame(rows, ZONES_DDL)


def threat_gained(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Per match, team and player: carries and successful passes, and the threat that they add.

    A move gains the threat of its end zone less that of its start zone, and
    nothing where that is a loss. Zones without a row have no threat. `zones`
    has one row per pitch zone at most, so every task can hold it.
    """
    moves = events.where(_moves_ball() & F.col("player").isNotNull()).select(
        "match_id", "team", "player", zone(F.col("x"), F.col("y")).alias("start"), zone(F.col("end_x"), F.col("end_y")).alias("end")
    )
    known = zones.select(F.struct("zone_x", "zone_y").alias("zone"), "threat")
    for side in ("start", "end"):
        at = known.select(F.col("zone").alias(side), F.col("threat").alias(f"{side}_threat"))
        moves = moves.where(F.col(side).isNotNull()).join(F.broadcast(at), side, "left")
    gain = F.coalesce("end_threat", F.lit(0.0)) - F.coalesce("start_threat", F.lit(0.0))
    return moves.groupBy("match_id", "team", "player").agg(
        F.count("*").alias("moves"), F.sum(F.when(gain >= LEAST_GAIN, gain).otherwise(0.0)).alias("threat_gained")
    )
