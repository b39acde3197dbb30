"""Event-level derived columns: pitch zone, event value and 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pitch is 120 x 80; thirds are cut at x = 40 and x = 80.
DEFENSIVE_LIMIT = 40
FINAL_THIRD_START = 80

# Fallback event values when neither OBV nor xG is present.
RECOVERY_VALUE = 0.10
INTERCEPTION_VALUE = 0.15
FOUL_COMMITTED_VALUE = -0.05


def pitch_zone(x: Column) -> Column:
    """'defensive_third' below 40, 'middle_third' below 80, 'final_third' otherwise, 'unknown' for null."""
    return (
        F.when(x < DEFENSIVE_LIMIT, F.lit("defensive_third"))
        .when(x < FINAL_THIRD_START, F.lit("middle_third"))
        .when(x.isNotNull(), F.lit("final_third"))
        .otherwise(F.lit("unknown"))
    )


def event_value(obv: Column, xg: Column, event_type: Column) -> Column:
    """First non-null of OBV, xG, a fixed value for recoveries, interceptions and fouls, then 0.0.

    OBV wins even when it is zero or negative; xG is only a fallback.
    """
    return F.coalesce(
        obv.cast("double"),
        xg.cast("double"),
        F.when(event_type == "ball recovery", F.lit(RECOVERY_VALUE)),
        F.when(event_type == "interception", F.lit(INTERCEPTION_VALUE)),
        F.when(event_type == "foul committed", F.lit(FOUL_COMMITTED_VALUE)),
        F.lit(0.0),
    )


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
