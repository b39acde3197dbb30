"""Which profile may be meant by a name that has none, found by small differences in spelling.

Two names at most k edits apart become equal when some k characters at most are
deleted from each. So every name is stored under all its shortened forms, an
equi-join finds the candidates, and the exact distance decides. Names of
players are only compared within the same club.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def plain_name(name: str | None) -> str | None:
    """The name without accents, in lower case, with single spaces."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


def shortened_forms(name: Column, deletions: int) -> Column:
    """The text and all that is left of it after deleting so many characters at most."""
    forms = F.array(name)

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    for _ in range(deletions):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, without_one))))
    return forms


def _comparable(names: DataFrame) -> DataFrame:
    """Adds `club` and `name`, the plain forms to compare: equal clubs and near names match. A club's own name has no club."""
    plain_names = F.udf(plain_name, "string", useArrow=True)
    names = names.withColumns({"plain_team": plain_names("team"), "plain_player": plain_names("player")})
    player = F.col("kind") == "player"
    return names.withColumns({"club": F.when(player, F.col("plain_team")).otherwise(""), "name": F.when(player, F.col("plain_player")).otherwise(F.col("plain_team"))})


def link_names(unknown: DataFrame, teams: DataFrame, players: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The nearest profiles of each unknown (kind, team, player), all of them if equally near; none further than `max_distance`."""
    profiles = teams.select(F.lit("team").alias("kind"), "team", F.lit(None).cast("string").alias("player")).unionByName(
        players.where("player is not null and team is not null").select(F.lit("player").alias("kind"), "team", "player")
    )
    form = F.explode(shortened_forms(F.col("name"), max_distance)).alias("form")
    asked = _comparable(unknown.select("kind", "team", "player")).select("kind", "team", "player", "club", "name", form)
    known = _comparable(profiles.distinct()).select(
        "kind", "club", F.col("team").alias("profile_team"), F.col("player").alias("profile_player"), F.col("name").alias("profile_name"), form
    )
    pairs = asked.join(known, ["kind", "club", "form"]).select(
        "kind", "team", "player", "profile_team", "profile_player", F.levenshtein("name", "profile_name").alias("distance")
    )
    near = pairs.where(F.col("distance") <= max_distance).groupBy("kind", "team", "player", "distance").agg(
        F.collect_set(F.struct("profile_team", "profile_player")).alias("profiles")
    )
    nearest = near.groupBy("kind", "team", "player").agg(F.min_by("profiles", "distance").alias("profiles"), F.min("distance").alias("distance"))
    return nearest.select("kind", "team", "player", F.inline("profiles"), "distance")
