"""Which phrases occur in which texts, and which texts contain which, as equi-joins instead of cross joins.

A phrase occurs in a text when it is a substring with no `a-z`/`0-9`
character right before or after it (both sides normalized). Then the phrase's
first maximal run of `[a-z0-9]` must also be a maximal run of the text. A phrase
without such a run is made of accented letters, which may stand next to others
in the text; its first two, or one if it stands alone, must then occur there. So
candidates come from an equi-join on these short runs, and the exact rule is
checked on the candidates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import contains_phrase

RUN = "[a-z0-9]+"
ACCENTED = "[^a-z0-9 ]"
#: Substrings of this length, or shorter where a text ends, link texts that contain each other.
GRAM = 3


def _runs(text: Column) -> Column:
    """Every run that a phrase of this text can be looked up by; pairs of accented letters may overlap."""
    singles, pairs = F.regexp_extract_all(text, F.lit(ACCENTED), 0), F.regexp_extract_all(text, F.lit(f"(?=({ACCENTED}{{2}}))"), 1)
    return F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(RUN), 0), singles, pairs))


def _lookup_run(phrase: Column) -> Column:
    first = F.regexp_extract(phrase, RUN, 0)
    return F.when(first != "", first).otherwise(F.regexp_extract(phrase, f"{ACCENTED}{{1,2}}", 0))


def phrase_hits(texts: DataFrame, text: str, phrases: DataFrame, phrase: str) -> DataFrame:
    """Rows of `texts` joined with each row of `phrases` whose `phrase` occurs in `text`.

    Empty phrases never match. The result has the columns of both sides.
    """
    runs = texts.select("*", F.explode(_runs(F.col(text))).alias("_run"))
    keyed = phrases.filter(F.length(phrase) > 0).withColumn("_first", _lookup_run(F.col(phrase)))
    candidates = runs.join(keyed, runs["_run"] == keyed["_first"]).drop("_run", "_first")
    return candidates.filter(contains_phrase(F.col(text), F.col(phrase)))


def substring_hits(texts: DataFrame, text: str, parts: DataFrame, part: str) -> DataFrame:
    """Rows of `texts` joined with each row of `parts` whose `part` is a substring of `text`; an empty one is in every text."""

    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(n)))

    keyed = texts.select("*", F.explode(F.array_distinct(F.concat(*map(grams, range(GRAM + 1))))).alias("_gram"))
    found = keyed.join(parts.withColumn("_first", F.substring(part, 1, GRAM)), F.col("_gram") == F.col("_first"))
    return found.drop("_gram", "_first").filter(F.col(text).contains(F.col(part)))
