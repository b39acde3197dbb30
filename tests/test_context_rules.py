"""Rules for choosing and naming context, each on small made-up rows."""

import random

from touchline.functions.text import contains_phrase
from touchline.operators.context import best_snippet_per_title, fill_snippets
from touchline.operators.phrases import phrase_hits, substring_hits
from pyspark.sql import functions as F


def words(seed, count, letters):
    random.seed(seed)
    return [(" ".join("".join(random.choices(letters, k=random.randint(1, 3))) for _ in range(random.randint(1, 4))),) for _ in range(count)]


def test_joins_by_short_runs_equal_cross_joins(spark):
    texts = spark.createDataFrame([*words(1, 150, "ab1éñ"), ("",), ("málaga",), ("ñéñú ab",)], "text string").distinct()
    phrases = spark.createDataFrame([*words(2, 150, "ab1éñ"), ("",), ("é",), ("éñ",), ("ñ é",), ("á",)], "phrase string").distinct()
    both = texts.crossJoin(phrases)
    for found, rule in (
        (phrase_hits(texts, "text", phrases, "phrase"), contains_phrase(F.col("text"), F.col("phrase"))),
        (substring_hits(texts, "text", phrases, "phrase"), F.col("text").contains(F.col("phrase"))),
    ):
        expected = sorted(map(tuple, both.where(rule).collect()))
        assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_snippets_are_never_sent_whole_to_every_task(spark):
    hits = spark.createDataFrame([("m", 1, "s", "a", "Guía"), ("m", 2, "s", "b", "guía")], "match_id string, position int, source string, doc_id string, title string")
    snippets = spark.createDataFrame([("s", "a", "short"), ("s", "b", "longer text"), ("s", "c", "of no match")], "source string, doc_id string, snippet string")
    best = best_snippet_per_title(hits, snippets.coalesce(1))
    assert "BroadcastHashJoin" not in best._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in best.collect()] == [("m", 1, "Guía", "longer text")]


def test_missing_snippets_come_from_the_catalog(spark):
    contexts = [("m", 1, "Guía xG", "own text"), ("m", 2, "Guía: xG", " "), ("m", 3, "La guía xG larga", None), ("m", 4, "guí", None), ("m", 5, "Other", ""), ("m", 6, "!", None)]
    fallbacks = [(1, "", "never"), (2, "guía xg larga y más", "longer"), (3, "guía", "shorter"), (4, "guía xg", "exact")]
    rows = fill_snippets(
        spark.createDataFrame(contexts, "match_id string, group_order int, title string, snippet string"),
        spark.createDataFrame(fallbacks, "ordinal long, key string, text string"),
        "default",
    )
    assert {r.group_order: (r.text, r.source_kind, r.fallback_ordinal) for r in rows.collect()} == {
        1: ("own text", "snippet", None), 2: ("exact", "exact", 4), 3: ("shorter", "partial", 3), 4: ("longer", "partial", 2),
        5: ("default", "default", None), 6: ("never", "exact", 1),
    }
