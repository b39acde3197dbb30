"""TF-IDF index and retrieval checked against a brute-force computation in plain Python.

The documents and searches are made up for the test.
"""

import math
import random
import re
from collections import Counter

import pytest

from touchline.operators import tfidf
from touchline.session import checkpoint_root

CHUNKS = [
    ("docs/a.md", "a_1", "A", "El pressing alto genera recuperaciones y xG en el último tercio."),
    ("docs/b.md", "b_1", "B", "Métricas de eventos: xG, OBV y presiones por tramo de intensidad."),
    ("docs/c.md", "c_1", "C", "Métricas de eventos: xG, OBV y presiones por tramo de intensidad."),
    ("docs/d.md", "d_1", "D", "Guía de lectura táctica del informe con datos de Spark y Kafka."),
    ("docs/e.md", "e_1", "E", "a b c"),
]
SEARCHES = [
    (1, "xG OBV presiones", 3),
    (2, "palabra inexistente", 2),
    (3, "pressing ALTO", 10),
    (4, "lectura táctica", 0),
    (5, "x y z", 1),
]


def terms(text):
    tokens = re.findall(r"[^\W]{2,}", text.lower())
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


def brute_force(chunks=CHUNKS, searches=SEARCHES):
    n = len(chunks)
    tfs = {(s, d): Counter(terms(t)) for s, d, _, t in chunks}
    df = Counter(term for c in tfs.values() for term in c)
    idf = {t: math.log((1 + n) / (1 + v)) + 1 for t, v in df.items()}

    def unit(counts):
        raw = {t: c * idf[t] for t, c in counts.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        return {t: v / norm for t, v in raw.items()} if norm else {}

    vectors = {k: unit(c) for k, c in tfs.items()}
    out = {}
    for sid, query, k in searches:
        q = unit(Counter(terms(query)))
        scores = [(round(sum(w * vectors[(s, d)].get(t, 0.0) for t, w in q.items()), 12), d, s) for s, d, _, _ in chunks]
        ranked = sorted(scores, key=lambda x: (-x[0], x[1], x[2]))[: max(k, 0)]
        out[sid] = [(d, round(sc, 9)) for sc, d, s in ranked]
    return out


@pytest.fixture(scope="module")
def index(spark):
    chunks = spark.createDataFrame(CHUNKS, "source string, doc_id string, title string, text string")
    return tfidf.build_index(chunks)


def test_weights_are_unit_vectors(index):
    norms = index.postings.groupBy("source", "doc_id").agg({"weight": "sum"}).count()
    assert norms == len(CHUNKS) - 1  # the chunk "a b c" has no term of two characters
    squares = index.postings.selectExpr("source", "doc_id", "weight * weight AS w2").groupBy("source", "doc_id").sum("w2").collect()
    assert all(abs(r[2] - 1.0) < 1e-12 for r in squares)


def test_retrieval_matches_brute_force(spark, index):
    searches = spark.createDataFrame(SEARCHES, "search_id long, query string, k int")
    got = {}
    for r in tfidf.retrieve(searches, index, key="search_id").orderBy("search_id", "rank").collect():
        got.setdefault(r["search_id"], []).append((r["doc_id"], round(r["score"], 9)))
    expected = {sid: hits for sid, hits in brute_force().items() if hits}
    assert got == expected


def test_identical_chunks_tie_exactly(spark, index):
    searches = spark.createDataFrame([(1, "métricas de eventos", 2)], "search_id long, query string, k int")
    rows = tfidf.retrieve(searches, index, key="search_id").orderBy("rank").collect()
    assert [r["doc_id"] for r in rows] == ["b_1", "c_1"]
    assert rows[0]["score"] == rows[1]["score"]


def test_common_terms_are_looked_up_for_few_chunks(spark):
    random.seed(9)
    common, rare = [f"c{i}" for i in range(8)], [f"r{i}" for i in range(60)]
    chunks = [(f"s{i}", f"d{i:03}", "t", " ".join(random.sample(common, 6) + random.choices(rare, k=random.choice([0, 1, 9])))) for i in range(300)]
    chunks += [(f"copy{i}", *chunks[i][1:]) for i in range(20)]
    searches = [(i, " ".join([*random.choices(rare, k=i % 4), *random.sample(common, 5)]), random.choice([1, 3, 10, 1000])) for i in range(40)]
    built = tfidf.checkpointed(tfidf.build_index(spark.createDataFrame(chunks, "source string, doc_id string, title string, text string")))
    asked = spark.createDataFrame(searches, "search_id long, query string, k int")
    got = {}
    for r in tfidf.retrieve(asked, built, key="search_id").orderBy("search_id", "rank").collect():
        got.setdefault(r["search_id"], []).append((r["doc_id"], r["score"]))
    everything = brute_force(chunks, [(i, query, len(chunks)) for i, query, _ in searches])
    for i, _, k in searches:
        assert [score for _, score in got[i]] == pytest.approx([score for _, score in everything[i][:k]], abs=1e-8)
        assert all(score == pytest.approx(dict(everything[i])[doc], abs=1e-8) for doc, score in got[i])
    few = asked.where("k <= 3")
    vectors = tfidf.query_vectors(few, built.vocabulary, "search_id").join(few.select("search_id", "k"), "search_id")
    scored = tfidf.matching_chunks(vectors, built, "search_id", "k", 3).count()
    assert scored < 0.5 * few.count() * len(chunks)


def joins(frame):
    return re.findall(r"\w+Join\b", frame._jdf.queryExecution().executedPlan().toString())


def test_term_counts_are_never_sent_whole_to_every_task(spark):
    checkpoint_root(spark)
    chunks = spark.createDataFrame(CHUNKS, "source string, doc_id string, title string, text string")
    # Stored chunks look small to Spark, whatever number of terms they hold.
    postings = tfidf.build_index(chunks.checkpoint()).postings
    assert "SortMergeJoin" in joins(postings) and "BroadcastHashJoin" not in joins(postings)


def test_titles_are_never_sent_whole_to_every_task(spark, index):
    checkpoint_root(spark)
    searches = spark.createDataFrame(SEARCHES, "query_id int, query string, k int")
    found = tfidf.retrieve(searches, tfidf.checkpointed(index))
    assert joins(found)[0] == "SortMergeJoin"
