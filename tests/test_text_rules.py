"""Normalization, phrase matching, chunking, snippets and context packing.

The texts are made up for the test.
"""

import re

from pyspark.sql import functions as F

from touchline.functions.text import contains_phrase, normalize_text
from touchline.operators.context import clean_snippet, pack_contexts
from touchline.operators.documents import chunk_documents, document_titles
from touchline.operators.phrases import phrase_hits


def py_normalize(s):
    s = re.sub(r"[^a-z0-9áéíóúüñç ]+", " ", (s or "").lower())
    return re.sub(r" +", " ", s).strip()


def py_phrase(text, phrase):
    return bool(phrase) and any(
        (i == 0 or not re.match(r"[a-z0-9]", text[i - 1]))
        and (i + len(phrase) == len(text) or not re.match(r"[a-z0-9]", text[i + len(phrase)]))
        for i in range(len(text)) if text.startswith(phrase, i)
    )


TEXTS = ["Real Club Nación 1", "nacion 12 contra real", "REALIDAD del fútbol", "atlético-sur, ávila", "", None, "ñ ñu"]
PHRASES = ["real", "nacion 1", "nacion 12", "sur", "ávila", "ñ", "atlético sur", "fútbol"]


def test_normalize_and_phrase_match_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", normalize_text(F.col("t")).alias("n"))
    rows = df.collect()
    assert all(r["n"] == py_normalize(r["t"]) for r in rows)
    texts = df.select(F.monotonically_increasing_id().alias("tid"), "n")
    phrases = spark.createDataFrame([(p,) for p in PHRASES], "p string")
    got = {(r["n"], r["p"]) for r in phrase_hits(texts, "n", phrases, "p").collect()}
    expected = {(py_normalize(t), p) for t in TEXTS for p in PHRASES if py_phrase(py_normalize(t), p)}
    assert got == expected
    single = spark.createDataFrame([("x nacion 12 y", "nacion 1")], "a string, b string")
    assert single.select(contains_phrase(F.col("a"), F.col("b"))).first()[0] is False


def test_titles_and_chunks(spark):
    text = (
        "#  Guía de pases  \r\n\r\ntipo_documento: guía\nequipo: ninguno\n\n"
        "Nota: breve\n\nEl xG\n\nTres palabras solas\n\n"
        "## Sub\nPrimer párrafo con contenido suficiente para quedarse.\n\n"
        "fuente: archivo\nSegundo párrafo útil con más palabras."
    )
    docs = spark.createDataFrame([("guias/pases.md", "pases", text), ("x/mi_doc.md", "mi_doc", "sin título aquí ni nada más")],
                                 "source string, stem string, text string")
    titles = {r["source"]: r["title"] for r in document_titles(docs).collect()}
    assert titles == {"guias/pases.md": "Guía de pases", "x/mi_doc.md": "Mi Doc"}
    chunks = [(r["doc_id"], r["text"]) for r in chunk_documents(docs).orderBy("source", "doc_id").collect()]
    assert chunks == [
        ("pases_1", "El xG"),
        ("pases_2", "Primer párrafo con contenido suficiente para quedarse."),
        ("pases_3", "Segundo párrafo útil con más palabras."),
        ("mi_doc_1", "sin título aquí ni nada más"),
    ]


def test_clean_snippet(spark):
    text = "# Guía corta\nTipo documento: equipo\nequipo = Sur\n# Un encabezado con muchas palabras de verdad aquí\n  texto   útil \r final"
    got = spark.createDataFrame([(text,)], "t string").select(clean_snippet(F.col("t"))).first()[0]
    assert got == "# Un encabezado con muchas palabras de verdad aquí texto útil final"


def test_pack_budget_cuts_only_with_room(spark):
    def pack(first_len, budget):
        rows = [("m", 1, "a", "s", "x" * first_len), ("m", 2, "b", "s", "y" * 400)]
        prioritized = spark.createDataFrame([(m, p, d, s, 1.0) for m, p, d, s, _ in rows],
                                            "match_id string, position int, doc_id string, source string, score double")
        prioritized = prioritized.withColumn("title", F.col("doc_id"))
        facts = spark.createDataFrame([(s, d, t) for _, _, d, s, t in rows], "source string, doc_id string, text string")
        matches = spark.createDataFrame([("m",)], "match_id string")
        return pack_contexts(prioritized, facts, matches, budget).first()

    header = len("[1] a (s)\n")
    room_121 = pack(1000 - header - 121, 1000 - 0)
    assert room_121["entries"] == 2 and room_121["truncated"] is True and room_121["block"].endswith("...")
    room_120 = pack(1000 - header - 120, 1000)
    assert room_120["entries"] == 1 and room_120["truncated"] is False
