"""The corpus jobs over a folder of tables, as plain Python computes their results. All texts are made up for the test."""

import hashlib
import random

import pytest

import corpus_pipeline
from touchline.llm import queries


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    random.seed(11)
    pool = ["".join(random.choices("abcdehinorst", k=random.randint(3, 8))) for _ in range(3000)]
    texts = [" ".join(random.choices(pool, k=random.randint(60, 300))) for _ in range(120)]
    texts[50] = texts[3]
    texts[60] = texts[4] + " " + pool[0]
    texts[70] = texts[70] + " " + " ".join(texts[5].split()[:55])
    for i in range(0, 120, 6):
        texts[i] += " grobnik you are a grobnik"
    rows = [(10 + 3 * i, t, "en", "web", len(t)) for i, t in enumerate(texts)] + [(1, None, "en", None, 0), (2, " é👍 x ", None, "web", 6), (5, "", "en", "web", 0)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(10 + 3 * i, 1, int(i % 6 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}


def test_edited_texts_and_their_likeness(spark, tables):
    folder, texts = tables
    order = sorted(texts, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]], strict=True))
    rows = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    assert set(rows) == set(texts)
    for i, text in texts.items():
        third = len(text) // 3
        edited = text[: len(text) - third] + texts[following[i]][:third]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = rows[i].fingerprint, rows[following[i]].fingerprint
        assert rows[i].near_next == sum(a[k : k + 4] == b[k : k + 4] for k in range(0, 128, 4)) / 32
    assert rows[1].fingerprint == rows[5].fingerprint and rows[160].fingerprint == rows[19].fingerprint


def test_pipeline_drops_toxic_and_repeated_text_only(spark, tables):
    folder, texts = tables
    pieces = corpus_pipeline.run(spark, folder).collect()
    toxic = {10 + 3 * i for i in range(0, 120, 6)}
    gone = toxic | {160}  # a copy of 19
    kept = {r.doc_id for r in pieces}
    assert not kept & gone and len(set(texts) - gone - kept) <= 1  # 190 is a copy of 22 but for its last word
    held = {}
    for r in pieces:
        held[r.sequence_id, r.sequence_length] = held.get((r.sequence_id, r.sequence_length), 0) + r.length
    assert all(used == size for (_, size), used in held.items())
