"""Piece encoding, fill-in-middle and importance resampling against plain computations on small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import fill_in_middle, gram_table, importance, piece_bpe
from touchline.llm.boundaries import Bitmap, BoundarySet, Positions, Runs

DOCS = "doc_id long, text string, n string, ids string"
ODD_TEXTS = [None, "", " ", "  a  b ", "\n\t x", "▁▁x", "<s></s><0x41>", "é ﬁ ①", "a\x00b", "日本👍🏽" * 30, " " * 37 + "y", "z" * 3000, "a　b\xa0c", "<P>x", "w<", ">w"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, source):
    return spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(source)], DOCS)


def random_texts(count, letters, longest, seed):
    random.seed(seed)
    return ["".join(random.choices(letters, k=random.randint(0, longest))) for _ in range(count)]


def test_pieces_equal_the_library(spark):
    source = ODD_TEXTS + random_texts(500, "   abehinorst\n▁é日<>🏽", 90, 1)
    library = piece_bpe.PieceModel(piece_bpe.tokenizer_file(piece_bpe.VOCABULARY)).library
    rows = piece_bpe.encode_documents(documents(spark, source), check=True).collect()
    assert len(rows) == len(source)
    for r in rows:
        ids = library.encode(source[r.doc_id] or "")
        assert (r.ids, r.decoded, r.agrees) == (ids, library.decode(ids), True)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert piece_bpe.encode_documents(none).count() == fill_in_middle.fill_in_middle(none).count() == 0
    assert importance.resample(none, none).count() == 0


@pytest.mark.parametrize(
    ("offsets", "kinds"),
    [
        (np.arange(70_000), [Runs, Runs]),
        (np.arange(0, 140_000, 3), [Bitmap, Bitmap, Positions]),
        (np.array([0, 5, 65_535, 65_536, 400_000]), [Positions, Positions, Positions]),
        (np.array([0]), [Positions]),
    ],
)
def test_boundary_set_selects_every_offset(offsets, kinds):
    found = BoundarySet(offsets)
    assert [type(c) for c in found.containers] == kinds and len(found) == len(offsets)
    assert [found.select(k) for k in range(0, len(offsets), 7)] == offsets[::7].tolist()


def test_middle_goes_last_and_comes_back(spark):
    source = ODD_TEXTS + random_texts(600, "ab é日👍<>PSM\n", 40, 2) + ["é👍a" * 50_000]
    made = fill_in_middle.fill_in_middle(documents(spark, source))
    rows = made.withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(source) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = source[r.doc_id] or ""
        n = len(text)
        h = [int(sha(f"1:{r.doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        expected = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        if h[3] % 100 < 20:
            expected = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        assert (r.n, r.restored, r.form, r.prefix_chars, r.middle_chars, r.output) == (n, text, *expected)


def plain_sample(source, target, longest, buckets, percent, min_words):
    def grams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def bucket(gram):
        return crc32(gram.encode()) % buckets

    s, t = (Counter(bucket(g) for text in side for g in grams(text)[1]) for side in (source, target))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    rows = {}
    for i, text in enumerate(source):
        n, found = grams(text)
        weight = sum(gain[bucket(g)] for g in found) // len(found) if found else 0
        u = (int(sha(f"2024:{i}")[:8], 16) + 0.5) / 4294967296
        rows[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    order = sorted((i for i in rows if rows[i][0] >= min_words), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(order[: len(order) * percent // 100], 1):
        rows[i][4] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_computation(spark, longest):
    source = ODD_TEXTS + random_texts(300, "   abcABC1é日.\n", 200, 3) * 2
    target = [None, "", *random_texts(30, "   abcé", 300, 4)]
    found = importance.resample(documents(spark, source), documents(spark, target), buckets=50, longest=longest, percent=30, min_words=5)
    rows = {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()}
    assert rows == plain_sample(source, target, longest, 50, 30, 5)


def test_equal_hashes_need_equal_bytes(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(gram_table, "xxh64_intdigest", lambda gram: len(gram) % 3)
    monkeypatch.setattr(gram_table, "BLOCK", 1 << 10)
    texts = random_texts(40, "abcdefgh  ", 60, 5)
    grams = gram_table.text_grams(pa.array([*texts, "long" * 9 + "x", "long" * 9 + "y"]))
    table = gram_table.GramTable(7)
    for block, slots in table.intern(grams):
        words = [grams.data[a:b] for a, b in zip(grams.starts[block], grams.stops[block], strict=True)]
        assert len(set(zip(words, slots.tolist(), strict=True))) == len(set(words)) == len(set(slots.tolist()))
        counts = Counter(words)
        assert all(table.count[s] == counts[w] and table.bucket[s] == crc32(w) % 7 for w, s in zip(words, slots, strict=True))
