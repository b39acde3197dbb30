"""Near duplicates, vector search, web archives and page text against plain versions on small made-up rows."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import html_extraction, near_duplicates, vector_search, web_archive


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(spark, monkeypatch):
    random.seed(4)
    def word():
        return "".join(random.choices("abcdefgh", k=4))

    source = [None, "", " ", "two words", "TWO words", "two words more"]
    for _ in range(6):
        base = [word() for _ in range(120)]
        for _ in range(12):
            copy = list(base)
            for at in random.sample(range(120), random.randint(0, 5)):
                copy[at] = word()
            source.append(" ".join(copy))
    random.shuffle(source)
    sets = [shingles(t) for t in source]
    group = list(range(len(source)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(source)), "doc_id long, text string")
    for size in (512, 4):  # whole clusters, and clusters split into many blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", size)
        rows = near_duplicates.near_duplicate_groups(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_nearest_equal_brute_force(spark):
    random = np.random.default_rng(2)
    points = random.normal(size=(400, 24)).astype("f4").tolist()
    points[7] = points[3]
    rows = [*enumerate(points), (900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.nearest_neighbours(table, table.where(F.col("vec_id") % 100 == 0), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    space = np.array(points, dtype="f4").astype(float)
    for i in range(0, 400, 100):
        far = np.sqrt(((space - space[i]) ** 2).sum(axis=1))
        assert found[i] == [j for j in np.lexsort((np.arange(400), far)).tolist() if j != i][:5]
    assert set(found) == {0, 100, 200, 300}
    assert vector_search.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/x", "é€" * 300), (2, None, None), (3, "http://a/y z", ""), (4, "http://a/x", "é€" * 300), (5, "u", "\r\n\r\nWARC/1.1\r\n" * 9)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(table, f"{tmp_path}/a", segment_bytes=101)
    rows = {r.record_id: r for r in web_archive.read_archive(spark, f"{tmp_path}/a").collect()}
    assert {k: r.record_type for k, r in rows.items()} == {f"<urn:page:{i}>": "revisit" if i in (3, 4) else "response" for i in range(1, 6)}
    assert rows["<urn:page:4>"].refers_to == "<urn:page:1>" and rows["<urn:page:3>"].refers_to == "<urn:page:2>"
    assert all(bytes(rows[f"<urn:page:{i}>"].payload) == (html or "").encode() for i, _, html in pages if i in (1, 2, 5))


def test_broken_transfer_framing_has_no_payload():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert web_archive.http_payload(head + b"3;x=1\r\nabc\r\n2\r\nde\r\n0\r\n\r\n") == b"abcde"
    assert web_archive.http_payload(head + b"3\r\nabc\r\n9\r\nde") is None


def test_page_text_leaves_out_furniture(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div><article><h1>Title {0}</h1>"
        "<p>First &amp;  <b>bold</b>\n text {0}<p>Second</p></article><div class=comments><p>Nice</p></div><p>All rights reserved</p><footer>F</footer></body></html>"
    )
    rows = [(i, "http://h/" + str(i), page.format(i)) for i in range(8)] + [(90, None, None), (91, "x", "")]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\n\nFirst & bold text 3\n\nSecond"
    assert found[90] == found[91] == ""


def test_tokens_of_a_page_are_much_smaller_than_its_text():
    texts = [f"Sentence {i} " + "of some words " * 13 for i in range(50)]
    found = html_extraction.page_tokens("".join(f"<p>{text}</p>" for text in texts))
    assert len(found) == 52 and sum(map(len, found)) < 0.1 * sum(map(len, texts))


def page_texts(spark, pages):
    rows = [(i, f"http://h/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_article_text_stays_if_it_repeats_on_a_host(spark):
    page = "<html><body><nav>Menu</nav><article><h1>{0}</h1><h2>Summary</h2><p>{1}</p></article><p>Imprint</p></body></html>"
    pages = [page.format("One title", "Same text")] * 6 + [page.format(f"Title {i}", f"Text {i}") for i in range(6)]
    found = page_texts(spark, pages)
    assert found[0] == "One title\n\nSummary\n\nSame text" and found[8] == "Title 2\n\nSummary\n\nText 2"


def test_names_count_only_beside_and_inside_the_article(spark):
    page = (
        "<html><body class='no-sidebar'><div class='content with-sidebar'><h1>Title {0}</h1><p>{1}</p><div class='share'>Post {0}</div></div>"
        "<div class='teasers'>Read {0} next</div></body></html>"
    )
    texts = [" ".join(f"word{i * k}" for k in range(60)) for i in range(1, 8)]
    assert page_texts(spark, [page.format(i, t) for i, t in enumerate(texts)]) == [f"Title {i}\n\n{t}" for i, t in enumerate(texts)]


def test_an_article_keeps_its_own_header(spark):
    long_notice = "We keep data about your visit. " * 10
    page = (
        "<html><body><header><h1>Site</h1></header><div class=info><p>" + long_notice + "</p></div><article class=post><header class='entry-header'>"
        "<h1 class='page-header'>Title {0}</h1><nav>Next</nav></header><a title=don't>Text</a> {0}<div class='share header'>Post {0}</div></article></body></html>"
    )
    texts = [" ".join(f"word{i * k}" for k in range(1, 90)) for i in range(1, 9)]
    pages = [page.format(i).replace("Text", text) for i, text in enumerate(texts)]
    assert page_texts(spark, pages) == [f"Title {i}\n\n{text} {i}" for i, text in enumerate(texts)]
    assert page_texts(spark, pages[:1])[0].endswith(f"Title 0\n\n{texts[0]} 0")


def test_broken_markup_is_read_once():
    start = time.monotonic()
    for part in ("<a ", "<!", "<a x=\"", "<a x='\" ", "<a = = ", "<script ", "</", "< a"):
        html_extraction.main_text("<p>kept</p>" + part * 300_000, frozenset(), None)
    assert time.monotonic() - start < 20
