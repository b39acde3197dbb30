"""Main text of web pages by template deduction over the pages of a host.

Tags (with class and id) and text blocks are tokens. Tokens with the same
occurrence vector, that is the same number of occurrences on every page of a
host, form an equivalence class. Classes of two or more tokens that occur on
most of the host's pages are valid and make up its template; copies of a page
count once. Template elements that stand once on a page and hold most of the
host's text lie inside one another. The innermost is the slot of the article,
unless an article or main element is among them.

All text in that slot stays, also if it repeats on other pages, but for
furniture inside: menus, footers, sidebars, notices, adverts, forms and
comments. An article's own header and headings belong to it, unless their text
is part of the template. Beside the slot, furniture, template text and the other slots go.
Elements that contain the slot are never furniture, whatever their names.

Occurrence vectors are never held: a commutative hash over (page, count)
stands for them, so a host with any number of pages is a partial aggregation.

Null and empty pages have an empty text. A host of fewer than MIN_PAGES
pages has no template text. Page ids are unique and not null. Only the
named columns are read, so others can't clash.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterator
from hashlib import sha256
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import stage_table

MIN_PAGES = 5
TEMPLATE_SHARE = 0.5
#: Of a host's text outside of menus and the like, what the article's slot holds at least.
ARTICLE_SHARE = 0.5
#: Longer text blocks are only template text on pages whose article is known.
TEXT_TOKEN_CHARS = 200

#: Comments, scripts and the like with their contents, and single tags. Quotes only count behind an equals sign, and what is
#: never closed goes on to the end of the page, as in browsers; so each character is read once.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Closed by the start of another one of these.
LEAF = frozenset("p li dt dd tr td th option".split())
#: Elements that can hold an article.
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
CHROME_TAGS = frozenset("nav header footer aside form button dialog menu".split())
HEADER_NAMES = re.compile(r"(?i)(?<![^\s_-])(header|masthead)(?![^\s_-])")
CHROME_NAMES = re.compile(
    r"(?i)(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)($|[\s_-])"
)

#: A token is (kind, name, text): kind is start, end or text.
Token = tuple[str, str, str]


def tokens(html: str) -> Iterator[Token]:
    """Block tags with their class, id and role, and the text between tags."""
    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            yield "text", "", html[at : m.start()]
        at = m.end()
        if m[3]:
            tag = m[3].lower()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])) if m[4] and not m[2] else ""
            yield ("end" if m[2] else "start"), tag, names
    if at < len(html):
        yield "text", "", html[at:]


def clean(parts: list[str]) -> str:
    """Text with character references decoded and white space as single blanks."""
    return " ".join(unescape("".join(parts)).split())


def blocks(html: str) -> Iterator[tuple[tuple[tuple[str, str], ...], str]]:
    """(open block elements, text) for each block of text in page order."""
    open_tags: list[tuple[str, str]] = []
    parts: list[str] = []
    for kind, tag, text in tokens(html):
        if kind == "text":
            parts.append(text)
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            if found := clean(parts):
                yield tuple(open_tags), found
            parts = []
            if kind == "end":
                at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
                if at is not None:
                    del open_tags[at:]
            elif tag not in VOID:
                if tag in LEAF and open_tags and open_tags[-1][0] == tag:
                    open_tags.pop()
                open_tags.append((tag, text))
    if found := clean(parts):
        yield tuple(open_tags), found


def tag_token(element: tuple[str, str]) -> str:
    """The token of an element (tag, names)."""
    return f"<{element[0]} {element[1]}".strip()


def is_furniture(element: tuple[str, str]) -> bool:
    """Whether an element's tag or names tell that it holds no main text."""
    tag, names = element
    return tag in CHROME_TAGS or tag == "head" or bool(names and CHROME_NAMES.search(names))


def is_own_header(element: tuple[str, str]) -> bool:
    """Whether an element inside an article is its header, by tag or name, and not furniture of another kind."""
    tag, names = element
    return (tag == "header" or tag not in CHROME_TAGS) and not CHROME_NAMES.search(HEADER_NAMES.sub("", names))


def text_token(text: str) -> str:
    """The token of a text block: 96 bits of its digest, as most texts stand on one page only and would fill the disk."""
    return "#" + b64encode(sha256(text.encode("utf-8", "surrogatepass")).digest()[:12]).decode()


def page_tokens(html: str) -> dict[str, list[int]]:
    """How often each tag and text block occurs on a page, how much text the tag's elements hold, and how deep they lie.

    The empty token stands for the page.
    """
    found = {"": [1, 0, 0]}
    for kind, tag, names in tokens(html):
        if kind == "start":
            found.setdefault(tag_token((tag, names)), [0, 0, 0])[0] += 1
    for path, text in blocks(html):
        found.setdefault(text_token(text), [0, 0, 0])[0] += 1
        if not any(tag in CHROME_TAGS or tag == "head" for tag, _ in path):
            found[""][1] += len(text)
            for token, depth in {tag_token(element): depth for depth, element in enumerate(path)}.items():
                found[token][1] += len(text)
                found[token][2] = max(found[token][2], depth)
    return found


def may_hold_article(token: str, chars: int, pages: int) -> bool:
    """Whether a tag can be the article's slot; one named like furniture needs more text than furniture has."""
    tag, _, names = token[1:].partition(" ")
    return token[0] == "<" and tag in CONTAINERS and (tag == "body" or not CHROME_NAMES.search(names) or chars > TEXT_TOKEN_CHARS * pages)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template, article): the tokens of each host's valid equivalence classes and the tag of its article's slot, for pages (id, host, html).

    Pages are cut into tokens where they are read. What is shuffled to leave out copies is tokens, never whole pages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, host, html in zip(batch["id"].to_pylist(), batch["host"].to_pylist(), batch["html"], strict=True):
                found = page_tokens(html.as_py() or "")
                columns = [page, host, [*found], *zip(*found.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, kinds, strict=True)], ["id", "host", "token", "n", "chars", "depth"])

    kinds = (pa.int64(), pa.string(), pa.list_(pa.string()), *[pa.list_(pa.int32())] * 3)
    copies = pages.select("id", "host", F.xxhash64("html").alias("content"))
    firsts = copies.groupBy("host", "content").agg(F.min("id").alias("id")).select("id")
    cut = pages.select("id", "host", "html").mapInArrow(run, "id long, host string, token array<string>, n array<int>, chars array<int>, depth array<int>")
    found = cut.join(firsts, "id", "left_semi").select("id", "host", F.inline(F.arrays_zip("token", "n", "chars", "depth")))
    vector = F.bit_xor(F.xxhash64("id", "n")).alias("vector")
    sums = (F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.max("depth").alias("depth"))
    counted = stage_table(found.groupBy("host", "token").agg(F.count("*").alias("pages"), vector, *sums), "page-tokens")
    totals = counted.where("token = ''").select("host", F.col("pages").alias("total"), F.col("chars").alias("total_chars"))
    common = counted.where("token <> ''").join(totals, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("total"))
    common = common.where((F.col("total") >= MIN_PAGES) | F.col("token").startswith("<"))
    token = F.struct("token", "pages", "n", "chars", "depth", "total_chars")
    valid = common.groupBy("host", "vector").agg(F.collect_list(token).alias("tokens")).where(F.size("tokens") > 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles = []
            for template in batch["tokens"].to_pylist():
                holders = [t for t in template if t["n"] == t["pages"] and t["chars"] >= ARTICLE_SHARE * t["total_chars"] and may_hold_article(t["token"], t["chars"], t["pages"])]
                articles.append(min(holders, key=lambda t: (t["token"].split()[0] not in ("<article", "<main"), t["chars"], -t["depth"]))["token"] if holders else None)
            template = [[t["token"] for t in tokens] for tokens in batch["tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(template, pa.list_(pa.string())), pa.array(articles, pa.string())], ["host", "template", "article"])

    return valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("tokens")).mapInArrow(choose, "host string, template array<string>, article string")


def main_text(html: str, template: frozenset[str], article: str | None) -> str:
    """The text of the article's slot and what else is neither furniture nor template, with an empty line between blocks."""
    found = list(blocks(html))
    slot = next((path[: i + 1] for path, _ in found for i, element in enumerate(path) if tag_token(element) == article), ())
    out = []
    for path, text in found:
        shared = next((i for i, (a, b) in enumerate(zip(path, slot, strict=False)) if a != b), min(len(path), len(slot)))
        beside = path[shared:]
        repeated = text_token(text) in template and (len(slot) > 0 or len(text) <= TEXT_TOKEN_CHARS)
        article_at = next((i for i, (tag, _) in enumerate(beside) if tag == "article"), len(beside))
        inside = 0 if shared == len(slot) > 0 and slot[-1][0] != "body" else article_at + 1
        if any(is_furniture(e) and (i < inside or repeated or not is_own_header(e)) for i, e in enumerate(beside)):
            continue
        if shared == len(slot) > 0 or not (repeated or any(e[0] in CONTAINERS and tag_token(e) in template for e in beside if slot)):
            out.append(text)
    return "\n\n".join(out)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id and URL of each page and its main `text`. Ids are integers."""
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).cast("string").alias("html"))
    templates = stage_table(host_templates(source.select("id", "host", "html")), "host-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], frozenset[str]] = {}
        for batch in batches:
            texts = []
            for html, template, article in zip(batch["html"], batch["template"].to_pylist(), batch["article"].to_pylist(), strict=True):
                key = tuple(template or ())
                texts.append(main_text(html.as_py() or "", known.setdefault(key, frozenset(key)), article))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    joined = source.join(templates, "host", "left").select("id", "url", "html", "template", "article")
    return joined.mapInArrow(run, "id long, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
