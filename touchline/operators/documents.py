"""Background documents: display titles and content chunks.

A document is split into paragraphs; paragraphs that are headings, metadata
blocks or trivial lines are dropped, metadata lines are stripped from the
rest, and the survivors are numbered per document. All of it is array work
inside the document's row, so chunking needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import WORD_CHAR, WS, split_lines, squash_whitespace, strip_whitespace, title_from_stem

# Lower-cased line prefixes that mark a line as metadata when judging a paragraph.
METADATA_PREFIXES = (
    "tipo_documento", "tipo documento", "equipo:", "equipo =", "categoria:", "categoría:", "fuente:", "source:", "tags:",
)
# Lower-cased line prefixes that are stripped from a kept paragraph.
STRIPPED_PREFIXES = (
    "tipo_documento:", "tipo documento:", "equipo:", "categoria:", "categoría:", "fuente:", "source:", "tags:",
)
# A `key: value` line also counts as metadata.
KEY_VALUE_LINE = f"^[a-záéíóúüñ_ -]{{2,30}}{WS}*[:=]{WS}*.+$"
# Short paragraphs survive only if they mention one of these.
SHORT_PARAGRAPH_TERMS = ("xg", "obv", "spark", "kafka")
SHORT_PARAGRAPH_WORDS = 3
# A paragraph break: a line break, optional white space, a line break.
PARAGRAPH_BREAK = f"\\n{WS}*\\n"


def _starts_with_any(c: Column, prefixes: tuple[str, ...]) -> Column:
    cond = None
    for p in prefixes:
        cond = c.startswith(p) if cond is None else (cond | c.startswith(p))
    return cond


def document_title(text: Column, stem: Column) -> Column:
    """The first line starting with '#', without '#' and spaces at both ends; else a title from the stem."""
    heading = F.regexp_extract(F.coalesce(text, F.lit("")), "(?:^|\\r\\n|\\n|\\r)(#[^\\r\\n]*)", 1)
    cleaned = strip_whitespace(F.regexp_replace(heading, "^[# ]+|[# ]+$", ""))
    return F.when(cleaned != "", cleaned).otherwise(title_from_stem(stem))


def document_titles(docs: DataFrame) -> DataFrame:
    """`source, stem, title` for every document."""
    return docs.select("source", "stem", document_title(F.col("text"), F.col("stem")).alias("title"))


def _paragraph(p: Column) -> Column:
    """A struct with the stripped content of a paragraph and whether it is kept."""
    lines = F.filter(F.transform(split_lines(p), lambda line: strip_whitespace(line)), lambda line: line != "")
    content = F.filter(
        lines, lambda line: ~line.startswith("#") & ~_starts_with_any(F.lower(line), STRIPPED_PREFIXES)
    )
    stripped = squash_whitespace(F.array_join(content, " "))
    lowered = F.lower(p)
    single_heading = (F.size(lines) == 1) & F.try_element_at(lines, F.lit(1)).startswith("#")
    all_metadata = F.forall(
        lines,
        lambda line: _starts_with_any(F.lower(line), METADATA_PREFIXES) | F.lower(line).rlike(KEY_VALUE_LINE),
    )
    words = F.size(F.regexp_extract_all(lowered, F.lit(f"{WORD_CHAR}+"), 0))
    mentions = None
    for term in SHORT_PARAGRAPH_TERMS:
        mentions = lowered.contains(term) if mentions is None else (mentions | lowered.contains(term))
    trivial = (words <= SHORT_PARAGRAPH_WORDS) & ~mentions
    dropped = (stripped == "") | F.coalesce(single_heading, F.lit(False)) | all_metadata | trivial
    return F.struct(stripped.alias("text"), (~dropped).alias("kept"))


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Content chunks `source, doc_id, title, text`; `doc_id` is `{stem}_{n}` over the kept paragraphs."""
    paragraphs = F.transform(F.split(F.coalesce(F.col("text"), F.lit("")), PARAGRAPH_BREAK), _paragraph)
    kept = F.filter(paragraphs, lambda p: p["kept"])
    staged = docs.select(
        "source", "stem", document_title(F.col("text"), F.col("stem")).alias("title"), kept.alias("kept")
    )
    exploded = staged.select("source", "stem", "title", F.posexplode("kept").alias("n", "paragraph"))
    return exploded.select(
        "source",
        F.concat(F.col("stem"), F.lit("_"), (F.col("n") + 1).cast("string")).alias("doc_id"),
        "title",
        F.col("paragraph.text").alias("text"),
    )
