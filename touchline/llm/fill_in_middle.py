"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut twice, at units chosen by a hash of its id: prefix, middle, suffix.
The middle then goes last, behind both others, with a marker before each part.
Cuts fall between code points; a compressed set of their byte offsets gives both.
Some texts stay plain: a share chosen by the hash, empty ones, and those that
hold a marker already, so that every output can be turned back into its text.

The hash depends on the seed and the id alone, so a rerun or a lost executor
changes nothing. A null text is empty. Rows with a null id are cut as if their id
were empty text. Only the id and text columns are read, so other columns can't
clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.boundaries import BoundarySet
from touchline.llm.word_pieces import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and of those the percent with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
OUTPUT_DDL = "n long, form string, prefix_chars long, middle_chars long, output string"


def draws(seed: int, key: str) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the key alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, key: str, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of code points, form, lengths of prefix and middle, and output of one text in UTF-8."""
    held = np.frombuffer(text, np.uint8)
    offsets = np.append(np.flatnonzero((held & 0xC0) != 0x80), len(text))
    n = len(offsets) - 1
    first, second, plain, order = draws(seed, key)
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not n or plain % 100 >= REARRANGED or any(mark in text for mark in marks):
        return n, "plain", None, None, text
    units = BoundarySet(offsets)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    start, stop = units.select(low), units.select(high)
    before, behind, middle = (mark + part for mark, part in zip(marks, (text[:start], text[stop:], text[start:stop]), strict=True))
    if order % 100 < SUFFIX_FIRST:
        return n, "spm", low, high - low, behind + before + middle
    return n, "psm", low, high - low, before + behind + middle


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """One row for each document: its id, `n` code points, `form` (plain, psm or spm), `prefix_chars`, `middle_chars` and `output`.

    psm puts the prefix first, spm the suffix. The lengths are null for plain texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = pc.fill_null(part["text"], "").cast(pa.binary())
                rows = [rearrange(text.as_py(), key, seed) for text, key in zip(texts, part["key"].to_pylist(), strict=True)]
                n, form, prefix, middle, output = zip(*rows, strict=True)
                columns = [pa.array(n), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([part["id"], *columns], ["id", *(c.split()[0] for c in OUTPUT_DDL.split(", "))])

    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, {OUTPUT_DDL}").withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from. Parts hold no marker, so the markers lie where they were put."""
    middle = F.substring_index(output, MIDDLE, -1)
    ahead = F.substring_index(output, MIDDLE, 1)
    suffix_last = F.concat(F.substring_index(F.substring_index(ahead, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(ahead, SUFFIX, -1))
    prefix_last = F.concat(F.substring_index(ahead, PREFIX, -1), middle, F.substring_index(F.substring_index(ahead, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", suffix_last).when(form == "spm", prefix_last).otherwise(output)
