"""Token ids of whole Arrow columns of text, one distinct word at a time.

Word-level tokenizers never look across white space, so a text's ids are the
ids of its space-separated words in a row. Each batch is split and
dictionary-encoded by Arrow, only words not met before are tokenized, and the
ids are put back in place by one gather.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is still handled whole.
SLICE_BYTES = 4 << 20
#: A full stop or comma between a letter and a blank is a word of its own to the tokenizer.
#: Not so behind İ, whose small form ends in a combining dot.
MARK = r"([^\PLİ])([.,]) "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Ids of words as packed 32-bit integers, kept for the next batches.

    `encode` gives the packed ids of a list of words. Two generations of about
    `limit` words bound the memory; a word in use moves to the young one.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 250_000) -> None:
        self.encode, self.limit = encode, limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def packed(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word."""
        found = list(map(self.young.get, words))
        if len(self.young) > self.limit:
            self.old, self.young = self.young, {}
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = ids = self.old.get(words[i])
            if ids is None:
                new.append(i)
        for i, ids in zip(new, self.encode([words[i] for i in new]) if new else (), strict=True):
            found[i] = ids
        self.young.update((words[i], found[i]) for i in missing)
        return found


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about SLICE_BYTES of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words in lower case, the index of each word of the texts among them, and where each text's words begin and end."""
    spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    if not pc.any(pc.match_substring(spaced, "<|")).as_py():  # names of special tokens keep their case
        spaced = pc.ascii_lower(spaced)
    lists = pc.split_pattern(pc.replace_substring_regex(spaced, MARK, r"\1 \2 "), " ")
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = pc.dictionary_encode(lists.values.slice(bounds[0], bounds[-1] - bounds[0]))
    return coded.dictionary, coded.indices.to_numpy(), bounds - bounds[0]


def gather_ids(words: pa.Array, index: np.ndarray, bounds: np.ndarray, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """All ids of texts given as an index into distinct words, and where each text's ids begin and end."""
    packed = pa.array(cache.packed(words.to_pylist()), pa.large_binary())
    spread = packed.take(pa.array(index))
    ends = np.frombuffer(spread.buffers()[1], dtype=np.int64, count=len(index) + 1) // 4 if len(index) else np.zeros(1, np.int64)
    ids = np.frombuffer(spread.buffers()[2], dtype="<u4", count=int(ends[-1])) if ends[-1] else np.zeros(0, "<u4")
    return ids, ends[bounds]


def encode_texts(texts: pa.Array, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in a row, and where each text's ids begin and end. A null text is empty."""
    return gather_ids(*split_words(texts), cache)
