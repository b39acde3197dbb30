"""Byte-pair encoding and decoding of documents with a segment tree over adjacent pairs.

Each leaf of the tree holds the merge rank of one pair of neighbouring
symbols and each inner node the smaller rank below it. The root therefore
names the lowest rank, and going down, left first on ties, finds its leftmost
pair. A merge changes three leaves, each with one walk to the root, so a word
of n symbols takes O(n log n) steps however long it is.

Null and empty texts have no tokens and decode to an empty text. Only the id
and text columns are read, so other columns can't clash.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from touchline.llm.word_pieces import WordCache, split_words, text_slices, tokenizer_file

NO_MERGE = 1 << 30
VOCABULARY = "word_bpe_49k.json"


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Applies merges, lowest rank first and leftmost on ties, until no adjacent pair has one.

    `merges` maps a pair of ids to its rank and the id that replaces it.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    none = (NO_MERGE, -1)
    size = 1 << (n - 2).bit_length() if n > 2 else 1
    tree = [NO_MERGE] * (2 * size)
    for i in range(n - 1):
        tree[size + i] = merges.get((symbols[i], symbols[i + 1]), none)[0]
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    symbols, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))

    def update(leaf: int, rank: int) -> None:
        i = size + leaf
        tree[i] = rank
        while i > 1:
            low = min(tree[i], tree[i ^ 1])
            i >>= 1
            if tree[i] == low:
                break
            tree[i] = low

    while tree[1] < NO_MERGE:
        i = 1
        while i < size:
            i *= 2
            if tree[i] > tree[i + 1]:
                i += 1
        left = i - size
        right = after[left]
        symbols[left] = merges[symbols[left], symbols[right]][1]
        symbols[right] = -1
        following = after[left] = after[right]
        if right < n - 1:
            update(right, NO_MERGE)
        if following < n:
            before[following] = left
            update(left, merges.get((symbols[left], symbols[following]), none)[0])
        else:
            update(left, NO_MERGE)
        if before[left] >= 0:
            update(before[left], merges.get((symbols[before[left]], symbols[left]), none)[0])
    return [s for s in symbols if s >= 0]


class MergeForest:
    """Merges many short words at once, each with a segment tree in one row of an array."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]], n_ids: int) -> None:
        self.empty, self.base = n_ids, n_ids + 1
        keys = np.array([a * self.base + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.array([r for r, _ in merges.values()], np.int32)[order]
        self.made = np.zeros(len(merges), np.int32)
        self.made[self.ranks] = np.array([new for _, new in merges.values()], np.int32)[order]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, NO_MERGE without one."""
        key = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], np.int32(NO_MERGE))

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merges the words in the rows, padded with `empty`; the width is a power of two and two more."""
        n, size = len(symbols), symbols.shape[1] - 2
        levels = size.bit_length() - 1
        tree = np.full((n, 2 * size), NO_MERGE, np.int32)
        tree[:, size:] = self.rank(symbols[:, :size], symbols[:, 1 : size + 1])
        for level in range(levels - 1, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        after = np.tile(np.arange(1, size + 3), (n, 1))
        before = np.tile(np.arange(-1, size + 1), (n, 1))
        row = np.flatnonzero(tree[:, 1] < NO_MERGE)
        while len(row):
            node = np.ones(len(row), np.int64)
            for _ in range(levels):
                node *= 2
                node += tree[row, node] > tree[row, node + 1]
            left = node - size
            right = after[row, left]
            following = after[row, right]
            symbols[row, left] = self.made[tree[row, node]]
            symbols[row, right] = self.empty
            after[row, left] = following
            before[row, following] = left
            previous = before[row, left]
            gone = np.where(right < size, right, left)
            first = np.where(previous < 0, left, previous)
            tree[row, size + gone] = NO_MERGE
            tree[row, size + left] = self.rank(symbols[row, left], symbols[row, following])
            tree[row, size + first] = self.rank(symbols[row, first], symbols[row, after[row, first]])
            paths = [size + gone, size + left, size + first]
            for _ in range(levels):
                for i, path in enumerate(paths):
                    paths[i] = path = path >> 1
                    tree[row, path] = np.minimum(tree[row, 2 * path], tree[row, 2 * path + 1])
            row = row[tree[row, 1] < NO_MERGE]
        return symbols


class WordEncoder:
    """Encodes words by the vocabulary, merges, normalizer and word rule of a tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.rules = Tokenizer.from_file(path)
        self.added = {t.content: i for i, t in self.rules.get_added_tokens_decoder().items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.names = {i: t for t, i in self.rules.get_vocab(with_added_tokens=True).items()}
        self.forest = MergeForest(self.merges, max(self.names) + 1)
        letters = [c for c in vocab if len(c) == 1]
        own = [b for b in range(256) if chr(b) in vocab]  # other bytes go by the characters from 256 on
        self.byte_names = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(own)))}
        self.inner, self.last = (np.zeros(max(map(ord, letters)) + 1, np.int32) for _ in range(2))
        for c in letters:
            self.inner[ord(c)], self.last[ord(c)] = vocab[c], vocab[c + end]

    def pieces(self, part: str) -> list[str]:
        """The words of the tokenizer in a part of a text, one character for each byte."""
        if part.isalpha() and part.islower() and max(part) < "\u0180":  # Latin letters, composed and in lower case
            return [part if part.isascii() else part.encode().decode("latin-1").translate(self.byte_names)]
        return [p for p, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]

    def merged(self, pieces: list[str]) -> list[bytes]:
        """The packed ids of each piece."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        ends = np.cumsum(size)
        symbols = self.inner[codes]
        symbols[ends - 1] = self.last[codes[ends - 1]]
        out: list[bytes] = [b""] * len(pieces)
        width = np.maximum(size - 1, 1)
        for leaves in (1, 2, 4, 8, 16, 32):
            at = np.flatnonzero((width <= leaves) & (width > leaves // 2))
            if len(at):
                column = np.arange(leaves + 2)
                source = (ends - size)[at, None] + column
                rows = np.where(column < size[at, None], symbols[np.minimum(source, len(symbols) - 1)], self.forest.empty)
                rows = self.forest.merge(rows.astype(np.int32))
                kept = rows != self.forest.empty
                data, stop = rows[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
                for i, a, b in zip(at.tolist(), [0, *stop], stop, strict=False):
                    out[i] = data[a:b]
        for i in np.flatnonzero(width > 32).tolist():
            ids = merge_word(symbols[ends[i] - size[i] : ends[i]].tolist(), self.merges)
            out[i] = np.array(ids, "<u4").tobytes()
        return out

    def encode(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word; one word may hold several words of the tokenizer, or added tokens."""
        parts: list[list[str | bytes]] = []
        for word in words:
            if self.added_pattern and "<" in word:
                split = self.added_pattern.split(word)
                parts.append([y for x in split if x for y in ([np.uint32(self.added[x]).tobytes()] if x in self.added else self.pieces(x))])
            else:
                parts.append(self.pieces(word) if word else [])
        distinct = list({p for word in parts for p in word if isinstance(p, str)})
        ids = dict(zip(distinct, self.merged(distinct), strict=True)) if distinct else {}
        return [b"".join([ids[p] if isinstance(p, str) else p for p in word]) for word in parts]


@lru_cache(maxsize=2)
def _worker_encoder(path: str) -> tuple[WordEncoder, WordCache]:
    """One encoder and cache for each Python worker, used again by its later tasks."""
    encoder = WordEncoder(path)
    return encoder, WordCache(encoder.encode)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Each document's token ids, as text, and the text that they decode to.

    Returns the id column, `n_tokens`, `ids` (decimal ids joined by one space)
    and `decoded` (the tokens joined as a tokenizer without a decoder does).
    `tokenizer` is the path of the tokenizer file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cache = _worker_encoder(tokenizer or tokenizer_file(VOCABULARY))
        for batch in batches:
            for part in text_slices(batch):
                words, index, bounds = split_words(part["text"])
                ids = [np.frombuffer(b, dtype="<u4").tolist() for b in cache.packed(words.to_pylist())]
                size = np.fromiter(map(len, ids), np.int64, len(ids))
                full = size[index] > 0  # white space other than blanks may stand alone between two blanks
                ends = np.concatenate([[0], np.cumsum(full)])[bounds]
                index = index[full]
                totals = np.concatenate([[0], np.cumsum(size[index])])[ends]

                def joined(texts: list[str], at: np.ndarray = index, ends: np.ndarray = ends) -> pa.Array:
                    spread = pa.array(texts, pa.string()).take(pa.array(at))
                    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spread), " ")

                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        pa.array(np.diff(totals)),
                        joined([" ".join(map(str, x)) for x in ids]),
                        joined([" ".join([encoder.names[i] for i in x]) for x in ids]),
                    ],
                    ["id", "n_tokens", "ids", "decoded"],
                )

    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_tokens long, ids string, decoded string").withColumnRenamed("id", id_col)
