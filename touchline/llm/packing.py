"""Packing of tokenized documents into training sequences of several lengths.

Documents go to the shortest window that holds them (512 to 4,096 tokens;
longer ones first fill whole 4,096-token windows). Each tier is packed from
the longest down: a document opens a window, the gap behind it takes the
longest whole documents of the shorter tiers that fit, and a cut piece fills
the rest, so that windows are full. What a task has left at its end fills
windows of falling powers of two. Sequences are then dealt to steps, largest
first to the emptiest step, so that steps hold about as many tokens and a
like mix of lengths.

Every task packs its own input partitions, batch by batch: nothing is
shuffled and memory is bounded by a batch. A null or empty text is a document
of the end token alone; an empty table gives no pieces. Only the id and text
columns are read, so other columns can't clash.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.word_pieces import WordCache, encode_texts, text_slices, tokenizer_file

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 65_536
END_TOKEN = 2
VOCABULARY = "word_bpe_49k.json"
#: Pieces in an output batch: 16 MB of ids at most.
BATCH_PIECES = 1_000
PIECES_DDL = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, sequence_length long, step long"

#: A piece is (length, document, start).
Piece = tuple[int, int, int]


@lru_cache(maxsize=2)
def _worker_cache(path: str) -> WordCache:
    """One tokenizer and cache for each Python worker, used again by its later tasks."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCache(lambda words: [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(words, add_special_tokens=False)])


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Packs documents of these lengths into full windows: (window length, its pieces in order).

    Every token lies in one piece. Window lengths are the tiers and, for the
    tokens left at the end, smaller powers of two.
    """
    windows: list[tuple[int, list[Piece]]] = []
    pools: dict[int, list[Piece]] = {t: [] for t in tiers}
    top = tiers[-1]

    def tier_of(n: int) -> int:
        return next(t for t in tiers if n <= t)

    for doc, n in enumerate(lengths):
        whole = n - n % top
        windows += [(top, [(top, doc, at)]) for at in range(0, whole, top)]
        if n > whole:
            pools[tier_of(n - whole)].append((n - whole, doc, whole))
    for pool in pools.values():
        pool.sort()

    def cut(pool: list[Piece], gap: int) -> Piece:
        n, doc, start = pool.pop()
        if n > gap:
            insort(pools[tier_of(n - gap)], (n - gap, doc, start + gap))
        return min(n, gap), doc, start

    rest: list[Piece] = []
    for level in range(len(tiers) - 1, -1, -1):
        size, pool = tiers[level], pools[tiers[level]]
        shorter = [pools[t] for t in tiers[level::-1]]
        while pool:
            pieces = [pool.pop()]
            gap = size - pieces[0][0]
            for other in shorter:
                while gap and (at := bisect_right(other, (gap, len(lengths), 0))):
                    pieces.append(other.pop(at - 1))
                    gap -= pieces[-1][0]
            while gap and (other := next((p for p in reversed(shorter) if p), None)):
                pieces.append(cut(other, gap))
                gap -= pieces[-1][0]
            if gap:
                rest += pieces
            else:
                windows.append((size, pieces))
    left = sum(n for n, _, _ in rest)
    while left:
        size = gap = 1 << (left.bit_length() - 1)
        pieces = []
        while gap:
            n, doc, start = rest.pop()
            if n > gap:
                rest.append((n - gap, doc, start + gap))
            pieces.append((min(n, gap), doc, start))
            gap -= pieces[-1][0]
        windows.append((size, pieces))
        left -= size
    return windows


def deal_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """The step of each sequence: the largest go first, each to the step with the fewest tokens."""
    steps = [(0, i) for i in range(-(-sum(sizes) // step_tokens))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        held, step = steps[0]
        out[i] = step
        heapq.heapreplace(steps, (held + sizes[i], step))
    return out


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end_token: int = END_TOKEN
) -> DataFrame:
    """One row for each piece of a document in a sequence, with its token ids.

    `start` counts the document's ids before the piece and `offset` the
    sequence's; `ids` holds the piece's ids as little-endian unsigned 32-bit
    integers; `sequence_length` is the full window and `step` its step group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _worker_cache(tokenizer or tokenizer_file(VOCABULARY))
        first = TaskContext.get().partitionId() << 40
        sequences = steps = 0
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encode_texts(part["text"], cache)
                ids = np.insert(ids, bounds[1:], np.uint32(end_token))
                bounds = bounds + np.arange(len(bounds))
                lengths = np.diff(bounds)
                windows = pack_lengths(lengths.tolist())
                groups = deal_steps([size for size, _ in windows])
                rows = np.array(
                    [
                        (doc, start, n, first + sequences + i, size, first + steps + groups[i])
                        for i, (size, pieces) in enumerate(windows)
                        for n, doc, start in pieces
                    ],
                    np.int64,
                )
                sequences, steps = sequences + len(windows), steps + max(groups) + 1
                doc, start, n, sequence, size, step = rows.T
                before = np.cumsum(n) - n
                opens = np.concatenate([[True], sequence[1:] != sequence[:-1]])
                offset = before - before[opens][np.cumsum(opens) - 1]
                at = bounds[doc] + start
                data = [ids[a : a + k].tobytes() for a, k in zip(at.tolist(), n.tolist(), strict=True)]
                columns = [part["id"].take(pa.array(doc)), *map(pa.array, (start, n, lengths[doc])), pa.array(data, pa.binary())]
                columns += map(pa.array, (sequence, offset, size, step))
                table = pa.RecordBatch.from_arrays(columns, ["id", *(c.split()[0] for c in PIECES_DDL.split(", "))])
                for row in range(0, len(rows), BATCH_PIECES):
                    yield table.slice(row, BATCH_PIECES)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, {PIECES_DDL}").withColumnRenamed("id", id_col)
