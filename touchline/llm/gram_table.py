"""Word n-grams of Arrow text, and a hash table in NumPy arrays that gives equal ones the same slot."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

#: Occurrences that share a table at once; it has twice as many slots.
BLOCK = 1 << 18
FREE = -1

_CODES = np.arange(256)
_SMALL = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES + 32, _CODES).astype(np.uint8)
#: Bytes of words: digits, letters and all characters outside ASCII.
_IN_WORD = ((_SMALL >= ord("a")) & (_SMALL <= ord("z"))) | ((_CODES >= ord("0")) & (_CODES <= ord("9"))) | (_CODES >= 128)


@dataclass
class Grams:
    """Occurrences of n-grams as spans of `data`, in which one space parts neighbouring words."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    #: The text of each occurrence, and the number of words of each text.
    text: np.ndarray
    words: np.ndarray


def text_grams(texts: pa.Array, longest: int = 1) -> Grams:
    """All runs of 1 to `longest` words of each text, A-Z as a-z. A null text has none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    held = np.frombuffer(data, np.uint8, ends[-1])[ends[0] :] if ends[-1] else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    inside = _IN_WORD[held]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = ends[:-1][np.diff(ends) > 0]
    opens[cuts] = inside[cuts]
    starts = np.flatnonzero(opens)
    word_of = np.cumsum(opens)[inside] - 1
    size = np.bincount(word_of, minlength=len(starts)).astype(np.int64)
    # Each word moves up to the one before it, with one space between them.
    spaced = np.full(len(word_of) + len(starts) + 8, ord(" "), np.uint8)
    spaced[np.arange(len(word_of)) + word_of] = _SMALL[held[inside]]
    stops = np.cumsum(size + 1) - 1
    first = np.searchsorted(starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    parts = []
    for n in range(1, longest + 1):
        at = np.arange(len(starts) - n + 1)
        at = at[text[at] == text[at + n - 1]]
        parts.append(((stops - size)[at], stops[at + n - 1], text[at]))
    return Grams(spaced.tobytes(), *(np.concatenate(x) for x in zip(*parts, strict=True)), np.diff(first))


class GramTable:
    """Open addressing: an n-gram's slot is the first one from its hash on that is free or holds the same bytes."""

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets
        self.mask = 2 * BLOCK - 1
        self.owner = np.full(2 * BLOCK, FREE)
        self.bucket = np.zeros(2 * BLOCK, np.int64)
        self.count = np.zeros(2 * BLOCK, np.int64)

    def intern(self, grams: Grams) -> Iterator[tuple[slice, np.ndarray]]:
        """The slots of the occurrences, block by block; each block starts with an empty table."""
        for start in range(0, len(grams.starts), BLOCK):
            block = slice(start, start + BLOCK)
            yield block, self._fill(grams.data, grams.starts[block], grams.stops[block])

    def _fill(self, data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        self.owner[:] = FREE
        spans = zip(starts.tolist(), stops.tolist(), strict=True)
        keys = np.fromiter((xxh64_intdigest(data[a:b]) for a, b in spans), np.uint64, len(starts))
        slots = (keys & np.uint64(self.mask)).astype(np.int64)
        open_ = np.arange(len(starts))
        while len(open_):
            place = slots[open_]
            free = self.owner[place] == FREE
            # Where several claim a slot at once, the last one written has it.
            self.owner[place[free]] = open_[free]
            owner = self.owner[place]
            same = keys[owner] == keys[open_]
            same[same] = same_bytes(data, starts, stops, owner[same], open_[same])
            open_ = open_[~same]
            slots[open_] = (slots[open_] + 1) & self.mask
        taken = np.flatnonzero(self.owner != FREE)
        owners = self.owner[taken]
        spans = zip(starts[owners].tolist(), stops[owners].tolist(), strict=True)
        self.bucket[taken] = [crc32(data[a:b]) % self.buckets for a, b in spans]
        self.count = np.bincount(slots, minlength=len(self.count))
        return slots


def same_bytes(data: bytes, starts: np.ndarray, stops: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether the spans numbered `one` and `two` hold the same bytes. Eight bytes must lie behind the last span."""
    size = stops[one] - starts[one]
    same = size == stops[two] - starts[two]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    left = np.flatnonzero(same & (one != two))
    done = 0
    while len(left):
        a, b = (eights[starts[side[left]] + done] for side in (one, two))
        spare = np.maximum(8 * (done + 8 - size[left]), 0).astype(np.uint64)
        equal = (a ^ b) << spare == 0
        same[left[~equal]] = False
        done += 8
        left = left[equal & (size[left] > done)]
    return same
