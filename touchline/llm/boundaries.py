"""Compressed sets of text offsets that answer: where does unit k begin?

Offsets are split by their high bits into containers of 65,536 positions. Each
container takes the smallest of three forms: an array of positions, a bitmap,
or runs of neighbouring positions. Cumulative cardinalities over the containers
lead to the one that holds the k-th offset, which then looks it up locally.
Plain ASCII text is one run in each container, whatever its length.
"""

from __future__ import annotations

import numpy as np

CONTAINER_BITS = 16
LOW_BITS = (1 << CONTAINER_BITS) - 1
BITMAP_BYTES = 1 << CONTAINER_BITS >> 3
WORD = 64


class Positions:
    """A container with its positions in a row."""

    def __init__(self, low: np.ndarray) -> None:
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class Bitmap:
    """A container with one bit for each possible position, and the number of bits before each 64-bit word."""

    def __init__(self, low: np.ndarray) -> None:
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return word * WORD + int(np.flatnonzero(bits)[k - self.before[word]])


class Runs:
    """A container with the first position of each run of neighbours, and the number of positions before it."""

    def __init__(self, low: np.ndarray, first: np.ndarray) -> None:
        self.starts, self.before = low[first].astype(np.uint16), first

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> Positions | Bitmap | Runs:
    """The smallest form for rising positions below 65,536."""
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(first) <= min(2 * len(low), BITMAP_BYTES):
        return Runs(low, first)
    return Positions(low) if 2 * len(low) <= BITMAP_BYTES else Bitmap(low)


class BoundarySet:
    """Rising offsets at which the units of a text begin, its end included."""

    def __init__(self, offsets: np.ndarray) -> None:
        high = offsets >> CONTAINER_BITS
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self.before = np.append(first, len(offsets))
        self.high = high[first]
        self.containers = [container(part & LOW_BITS) for part in np.split(offsets, first[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The k-th offset, counted from 0."""
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return (int(self.high[at]) << CONTAINER_BITS) + self.containers[at].select(k - int(self.before[at]))
