"""Encoding and decoding with merge-type vocabularies of the sentencepiece library.

A text's symbols start as its characters. An agenda holds every adjacent pair
that is a piece of the vocabulary, best score first and leftmost on ties. The
pair on top is merged and its new neighbours join the agenda, until no pair is
left. Characters outside the vocabulary become the pieces of their bytes.

No piece goes on behind a blank, so a text falls into runs that start with
blanks, and each distinct run is merged once for many texts. The agendas of
short runs lie side by side in the rows of an array. A long run has a heap, in
which entries that no longer hold are skipped, so n characters take O(n log n)
steps. The library can encode every Arrow batch too; `agrees` then tells whether
it gives the same ids.

Null and empty texts have no tokens and decode to an empty text. Only the id
and text columns are read, so other columns can't clash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from touchline.llm.word_pieces import WordCache, gather_ids, text_slices, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
#: Stands for a blank in the names of pieces.
BLANK = "▁"
POSITION_BITS = 32
POSITION = (1 << POSITION_BITS) - 1
NO_RANK = (1 << 31) - 1
#: Runs of up to so many characters, all in the vocabulary, are merged many at once.
ROW_LIMIT = 32
#: Stands before and behind a run; no piece has a line feed beside other characters.
OUTSIDE = "\n\n"


class PieceModel:
    """The pieces of a model file, with the ids and scores that merging needs."""

    def __init__(self, path: str) -> None:
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i).replace(BLANK, " ") for i in ids]
        self.bytes = [i for i in ids if self.library.is_byte(i)]
        if len(self.bytes) < 256 or any(re.search("[^ ] ", name) for name in names):
            raise ValueError(f"{path} lacks pieces for single bytes, or has pieces that go on behind a blank")
        plain = [i for i in ids if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {names[i]: i for i in plain}
        scores = sorted({self.library.get_score(i) for i in plain}, reverse=True)
        places = {score: place << POSITION_BITS for place, score in enumerate(scores)}
        #: The best score comes first.
        self.ranks = {names[i]: places[self.library.get_score(i)] for i in plain}
        self.outside = len(names)
        self.letters = np.full(max(ord(name) for name in self.ids if len(name) == 1) + 2, self.outside, np.int32)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        splits = ((name[:k], name[k:], i) for name, i in self.ids.items() for k in range(1, len(name)))
        made = {self.ids[a] * self.outside + self.ids[b]: i for a, b, i in splits if a in self.ids and b in self.ids}
        # The last place stands for all pairs that are no piece.
        self.pair_keys = np.array([*sorted(made), np.iinfo(np.int64).max])
        self.pair_made = np.array([*(made[key] for key in sorted(made)), self.outside], np.int32)
        self.pair_ranks = np.array([*(self.ranks[names[i]] >> POSITION_BITS for i in self.pair_made[:-1].tolist()), NO_RANK], np.int32)
        decoded = [name.encode() for name in names]
        for value, i in enumerate(self.bytes):
            decoded[i] = bytes([value])
        self.decoded = pa.array(decoded, pa.binary())

    def merge(self, text: str) -> list[str]:
        """The symbols of a run of text after all merges."""
        n = len(text)
        symbols = [*text, OUTSIDE]
        before, after = [n, *range(n)], [*range(1, n + 1), n]
        rank = self.ranks.get
        # An agenda entry is the pair's rank, then its position; `offers` has the one that holds for each position.
        offers = [-1 if r is None else r | i for i, r in enumerate(map(rank, map(add, text, text[1:])))] + [-1, -1]
        agenda = [offer for offer in offers if offer >= 0]
        heapify(agenda)
        while agenda:
            offer = heappop(agenda)
            left = offer & POSITION
            if offers[left] != offer:
                continue
            right = after[left]
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right], offers[right] = "", -1
            following = after[left] = after[right]
            before[following] = left
            if (r := rank(merged + symbols[following])) is None:
                offers[left] = -1
            else:
                offers[left] = r | left
                heappush(agenda, r | left)
            previous = before[left]
            if (r := rank(symbols[previous] + merged)) is None:
                offers[previous] = -1
            else:
                offers[previous] = r | previous
                heappush(agenda, r | previous)
        return [s for s in symbols[:n] if s]

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair of symbols in the pair table, its last place for a pair that is no piece."""
        key = left.astype(np.int64) * self.outside + right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, at, len(self.pair_keys) - 1).astype(np.int32)

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merges runs of one length, a run in each row and each with its own agenda; where a symbol goes, `outside` stays."""
        m, n = symbols.shape
        symbols = np.column_stack([symbols, np.full(m, self.outside, np.int32)])
        pairs = self.pair(symbols, np.roll(symbols, -1, axis=1))
        pairs[:, n - 1 :] = len(self.pair_keys) - 1
        agenda = self.pair_ranks[pairs]
        before, after = np.tile([n, *range(n)], (m, 1)), np.tile([*range(1, n + 1), n], (m, 1))
        row = np.arange(m)
        while len(row):
            left = agenda[row].argmin(axis=1)
            held = agenda[row, left] < NO_RANK
            row, left = row[held], left[held]
            right = after[row, left]
            following, previous = after[row, right], before[row, left]
            symbols[row, left] = self.pair_made[pairs[row, left]]
            symbols[row, right], agenda[row, right] = self.outside, NO_RANK
            after[row, left], before[row, following] = following, left
            for first, second in ((left, following), (previous, left)):
                pairs[row, first] = found = self.pair(symbols[row, first], symbols[row, second])
                agenda[row, first] = self.pair_ranks[found]
        return symbols[:, :n]

    def encode(self, runs: list[str]) -> list[bytes]:
        """The packed ids of each run."""
        found = [b""] * len(runs)
        size = np.fromiter(map(len, runs), np.int64, len(runs))
        ends = np.cumsum(size)
        codes = np.frombuffer("".join(runs).encode("utf-32-le"), "<u4")
        symbols = self.letters[np.minimum(codes, len(self.letters) - 1)]
        strange = np.concatenate([[0], np.cumsum(symbols == self.outside)])
        short = (size <= ROW_LIMIT) & (strange[ends] == strange[ends - size])
        for n in np.unique(size[short]).tolist():
            at = np.flatnonzero(short & (size == n))
            rows = self.merge_rows(symbols[(ends[at] - n)[:, None] + np.arange(n)])
            kept = rows != self.outside
            data, stop = rows[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
            for i, a, b in zip(at.tolist(), [0, *stop], stop, strict=False):
                found[i] = data[a:b]
        for i in np.flatnonzero(~short).tolist():
            ids = [[self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()] for s in self.merge(runs[i])]
            found[i] = np.array(sum(ids, []), "<u4").tobytes()
        return found

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts whose ids lie between neighbouring bounds; the blank that encoding puts before a text goes."""
        spread = self.decoded.take(pa.array(ids))
        ends = np.frombuffer(spread.buffers()[1], np.int32, len(ids) + 1)[bounds] if len(ids) else np.zeros(len(bounds), np.int32)
        joined = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends), spread.buffers()[2] or pa.py_buffer(b""))
        return pc.utf8_slice_codeunits(joined, 1)


def blank_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct runs of blanks and what follows them, the index of each run of the texts among them, and where each text's runs begin and end.

    Texts with content get one more blank in front.
    """
    plain = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
    spaced = pc.if_else(pc.equal(plain, ""), plain, pc.binary_join_element_wise("", plain, " "))
    _, offsets, data = spaced.buffers()
    ends = np.frombuffer(offsets, np.int32, len(spaced) + 1, 4 * spaced.offset)
    held = np.frombuffer(data, np.uint8, ends[-1]) if ends[-1] else np.zeros(0, np.uint8)
    opens = held == ord(" ")
    opens[1:] &= held[:-1] != ord(" ")
    opens[ends[:-1][np.diff(ends) > 0]] = True
    opens[: ends[0]] = False
    starts = np.flatnonzero(opens)
    runs = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, ends[-1]).astype(np.int32)), data or pa.py_buffer(b""))
    coded = runs.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, ends)


@lru_cache(maxsize=2)
def _worker_model(path: str) -> tuple[PieceModel, WordCache]:
    """One model and cache for each Python worker, used again by its later tasks."""
    model = PieceModel(path)
    return model, WordCache(model.encode)


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None, check: bool = False
) -> DataFrame:
    """Each document's token ids and the text that they decode to.

    Returns the id column, `ids`, `decoded` and `agrees`: whether the library
    gives the same ids, null unless `check` is set. `model` is the path of the
    model file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, cache = _worker_model(model or tokenizer_file(VOCABULARY))
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = gather_ids(*blank_runs(part["text"]), cache)
                agrees = pa.nulls(part.num_rows, pa.bool_())
                if check:
                    expected = pieces.library.encode(pc.fill_null(part["text"], "").to_pylist(), num_threads=1)
                    agrees = pa.array([x == ids[a:b].tolist() for x, a, b in zip(expected, bounds[:-1], bounds[1:], strict=True)])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["id"], lists, pieces.decode(ids, bounds), agrees], ["id", "ids", "decoded", "agrees"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>, decoded string, agrees boolean").withColumnRenamed("id", id_col)
