"""Near-duplicate documents by circulant MinHash with exact verification.

A document is its set of distinct word shingles (A-Z in lower case, words
parted by ASCII white space). One fixed permutation scatters the shingles over
a universe of slots, a second one ranks the slots, and its circular shifts
give all signature coordinates: coordinate k is the smallest rank at slot + k.

1. Equal sets form one class, told by a 128-bit digest; its smallest id stands for it.
2. Signatures are cut into bands. Classes that share a band hang together in a cluster.
3. In each cluster the full sets are compared. A large cluster is split into
   blocks. Each block is searched on its own together with the cluster's center,
   which links nearly all copies of one text; what stays apart from the center is
   then compared with every block. No pair of a cluster is left out, and only the
   links that join two groups leave a task.
4. The links' connected components are the groups.

With 64 bands of 6 coordinates a pair at similarity 0.75 shares no band with
a probability below 0.00001. Null and empty texts have an empty set and stay
alone; a text with fewer words than a shingle is one shingle. An empty table
gives no rows. Only the named columns are read, so others can't clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.staging import stage_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 64
BAND_ROWS = 6
SLOTS = 1 << 18
BLOCK_DOCS = 512
#: Bytes of text whose words are hashed at once.
CHUNK_BYTES = 2 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte codes (0 for white space), slot of each hash cell, ranks continued past the end for the shifts, band factors."""
    random = np.random.default_rng(20_240_501)
    codes = random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[[32, *range(9, 14)]] = 0
    slots = random.permutation(SLOTS).astype(np.int64)
    ranks = random.permutation(SLOTS).astype(np.uint32)
    shifts = BANDS * BAND_ROWS
    factors = random.integers(1, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return codes, slots, np.concatenate([ranks, ranks[:shifts]]), factors


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; text i is data[bounds[i]:bounds[i + 1]]."""
    codes = _tables()[0][data]
    inside = codes > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][(bounds[:-1] < len(data))]
    starts[edges] = inside[edges]
    at = np.flatnonzero(starts)
    if not len(at):
        return [np.zeros(0, np.uint64)] * (len(bounds) - 1)
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(np.concatenate([[0], at]), np.diff(np.concatenate([[0], at, [len(data)]])))
    powers = np.cumprod(np.full(int(place.max()) + 1, MIX | np.uint64(1)), dtype=np.uint64)
    hashes = mixed(np.add.reduceat(codes * powers[place], at))
    first = np.searchsorted(at, bounds)
    total = len(hashes)
    rolled = np.zeros(total, np.uint64)
    for i, place in enumerate(np.arange(1, words + 1, dtype=np.uint64) * MIX):
        rolled[: max(total - i, 0)] += mixed(hashes[i:] + place)
    rolled = mixed(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            out.append(np.frombuffer(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the set's signature."""
    _, slots, ranks, factors = _tables()
    at = np.unique(slots[(shingles >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)])
    shifts = np.lib.stride_tricks.sliding_window_view(ranks, BANDS * BAND_ROWS)
    signature = shifts[at[0]].copy()
    for i in range(1, len(at), 256):
        np.minimum(signature, shifts[at[i : i + 256]].min(axis=0), out=signature)
    rows = mixed(signature.reshape(BANDS, BAND_ROWS).astype(np.uint64) * factors)
    return mixed(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, shingle sets) for runs of rows of a batch."""
    column = batch["text"].cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + CHUNK_BYTES, side="right")) - 1)
        yield start, shingle_sets(data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start])
        start = stop


def document_signatures(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, digest, bands) of documents (id, text); a document without shingles has a null digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, sets in _texts(batch):
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                bands = [band_keys(s).astype(np.int64) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(start, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "digest", "bands"],
                )

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, bands array<long>")


def links_in_block(ids: list[int], sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that join the documents exactly as all their links would: one less than members for each group.

    Documents full of common shingles come first, as they link the most.
    Each is compared with all documents outside its group at once.
    """
    sizes = np.array([len(s) for s in sets])
    _, index, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    common = np.add.reduceat(held[index], starts) / sizes
    group = np.arange(len(ids))
    out = []
    mark = np.zeros(len(held), bool)
    for i in np.argsort(-common, kind="stable").tolist():
        if (group == group[i]).all():
            break
        own = index[starts[i] : ends[i]]
        mark[own] = True
        shared = np.add.reduceat(mark[index].astype(np.int64), starts)
        mark[own] = False
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        for j in np.flatnonzero(near & (group != group[i])).tolist():
            if group[j] != group[i]:
                out.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return out


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's set size (`n_shingles`), group (`component_id`, its smallest id) and whether it is `kept` for the group.

    Ids are integers, unique and not null.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stage_table(document_signatures(docs), "signatures")
    classes = signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("id").alias("first"))
    members = stage_table(signed.select("id", "n_shingles", "digest").join(classes.hint("merge"), "digest", "left").select("id", "n_shingles", "first"), "classes")

    single = members.where("id = first").select("id")
    bands = signed.join(single.hint("merge"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    least = bands.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    clusters = connected_components(bands.join(least.hint("merge"), "band").select(F.col("id").alias("a"), "b"))
    counts = clusters.groupBy("component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_DOCS).cast("long")
    clusters = clusters.join(counts, "component").select(
        F.col("node").alias("id"), "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block")
    )

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, sets in _texts(batch):
                part = batch.slice(start, len(sets)).drop_columns(["text"])
                yield part.append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))

    cluster_ddl = "id long, component long, blocks long, block long"
    # Merge joins: which documents have near copies is a table that grows with the input, never one to broadcast.
    clustered = docs.join(clusters.hint("merge"), "id").select("id", "component", "blocks", "block", "text")
    sets = stage_table(clustered.mapInArrow(with_sets, f"{cluster_ddl}, shingles binary"), "shingle-sets")

    def search(table: pa.Table) -> pa.Table:
        rows = dict(zip(table["id"].to_pylist(), table["shingles"].to_pylist(), strict=True))
        found = links_in_block(list(rows), [np.frombuffer(s, np.uint64) for s in rows.values()])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    small, large = sets.where("blocks = 1"), sets.where("blocks > 1")
    links = small.groupBy("component").applyInArrow(search, "a long, b long")
    if large.head(1):
        links = links.union(_links_of_large_clusters(large, search))
    groups = connected_components(links).withColumnRenamed("node", "first")
    component = F.coalesce("component", "first", "id")
    return members.join(groups, "first", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _links_of_large_clusters(sets: DataFrame, search) -> DataFrame:
    """Links within clusters of several blocks.

    The center is the document linked to the most others of the first block.
    After each block has been searched with the center in it, the documents
    that do not hang on it meet every block, so that no pair is missed. A cluster
    whose first block is empty has no center, and all its documents meet.
    """

    def center(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        _, index, held = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        sizes = np.array([len(s) for s in parts])
        at = int(np.argmax(np.add.reduceat(held[index], np.cumsum(sizes) - sizes) / sizes))
        return table.slice(at, 1)

    centers = stage_table(sets.where("block = 0").groupBy("component").applyInArrow(center, sets.schema), "centers")
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    spread = centers.select("id", "component", "blocks", block, "shingles")
    found = stage_table(sets.union(spread).groupBy("component", "block").applyInArrow(search, "a long, b long"), "links")
    hung = connected_components(found).withColumnRenamed("node", "id").withColumnRenamed("component", "part")
    parts = sets.select("id", "component").join(hung, "id", "left").withColumn("part", F.coalesce("part", "id"))
    main = centers.select("id", "component").join(hung, "id", "left").select("component", F.coalesce("part", "id").alias("main"))
    apart = parts.join(main, "component", "left").where("main is null or part <> main").select("id")
    rest = sets.join(apart, "id", "left_semi")
    n = rest.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("long").alias("groups"))
    rest = rest.join(n, "component").withColumn("own", F.pmod(F.xxhash64("id", F.lit(1)), F.col("groups")))
    meet = rest.select("id", "component", block, "own", "shingles").union(
        sets.join(n, "component").select(
            "id", "component", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("own"), "shingles"
        )
    )
    return found.union(meet.groupBy("component", "block", "own").applyInArrow(search, "a long, b long"))
