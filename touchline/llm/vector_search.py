"""Nearest neighbours with randomly rotated one-bit codes.

A vector's offset from the mean is turned by a random rotation and kept as the
signs of its coordinates, its length and one correction scalar. From these
bits and a query the inner product is estimated without bias and with a known
error bound; only vectors whose lowest possible distance is within the k-th
smallest upper bound are measured exactly.

Queries and vectors meet in blocks: every pair of a query block and a vector
block is one group of bounded size, and each group returns k rows a query.
Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part. A search over nothing returns nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024
#: Standard deviations of the estimate's error that the bounds allow for.
ERROR_WIDTH = 4.0


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance from the center, and the inner product of each code with its vector."""
    offset = vectors - center
    length = np.sqrt((offset**2).sum(axis=1))
    unit = (offset / np.where(length, length, 1)[:, None]) @ turn
    return np.packbits(unit >= 0, axis=1), length, np.abs(unit).sum(axis=1) / np.sqrt(len(center))


def nearest_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, center: np.ndarray, turn: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """(query id, vector id, distance) of each query's k nearest vectors of a block, itself left out."""
    codes, length, agreement = encode(vectors, center, turn)
    size = len(center)
    agreement = np.maximum(agreement, 1e-6)
    spread = np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement * ERROR_WIDTH / np.sqrt(max(size - 1, 1))
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    turned = (queries - center) @ turn
    padded = np.zeros((len(queries), codes.shape[1] * 8))
    padded[:, :size] = turned
    columns = np.ascontiguousarray(codes.T)
    out = []
    for i, query in enumerate(queries):
        sums = padded[i].reshape(-1, 8) @ byte_bits.T  # for each byte of a code, the sum that each of its values stands for
        inner = sum(sums[j][column] for j, column in enumerate(columns)) / np.sqrt(size) / agreement
        reach = np.sqrt((turned[i] ** 2).sum())
        middle = length**2 + reach**2 - 2 * length * inner
        error = 2 * length * reach * spread + 1e-9
        other = ids != query_ids[i]
        upper = (middle + error)[other]
        if not len(upper):
            continue
        limit = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
        at = np.flatnonzero(other & (middle - error <= limit))
        exact = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[at], exact))[:k]
        out += zip([int(query_ids[i])] * len(best), ids[at[best]].tolist(), exact[best].tolist(), strict=True)
    return out


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10
) -> DataFrame:
    """For each query its k nearest vectors: query_id, rank from 1, the id column and the Euclidean distance as score.

    A query doesn't find the row of its own id. Ids are integers. Ties go to the smaller id.
    """
    sound = F.size(F.filter(F.col("v"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))) == 0
    vectors, queries = (
        t.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull() & sound & F.exists("v", lambda x: x != 0))
        for t in (vectors, queries)
    )
    result = f"query_id long, rank int, {id_col} long, score double"
    lengths = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    size, count = lengths
    vectors, queries = (t.where(F.size("v") == size) for t in (vectors, queries))
    means = vectors.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("x")).orderBy("i").collect()
    center, turn = np.array([m.x for m in means]), rotation(size)
    blocks = -(-count // BLOCK_ROWS)
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(t: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        others = F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))
        return t.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(n)).alias(own), F.explode(others).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, points = ([t["id"].to_numpy() for t in (asked, held)], [pc.list_flatten(t["v"]).to_numpy().reshape(-1, size) for t in (asked, held)])
        rows = nearest_in_block(points[0], ids[0], points[1], ids[1], center, turn, k) if len(ids[0]) and len(ids[1]) else []
        query, found, score = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), id_col: pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})

    asked = dealt(queries, "q", query_blocks, "b", blocks).groupBy("q", "b")
    held = dealt(vectors, "b", blocks, "q", query_blocks).groupBy("q", "b")
    found = asked.cogroup(held).applyInArrow(search, f"query_id long, {id_col} long, score double")
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_col, "score")
