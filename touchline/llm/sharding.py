"""Shards of near-equal size from a k-d tree over document metadata.

The rows are split in two again and again: along the dimension in which a
node's rows spread widest, at the weighted median (or the quantile that suits
an odd number of shards), until each leaf is one shard. A median is found by
sums over value ranges, each pass inside the range that holds it; rows alike
in the dimension are told apart by the hash of their text, and copies of one
text only by their id. So equal texts share a shard unless their group itself
has to be cut.

Only sums for (node, range) reach the driver: at most the number of shards
times RANGES rows. Null texts have no bytes, null dimensions count as 0. An
empty table gives no rows. Only the named columns are read, so others can't
clash. Ids are unique and not null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import stage_table

RANGES = 1_024
ROW_BYTES = 16
#: Share of a shard's target that may stay uncut at a split.
SLACK = 0.001
#: Rows numbered together within a shard.
NUMBERED_ROWS = 50_000

Interval = tuple[float, float]


def _numbers(name: str, values: dict[int, float], of: Column) -> Column:
    """The value that each node has, as a column."""
    table = F.create_map(*(F.lit(x) for node, v in values.items() for x in (node, float(v))))
    return table[of].alias(name)


def _split_nodes(rows: DataFrame, open_nodes: dict[int, int], scale: list[float], target: float) -> Column:
    """Whether each row of the open nodes goes left. `open_nodes` gives the number of shards below each node."""
    node = F.col("node")
    rows = rows.where(node.isin(list(open_nodes)))
    sizes = range(len(scale))
    spans = [F.struct(F.min(F.col("dims")[i]).alias("low"), F.max(F.col("dims")[i]).alias("high")).alias(f"d{i}") for i in sizes]
    widest: dict[int, int] = {}
    needs: dict[int, float] = {}
    cells: dict[int, list[Interval]] = {}
    for r in rows.groupBy("node").agg(F.sum("size").alias("size"), *spans).collect():
        widest[r.node] = max(sizes, key=lambda i: (r[f"d{i}"].high - r[f"d{i}"].low) / scale[i])
        span = r[f"d{widest[r.node]}"]
        needs[r.node] = r["size"] * (open_nodes[r.node] // 2) / open_nodes[r.node]
        cells[r.node] = [(span.low, span.high + 1.0), (0.0, 1.0), (0.0, 1.0)]
    keys = [F.col("dims")[_numbers("d", widest, node).cast("int")], F.col("text_key"), F.col("id_key")]
    done: set[int] = set()
    for key in (0, 0, 1, 1, 2, 2):
        left = {n: c for n, c in cells.items() if n not in done}
        if not left:
            break
        inside = node.isin(list(left))
        for i in range(key + 1):
            low, high = (_numbers("x", {n: c[i][end] for n, c in left.items()}, node) for end in (0, 1))
            inside &= (keys[i] >= low) & (keys[i] < high)
        place = F.floor((keys[key] - low) / (high - low) * RANGES).alias("range")
        sums: dict[int, list[tuple[int, float]]] = {n: [] for n in left}
        for r in rows.where(inside).groupBy("node", place).agg(F.sum("size").alias("size")).collect():
            sums[r.node].append((r["range"], r["size"]))
        for n, found in sums.items():
            low_n, high_n = cells[n][key]
            at, weight = 0, 0.0
            for at, weight in sorted(found):
                if needs[n] < weight:
                    break
                needs[n] -= weight
            step = (high_n - low_n) / RANGES
            cells[n][key] = (low_n + at * step, low_n + (at + 1) * step)
            if weight <= SLACK * target:
                done.add(n)
                cells[n][key + 1 :] = [(-1.0, -1.0)] * (2 - key)
    goes_left = F.lit(False)
    for i in (2, 1, 0):
        low, high = (_numbers("x", {n: c[i][end] for n, c in cells.items()}, node) for end in (0, 1))
        goes_left = (keys[i] < low) | ((keys[i] < high) & goes_left)
    return goes_left


def shard_documents(
    docs: DataFrame, shards: int, dimensions: Sequence[Column], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's `size` in bytes, `text_crc32`, `shard` from 0 and `slot`, its number from 0 within the shard.

    `dimensions` are numeric columns over `docs`.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(*(F.coalesce(d.cast("double"), F.lit(0.0)) for d in dimensions)).alias("dims"),
    )
    unit = float(1 << 32)
    keys = {"text_key": F.pmod(F.xxhash64("text_crc32", "size"), F.lit(1 << 32)) / unit, "id_key": F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / unit}
    rows = stage_table(rows.withColumns(keys), "document-sizes")
    spread = [F.max(F.col("dims")[i]) - F.min(F.col("dims")[i]) for i in range(len(dimensions))]
    total, count, *scale = rows.agg(F.sum("size"), F.count("*"), *spread).head()
    placed = rows.withColumn("node", F.lit(0))
    leaves = {0: (0, shards)}  # for each node, its first shard and how many it has
    while count and (open_nodes := {n: k for n, (_, k) in leaves.items() if k > 1}):
        left = _split_nodes(placed, open_nodes, [s or 1.0 for s in scale], total / shards)
        below = {n: v for n, v in leaves.items() if v[1] == 1}
        for n, k in open_nodes.items():
            first = leaves[n][0]
            below[first], below[first + k // 2] = (first, k // 2), (first + k // 2, k - k // 2)
        right = _numbers("right", {n: leaves[n][0] + k // 2 for n, k in open_nodes.items()}, F.col("node")).cast("int")
        moved = F.when(F.col("node").isin(list(open_nodes)) & ~left, right).otherwise(F.col("node"))
        placed = stage_table(placed.withColumn("node", moved), "tree-level")
        leaves = below
    parts = -(-(count or 1) // (shards * NUMBERED_ROWS))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)))
    counts = placed.groupBy("node", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("node").orderBy("part")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("node", "part").orderBy("id")) - 1
    numbered = placed.withColumn("number", number).join(counts.select("node", "part", before.alias("before")), ["node", "part"])
    return numbered.select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("node").alias("shard"), (F.col("before") + F.col("number")).cast("long").alias("slot")
    )
