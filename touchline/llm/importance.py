"""Documents drawn so that their words are spread like those of a target text collection.

Words and short runs of words fall into hash buckets. A bucket's gain is the log
of how much commoner it is in the target than in the documents; a document's
weight is its mean gain. Weight plus a random term by the Gumbel law, fixed by
seed and id, makes the score, and the highest scores are drawn: sampling without
replacement in proportion to the weights' exponentials.

Counts cover all documents and all targets. The driver gets one row for each
bucket, however many documents there are. Ranks are numbered range by range, so
no task holds all scores. Gains, weights and scores are in thousandths.

A null or empty text has no words, weight 0 and is never drawn as long as
`min_words` is positive. Empty tables give no rows. Ids are unique and not null;
only the named columns are read, so other columns can't clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.gram_table import GramTable, text_grams
from touchline.llm.staging import stage_table
from touchline.llm.word_pieces import text_slices
from touchline.operators.sequence import with_sequence

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket, repeats counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = GramTable(buckets)
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                for _, _ in table.intern(text_grams(part["text"], longest)):
                    taken = np.flatnonzero(table.count)
                    np.add.at(total, table.bucket[taken], table.count[taken])
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(total)], ["bucket", "n"])

    parts = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "bucket int, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much commoner each bucket is in the target, every count taken as one more."""
    all_docs, all_target = (float(counts.sum() + len(counts)) for counts in (docs, target))
    ratios = ((t + 1.0) * all_docs / ((s + 1.0) * all_target) for s, t in zip(docs.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """`n_words`, `n_features` (n-grams) and `weight` (their mean gain, rounded down; 0 without any) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = GramTable(len(gains))
        for batch in batches:
            for part in text_slices(batch):
                grams = text_grams(part["text"], longest)
                total = np.zeros(part.num_rows, np.int64)
                for block, slots in table.intern(grams):
                    np.add.at(total, grams.text[block], gains[table.bucket[slots]])
                features = np.bincount(grams.text, minlength=part.num_rows)
                weight = total // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, (grams.words, features, weight))], ["id", "n_words", "n_features", "weight"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def gumbel(key: Column, seed: int) -> Column:
    """Thousandths of a random number by the Gumbel law, fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    longest: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Every document's `n_words`, `n_features`, `weight`, `score` and `rank`: its place among those drawn, else null.

    Drawn are `percent` of the documents with at least `min_words` words, the
    highest scores first and the smaller id on ties. `target` has the same text
    column. `buckets` bounds what the driver and each task hold.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, text_col, buckets, longest))
    weighed = weigh_documents(docs, gains, id_col, text_col, longest)
    scored = stage_table(weighed.withColumn("score", F.col("weight") + gumbel(F.col(id_col), seed)), "scored-documents")
    long_enough = scored.where(F.col("n_words") >= min_words).select(id_col, "score")
    drawn = long_enough.count() * percent // 100
    ranked = with_sequence(long_enough, [F.desc("score"), F.asc(id_col)], "rank").where(F.col("rank") <= drawn)
    return scored.join(ranked.select(id_col, "rank"), id_col, "left")
