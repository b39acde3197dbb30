"""TF-IDF index and cosine retrieval as relational Spark jobs.

Terms are lower-cased runs of two or more Unicode letters, digits or `_`,
plus each adjacent pair joined by a space. The index is a vocabulary table
`(term, df, idf)` with `idf = ln((1 + N) / (1 + df)) + 1` and a postings
table `(source, doc_id, term, tf, weight)` whose weights are L2-normalised
per chunk. A search is an equi-join of its terms to the postings, rare terms
first; what common terms could add at most decides which chunks are scored at
all, so no query is ever paired with every chunk.

Spark can't foresee how many terms a text has, and would take the largest
tables for small ones and send them whole to every task. Joins with tables that
grow with the corpus therefore ask for a merge join.

Sums that decide rankings (norms and scores) are exact decimal sums, so
identical chunks get bit-identical scores whatever the summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.text import WORD_CHAR
from touchline.session import checkpoint_root
from touchline.sources.versions import VersionedTables

TOKEN = f"{WORD_CHAR}{{2,}}"
# Exact type for sums of squared weights and of score contributions.
SUM_TYPE = "decimal(38,18)"
# Scores closer than this count as tied.
SCORE_PLACES = 12
CHUNK_KEY = ["source", "doc_id"]
# The rarest terms of a query are scored first, up to so many postings for each chunk asked for.
SEED_POSTINGS = 4
# Bounds are sums of doubles, scores of decimals; a chunk is skipped only if it falls short by more than this.
MARGIN = 1e-9


def terms(text: Column) -> Column:
    """Unigrams and adjacent bigrams of a text, in order."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)
    pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(tokens, F.lit(1), pairs), F.slice(tokens, F.lit(2), pairs), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.concat(tokens, bigrams)


def _term_counts(rows: DataFrame, key: list[str], text: str) -> DataFrame:
    return rows.select(*key, F.explode(terms(F.col(text))).alias("term")).groupBy(*key, "term").agg(
        F.count("*").alias("tf")
    )


def _normalised(weighted: DataFrame, key: list[str]) -> DataFrame:
    """Divide `raw` by the L2 norm of its group (exact sum of squares)."""
    w = Window.partitionBy(*key)
    norm = F.sqrt(F.sum((F.col("raw") * F.col("raw")).cast(SUM_TYPE)).over(w).cast("double"))
    return weighted.withColumn("weight", F.col("raw") / norm).drop("raw")


@dataclass
class TfidfIndex:
    """Chunks, vocabulary and postings of a corpus."""

    chunks: DataFrame
    vocabulary: DataFrame
    postings: DataFrame


def build_index(chunks: DataFrame) -> TfidfIndex:
    """Index the chunk texts (never titles): no stop words and no frequency cut."""
    counts = _term_counts(chunks, CHUNK_KEY, "text")
    n = chunks.agg(F.count("*").alias("n"))
    vocabulary = (
        counts.groupBy("term")
        .agg(F.count("*").alias("df"))
        .crossJoin(F.broadcast(n))
        .select("term", "df", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf"))
    )
    weighted = counts.join(vocabulary.select("term", "idf").hint("merge"), "term").select(
        *CHUNK_KEY, "term", "tf", (F.col("tf") * F.col("idf")).alias("raw")
    )
    postings = _normalised(weighted, CHUNK_KEY)
    return TfidfIndex(chunks, vocabulary, postings.select(*CHUNK_KEY, "term", "tf", "weight"))


def stored_tables(spark: SparkSession, path: str) -> VersionedTables:
    """The versions of an index stored at `path`."""
    return VersionedTables(spark, path, ("chunks", "vocabulary", "postings"))


def load_index(store: VersionedTables, version: int) -> TfidfIndex:
    """The chunks, vocabulary and postings of one stored version."""
    return TfidfIndex(*(store.read(table, version) for table in store.tables))


def checkpointed(index: TfidfIndex, chunks_stored: bool = False) -> TfidfIndex:
    """The index with its tables checkpointed, for jobs that read them several times.

    `chunks_stored` says the chunk table is already a stored table.
    """
    return TfidfIndex(
        index.chunks if chunks_stored else index.chunks.checkpoint(eager=True),
        index.vocabulary.checkpoint(eager=True),
        index.postings.checkpoint(eager=True),
    )


def load_or_build_index(spark: SparkSession, chunks: DataFrame, path: str, force: bool = False) -> TfidfIndex:
    """Reuse the newest index stored at `path`; build and store a new version when there is none or `force` is set.

    A new version holds nothing but the given chunks. An empty corpus is an error.
    """
    store = stored_tables(spark, path)
    complete = store.complete()
    if complete and not force:
        return load_index(store, complete[-1])
    if chunks.isEmpty():
        raise ValueError("the corpus yields no chunk to index")
    version = store.next_number()
    index = build_index(store.write("chunks", version, chunks))
    store.write("vocabulary", version, index.vocabulary)
    store.write("postings", version, index.postings)
    return load_index(store, version)


def query_vectors(queries: DataFrame, vocabulary: DataFrame, key: str = "query_id", text: str = "query") -> DataFrame:
    """`(key, term, weight)` of each query: corpus idf, unknown terms dropped before normalising."""
    counts = _term_counts(queries, [key], text)
    known = counts.join(vocabulary.select("term", "idf").hint("merge"), "term").select(
        key, "term", (F.col("tf") * F.col("idf")).alias("raw")
    )
    return _normalised(known, [key])


def _scores(terms: DataFrame, postings: DataFrame, key: str, on: list[str]) -> DataFrame:
    """The exact sum of weight products of each query and chunk, over terms joined to postings by `on`."""
    products = terms.join(postings.hint("merge"), on).select(key, *CHUNK_KEY, (F.col("weight") * F.col("chunk_weight")).cast(SUM_TYPE).alias("score"))
    return products.groupBy(key, *CHUNK_KEY).agg(F.sum("score").alias("score"))


def _bounded_terms(vectors: DataFrame, postings: DataFrame, key: str, k: str) -> DataFrame:
    """Query terms with the most that each can add to a score, and `rarer`: the postings of the query's rarer terms."""
    known = postings.groupBy("term").agg(F.max("chunk_weight").alias("largest"), F.count("*").alias("df"))
    rarer = Window.partitionBy(key).orderBy("df", "term").rowsBetween(Window.unboundedPreceding, -1)
    return vectors.join(known.hint("merge"), "term").select(
        key, k, "term", "weight", (F.col("weight") * F.col("largest")).alias("bound"), F.coalesce(F.sum("df").over(rarer), F.lit(0)).alias("rarer")
    )


def matching_chunks(vectors: DataFrame, index: TfidfIndex, key: str, k: str, largest: int) -> DataFrame:
    """`(key, source, doc_id, score)` of all chunks that can be among the top `k` of a query, and of some others.

    The rarest terms of a query come first. The k-th best score that they reach
    alone is a floor for the final one. Common terms that stay below that floor
    even together can't bring a chunk to the top by themselves, so their
    postings are looked up only for chunks found by other terms that still can
    get there. Work therefore follows the rare terms, not queries times chunks.
    """
    checkpoint_root(vectors.sparkSession)
    postings = index.postings.select(*CHUNK_KEY, "term", F.col("weight").alias("chunk_weight"))
    terms = _bounded_terms(vectors, postings, key, k).checkpoint()
    first = _scores(terms.where(F.col("rarer") < SEED_POSTINGS * F.col(k)), postings, key, ["term"])
    best = Window.partitionBy(key).orderBy(F.desc("score"))
    ranked = first.withColumn("place", F.row_number().over(best)).where(F.col("place") <= largest)
    floors = ranked.join(terms.select(key, k).distinct(), key).where(F.col("place") == F.col(k)).select(key, (F.col("score").cast("double") - MARGIN).alias("floor"))
    together = F.sum("bound").over(Window.partitionBy(key).orderBy("bound", "term").rowsBetween(Window.unboundedPreceding, 0))
    split = terms.join(floors, key, "left").withColumn("leads", together >= F.coalesce("floor", F.lit(0.0))).checkpoint()
    others = split.where("not leads")
    rest = others.groupBy(key, "floor").agg(F.sum("bound").alias("rest"))
    found = _scores(split.where("leads"), postings, key, ["term"]).join(rest, key, "left")
    found = found.where(F.col("rest").isNull() | (F.col("score") + F.col("rest") >= F.col("floor"))).select(key, *CHUNK_KEY, "score").checkpoint()
    looked_up = _scores(found.select(key, *CHUNK_KEY).hint("merge").join(others.select(key, "term", "weight"), key), postings, key, [*CHUNK_KEY, "term"])
    return found.unionByName(looked_up).groupBy(key, *CHUNK_KEY).agg(F.sum("score").alias("score"))


def retrieve(
    queries: DataFrame,
    index: TfidfIndex,
    key: str = "query_id",
    text: str = "query",
    k: str = "k",
) -> DataFrame:
    """Top `k` chunks of each query by cosine similarity: `(key, rank, source, doc_id, title, score)`.

    There is no threshold: when fewer than `k` chunks share a term with the
    query, zero-score chunks fill the list in `doc_id, source` order. Ties go
    to the smaller `doc_id`, then `source`. A null or non-positive `k` gives
    no rows.
    """
    chunks = index.chunks.count()
    wanted = queries.filter(F.col(k) >= 1).select(key, text, F.least(F.col(k), F.lit(chunks)).cast("int").alias(k))
    largest = wanted.agg(F.max(k)).collect()[0][0] or 0
    vectors = query_vectors(wanted, index.vocabulary, key, text).join(wanted.select(key, k), key)
    scored = matching_chunks(vectors, index, key, k, largest)
    # Zero-score fill: the first chunks in (doc_id, source) order, as many as the largest k asks for.
    first_chunks = index.chunks.select(*CHUNK_KEY).orderBy("doc_id", "source").limit(int(largest))
    fill = first_chunks.select(
        *CHUNK_KEY, F.row_number().over(Window.orderBy("doc_id", "source")).alias("fill_rank")
    )
    zero = (
        wanted.select(key, F.explode(F.sequence(F.lit(1), F.col(k))).alias("fill_rank"))
        .join(fill, "fill_rank")
        .select(key, *CHUNK_KEY, F.lit(0).cast(SUM_TYPE).alias("score"))
    )
    candidates = scored.unionByName(zero).groupBy(key, *CHUNK_KEY).agg(F.max("score").alias("score"))
    order = Window.partitionBy(key).orderBy(F.desc(F.round("score", SCORE_PLACES)), "doc_id", "source")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(int(largest)))
    limited = ranked.join(wanted.select(key, k), key).filter(F.col("rank") <= F.col(k))
    titles = index.chunks.select(*CHUNK_KEY, "title")
    return limited.join(titles.hint("merge"), CHUNK_KEY).select(
        key, F.col("rank").cast("int").alias("rank"), "doc_id", "source", "title", F.col("score").cast("double").alias("score")
    )
