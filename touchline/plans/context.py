"""Jobs that pick, clean and order the background context of every match."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import context as C
from touchline.operators import summary as S
from touchline.operators import tfidf
from touchline.operators.documents import chunk_documents
from touchline.plans.inputs import MatchFeed, spread
from touchline.plans.summary import team_order


class MatchContext:
    """The tables the context jobs share, built once per job and checkpointed where reused."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.feed = MatchFeed(spark, tables_dir, reuse=True)

    def table(self, name: str) -> DataFrame:
        return self.feed.table(name)

    @cached_property
    def team_order(self) -> DataFrame:
        return team_order(self.feed).checkpoint(eager=True)

    @cached_property
    def team_leaders(self) -> DataFrame:
        return S.team_leaders(self.feed.team_metrics).select("match_id", "leader", "row.team", "value")

    @cached_property
    def player_leaders(self) -> DataFrame:
        return S.player_leaders(self.feed.player_metrics).select("match_id", "leader", "row.team", "row.player", "value")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("team_aliases")

    @cached_property
    def chunks(self) -> DataFrame:
        return chunk_documents(spread(self.table("context_docs"))).checkpoint(eager=True)

    @cached_property
    def facts(self) -> DataFrame:
        return C.chunk_facts(self.chunks, self.aliases).checkpoint(eager=True)

    @cached_property
    def alias_sets(self) -> DataFrame:
        return C.team_alias_sets(self.team_order.select("team"), self.aliases).checkpoint(eager=True)

    @cached_property
    def match_aliases(self) -> DataFrame:
        return C.match_aliases(self.team_order, self.alias_sets)

    @cached_property
    def queries(self) -> DataFrame:
        return C.context_queries(self.team_order, self.team_leaders, self.player_leaders)

    @cached_property
    def hits(self) -> DataFrame:
        """Top chunks of every context query; each distinct query text is scored once."""
        texts = self.queries.select(F.col("query").alias("query_id"), "query", "k").distinct()
        index = tfidf.checkpointed(tfidf.build_index(self.chunks), chunks_stored=True)
        found = tfidf.retrieve(texts, index, key="query_id", text="query", k="k")
        return (
            self.queries.join(found, self.queries["query"] == found["query_id"])
            .select("match_id", "query_ordinal", "rank", "doc_id", "source", "title", "score")
            .checkpoint(eager=True)
        )

    @cached_property
    def kept(self) -> DataFrame:
        return C.filter_contexts(self.hits, self.facts, self.match_aliases)

    @cached_property
    def deduped(self) -> DataFrame:
        return C.dedupe_hits(self.kept, self.facts)

    @cached_property
    def prioritized(self) -> DataFrame:
        return C.prioritize(self.deduped, self.facts, self.match_aliases).checkpoint(eager=True)

    @cached_property
    def snippets(self) -> DataFrame:
        return self.chunks.select("source", "doc_id", C.clean_snippet(F.col("text")).alias("snippet"))

    @cached_property
    def best(self) -> DataFrame:
        return C.best_snippet_per_title(self.prioritized, self.snippets)

    @cached_property
    def filled(self) -> DataFrame:
        return C.fill_snippets(self.best, self.table("fallback_snippets"))

    @cached_property
    def display(self) -> DataFrame:
        return C.display_order(self.filled, self.match_aliases, C.alias_catalog(self.aliases))


def team_alias_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alias spelling of each club seen in valid events."""
    feed = MatchFeed(spark, tables_dir)
    return C.team_alias_sets(feed.valid.select("team"), feed.table("team_aliases"))


def chunk_team_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club aliases each chunk mentions, once per chunk."""
    feed = MatchFeed(spark, tables_dir)
    return C.chunk_team_mentions(chunk_documents(feed.table("context_docs")), feed.table("team_aliases"))


def team_document_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each chunk is explicitly about one club."""
    feed = MatchFeed(spark, tables_dir)
    return C.team_document_flags(chunk_documents(feed.table("context_docs")), feed.table("team_aliases"))


def clean_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The display snippet of every chunk."""
    chunks = chunk_documents(MatchFeed(spark, tables_dir).table("context_docs"))
    return chunks.select("source", "doc_id", C.clean_snippet(F.col("text")).alias("snippet"))


def match_context_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered retrieval queries of every match."""
    return MatchContext(spark, tables_dir).queries


def match_context_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five chunks for every context query of every match."""
    return MatchContext(spark, tables_dir).hits


def filter_match_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrieved chunks that are safe for their match."""
    return MatchContext(spark, tables_dir).kept


def dedupe_context_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first occurrence of each chunk per match."""
    return MatchContext(spark, tables_dir).deduped


def prioritize_match_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's kept chunks in priority order."""
    return MatchContext(spark, tables_dir).prioritized


def best_snippet_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, one context per normalized title with its longest snippet."""
    return MatchContext(spark, tables_dir).best


def fill_missing_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every display context with an explanatory text."""
    return MatchContext(spark, tables_dir).filled


def display_order_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's display contexts in report order."""
    return MatchContext(spark, tables_dir).display


def pack_context_budget(spark: SparkSession, tables_dir: str, max_chars: int = C.PACK_MAX_CHARS) -> DataFrame:
    """Each match's contexts packed into one numbered block within a character budget."""
    ctx = MatchContext(spark, tables_dir)
    return C.pack_contexts(ctx.prioritized, ctx.facts, ctx.team_order, max_chars)


def club_document_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents and chunks mention each club that plays; clubs that nothing mentions have 0."""
    feed = MatchFeed(spark, tables_dir)
    teams, aliases = feed.valid.select("team").distinct(), feed.table("team_aliases")
    mentions = C.chunk_team_mentions(chunk_documents(feed.table("context_docs")), aliases)
    named = C.team_alias_sets(teams, aliases).join(mentions, "alias").select("team", "source", "doc_id").distinct()
    counts = named.groupBy("team").agg(F.count_distinct("source").alias("documents"), F.count("*").alias("chunks"))
    return teams.join(counts, "team", "left").fillna(0, ["documents", "chunks"])
