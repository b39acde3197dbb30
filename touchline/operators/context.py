"""Choosing, cleaning and ordering background context for every match.

Chunk-level facts (mentioned aliases, the team-document flag, the clean
snippet) are computed once per chunk and joined to matches by key. Per-match
work only ever joins a match's own hits with its own teams' aliases, so the
fan-out of every join is bounded by what one match retrieved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import WS, contains_phrase, normalize_text, squash_whitespace, strip_whitespace
from touchline.operators.phrases import phrase_hits, substring_hits

# Query templates: per team, then the leaders, then fixed topics.
TEAM_TACTICS_SUFFIX = " contexto tactico analisis partido StatsBomb xG presiones recuperaciones"
TOP_TEAM_QUERY = ("estilo tactico ", " StatsBomb")
RECOVERIES_QUERY = ("recuperaciones presion contexto tactico ", "")
TOP_PLAYER_QUERY = ("perfil jugador ", " StatsBomb")
FIXED_QUERIES = (
    "metricas StatsBomb xG OBV presiones recuperaciones tiros pases",
    "intensidad temporal zonas progresion lectura tactica StatsBomb",
    "como interpretar informe partido datos StatsBomb Kafka Spark RAG",
)
CONTEXT_K = 5

# Substrings that make a chunk about no club a generic method document.
GENERIC_TERMS = (
    "statsbomb", "xg", "obv", "presiones", "recuperaciones", "structured streaming", "kafka", "spark",
    "informe", "métricas", "metricas", "calidad de datos", "glosario", "zonas", "intensidad",
)
# Topic tiers of generic documents, in priority order (first match wins; everything else is tier 4).
RETRIEVAL_TIERS = (
    ("métricas statsbomb", "metricas statsbomb", "glosario", "eventos statsbomb"),
    ("interpretar el informe", "lectura táctica", "lectura tactica"),
    ("intensidad", "zonas", "progresión", "progresion"),
    ("calidad de datos", "pipeline", "rag"),
)
DISPLAY_TIERS = (
    ("métricas statsbomb", "metricas statsbomb", "glosario"),
    RETRIEVAL_TIERS[1],
    RETRIEVAL_TIERS[2],
    RETRIEVAL_TIERS[3],
)
OTHER_TIER = 4
DEDUPE_TEXT_CHARS = 80
HEADING_MAX_WORDS = 5
DEFAULT_SNIPPET = "Documento de contexto sin fragmento disponible; se muestra solo como referencia."
PACK_MAX_CHARS = 2200
PACK_MIN_CUT = 120
EMPTY_CONTEXT = "No hay contexto documental recuperado para este partido."
CHUNK_KEY = ["source", "doc_id"]


def _any_contains(text: Column, terms: tuple[str, ...]) -> Column:
    cond = None
    for t in terms:
        cond = text.contains(t) if cond is None else (cond | text.contains(t))
    return cond


def tier(text: Column, tiers: tuple[tuple[str, ...], ...]) -> Column:
    """The first tier whose terms occur in `text`, else the last tier."""
    out = None
    for i, terms in enumerate(tiers):
        cond = _any_contains(text, terms)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out.otherwise(F.lit(OTHER_TIER))


def alias_catalog(aliases: DataFrame) -> DataFrame:
    """`(canonical, alias)` with aliases normalized; empty aliases and repeats dropped."""
    return (
        aliases.select("canonical", normalize_text(F.col("alias")).alias("alias"))
        .filter(F.col("alias") != "")
        .distinct()
    )


def team_alias_sets(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every spelling that may name each team: `(team, alias)`.

    A team's aliases are its normalized name plus every alias of each
    catalog group in which some alias equals that name, occurs in it as a
    phrase, or contains it as a phrase.
    """
    names = teams.select("team").distinct().withColumn("n", normalize_text(F.col("team"))).filter(F.col("n") != "")
    catalog = alias_catalog(aliases)
    equal = names.join(catalog, names["n"] == catalog["alias"]).select("team", "canonical")
    alias_in_name = phrase_hits(names, "n", catalog, "alias").select("team", "canonical")
    name_in_alias = phrase_hits(catalog.withColumnRenamed("alias", "a"), "a", names, "n").select("team", "canonical")
    groups = equal.unionByName(alias_in_name).unionByName(name_in_alias).distinct()
    expanded = groups.join(catalog, "canonical").select("team", "alias")
    own = names.select("team", F.col("n").alias("alias"))
    return expanded.unionByName(own).distinct()


def haystack(chunks: DataFrame) -> Column:
    """The text a chunk is searched in for club mentions."""
    return F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("source", F.lit("")),
                       F.coalesce("text", F.lit("")), F.coalesce("doc_id", F.lit("")))


def chunk_team_mentions(chunks: DataFrame, aliases: DataFrame) -> DataFrame:
    """`(source, doc_id, alias)` for every catalog alias that occurs as a phrase in a chunk."""
    texts = chunks.select(*CHUNK_KEY, normalize_text(haystack(chunks)).alias("hay"))
    names = alias_catalog(aliases).select("alias").distinct()
    return phrase_hits(texts, "hay", names, "alias").select(*CHUNK_KEY, "alias").distinct()


def team_document_flags(chunks: DataFrame, aliases: DataFrame) -> DataFrame:
    """`(source, doc_id, is_team_document)`: whether a chunk is explicitly about one club."""
    raw = F.lower(haystack(chunks))
    marked = (
        raw.contains("tipo_documento: equipo")
        | normalize_text(raw).contains("tipo documento equipo")
        | raw.rlike(f"(^|[^\\p{{L}}\\p{{N}}_])equipo{WS}*[:=]{WS}*[a-záéíóúüñç]")
    )
    base = chunks.select(
        *CHUNK_KEY,
        F.coalesce(marked, F.lit(False)).alias("marked"),
        normalize_text(F.col("title")).alias("n_title"),
        normalize_text(F.col("source")).alias("n_source"),
        normalize_text(F.col("doc_id")).alias("n_doc_id"),
    )
    names = alias_catalog(aliases).select("alias").distinct()
    by_title = base.join(names, base["n_title"] == names["alias"], "left_semi").select(*CHUNK_KEY)
    by_source = phrase_hits(base, "n_source", names, "alias").select(*CHUNK_KEY)
    by_id = phrase_hits(base, "n_doc_id", names, "alias").select(*CHUNK_KEY)
    named = by_title.unionByName(by_source).unionByName(by_id).distinct().withColumn("named", F.lit(True))
    return base.join(named, CHUNK_KEY, "left").select(
        *CHUNK_KEY, (F.col("marked") | F.coalesce(F.col("named"), F.lit(False))).alias("is_team_document")
    )


def chunk_facts(chunks: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per chunk: text, normalized parts, mentioned aliases and the team-document flag."""
    mentions = chunk_team_mentions(chunks, aliases).groupBy(*CHUNK_KEY).agg(F.collect_set("alias").alias("mentioned"))
    flags = team_document_flags(chunks, aliases)
    return (
        chunks.select(*CHUNK_KEY, "title", "text", normalize_text(haystack(chunks)).alias("hay"))
        .join(mentions, CHUNK_KEY, "left")
        .join(flags, CHUNK_KEY, "left")
        .withColumn("mentioned", F.coalesce("mentioned", F.array().cast("array<string>")))
    )


def context_queries(team_order: DataFrame, team_leaders: DataFrame, player_leaders: DataFrame) -> DataFrame:
    """Ordered retrieval queries of every match: `(match_id, query_ordinal, query, k)`."""
    teams = team_order.groupBy("match_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("team_index", "team"))), lambda s: s["team"]).alias("teams")
    )
    leader_team = (
        team_leaders.filter(F.col("leader").isin("top_team_by_total_events", "top_team_by_recoveries"))
        .groupBy("match_id")
        .agg(
            F.max(F.when(F.col("leader") == "top_team_by_total_events", F.col("team"))).alias("t"),
            F.max(F.when(F.col("leader") == "top_team_by_recoveries", F.col("team"))).alias("r"),
        )
    )
    top_player = player_leaders.filter(F.col("leader") == "top_player_by_participation").select(
        "match_id", F.col("player").alias("p")
    )
    joined = teams.join(leader_team, "match_id", "left").join(top_player, "match_id", "left")
    t, r, p = F.col("t"), F.col("r"), F.col("p")

    def present(c: Column) -> Column:
        return c.isNotNull() & (c != "")

    per_team = F.flatten(F.transform("teams", lambda x: F.array(x, F.concat(x, F.lit(TEAM_TACTICS_SUFFIX)))))
    leader_queries = F.array_compact(
        F.array(
            F.when(present(t), F.concat(F.lit(TOP_TEAM_QUERY[0]), t, F.lit(TOP_TEAM_QUERY[1]))),
            F.when(present(r) & (~present(t) | (r != t)), F.concat(F.lit(RECOVERIES_QUERY[0]), r, F.lit(RECOVERIES_QUERY[1]))),
            F.when(present(p), F.concat(F.lit(TOP_PLAYER_QUERY[0]), p, F.lit(TOP_PLAYER_QUERY[1]))),
        )
    )
    fixed = F.array(*[F.lit(q) for q in FIXED_QUERIES])
    all_queries = F.concat(per_team, leader_queries, fixed)
    return joined.select("match_id", F.posexplode(all_queries).alias("pos", "query")).select(
        "match_id", (F.col("pos") + 1).cast("int").alias("query_ordinal"), "query", F.lit(CONTEXT_K).alias("k")
    )


def match_aliases(team_order: DataFrame, alias_sets: DataFrame) -> DataFrame:
    """`(match_id, team_index, alias)` for every team of every match."""
    return team_order.join(alias_sets, "team").select("match_id", "team_index", "alias")


def filter_contexts(hits: DataFrame, facts: DataFrame, allowed: DataFrame) -> DataFrame:
    """Keep the hits that are safe for their match.

    First rule that applies: a mentioned alias belongs to the match's teams
    (keep); some other club is mentioned (drop); the chunk is a team document
    (drop); it contains a generic method term (keep); otherwise drop.
    """
    allowed_sets = allowed.groupBy("match_id").agg(F.collect_set("alias").alias("allowed"))
    joined = hits.join(facts.select(*CHUNK_KEY, "hay", "mentioned", "is_team_document"), CHUNK_KEY, "left").join(
        allowed_sets, "match_id", "left"
    )
    mentioned = F.coalesce(F.col("mentioned"), F.array().cast("array<string>"))
    ours = F.coalesce(F.arrays_overlap(mentioned, F.coalesce(F.col("allowed"), F.array().cast("array<string>"))), F.lit(False))
    keep = (
        F.when(ours, F.lit(True))
        .when(F.size(mentioned) > 0, F.lit(False))
        .when(F.coalesce(F.col("is_team_document"), F.lit(False)), F.lit(False))
        .otherwise(F.coalesce(_any_contains(F.coalesce(F.col("hay"), F.lit("")), GENERIC_TERMS), F.lit(False)))
    )
    return joined.filter(keep).select(*hits.columns)


def dedupe_hits(hits: DataFrame, facts: DataFrame) -> DataFrame:
    """Per match, the first hit of each chunk key in query then rank order, numbered as `hit_order`."""
    text = facts.select(*CHUNK_KEY, F.col("text").alias("chunk_text"))
    joined = hits.join(text, CHUNK_KEY, "left")

    def filled(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))

    key = F.coalesce(filled("doc_id"), filled("source"), filled("title"),
                     F.substring(F.coalesce(F.col("chunk_text"), F.lit("")), 1, DEDUPE_TEXT_CHARS))
    order = ["query_ordinal", "rank"]
    first = joined.withColumn("dedupe_key", key).withColumn(
        "n", F.row_number().over(Window.partitionBy("match_id", "dedupe_key").orderBy(*order))
    ).filter(F.col("n") == 1)
    numbered = first.withColumn("hit_order", F.row_number().over(Window.partitionBy("match_id").orderBy(*order)))
    return numbered.select(
        "match_id", F.col("hit_order").cast("int").alias("hit_order"), "query_ordinal", "rank",
        "doc_id", "source", "title", "score",
    )


def prioritize(deduped: DataFrame, facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Order each match's hits: its teams' chunks by team order, then the rest by topic tier and score.

    A chunk belongs to the first team whose aliases contain its normalized
    title, or occur as a phrase in its normalized source or id, or occur in
    its normalized text while it is a team document.
    """
    rows = deduped.join(facts.select(*CHUNK_KEY, "text", "is_team_document"), CHUNK_KEY, "left").select(
        "*",
        normalize_text(F.col("title")).alias("n_title"),
        normalize_text(F.col("source")).alias("n_source"),
        normalize_text(F.col("doc_id")).alias("n_doc_id"),
        normalize_text(F.col("text")).alias("n_text"),
    )
    a = F.col("alias")
    belongs = (
        (a == F.col("n_title"))
        | contains_phrase(F.col("n_source"), a)
        | contains_phrase(F.col("n_doc_id"), a)
        | (F.coalesce(F.col("is_team_document"), F.lit(False)) & contains_phrase(F.col("n_text"), a))
    )
    owners = (
        rows.select("match_id", "hit_order", *[c for c in ["n_title", "n_source", "n_doc_id", "n_text", "is_team_document"]])
        .join(aliases, "match_id")
        .filter(belongs)
        .groupBy("match_id", "hit_order")
        .agg(F.min("team_index").alias("team_index"))
    )
    scored = rows.join(owners, ["match_id", "hit_order"], "left").withColumn(
        "tier",
        F.when(F.col("team_index").isNull(), tier(F.concat_ws(" ", "n_title", "n_text"), RETRIEVAL_TIERS)),
    )
    order = Window.partitionBy("match_id").orderBy(
        F.asc_nulls_last("team_index"), F.asc_nulls_first("tier"), F.desc("score"), F.asc("title"), F.asc("hit_order")
    )
    return scored.withColumn("position", F.row_number().over(order)).select(
        "match_id", F.col("position").cast("int").alias("position"), "doc_id", "source", "title", "score",
        F.col("team_index").cast("int").alias("team_index"), F.col("tier").cast("int").alias("tier"),
    )


def clean_snippet(text: Column) -> Column:
    """A display snippet: no headings, document-type lines or team metadata lines, one line."""
    lines = F.transform(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "\\r", "\n"), "\\n"), strip_whitespace)

    def words(c: Column) -> Column:
        return F.size(F.filter(F.split(normalize_text(c), " "), lambda w: w != ""))

    def dropped(line: Column) -> Column:
        low = F.lower(line)
        return (
            (line == "")
            | (line.startswith("#") & (words(line) <= HEADING_MAX_WORDS))
            | normalize_text(line).contains("tipo documento")
            | low.contains("tipo_documento")
            | low.rlike(f"(?s)^equipo{WS}*[:=].*$")
        )

    return squash_whitespace(F.array_join(F.filter(lines, lambda line: ~dropped(line)), " "))


def best_snippet_per_title(prioritized: DataFrame, snippets: DataFrame) -> DataFrame:
    """Per match, one row per normalized display title with the longest clean snippet of the group.

    There is a snippet for every chunk of the corpus, so they are never sent whole to every task.
    """

    def filled(c: str) -> Column:
        v = strip_whitespace(F.coalesce(F.col(c), F.lit("")))
        return F.when(v != "", v)

    rows = prioritized.join(snippets.hint("merge"), CHUNK_KEY, "left").withColumn(
        "display", F.coalesce(filled("title"), filled("source"), filled("doc_id"), F.lit("documento"))
    )
    key = F.when(normalize_text(F.col("display")) != "", normalize_text(F.col("display"))).otherwise(F.lower("display"))
    snippet = F.coalesce(F.col("snippet"), F.lit(""))
    groups = rows.withColumn("group_key", key).groupBy("match_id", "group_key").agg(
        F.min("position").alias("first"),
        F.min_by("display", "position").alias("title"),
        F.max_by(snippet, F.struct(F.length(snippet), F.negative("position"))).alias("snippet"),
    )
    return groups.select(
        "match_id",
        F.row_number().over(Window.partitionBy("match_id").orderBy("first")).cast("int").alias("group_order"),
        "title",
        "snippet",
    )


def fill_snippets(contexts: DataFrame, fallbacks: DataFrame, default_text: str = DEFAULT_SNIPPET) -> DataFrame:
    """Give every context a text: its snippet, else a fallback matched by title, else `default_text`.

    Fallbacks are a small caller-supplied catalog `(ordinal, key, text)`;
    exact key matches win, then the lowest ordinal whose non-empty key is a
    substring of the normalized title or contains it.
    """
    has_snippet = strip_whitespace(F.coalesce(F.col("snippet"), F.lit(""))) != ""
    rows = contexts.withColumn("t", F.when(~has_snippet, normalize_text(F.col("title"))))
    catalog = fallbacks.select(F.col("ordinal").alias("f_ordinal"), F.col("key").alias("f_key"), F.col("text").alias("f_text"))
    titles = rows.where("t is not null").select("t").distinct()
    hits = substring_hits(titles, "t", catalog, "f_key").unionByName(substring_hits(catalog, "f_key", titles, "t"))
    exact = F.col("t") == F.col("f_key")
    best = hits.where(exact | (F.col("f_key") != "")).groupBy("t").agg(
        F.min_by(F.struct("f_ordinal", "f_text", exact.alias("exact")), F.struct(~exact, "f_ordinal")).alias("best")
    )
    kind = (
        F.when(F.col("t").isNull(), F.lit("snippet"))
        .when(F.col("best.exact"), F.lit("exact"))
        .when(F.col("best").isNotNull(), F.lit("partial"))
        .otherwise(F.lit("default"))
    )
    text = F.when(F.col("t").isNull(), F.col("snippet")).otherwise(F.coalesce("best.f_text", F.lit(default_text)))
    return rows.join(best, "t", "left").select(
        "match_id",
        "group_order",
        "title",
        text.alias("text"),
        kind.alias("source_kind"),
        F.col("best.f_ordinal").cast("bigint").alias("fallback_ordinal"),
    )


def display_order(filled: DataFrame, aliases: DataFrame, catalog_aliases: DataFrame) -> DataFrame:
    """Order each match's display contexts: its teams' documents, then guides by tier, then title.

    A context belongs to the first team whose aliases contain its normalized
    title or occur in it as a phrase, or occur in its normalized text while
    the title is itself a catalog alias. Score plays no part.
    """
    titled = filled.select(
        "match_id", "group_order", "title",
        normalize_text(F.col("title")).alias("n_title"), normalize_text(F.col("text")).alias("n_text"),
    )
    known = catalog_aliases.select(F.col("alias").alias("known")).distinct()
    titled = titled.join(known, titled["n_title"] == known["known"], "left").withColumn(
        "title_is_alias", F.col("known").isNotNull()
    ).drop("known")
    a = F.col("alias")
    belongs = (a == F.col("n_title")) | contains_phrase(F.col("n_title"), a) | (
        F.col("title_is_alias") & contains_phrase(F.col("n_text"), a)
    )
    owners = (
        titled.join(aliases, "match_id")
        .filter(belongs)
        .groupBy("match_id", "group_order")
        .agg(F.min("team_index").alias("team_index"))
    )
    rows = titled.join(owners, ["match_id", "group_order"], "left").withColumn(
        "tier", F.when(F.col("team_index").isNull(), tier(F.concat_ws(" ", "n_title", "n_text"), DISPLAY_TIERS))
    )
    order = Window.partitionBy("match_id").orderBy(
        F.asc_nulls_last("team_index"), F.asc_nulls_first("tier"), F.asc("title"), F.asc("group_order")
    )
    return rows.select(
        "match_id",
        F.row_number().over(order).cast("int").alias("display_order"),
        "title",
        F.col("team_index").cast("int").alias("team_index"),
        F.col("tier").cast("int").alias("tier"),
    )


def pack_contexts(
    prioritized: DataFrame,
    facts: DataFrame,
    matches: DataFrame,
    max_chars: int = PACK_MAX_CHARS,
    empty_text: str = EMPTY_CONTEXT,
) -> DataFrame:
    """One numbered text block per match that fits `max_chars`: `(match_id, entries, truncated, block)`.

    Entries are added in position order while the running total fits; the
    first entry that overflows is cut (with `...`) when more than 120
    characters remain, and everything after it is dropped. The running total
    is a window sum, and only kept entries are gathered per match, so no
    match carries more than `max_chars` of text.
    """
    entry = F.concat(
        F.lit("["), F.col("position").cast("string"), F.lit("] "), F.coalesce("title", F.lit("")),
        F.lit(" ("), F.coalesce("source", F.lit("")), F.lit(")\n"),
        strip_whitespace(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), "\\n", " ")),
    )
    rows = prioritized.join(facts.select(*CHUNK_KEY, "text"), CHUNK_KEY, "left").withColumn("entry", entry)
    w = Window.partitionBy("match_id").orderBy("position")
    used_before = F.coalesce(F.sum(F.length("entry")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    staged = rows.withColumn("used", used_before).withColumn("fits", F.col("used") + F.length("entry") <= max_chars)
    first_overflow = F.min(F.when(~F.col("fits"), F.col("position"))).over(Window.partitionBy("match_id"))
    staged = staged.withColumn("overflow_at", first_overflow)
    room = F.lit(max_chars) - F.col("used")
    cut = F.concat(F.regexp_replace(F.substring("entry", 1, room.cast("int")), f"{WS}+$", ""), F.lit("..."))
    kept = staged.filter(
        F.col("fits") | ((F.col("position") == F.col("overflow_at")) & (room > PACK_MIN_CUT))
    ).withColumn("piece", F.when(F.col("fits"), F.col("entry")).otherwise(cut))
    blocks = kept.groupBy("match_id").agg(
        F.count("*").cast("int").alias("entries"),
        F.max(~F.col("fits")).alias("truncated"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "piece"))), lambda s: s["piece"]), "\n\n"
        ).alias("block"),
    )
    return matches.select("match_id").distinct().join(blocks, "match_id", "left").select(
        "match_id",
        F.coalesce("entries", F.lit(0)).cast("int").alias("entries"),
        F.coalesce("truncated", F.lit(False)).alias("truncated"),
        F.coalesce("block", F.lit(empty_text)).alias("block"),
    )
