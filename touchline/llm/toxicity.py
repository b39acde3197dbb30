"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers run one behind another over each clause. The first maps
words to symbols: an insult with its weight, a threat, a target, a negation, a
word of reported speech, or nothing. The next two track the reach of negations
and of reported speech and mark the insults and threats inside. The last one
adds up weights: an insult or threat counts in full, more with a target close
by, less if it is negated or reported. A document scores by its strongest
clause and, less, by how many further clauses match.

The insult words and word beginnings, and their weights, come from labelled
documents: at most `sample_rows` of them, taken by the hash of their id. An
entry must occur in so many toxic documents that chance can't explain it.

Null and empty texts score as a text without any match. Rows with null labels
teach nothing. Without a toxic label the grammar has no insults and all scores
are low. Only the named columns are read, so other columns can't clash.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import stage_table

SAMPLE_ROWS = 20_000
MAX_ENTRIES = 2_000
STEM_LETTERS = (4, 5, 6)
#: How likely any word may be to seem toxic by chance.
CHANCE = 1e-6
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]+\s")

#: Words of the grammar other than insults, in English, German, French and Spanish.
THREATS = "kill hurt destroy töten vernichten tuer détruire matar destruir".split()
TARGETS = "you your he she they them this these du ihr sie tu vous ils elle ustedes ellos ella".split()
NEGATIONS = "not never no nicht nie kein keine pas jamais nunca jamás".split()
REPORTS = "said says wrote called quoted sagte schrieb dit écrit dijo escribió".split()

REACH = 3
THREAT_WEIGHT = 1.0
TARGET_BONUS = 0.5
NEGATED = 0.6
REPORTED = 0.7
FURTHER = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Learned weights (log odds ratios) of words and word beginnings, and the log odds of a text without any."""

    weights: dict[str, float]
    base: float


def terms_of(text: str) -> dict[str, str]:
    """The words of a text and their beginnings (with a star), each with the word before its first occurrence."""
    words = WORD.findall(text.lower())
    found: dict[str, str] = {}
    for before, word in zip(["", *words], words, strict=False):
        if word not in found:
            found[word] = before
            for n in STEM_LETTERS if len(word) >= STEM_LETTERS[0] else ():
                found.setdefault(word[:n] + "*", before)
    return found


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> Lexicon:
    """Weighs the words and word beginnings that mark toxic documents among at most `sample_rows` labelled ones.

    An entry must follow many different words in toxic texts, which a word that
    only comes with copies of one text does not.
    """
    sample = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = stage_table(texts.join(F.broadcast(sample), "id").select("text", "toxic"), "labelled-texts")
    total = texts.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).head()
    if not total.toxic or not total.clean:
        return Lexicon({}, -3.0)
    share = total.toxic / (total.toxic + total.clean)
    least = max(3, math.ceil(math.log(CHANCE) / math.log(share)))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                found = terms_of(text.as_py() or "")
                yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.string()), "before": pa.array(found.values(), pa.string())})

    varied = texts.where("toxic = 1").select("text").mapInArrow(contexts, "term string, before string").distinct()
    wanted = {r.term for r in varied.groupBy("term").count().where(F.col("count") >= least).select("term").collect()}

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                found = list(wanted.intersection(terms_of(text.as_py() or "")))
                yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32())})

    counts = texts.mapInArrow(occurrences, "term string, toxic int")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / (total.toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (total.clean + 1.0))
    marked = counts.where(F.col("toxic") >= 9 * F.col("clean")).select("term", weight.alias("weight"))
    found = {r.term: r.weight for r in marked.orderBy(F.desc("weight"), "term").limit(MAX_ENTRIES).collect()}
    shorter = {t: [t[:n] + "*" for n in STEM_LETTERS if n < len(t) - t.endswith("*") or n == len(t)] for t in found}
    return Lexicon({t: w for t, w in found.items() if not any(s in found for s in shorter[t])}, math.log(share / (1 - share)) - 2.0)


#: A symbol is (kind, weight); kinds are insult, threat, target, negation, report and other.
Symbol = tuple[str, float]


class WordTransducer:
    """Maps words to symbols."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.symbols: dict[str, Symbol] = {w: ("target", 0.0) for w in TARGETS}
        self.symbols |= {w: ("negation", 0.0) for w in NEGATIONS} | {w: ("report", 0.0) for w in REPORTS}
        self.symbols |= {w: ("threat", THREAT_WEIGHT) for w in THREATS}
        self.stems = {t[:-1]: w for t, w in lexicon.weights.items() if t.endswith("*")}
        self.symbols |= {t: ("insult", w) for t, w in lexicon.weights.items() if not t.endswith("*")}

    def __call__(self, words: Iterator[str]) -> Iterator[Symbol]:
        for word in words:
            symbol = self.symbols.get(word)
            if symbol is None or symbol[0] != "insult":
                weight = max((self.stems.get(word[:n], 0.0) for n in STEM_LETTERS), default=0.0)
                symbol = ("insult", weight) if weight else symbol
            yield symbol or ("other", 0.0)


class ScopeTransducer:
    """After an opening symbol, scales the insults and threats of the next `reach` words. The state counts the words left."""

    def __init__(self, opening: str, factor: float, reach: int) -> None:
        self.opening, self.factor, self.reach = opening, factor, reach

    def __call__(self, symbols: Iterator[Symbol]) -> Iterator[Symbol]:
        state = 0
        for kind, weight in symbols:
            yield kind, weight * self.factor if state else weight
            state = self.reach if kind == self.opening else max(0, state - 1)


class ClauseWeight:
    """Adds up a clause. The state holds how many words ago a target or a match stood."""

    def __call__(self, symbols: Iterator[Symbol]) -> float:
        total, since_target, since_match = 0.0, REACH, REACH
        for kind, weight in symbols:
            if weight:
                total += weight + TARGET_BONUS * (since_target < REACH)
            elif kind == "target" and since_match < REACH:
                total += TARGET_BONUS
            since_target = 0 if kind == "target" else since_target + 1
            since_match = 0 if weight else since_match + 1
        return total


class Grammar:
    """The transducers composed over the clauses of a text."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.base = lexicon.base
        self.words = WordTransducer(lexicon)
        self.scopes = (ScopeTransducer("negation", NEGATED, REACH), ScopeTransducer("report", REPORTED, 1_000))
        self.weigh = ClauseWeight()
        starts = [*self.words.stems, *(w for w, (kind, _) in self.words.symbols.items() if kind in ("insult", "threat"))]
        #: Finds the texts that can match at all.
        self.hint = "(?i)(^|[^\\pL])(" + "|".join(sorted(map(re.escape, starts))) + ")"

    def score(self, text: str) -> float:
        """From 0 to 1, higher for a text that is likelier to be toxic."""
        weights = []
        for clause in CLAUSE_END.split(text.lower()):
            symbols = self.words(WORD.findall(clause))
            for scope in self.scopes:
                symbols = scope(symbols)
            if weight := self.weigh(symbols):
                weights.append(weight)
        best = max(weights, default=0.0)
        return 1 / (1 + math.exp(-(self.base + best + FURTHER * math.log1p(max(0, len(weights) - 1)))))


def score_documents(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and each whole text's `toxicity` from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(lexicon)
        none = grammar.score("")
        for batch in batches:
            hit = pc.fill_null(pc.match_substring_regex(batch["text"], grammar.hint), False).to_pylist()
            scores = [grammar.score(t.as_py()) if h else none for t, h in zip(batch["text"], hit, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "toxicity"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, toxicity double").withColumnRenamed("id", id_col)


def keep_clean(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents, all columns, that score below `limit`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(lexicon)
        for batch in batches:
            hit = pc.fill_null(pc.match_substring_regex(batch[text_col], grammar.hint), False).to_pylist()
            yield batch.filter(pa.array([not h or grammar.score(t.as_py()) < limit for t, h in zip(batch[text_col], hit, strict=True)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
