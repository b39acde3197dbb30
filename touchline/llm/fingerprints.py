"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of SAMPLES
positions every word draws, from its hash, gamma variates r and c and a
uniform b. With t = floor(ln(weight) / r + b), the word with the smallest
ln c - r (t - b) - r is sampled together with its t. Two texts agree in a
position with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.

A gamma variate of shape 2 is minus the logarithm of a product of two uniform
ones, so all draws stay inside generated code. Null texts are empty; empty texts have
equal fingerprints that agree with no other text's. Ids are not null; other
columns than the named ones aren't read and can't clash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
#: Positions drawn together; the compiled code of more grows too long for the JVM to optimise.
GROUP = 8
#: Ranks are kept as whole numbers with so many steps a unit, above the mark of the sample.
STEPS = 1 << 41
LOWEST = 40
MARK = 1 << 16


def _draw(position: int) -> Column:
    """A word's rank in the upper bits and the mark of its sample in the lower 16, for a position of the group `first`."""
    # Two hashes give four uniform variates of 24 bits and one of 16.
    one, two = (f"xxhash64(word, 2 * (first + {position}) + {i})" for i in (0, 1))
    u = [f"((shiftrightunsigned({h}, {shift}) & 16777215) + 0.5D)" for h in (one, two) for shift in (0, 24)]
    scale = 2 * 24 * math.log(2)
    r = f"({scale}D - ln({u[0]} * {u[1]}))"
    log_c = f"ln({scale}D - ln({u[2]} * {u[3]}))"
    b = f"(shiftrightunsigned({one}, 48) / 65536D)"
    t = f"floor(log_weight / {r} + {b})"
    rank = f"cast(({log_c} - {r} * ({t} - {b}) - {r} + {LOWEST}D) * {STEPS}D as long)"
    return F.expr(f"{rank} * {MARK}L + (xxhash64(word, {t}) & {MARK - 1}L)")


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The key columns and each text's `fingerprint`: four hexadecimal digits for each position.

    Texts that are partitioned by a key already are not shuffled again.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\s+"), "")
    # A text without words keeps one row, whose word is null.
    counted = texts.select(*keys, F.explode_outer(words).alias("word")).select(*keys, F.xxhash64("word").alias("word"))
    weighted = counted.groupBy(*keys, "word").agg(F.log(F.count("*")).alias("log_weight"))
    firsts = range(0, SAMPLES, GROUP)
    grouped = weighted.select("*", F.explode(F.array(*map(F.lit, firsts))).alias("first"))
    samples = grouped.groupBy(*keys, "first").agg(*(F.min(_draw(k)).alias(f"s{k}") for k in range(GROUP)))
    digits = [F.lpad(F.hex(F.col(f"s{k}").bitwiseAND(F.lit(MARK - 1))), 4, "0") for k in range(GROUP)]
    parts = samples.select(*keys, "first", F.lower(F.concat(*digits)).alias("part"))
    ordered = [F.max(F.when(F.col("first") == i, F.col("part"))) for i in firsts]
    return parts.groupBy(*keys).agg(F.concat(*ordered).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of positions in which two fingerprints agree."""
    return sum((F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4)).cast("int") for k in range(SAMPLES)) / float(SAMPLES)
