"""Record linkage: pairing rows that describe the same thing under different keys.

Candidates are rows that share a block value, such as the last name with the birth date. Each
candidate pair is reduced to a pattern of how well its fields agree. How much an agreement says is
learned: its chance among random pairs from a sample, its chance among true pairs by
expectation-maximisation over the patterns, of which there are few however many rows there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import quote
from parity.session import cut_lineage

#: Levels of agreement; 0 means that a value is missing and says nothing.
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
#: Rows of each side from which random pairs are made, and pairs for each of them.
SAMPLE_ROWS, SAMPLE_PAIRS = 2000, 500
#: True pairs as they are expected before any are seen, and how many pairs that counts for.
EXPECTED, EXPECTED_WEIGHT = np.array([0.05, 0.15, 0.8]), 5


def _agreement(name: str, dtype: T.DataType) -> str:
    """SQL text of the level at which field ``name`` agrees; texts are close if one begins the other or by one edit."""
    a, b = f"s.{quote(name)}", f"t.{quote(name)}"
    if isinstance(dtype, T.DateType):
        close = f"abs(datediff({a}, {b})) <= 1"
    elif isinstance(dtype, T.StringType):
        close = f"startswith({a}, {b}) OR startswith({b}, {a}) OR levenshtein({a}, {b}, 1) >= 0"
    else:
        close = "false"
    return f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN {MISSING} WHEN {a} = {b} THEN {EQUAL} WHEN {close} THEN {CLOSE} ELSE {DIFFERENT} END"


def _pattern(fields: list[str], types: dict) -> F.Column:
    return F.expr(" + ".join(f"{4**i} * ({_agreement(f, types[f])})" for i, f in enumerate(fields))).alias("pattern")


def _levels(patterns: np.ndarray, fields: int) -> np.ndarray:
    return patterns[:, None] // 4 ** np.arange(fields) % 4


def _chances(levels: np.ndarray, weight: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Share of each level (different, close, equal) per field, missing values aside; [fields, levels]."""
    seen = np.array([[weight[column == level].sum() for level in (DIFFERENT, CLOSE, EQUAL)] for column in levels.T])
    return (seen + expected * EXPECTED_WEIGHT) / (seen.sum(axis=1, keepdims=True) + EXPECTED_WEIGHT)


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, random_patterns: np.ndarray, random_counts: np.ndarray, fields: int, pairs: float) -> np.ndarray:
    """The chance that a candidate pair of each pattern is a true pair, out of ``pairs`` possible ones."""
    levels = _levels(patterns, fields)
    by_chance = _chances(_levels(random_patterns, fields), random_counts, np.array([0.98, 0.01, 0.01]) / EXPECTED_WEIGHT)
    true = np.tile(EXPECTED, (fields, 1))
    share = min(0.5, max(1.0, counts.sum() / 2) / pairs)
    for _ in range(100):
        weight = np.log(np.column_stack([np.ones(fields), true / by_chance]))
        odds = np.log(share / (1 - share)) + weight[np.arange(fields), levels].sum(axis=1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        true = _chances(levels, counts * chance, EXPECTED)
        share = min(0.5, max((counts * chance).sum(), 0.5) / pairs)
    return chance


def _random_pairs(source: DataFrame, target: DataFrame, pattern: F.Column) -> DataFrame:
    """Counts of patterns among pairs of a bounded sample; each sampled row meets SAMPLE_PAIRS others."""
    place = F.row_number().over(Window.orderBy(F.xxhash64("_id"), "_id")) - 1
    s, t = (side.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS).withColumn("place", place) for side in (source, target))
    size = F.lit(max(1, t.count()))
    met = s.withColumn("place", F.explode(F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PAIRS - 1)), lambda i: (F.col("place") + i * 7) % size)))
    return met.alias("s").join(t.alias("t"), "place").select(pattern).groupBy("pattern").agg(F.count("*").alias("n"))


def link_records(source: DataFrame, target: DataFrame, key: str, fields: list[str], blocks: list[str], least: float = 0.5) -> DataFrame:
    """(source_id, target_id, probability): rows of both sides that are probably the same, each in one pair at most.

    ``fields`` are compared; ``blocks`` are SQL expressions over them that give an array of block values.
    Rows meet if they share a value of any block, so a block value should be rare. Pairs less likely
    than ``least`` are left out. Of the rest the likeliest are taken first, ties by the ids. A key that
    repeats counts once, with its first row; rows with a NULL key take no part.
    """
    types = {f: source.schema[f].dataType for f in fields}
    sides = []
    for df in (source, target):
        one = df.where(F.col(quote(key)).isNotNull()).groupBy(F.col(quote(key)).alias("_id")).agg(F.min(F.struct(*[quote(f) for f in fields])).alias("_r")).select("_id", "_r.*")
        values = [f"transform({b}, v -> concat_ws('|', {i}, v))" for i, b in enumerate(blocks)]
        sides.append(cut_lineage(one.withColumn("_blocks", F.expr(f"filter(concat({', '.join(f'coalesce({v}, array())' for v in values)}), v -> v IS NOT NULL)"))))
    s, t = sides
    pattern = _pattern(fields, types)
    empty = s.sparkSession.createDataFrame([], f"source_id {s.schema['_id'].dataType.simpleString()}, target_id {t.schema['_id'].dataType.simpleString()}, probability double")
    met = s.withColumn("_block", F.explode("_blocks")).alias("s").join(t.withColumn("_block", F.explode("_blocks")).alias("t"), "_block")
    met = cut_lineage(met.select(F.col("s._id").alias("source_id"), F.col("t._id").alias("target_id"), pattern).distinct())

    counts = met.groupBy("pattern").agg(F.count("*").alias("n")).orderBy("pattern").toArrow()
    if not counts.num_rows:
        return empty
    patterns, n = counts.column("pattern").to_numpy(), counts.column("n").to_numpy().astype(float)
    random = _random_pairs(s, t, pattern).orderBy("pattern").toArrow()
    chance = match_probabilities(patterns, n, random.column("pattern").to_numpy(), random.column("n").to_numpy().astype(float), len(fields), float(s.count()) * t.count())
    likely = [(int(p), float(c)) for p, c in zip(patterns, chance, strict=True) if c >= least]
    if not likely:
        return empty
    rated = s.sparkSession.createDataFrame(likely, f"pattern {met.schema['pattern'].dataType.simpleString()}, probability double")
    open_ = cut_lineage(met.join(F.broadcast(rated), "pattern").select("source_id", "target_id", "probability"))  # at most 4 ** fields patterns

    taken = []
    order = [F.desc("probability"), "source_id", "target_id"]
    while not open_.isEmpty():
        # Pairs that are the best choice of both their rows are settled; their rows leave.
        ranked = [F.row_number().over(Window.partitionBy(c).orderBy(*order)).alias(f"rank_{c}") for c in ("source_id", "target_id")]
        best = cut_lineage(open_.select("*", *ranked).where("rank_source_id = 1 AND rank_target_id = 1").select(open_.columns))
        taken.append(best)
        rest = open_.join(best.select("source_id"), "source_id", "left_anti").join(best.select("target_id"), "target_id", "left_anti")
        open_ = cut_lineage(rest.select(best.columns))
    return reduce(DataFrame.unionByName, taken) if taken else empty
