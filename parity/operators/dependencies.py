"""Approximate functional dependencies: which columns determine others, but for a few rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import quote, require
from parity.session import cut_lineage

DEPENDENCY_SCHEMA = "determinant array<string>, dependent string, violating_rows bigint"


def _violations(rows: DataFrame, candidates: list[tuple[tuple[int, ...], int]]) -> dict[int, int]:
    """For each candidate (determinant, dependent), the rows to remove so that it holds.

    Of the rows that are equal in the determinant, those with the most frequent value of the
    dependent may stay. All candidates are counted in one pass.
    """
    listed = ", ".join(f"struct({i} AS i, {'array(' + ', '.join(map(str, x)) + ')' if x else 'CAST(array() AS ARRAY<INT>)'} AS x, {a} AS a)" for i, (x, a) in enumerate(candidates))
    each = rows.selectExpr("n", f"inline(transform(array({listed}), c -> struct(c.i AS i, xxhash64(transform(c.x, j -> codes[j])) AS x, codes[c.a] AS a)))")
    values = each.groupBy("i", "x", "a").agg(F.sum("n").alias("n"))
    groups = values.groupBy("i", "x").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    return {r["i"]: r["v"] for r in groups.groupBy("i").agg(F.sum(F.col("n") - F.col("most")).alias("v")).collect()}


def discover_dependencies(df: DataFrame, columns: list[str], removed_percent: int = 1) -> DataFrame:
    """Every minimal set of ``columns`` that determines another of them, with the rows that break it.

    A set determines a column if removing at most ``removed_percent`` of all rows makes rows that are
    equal in the set equal in the column. Sets are tried by size, from the empty one; a set is left out
    once a part of it is enough. Columns that even all others together don't determine are
    settled first. NULL equals NULL, text compares exactly, repeated rows count each time.
    """
    names = require(df.columns, columns, "dataset")
    codes = ", ".join(f"xxhash64({i}, {quote(c)} IS NULL, {quote(c)})" for i, c in enumerate(names))
    rows = cut_lineage(df.groupBy(*[quote(c) for c in names]).agg(F.count("*").alias("n")).selectExpr("n", f"array({codes}) AS codes"))
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    allowed = removed_percent * total

    everything = range(len(names))
    whole = [(tuple(i for i in everything if i != a), a) for a in everything]
    broken = _violations(rows, whole)
    open_ = [a for i, (_, a) in enumerate(whole) if 100 * broken.get(i, 0) <= allowed]
    found: dict[int, list[tuple[int, ...]]] = {a: [] for a in open_}
    out = []
    for size in range(len(names)):
        candidates = [
            (x, a)
            for a in open_
            for x in combinations([i for i in everything if i != a], size)
            if not any(set(smaller) <= set(x) for smaller in found[a])
        ]
        if not candidates:
            continue
        broken = _violations(rows, candidates)
        for i, (x, a) in enumerate(candidates):
            if 100 * broken.get(i, 0) <= allowed:
                found[a].append(x)
                out.append(([names[j] for j in x], names[a], broken.get(i, 0)))
    return df.sparkSession.createDataFrame(out, DEPENDENCY_SCHEMA)
