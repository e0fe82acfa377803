"""Content comparison that reads whole rows again only where the two sides differ.

A keyed comparison moves every compared cell of both sides through a shuffle, though after most
loads nearly all rows are equal. Here each side is first summed up by a two-level tree of digests:
ranges of the leading key column, each split into parts by a hash of the whole key. The digests of
a part are added up in the tasks that read the rows, so a few numbers per part are all that is
moved. Only rows of parts whose sums differ are compared in full. Ranges without a difference are
left out by a filter on the key, which files sorted by key answer from their statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import quote
from parity.operators.compare import KeyedDiff
from parity.session import cut_lineage

#: Ranges of the leading key, and parts in each. All digests together are at most their product.
RANGES = 64
PARTS = 1024
#: So many keys for each range are sampled to place its limits.
SAMPLED_KEYS = 8

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
ORDERED = (*INTEGRAL, T.StringType, T.DateType, T.DecimalType, T.FloatType, T.DoubleType)


def _keys(diff: KeyedDiff, side: int) -> tuple[list[str], list[str]]:
    """SQL text of the keys in a type that both sides share, and of what else tells them apart."""
    shared, exact = [], []
    for pair in diff.pairing.keys:
        types = [df.schema[name].dataType for df, name in zip((diff.source, diff.target), pair, strict=True)]
        name = quote(pair[side])
        if types[0] == types[1]:
            shared.append(name)
        elif all(isinstance(t, INTEGRAL) for t in types):
            shared.append(f"CAST({name} AS BIGINT)")
        else:  # large numbers can share a double; their text may differ for equal ones, which costs time only
            shared.append(f"CAST({name} AS {'TIMESTAMP' if isinstance(types[0], (T.DateType, T.TimestampType, T.TimestampNTZType)) else 'DOUBLE'})")
            exact.append(f"CAST({name} AS STRING)")
    return shared, exact


def _limits(diff: KeyedDiff) -> list:
    """Ascending values of the leading key that cut the source into ranges of similar size."""
    shared, _ = _keys(diff, 0)
    keys = diff.source.select(F.expr(shared[0]).alias("k"), F.expr(f"xxhash64({', '.join(shared)})").alias("h"))
    if not isinstance(keys.schema["k"].dataType, ORDERED):
        return []
    sample = keys.where("k IS NOT NULL").orderBy("h").limit(RANGES * SAMPLED_KEYS).collect()
    values = sorted(r.k for r in sample if r.k == r.k)
    return sorted({values[i * len(values) // RANGES] for i in range(1, RANGES)}) if values else []


def _range(key: Column, limits: list, first: int = 0) -> Column:
    """The number of limits that ``key`` reaches, by halving; NULL counts as the highest key."""
    if not limits:
        return F.lit(first)
    half = len(limits) // 2
    return F.when(key < F.lit(limits[half]), _range(key, limits[:half], first)).otherwise(_range(key, limits[half + 1 :], first + half + 1))


def _within(key: Column, limits: list, chosen: list[int]) -> Column:
    """Whether ``key`` lies in one of the ``chosen`` ranges, as a filter that file statistics can answer."""
    test = F.lit(False)
    for i in chosen:
        above = key >= F.lit(limits[i - 1]) if i else F.lit(True)
        test = test | ((above & (key < F.lit(limits[i]))) if i < len(limits) else (above | key.isNull()))
    return test


@dataclass
class LocatedDifferences:
    """What :func:`locate_differences` found.

    summary  the counters and the verdict of a content check, as one row
    ranges   one row per key range: its limits (from_key, to_key as text; NULL where open), the rows
             of each side, its parts and those that differ
    diff     the keyed comparison of the rows in differing parts; it holds every difference
    """

    summary: DataFrame
    ranges: DataFrame
    diff: KeyedDiff


def locate_differences(source: DataFrame, target: DataFrame, keys, column_pairs=None) -> LocatedDifferences:
    """Compare like :class:`KeyedDiff`, with the same counters, moving whole rows of differing parts only.

    Rows of a part count as equal if their 64-bit digests add up to the same on both sides.
    """
    spark, whole = source.sparkSession, KeyedDiff(source, target, keys, column_pairs)
    limits, sides, digests = _limits(whole), [], []
    for side, df in enumerate((whole.source, whole.target)):
        shared, exact = _keys(whole, side)
        place = [_range(F.expr(shared[0]), limits).alias("_range"), F.expr(f"CAST(pmod(xxhash64({', '.join(shared)}), {PARTS}) AS INT)").alias("_part")]
        cells = [f"{quote(pair[side])} IS NULL, {whole.comparable_cell('st'[side], i)}" for i, pair in enumerate(whole.pairing.compared)]
        keyed = [f"{k} IS NULL, {k}" for k in shared]
        digest = F.expr(f"xxhash64({', '.join([*keyed, *exact, *cells])})").alias("digest")
        sides.append((df, F.expr(shared[0]), place))
        digests.append(df.select(*place, digest, F.lit(1 - 2 * side).cast("long").alias("sign")))
    low, high = F.col("digest").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("digest", 32)
    parts = digests[0].unionByName(digests[1]).groupBy("_range", "_part").agg(
        F.count_if(F.col("sign") > 0).alias("source_rows"),
        F.count_if(F.col("sign") < 0).alias("target_rows"),
        F.sum(F.col("sign") * low).alias("low"),
        F.sum(F.col("sign") * high).alias("high"),
    )
    parts = cut_lineage(parts.withColumn("differs", F.expr("source_rows <> target_rows OR low <> 0 OR high <> 0")))
    by_range = parts.groupBy("_range").agg(F.sum("source_rows"), F.sum("target_rows"), F.count("*"), F.count_if("differs")).orderBy("_range").collect()
    bounds = [None, *[str(x) for x in limits], None]
    ranges = spark.createDataFrame([(bounds[r[0]], bounds[r[0] + 1], *r[1:]) for r in by_range], "from_key string, to_key string, source_rows long, target_rows long, parts long, differing_parts long")

    chosen, differing = [r[0] for r in by_range if r[4]], F.broadcast(parts.where("differs").select("_range", "_part"))
    again = [df.where(_within(key, limits, chosen)).select("*", *place).join(differing, ["_range", "_part"], "left_semi").drop("_range", "_part") for df, key, place in sides]
    diff = KeyedDiff(*again, whole.pairing.keys, whole.pairing.compared)
    df, _, place = sides[0]
    key_names = [F.expr(k).alias(f"k{i}") for i, k in enumerate(_keys(whole, 0)[0])]
    equal_keys = df.select(*key_names, *place).join(differing, ["_range", "_part"], "left_anti").drop("_range", "_part").distinct().count()
    equal_rows = parts.where("NOT differs").agg(F.coalesce(F.sum("source_rows"), F.lit(0))).first()[0]
    add = {"rows_matched": equal_keys}
    for side in ("source", "target"):
        add |= {f"{side}_rows": equal_rows, f"{side}_distinct_keys": equal_keys, f"{side}_duplicate_rows": equal_rows - equal_keys}
    add |= {"columns_source_only": len(whole.pairing.source_only), "columns_target_only": len(whole.pairing.target_only)}
    counted = diff.summary()
    fixed = {"columns_source_only", "columns_target_only"}
    summary = counted.select(*[(F.lit(add[c]).cast("long") + (0 if c in fixed else F.col(c))).alias(c) if c in add else F.col(c) for c in counted.columns])
    return LocatedDifferences(summary, ranges, diff)
