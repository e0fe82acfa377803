"""Balances that need no unique key: control totals with subtotals, and whole rows counted on both sides."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import col

MONEY = "decimal(38,2)"


def control_totals(source: DataFrame, target: DataFrame, levels: list[str], amount: str) -> DataFrame:
    """Row counts and exact sums of ``amount`` per side, for each leading part of ``levels``.

    Level 1 groups by the first column, level 2 by the first two, and so on; columns that a
    level does not use are NULL, and a NULL value forms its own group. Amounts are rounded
    half up to cents before they are summed; NULL, NaN and infinite amounts add nothing.
    Columns: level, the level columns, source_rows, target_rows, source_<amount>,
    target_<amount>, matched. Rows are summed up to the finest level first, so subtotals
    are taken from one small table.
    """
    sides = []
    for name, df in (("source", source), ("target", target)):
        sides.append(df.select(*[col(c) for c in levels], F.lit(name).alias("_side"), col(amount).try_cast(MONEY).alias("_cents")))
    measures = []
    for name in ("source", "target"):
        own = F.col("_side") == name
        measures += [F.count_if(own).alias(f"{name}_rows"), F.coalesce(F.sum(F.when(own, F.col("_cents"))).cast(MONEY), F.lit(0).cast(MONEY)).alias(f"{name}_{amount}")]
    finest = sides[0].unionByName(sides[1]).groupBy(*levels).agg(*measures)
    sets = [[F.col(c) for c in levels[: i + 1]] for i in range(len(levels))]
    # grouping_id has one bit for each unused column, and the unused ones are the last
    level = reduce(lambda found, i: F.when(F.grouping_id() == (1 << i) - 1, len(levels) - i).otherwise(found), range(1, len(levels)), F.lit(len(levels)))
    sums = [F.sum(c).cast(MONEY if c.endswith(f"_{amount}") else "bigint").alias(c) for c in ("source_rows", "target_rows", f"source_{amount}", f"target_{amount}")]
    totals = finest.groupingSets(sets, *[F.col(c) for c in levels]).agg(level.cast("int").alias("level"), *sums)
    matched = (F.col("source_rows") == F.col("target_rows")) & (F.col(f"source_{amount}") == F.col(f"target_{amount}"))
    return totals.select("level", *levels, "source_rows", "target_rows", f"source_{amount}", f"target_{amount}", matched.alias("matched"))


def row_balance(source: DataFrame, target: DataFrame, gather: list[str] | None = None) -> DataFrame:
    """Each distinct row with how often either side has it (source_count, target_count).

    Columns pair by name. Grouping takes NULL as equal to NULL, NaN to NaN and 0.0 to -0.0;
    repeats are combined before the shuffle. Where rows hardly repeat, that only fills memory
    and then disks: name in ``gather`` columns with many values, none of them frequent, and
    rows are shuffled by these as they are read and combined afterwards.
    """
    both = source.withColumn("_s", F.lit(1)).unionByName(target.withColumn("_s", F.lit(0)))
    if gather:
        both = both.repartition(*[col(c) for c in gather])
    counts = [F.sum("_s").alias("source_count"), F.sum(1 - F.col("_s")).alias("target_count")]
    return both.groupBy(*[col(c) for c in source.columns]).agg(*counts)
