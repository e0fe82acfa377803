"""Comparing two distant copies of a table through small summaries.

Each side turns its rows into one 64-bit number each and adds these into the cells of a table of
fixed size (an invertible Bloom lookup table): every number goes into three cells, which keep a
count and running sums. Subtracting the tables of both sides cancels equal rows, repeats included.
What remains can be peeled off: a cell with a single number gives it away, and removing it from its
other cells frees the next one. The size needed follows the number of differences. Where a table is
too small, some of it stays stuck; that part of the numbers is then summarised again in sixteen tables.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import col
from parity.functions.hashing import row_digest
from parity.session import cut_lineage

CELL_BITS = 7
HASHES = 3
#: Each summary that was too small is replaced by 2 ** SPLIT_BITS others.
SPLIT_BITS = 4
#: What a cell keeps: how many numbers, and sums of their upper and lower halves and of a proof.
SUMS = ("n", "high", "low", "proof")
#: Up to so many differing numbers are sent to every task, so that the tables' rows stay where they are.
BROADCAST_NUMBERS = 1 << 22


def row_numbers(df: DataFrame) -> DataFrame:
    """The digest (number) of each row, repeats included."""
    return cut_lineage(df.select(row_digest(df, 1).alias("number")))


def _part(bits: int) -> F.Column:
    return F.shiftrightunsigned("number", 64 - bits) if bits else F.lit(0).cast("long")


def summarise(numbers: DataFrame, bits: int, stuck: DataFrame | None) -> DataFrame:
    """The cells (part, cell, n, high, low, proof) of one side, for all numbers or those of ``stuck`` parts.

    Each task fills in cells of its own before they are added up. With one task per core, what is
    shuffled follows the number of cells, not that of rows.
    """
    numbers = numbers.coalesce(numbers.sparkSession.sparkContext.defaultParallelism)
    if stuck is not None:
        numbers = numbers.withColumn("part", _part(bits - SPLIT_BITS)).join(F.broadcast(stuck), "part", "left_semi")
    cells = F.array(*[F.shiftrightunsigned("number", i * CELL_BITS).bitwiseAND((1 << CELL_BITS) - 1) + (i << CELL_BITS) for i in range(HASHES)])
    # Signed 32-bit halves: their sums fit 64 bits for up to 2 ** 32 copies of a row.
    halves = {"high": F.shiftright("number", 32), "low": F.shiftright(F.shiftleft("number", 32), 32), "proof": F.shiftright(F.xxhash64("number"), 32)}
    each = numbers.select(_part(bits).alias("part"), *[c.alias(name) for name, c in halves.items()], F.explode(cells).alias("cell"))
    return each.groupBy("part", "cell").agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in halves])


def _proof(number: int) -> int:
    import xxhash

    return int.from_bytes(xxhash.xxh64_digest(number.to_bytes(8, "little", signed=True), 42)[:4], "big", signed=True)


def _cells(number: int) -> list[int]:
    return [((number >> (i * CELL_BITS)) & ((1 << CELL_BITS) - 1)) + (i << CELL_BITS) for i in range(HASHES)]


def _single(at: int, n: int, high: int, low: int, proof: int) -> int | None:
    """The number that cell ``at`` holds n times, if it holds no other."""
    if not n or high % n or low % n or proof % n or max(abs(high), abs(low)) > abs(n) << 31:
        return None
    number = ((high // n) << 32) | ((low // n) & 0xFFFFFFFF)
    fits = -(1 << 63) <= number < 1 << 63 and at in _cells(number)
    return number if fits and _proof(number) == proof // n else None


def _peel(rows: pa.Table) -> pa.Table:
    """The numbers (part, number, surplus) that one table gives away; surplus 0 if it was too small.

    The surplus is how much more often the source has the number than the target.
    """
    held = [[0] * len(SUMS) for _ in range(HASHES << CELL_BITS)]
    todo = rows.column("cell").to_pylist()
    for cell, *sums in zip(todo, *[rows.column(name).to_pylist() for name in SUMS], strict=True):
        held[cell] = sums
    found = {}
    while todo:
        at = todo.pop()
        number = _single(at, *held[at])
        if number is None:
            continue
        if number in found:  # a chance match of the proof
            break
        found[number], taken = held[at][0], list(held[at])
        for other in _cells(number):
            held[other] = [x - y for x, y in zip(held[other], taken, strict=True)]
            todo.append(other)
    if any(map(any, held)):
        found = {0: 0}
    part = rows.column("part")[0].as_py()
    return pa.table({"part": pa.array([part] * len(found), pa.int64()), "number": pa.array(found.keys(), pa.int64()), "surplus": pa.array(found.values(), pa.int64())})


def differing_rows(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole rows that one copy holds more often than the other, and a report of the summaries.

    The first result has the tables' columns, source_count and target_count. NULL = NULL, NaN = NaN,
    0.0 = -0.0, strings exact. The second has one row per round: the tables in use, their cells sent
    by each side, and how many tables were too small. Between the sides pass cells and differing
    rows only.
    """
    spark = source.sparkSession
    target = target.select(*[col(c) for c in source.columns])
    sides = [row_numbers(source), row_numbers(target)]
    bits, stuck, found, report = 0, None, [], []
    while True:
        sent = [cut_lineage(summarise(s, bits, stuck)) for s in sides]
        signed = sent[0].unionByName(sent[1].withColumns({name: -F.col(name) for name in SUMS}))
        cells = signed.groupBy("part", "cell").agg(*[F.sum(name).alias(name) for name in SUMS])
        left = cells.where(" OR ".join(f"{name} <> 0" for name in SUMS))
        peeled = cut_lineage(left.groupBy("part").applyInArrow(_peel, "part long, number long, surplus long"))
        found.append(peeled.where("surplus <> 0"))
        stuck = cut_lineage(peeled.where("surplus = 0").select("part"))
        failed = stuck.count()
        tables = sent[0].unionByName(sent[1]).select("part").distinct().count()
        report.append((len(report) + 1, tables, sent[0].count(), sent[1].count(), failed))
        if not failed:
            break
        bits += SPLIT_BITS
    numbers = reduce(DataFrame.unionByName, found).select(F.col("number").alias("_number"))
    if numbers.count() <= BROADCAST_NUMBERS:
        numbers = F.broadcast(numbers)

    counted = []
    for df, own in ((source, 1), (target, 0)):
        rows = df.join(numbers, row_digest(df, 1) == F.col("_number"), "left_semi")
        counted.append(rows.withColumn("_s", F.lit(own)).withColumn("_t", F.lit(1 - own)))
    both = counted[0].unionByName(counted[1]).groupBy(*[col(c) for c in source.columns])
    rows = both.agg(F.sum("_s").alias("source_count"), F.sum("_t").alias("target_count")).where("source_count <> target_count")
    return rows, spark.createDataFrame(report, "round int, summaries bigint, source_cells bigint, target_cells bigint, too_small bigint")
