"""Reshaping: nested-data flattening, key discovery and approximate key overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import col, quote, require

PAIR_BASE = 1 << 16
#: Rows in which column pairs are first looked for repeats.
PROBE_ROWS = 2000


def flatten_nested(df: DataFrame) -> DataFrame:
    """Expand structs and explode arrays until none remain; maps are kept as they are.

    A struct column becomes one column per field, named ``parent_child`` in lower case,
    in place. An array column is replaced, in place, by one row per element; a NULL or
    empty array keeps one row with NULL (``explode_outer``). Sibling arrays multiply
    rows. Each step is one ``select``, so the plan stays a chain of projections and
    generators with no shuffle.
    """
    while True:
        fields = df.schema.fields
        target = next((f for f in fields if isinstance(f.dataType, (T.StructType, T.ArrayType))), None)
        if target is None:
            return df
        cols = []
        for f in fields:
            if f.name != target.name:
                cols.append(col(f.name))
            elif isinstance(f.dataType, T.StructType):
                cols += [col(f.name)[sub.name].alias(f"{f.name}_{sub.name}".lower()) for sub in f.dataType.fields]
            else:
                cols.append(F.explode_outer(col(f.name)).alias(f.name))
        df = df.select(*cols)


def cell_text_sql(name: str, dtype: T.DataType) -> str:
    """SQL text of a cell as text: -0.0 folded into 0.0, maps as sorted entries.

    Timestamps carry their offset, since two instants of a clock change look alike without it.
    """
    c = quote(name)
    if isinstance(dtype, T.TimestampType):
        return f"date_format({c}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = f"CASE WHEN {c} = 0 THEN CAST(0.0 AS {dtype.simpleString()}) ELSE {c} END"
    if isinstance(dtype, T.MapType):
        c = f"array_sort(map_entries({c}))"
    return f"CAST({c} AS STRING)"


def _repeated_pairs(values: DataFrame, pairs: list[tuple[int, int]]) -> set[tuple[int, int]]:
    """The column pairs whose values some two rows share; ``values`` has all cells in one array ``_v``."""
    # Pair (a, b) is coded as a * PAIR_BASE + b; the code array folds to one literal, and one
    # transform emits each row's (pair, a value, b value) cells.
    codes = F.expr(f"array({', '.join(str(a * PAIR_BASE + b) for a, b in pairs)})")
    cells = F.transform(
        codes,
        lambda code: F.struct(
            code.alias("pi"),
            F.element_at("_v", F.floor(code / PAIR_BASE).cast("int") + 1).alias("a"),
            F.element_at("_v", (code % PAIR_BASE).cast("int") + 1).alias("b"),
        ),
    )
    groups = values.select(F.inline(cells)).groupBy("pi", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    return {divmod(r["pi"], PAIR_BASE) for r in groups.where(F.col("n") > 1).select("pi").distinct().collect()}


def key_discovery(df: DataFrame, max_size: int = 2) -> DataFrame:
    """Every minimal column set of at most two columns that identifies the rows uniquely.

    A set is unique when no two rows share its values (NULL equals NULL, NaN equals NaN,
    strings exact); it is minimal when no proper subset is unique. Single columns are
    tested first in one shuffle of (column, value) pairs; pairs are tested only among
    non-unique columns, in one shuffle of (pair, value, value) triples, after pruning
    pairs whose distinct-count product is below the row count and those that already
    repeat within a few rows. Columns: key_columns
    (table order), size.
    """
    if max_size not in (1, 2):
        raise ValueError("key discovery supports sets of one or two columns")
    spark = df.sparkSession
    fields = df.schema.fields
    texts = {f.name: cell_text_sql(f.name, f.dataType) for f in fields}
    singles = df.selectExpr(f"inline(array({', '.join(f'struct({i} AS ci, {texts[f.name]} AS v)' for i, f in enumerate(fields))}))")
    per_value = singles.groupBy("ci", "v").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("ci").agg(F.count(F.lit(1)).alias("distinct"), F.max("n").alias("most")).collect()
    rows_total = df.count()
    if rows_total == 0:
        return spark.createDataFrame([], "key_columns array<string>, size int")
    distinct = {r["ci"]: r["distinct"] for r in stats}
    unique = sorted(r["ci"] for r in stats if r["most"] <= 1)
    found = [([fields[i].name], 1) for i in unique]
    if max_size == 2:
        rest = [i for i in range(len(fields)) if i not in set(unique)]
        pairs = [(a, b) for x, a in enumerate(rest) for b in rest[x + 1 :] if distinct[a] * distinct[b] >= rows_total]
        if pairs:
            values = df.selectExpr(f"array({', '.join(texts[f.name] for f in fields)}) AS _v")
            # A pair that repeats within a few rows is no key: only the others are tested on all rows.
            # Each row gives a cell per pair, so even few rows are worth spreading over the cores.
            few = values.limit(PROBE_ROWS).repartition(spark.sparkContext.defaultParallelism)
            for rows in (few, values) if rows_total > PROBE_ROWS else (few,):
                repeated = _repeated_pairs(rows, pairs) if pairs else set()
                pairs = [p for p in pairs if p not in repeated]
            found += [([fields[a].name, fields[b].name], 2) for a, b in pairs]
    return spark.createDataFrame(found, "key_columns array<string>, size int")


def key_overlap_approx(source_keys: DataFrame, target_keys: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct-key overlap of two key sets in one pass with HLL sketches.

    Each input has one column of keys; NULLs are ignored. One HLL sketch per side
    (``2**lg_k`` buckets, about 0.8% relative standard error at the default) is built
    per task and merged; the union's estimate comes from merging the two sketches, so
    no key is shuffled. Columns: source_keys, target_keys, union_keys and common_keys
    (inclusion-exclusion of the three).
    """
    s = source_keys.select(F.col(source_keys.columns[0]).cast("string").alias("k"), F.lit(True).alias("_s"))
    t = target_keys.select(F.col(target_keys.columns[0]).cast("string").alias("k"), F.lit(False).alias("_s"))
    both = s.unionByName(t).where(F.col("k").isNotNull())
    sketches = both.agg(
        F.hll_sketch_agg(F.when(F.col("_s"), F.col("k")), lg_k).alias("ss"),
        F.hll_sketch_agg(F.when(~F.col("_s"), F.col("k")), lg_k).alias("ts"),
    )
    one = sketches.select(
        F.hll_sketch_estimate("ss").alias("source_keys"),
        F.hll_sketch_estimate("ts").alias("target_keys"),
        F.hll_sketch_estimate(F.hll_union("ss", "ts")).alias("union_keys"),
    )
    return one.withColumn("common_keys", F.col("source_keys") + F.col("target_keys") - F.col("union_keys"))


def referential_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key matches no parent key (exact; a NULL key matches nothing)."""
    ck = require(child.columns, [child_key], "child")[0]
    pk = require(parent.columns, [parent_key], "parent")[0]
    parents = parent.select(col(pk).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return child.join(parents, col(ck) == F.col("__pk"), "left_anti")
