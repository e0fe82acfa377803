"""Column profiles of a whole table: counts, distinct values, extremes, moments, quantiles.

Exact profile. Counts, extremes and moments come from one aggregate. Distinct counts
come from one shuffle of (column, value) pairs, pre-aggregated per map task. Exact
quantiles avoid any single-task buffer of all values: the distinct (column, value)
counts are range-partitioned, each range's total is computed, the range holding each
target rank is found from those per-range totals (one row per range), and only those
ranges are scanned for the exact value. Work per task is bounded by a range, not by a
column, so a column dominated by one value or holding billions of values is fine.

Approximate profile. Distinct counts use HLL sketches and quantiles use
``percentile_approx``; both keep bounded state and answer in a single pass.

The p-quantile is the smallest value v with at least p of the non-NULL values <= v.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from parity.functions.columns import col, quote, require, sql_literal
from parity.functions.equality import NUMERIC
from parity.operators.shape import cell_text_sql
from parity.session import cut_lineage

PROFILE_SCHEMA = (
    "column_name string, data_type string, row_count bigint, null_count bigint, distinct_count bigint, "
    "min_value string, max_value string, mean double, stddev double, q1 double, median double, q3 double"
)
QUARTILES = (0.25, 0.5, 0.75)


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.MapType, T.ArrayType, T.StructType, T.BinaryType))


def _basic_stats(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, min, max, mean and sample deviation, from one aggregate."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    rows = []
    for i, f in enumerate(fields):
        c = quote(f.name)
        aggs.append(F.expr(f"count_if({c} IS NULL) AS n{i}"))
        lo = hi = mean = sd = None
        if _orderable(f.dataType):
            aggs += [F.expr(f"CAST(min({c}) AS STRING) AS lo{i}"), F.expr(f"CAST(max({c}) AS STRING) AS hi{i}")]
            lo, hi = f"lo{i}", f"hi{i}"
        if _numeric(f.dataType):
            aggs += [F.expr(f"avg(CAST({c} AS DOUBLE)) AS m{i}"), F.expr(f"stddev_samp(CAST({c} AS DOUBLE)) AS s{i}")]
            mean, sd = f"m{i}", f"s{i}"
        rows.append(
            f"struct({i} AS ci, {sql_literal(f.name)} AS column_name, {sql_literal(f.dataType.simpleString())} AS data_type, "
            f"_rows AS row_count, n{i} AS null_count, {lo or 'CAST(NULL AS STRING)'} AS min_value, "
            f"{hi or 'CAST(NULL AS STRING)'} AS max_value, {mean or 'CAST(NULL AS DOUBLE)'} AS mean, "
            f"{sd or 'CAST(NULL AS DOUBLE)'} AS stddev)"
        )
    return df.agg(*aggs).selectExpr(f"inline(array({', '.join(rows)}))")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column: (ci, distinct_count)."""
    cells = ", ".join(f"struct({i} AS ci, {cell_text_sql(f.name, f.dataType)} AS v)" for i, f in enumerate(df.schema.fields))
    long = df.selectExpr(f"inline(array({cells}))").where(F.col("v").isNotNull())
    return long.distinct().groupBy("ci").agg(F.count(F.lit(1)).alias("distinct_count"))


def exact_quantiles(
    df: DataFrame, columns: list[str], probs=QUARTILES, ranges: int | None = None, ids: list[int] | None = None
) -> DataFrame:
    """Exact quantiles of numeric columns: (ci, p, value).

    ``ci`` is the column's entry in ``ids`` (default: its index in ``columns``).
    ``ranges`` is the number of value ranges (default: the session's shuffle partitions).
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = ids if ids is not None else list(range(len(columns)))
    cells = ", ".join(f"struct({i} AS ci, CAST({quote(c)} AS DOUBLE) AS v)" for i, c in zip(ids, columns))
    counts = (
        df.selectExpr(f"inline(array({cells}))")
        .where(F.col("v").isNotNull())
        .groupBy("ci", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Both the per-range totals and the final scan read the ranges: a reliable checkpoint
    # fixes each value's range once (and survives the loss of an executor).
    ranged = cut_lineage(counts.repartitionByRange(ranges, "ci", "v").withColumn("pid", F.spark_partition_id()))
    blocks = ranged.groupBy("ci", "pid").agg(F.sum("n").alias("bn"), F.min("v").alias("bmin"))
    w = Window.partitionBy("ci").orderBy("bmin").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("bn").over(w), F.lit(0)))
    totals = blocks.groupBy("ci").agg(F.sum("bn").alias("total"))
    targets = totals.select(
        "ci", F.inline(F.array(*[F.struct(F.lit(p).alias("p"), F.greatest(F.ceil(F.col("total") * p), F.lit(1)).alias("rank")) for p in probs]))
    )
    hits = blocks.join(targets, "ci").where((F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("bn")))
    hits = hits.select("ci", "pid", "p", (F.col("rank") - F.col("before")).alias("local_rank"))
    inside = ranged.join(hits.select("ci", "pid").distinct(), ["ci", "pid"])
    wc = Window.partitionBy("ci", "pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = inside.withColumn("cum", F.sum("n").over(wc))
    return (
        cumulative.join(hits, ["ci", "pid"])
        .where(F.col("cum") >= F.col("local_rank"))
        .groupBy("ci", "p")
        .agg(F.min("v").alias("value"))
    )


def profile_columns(df: DataFrame, exact: bool = True, lg_k: int = 12) -> DataFrame:
    """One profile row per column (PROFILE_SCHEMA).

    ``exact=False`` swaps the distinct count for an HLL sketch estimate (``2**lg_k``
    buckets: about 1.6% relative standard error at the default) and the quartiles for
    ``percentile_approx`` (rank error about 1/10,000 of the count). Sketches are compact
    binary buffers merged across tasks, so the cost does not grow with the precision.
    """
    fields = df.schema.fields
    stats = _basic_stats(df)
    numeric = [f.name for f in fields if _numeric(f.dataType)]
    index = {f.name: i for i, f in enumerate(fields)}
    if exact:
        distinct = distinct_counts(df)
        if numeric:
            q = exact_quantiles(df, numeric, ids=[index[c] for c in numeric])
            q = q.groupBy("ci").agg(
                *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in zip(QUARTILES, ("q1", "median", "q3"))]
            )
        else:
            q = None
    else:
        aggs = [
            F.expr(f"hll_sketch_agg({cell_text_sql(f.name, f.dataType)}, {lg_k}) AS d{i}")
            for i, f in enumerate(fields)
            if _orderable(f.dataType)
        ]
        accuracy = 10000
        quartiles = ", ".join(str(q) for q in QUARTILES)
        aggs += [
            F.expr(f"percentile_approx(CAST({quote(c)} AS DOUBLE), array({quartiles}), {accuracy}) AS q{index[c]}") for c in numeric
        ]
        one = df.agg(*aggs)
        distinct = one.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(i).alias("ci"), F.hll_sketch_estimate(F.col(f"d{i}")).alias("distinct_count"))
                        for i, f in enumerate(fields)
                        if _orderable(f.dataType)
                    ]
                )
            )
        )
        q = None
        if numeric:
            q = one.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(index[c]).alias("ci"),
                                F.col(f"q{index[c]}")[0].alias("q1"),
                                F.col(f"q{index[c]}")[1].alias("median"),
                                F.col(f"q{index[c]}")[2].alias("q3"),
                            )
                            for c in numeric
                        ]
                    )
                )
            )
    out = stats.join(distinct, "ci", "left")
    if q is not None:
        out = out.join(q, "ci", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(n) for n in ("q1", "median", "q3")])
    return out.orderBy("ci").select(
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value",
        "max_value",
        "mean",
        "stddev",
        "q1",
        "median",
        "q3",
    )


def profile_distribution(df: DataFrame, categories: list[str], numerics: list[str], top: int = 10, bins: int = 10) -> DataFrame:
    """Top values of category columns and equal-width histograms of numeric columns.

    Categories: non-NULL values by frequency descending, then value ascending; the
    first ``top`` kept; bucket is the value, lower and upper NULL. Numerics: ``bins``
    bins from min to max, bin i covering [lower, upper) and the last bin including the
    maximum; empty bins appear with frequency 0; if min = max everything is in bin01.
    Columns: column_name, bucket, lower, upper, frequency.
    """
    parts = []
    cats = require(df.columns, categories, "dataset")
    if cats:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("bucket")) for c in cats])))
        counts = long.where(F.col("bucket").isNotNull()).groupBy("column_name", "bucket").agg(F.count(F.lit(1)).alias("frequency"))
        w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("bucket").asc())
        parts.append(
            counts.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= top)
            .select("column_name", "bucket", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), "frequency")
        )
    nums = require(df.columns, numerics, "dataset")
    if nums:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("double").alias("v")) for c in nums])))
        long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
        extremes = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
        width = (F.col("hi") - F.col("lo")) / bins
        raw = F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1
        b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
        counts = long.join(F.broadcast(extremes), "column_name").groupBy("column_name", b.alias("b")).agg(F.count(F.lit(1)).alias("frequency"))
        grid = extremes.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("b"))
        parts.append(
            grid.join(counts, ["column_name", "b"], "left").select(
                "column_name",
                F.format_string("bin%02d", F.col("b")).alias("bucket"),
                (F.col("lo") + (F.col("b") - 1) * width).alias("lower"),
                F.when(F.col("b") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("b") * width).alias("upper"),
                F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair, over rows where both values are non-NULL.

    One aggregate for all pairs (``corr`` skips rows where either value is NULL). NULL
    when fewer than two such rows or either side has zero variance (where the
    coefficient is 0/0); clamped to [-1, 1] against rounding. Columns: column_a,
    column_b, pairs, correlation.
    """
    names = require(df.columns, columns, "dataset")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = f"CAST({quote(a)} AS DOUBLE)", f"CAST({quote(b)} AS DOUBLE)"
        aggs += [F.expr(f"count_if({x} IS NOT NULL AND {y} IS NOT NULL) AS n{k}"), F.expr(f"corr({x}, {y}) AS r{k}")]
    one = df.agg(*aggs)
    rows = ", ".join(
        f"struct({sql_literal(a)} AS column_a, {sql_literal(b)} AS column_b, n{k} AS pairs, "
        f"CASE WHEN n{k} >= 2 AND NOT isnan(r{k}) THEN least(greatest(r{k}, -1.0D), 1.0D) END AS correlation)"
        for k, (a, b) in enumerate(pairs)
    )
    return one.selectExpr(f"inline(array({rows}))")


def _exactly_unique(df: DataFrame, columns: list[str]) -> list[str]:
    """Those of ``columns`` in which no value repeats."""
    if not columns:
        return []
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = ", ".join(f"struct({i} AS ci, {cell_text_sql(c, types[c])} AS v)" for i, c in enumerate(columns))
    values = df.selectExpr(f"inline(array({cells}))").where("v IS NOT NULL").groupBy("ci", "v").agg(F.count("*").alias("n"))
    repeated = {r["ci"] for r in values.where("n > 1").select("ci").distinct().collect()}
    return [c for i, c in enumerate(columns) if i not in repeated]


def profile_anomalies(df: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Alerts per column, in the spirit of a profiler's warnings section.

    Alerts: ``missing`` (over 20% NULL), ``constant`` (one distinct value), ``unique``
    (every value distinct), ``high_cardinality`` (text with over half of its values
    distinct), ``zeros`` (over 10% zeros), ``outliers`` (numbers outside
    ``iqr_factor`` interquartile ranges of the approximate quartiles), ``padded`` (text
    with leading or trailing blanks), ``empty_text`` (text that is '' after trimming)
    and ``extreme_length`` (text over 1,000 characters). Columns: column_name, alert,
    affected_rows, detail. The approximate profile is computed once; columns that look
    unique by it are then tested exactly.
    """
    rows = profile_columns(df, exact=False).collect()
    prof = df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)
    unique = _exactly_unique(df, [r["column_name"] for r in rows if r["distinct_count"] > 0.9 * (r["row_count"] - r["null_count"]) and r["distinct_count"] > 1])
    fields = df.schema.fields
    numeric = [f.name for f in fields if _numeric(f.dataType)]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    fences = {r["column_name"]: (r["q1"], r["q3"]) for r in rows if r["column_name"] in numeric and r["q1"] is not None}
    aggs = [F.lit(0).alias("_dummy")]
    for i, c in enumerate(numeric):
        x = col(c).cast("double")
        aggs += [F.count_if(x == 0).alias(f"z{i}"), F.count(x).alias(f"n{i}")]
        if c in fences:
            q1, q3 = fences[c]
            span = (q3 - q1) * iqr_factor
            aggs.append(F.count_if((x < q1 - span) | (x > q3 + span)).alias(f"o{i}"))
    for i, c in enumerate(strings):
        s = col(c)
        aggs += [
            F.count_if(s != F.trim(s)).alias(f"pad{i}"),
            F.count_if(F.trim(s) == "").alias(f"emp{i}"),
            F.count_if(F.length(s) > 1000).alias(f"len{i}"),
        ]
    extra = df.agg(*aggs)
    alerts = []
    for i, c in enumerate(numeric):
        alerts.append(F.struct(F.lit(c).alias("column_name"), F.lit("zeros").alias("alert"), F.col(f"z{i}").alias("affected_rows"), F.lit("value = 0").alias("detail"), (F.col(f"z{i}") > 0.1 * F.col(f"n{i}")).alias("_frac")))
        if c in fences:
            q1, q3 = fences[c]
            alerts.append(F.struct(F.lit(c).alias("column_name"), F.lit("outliers").alias("alert"), F.col(f"o{i}").alias("affected_rows"), F.lit(f"outside [{q1} - {iqr_factor} IQR, {q3} + {iqr_factor} IQR]").alias("detail"), (F.col(f"o{i}") > 0).alias("_frac")))
    for i, c in enumerate(strings):
        for tag, name, detail in (("pad", "padded", "leading or trailing blanks"), ("emp", "empty_text", "'' after trimming"), ("len", "extreme_length", "over 1000 characters")):
            alerts.append(F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("alert"), F.col(f"{tag}{i}").alias("affected_rows"), F.lit(detail).alias("detail"), (F.col(f"{tag}{i}") > 0).alias("_frac")))
    value_alerts = extra.select(F.inline(F.array(*alerts))) if alerts else None
    p = prof
    rows = F.col("row_count")
    base = [
        ("missing", F.col("null_count") > rows * 0.2, F.col("null_count"), F.lit("over 20% NULL")),
        ("constant", F.col("distinct_count") == 1, rows - F.col("null_count"), F.lit("one distinct value")),
        ("unique", F.col("column_name").isin(unique), rows - F.col("null_count"), F.lit("every value distinct")),
        ("high_cardinality", (F.col("data_type") == "string") & (F.col("distinct_count") > (rows - F.col("null_count")) * 0.5) & ~F.col("column_name").isin(unique), F.col("distinct_count"), F.lit("over half of the values distinct")),
    ]
    stat_alerts = p.select(
        "column_name",
        F.inline(F.array(*[F.struct(F.lit(n).alias("alert"), cnt.cast("bigint").alias("affected_rows"), d.alias("detail"), cond.alias("_frac")) for n, cond, cnt, d in base])),
    )
    out = stat_alerts.select("column_name", "alert", "affected_rows", "detail", "_frac")
    if value_alerts is not None:
        out = out.unionByName(value_alerts.select("column_name", "alert", F.col("affected_rows").cast("bigint"), "detail", "_frac"))
    return out.where(F.col("_frac")).drop("_frac")
