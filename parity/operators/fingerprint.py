"""Fingerprint checks: whole-table KPIs that need no key (KPI 7 aside).

The eight KPIs of the scorecard, numbered as in its report:

1. rows                      pass if equal on both sides
2. columns                   pass if equal
3. columns with any NULL     pass if 0 on both sides
4. rows with every column NULL
5. values empty after trimming spaces, summed over string columns (NULL is not empty)
6. rows minus distinct whole rows
7. rows minus distinct keys (NULL one value)
8. distinct whole rows found on one side only

KPIs 3-7 are absolute: they fail when either side has the problem, even if both sides
agree. Plan shape: KPIs 1, 3, 4 and 5 come from one map-side aggregate per side; KPIs
6 and 8 from one ``groupBy`` over the two sides' row hashes (only 16-byte digests are
shuffled, pre-combined per map task); KPI 7 from a ``groupBy`` on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from parity.functions.columns import col, pair_columns, quote, require, sql_literal
from parity.functions.equality import NUMERIC
from parity.functions.hashing import row_hash, value_token_sql
from parity.operators.compare import _key_parts, combine_rows, key_columns
from parity.operators.shape import cell_text_sql

KPI_NAMES = {
    1: "row_count",
    2: "column_count",
    3: "columns_with_nulls",
    4: "all_null_rows",
    5: "empty_values",
    6: "duplicate_rows",
    7: "duplicate_keys",
    8: "checksum_only_rows",
}


def _empty(c: Column) -> Column:
    """Empty after removing leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(c) == ""


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fp_null_rows(df: DataFrame) -> Column:
    """Aggregate: rows in which every column is NULL."""
    return F.count_if(reduce(lambda a, b: a & b, [col(c).isNull() for c in df.columns]))


def fp_empty_values(df: DataFrame, side: str | None = None) -> DataFrame:
    """Per string column, values that are '' after trimming spaces; only columns with some.

    Columns: [side,] column_name, empty_count. One aggregate pass.
    """
    names = string_columns(df)
    if not names:
        return df.sparkSession.createDataFrame([], "side string, column_name string, empty_count bigint")
    one = df.agg(*[F.expr(f"count_if(trim({quote(c)}) = '') AS e{i}") for i, c in enumerate(names)])
    rows = ", ".join(f"struct({sql_literal(c)} AS column_name, e{i} AS empty_count)" for i, c in enumerate(names))
    out = one.select(F.lit(side).cast("string").alias("side"), F.expr(f"inline(array({rows}))")).where(F.col("empty_count") > 0)
    return out if side is not None else out.drop("side")


def fp_row_hash(df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Each row's MD5 over length-prefixed values in column-name order, next to ``keep`` columns."""
    return df.select(*[col(k) for k in keep], row_hash(df).alias("row_hash"))


def fp_duplicate_rows(df: DataFrame, side: str | None = None) -> DataFrame:
    """Rows minus distinct whole rows (NULL = NULL, NaN = NaN, 0.0 = -0.0).

    Rows are reduced to 16-byte digests of their length-prefixed values before the
    ``groupBy``, so the shuffle carries digests, pre-combined per map task.
    Columns: [side,] duplicate_rows.
    """
    per_row = df.select(F.unhex(row_hash(df)).alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("n"))
    out = per_row.agg((F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"))
    return out.select(F.lit(side).alias("side"), "duplicate_rows") if side is not None else out


def fp_duplicate_keys(df: DataFrame, keys: list[str], limit: int | None = None) -> DataFrame:
    """Key values found in two or more rows, with their row count (``occurrences``).

    NULL is one key value. With ``limit`` only the most repeated keys are kept,
    ordered by occurrences descending, then key ascending.
    """
    names = require(df.columns, keys, "dataset")
    out = df.groupBy(*[col(k) for k in names]).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    if limit is not None:
        out = out.orderBy(F.col("occurrences").desc(), *[col(k).asc_nulls_first() for k in names]).limit(limit)
    return out


def _aligned(df: DataFrame, names: list[str], other_types: list[T.DataType]) -> list[str]:
    """SQL text of one side's columns made comparable with the other side's types, as tokens."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for n, other in zip(names, other_types):
        mine = types[n]
        expr = quote(n)
        if mine != other:
            if isinstance(mine, NUMERIC) and isinstance(other, NUMERIC):
                expr, mine = f"CAST({expr} AS DOUBLE)", T.DoubleType()
            else:
                expr, mine = f"CAST({expr} AS STRING)", T.StringType()
        out.append(value_token_sql(expr, mine))
    return out


def _digest(tokens: list[str]) -> Column:
    """The 16-byte MD5 digest of a row's tokens (binary, half the size of its hex text)."""
    return F.expr(f"unhex(md5(concat_ws('|', {', '.join(tokens)})))")


def _pair_hashes(source: DataFrame, target: DataFrame, show: list[str] = ()) -> tuple[DataFrame, list[str]]:
    """Both sides as (``_side``, ``_h``, shown columns) with a whole-row hash over paired columns."""
    p = pair_columns(source, target)
    pairs = p.compared
    s_names, t_names = [a for a, _ in pairs], [b for _, b in pairs]
    s_types = {f.name: f.dataType for f in source.schema.fields}
    t_types = {f.name: f.dataType for f in target.schema.fields}
    s_tok = _aligned(source, s_names, [t_types[b] for b in t_names])
    t_tok = _aligned(target, t_names, [s_types[a] for a in s_names])
    shown = require(source.columns, list(show), "source")
    shown_t = [dict(pairs)[s] for s in shown]
    s = source.select(F.lit("source").alias("_side"), _digest(s_tok).alias("_h"), *[col(a).alias(a) for a in shown])
    t = target.select(F.lit("target").alias("_side"), _digest(t_tok).alias("_h"), *[col(b).alias(a) for a, b in zip(shown, shown_t)])
    return s.unionByName(t), shown


def fp_checksum_counts(source: DataFrame, target: DataFrame, show: list[str] = ()) -> DataFrame:
    """One row per distinct whole row: how often it occurs on each side (``s_n``, ``t_n``)."""
    both, shown = _pair_hashes(source, target, show)
    return both.groupBy("_h").agg(
        F.count_if(F.col("_side") == "source").alias("s_n"),
        F.count_if(F.col("_side") == "target").alias("t_n"),
        *[F.min(col(c)).alias(c) for c in shown],
    )


def fp_checksum_diff(source: DataFrame, target: DataFrame, show: list[str] = ()) -> DataFrame:
    """Distinct whole rows present on one side only, ignoring multiplicity and needing no key.

    Columns pair by name ignoring case. Columns: side, the ``show`` columns, occurrences
    (how often the row appears on its side). Rows compare cell by cell with NULL = NULL,
    NaN = NaN and 0.0 = -0.0, through a hash of their length-prefixed values.
    """
    counts = fp_checksum_counts(source, target, show)
    one_sided = counts.where((F.col("s_n") == 0) | (F.col("t_n") == 0))
    return one_sided.select(
        F.when(F.col("t_n") == 0, F.lit("source")).otherwise(F.lit("target")).alias("side"),
        *[col(c) for c in show],
        F.greatest("s_n", "t_n").alias("occurrences"),
    )


def _long_values(df: DataFrame, names: list[str], column_label=lambda c: c) -> DataFrame:
    """Unpivot ``names`` into (column_name, value) with values as text that differs where they do."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = [f"struct({sql_literal(column_label(n))} AS column_name, {cell_text_sql(n, types[n])} AS value)" for n in names]
    return df.selectExpr(f"inline(array({', '.join(cells)}))")


def fp_duplicate_columns(df: DataFrame) -> DataFrame:
    """Columns in which some value repeats: row_count and distinct_values (NULL one value).

    Unpivots to (column, value), pre-aggregated per map task, so a dominant value is
    collapsed before the shuffle. Columns: column_name, row_count, distinct_values.
    """
    per_value = _long_values(df, df.columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_values")
    )
    return per_column.where(F.col("distinct_values") < F.col("row_count"))


def fp_duplicate_values(df: DataFrame, columns: list[str], limit: int = 50) -> DataFrame:
    """Up to ``limit`` repeated values per column, most frequent first.

    Ties go to the value ascending by code point with NULL first. Columns:
    column_name, value, occurrences. The per-column ``row_number`` filter plans as a
    window group limit, so each task keeps ``limit`` values per column before the shuffle.
    """
    names = require(df.columns, columns, "dataset")
    counts = _long_values(df, names).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("column_name").orderBy(F.col("occurrences").desc(), F.col("value").asc_nulls_first())
    return (
        counts.where(F.col("occurrences") > 1)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= limit)
        .drop("_rn")
    )


def fp_duplicate_values_diff(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Values repeated (two or more rows) on one side but not on the other, per column.

    Columns match by name ignoring case and are reported upper-cased; NULL counts as a
    value. One shuffle over both sides. Columns: side, column_name, value. No cap.
    """
    s_names = require(source.columns, columns, "source")
    t_names = require(target.columns, columns, "target")
    s = _long_values(source, s_names, lambda c: c.upper()).withColumn("_side", F.lit("source"))
    t = _long_values(target, t_names, lambda c: c.upper()).withColumn("_side", F.lit("target"))
    counts = s.unionByName(t).groupBy("column_name", "value").agg(
        F.count_if(F.col("_side") == "source").alias("s_n"), F.count_if(F.col("_side") == "target").alias("t_n")
    )
    s_rep, t_rep = F.col("s_n") >= 2, F.col("t_n") >= 2
    return counts.where(s_rep != t_rep).select(
        F.when(s_rep, F.lit("source")).otherwise(F.lit("target")).alias("side"), "column_name", "value"
    )


def _side_stats(df: DataFrame) -> DataFrame:
    """KPIs 1, 3, 4 and 5 of one side from one aggregate."""
    strings = string_columns(df)
    cols = [quote(c) for c in df.columns]
    all_null = " AND ".join(f"{c} IS NULL" for c in cols) or "false"
    empties = " + ".join(f"count_if(trim({quote(c)}) = '')" for c in strings) or "0"
    has_null = " + ".join(f"CAST(max(CAST({c} IS NULL AS INT)) AS BIGINT)" for c in cols) or "0"
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"coalesce({has_null}, 0) AS null_columns"),
        F.expr(f"count_if({all_null}) AS null_rows"),
        F.expr(f"CAST({empties} AS BIGINT) AS empty"),
    )


def _key_dupes(df: DataFrame, keys: list[str]) -> DataFrame:
    names = require(df.columns, keys, "dataset")
    per_key = df.select(*_key_parts(df, names)).groupBy(*key_columns(len(names))).count()
    return per_key.agg((F.coalesce(F.sum("count"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("dup_keys"))


def fp_scorecard(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """The eight KPIs: one row per KPI with kpi, kpi_name, source_value, target_value, passed."""
    s = _side_stats(source).toDF("s_rows", "s_null_columns", "s_null_rows", "s_empty")
    t = _side_stats(target).toDF("t_rows", "t_null_columns", "t_null_rows", "t_empty")
    counts = fp_checksum_counts(source, target)
    rows = counts.agg(
        F.count_if((F.col("s_n") > 0) & (F.col("t_n") == 0)).alias("s_only"),
        F.count_if((F.col("t_n") > 0) & (F.col("s_n") == 0)).alias("t_only"),
    )
    sd, td = fp_duplicate_rows(source).toDF("s_dup"), fp_duplicate_rows(target).toDF("t_dup")
    sk = _key_dupes(source, keys).withColumnRenamed("dup_keys", "s_keys")
    tk = _key_dupes(target, keys).withColumnRenamed("dup_keys", "t_keys")
    n_s, n_t = len(source.columns), len(target.columns)
    one = combine_rows(s, t, rows, sd, td, sk, tk)

    def kpi(n: int, sv: Column, tv: Column, compare: bool) -> Column:
        passed = (sv == tv) if compare else ((sv == 0) & (tv == 0))
        return F.struct(
            F.lit(n).alias("kpi"),
            F.lit(KPI_NAMES[n]).alias("kpi_name"),
            sv.cast("bigint").alias("source_value"),
            tv.cast("bigint").alias("target_value"),
            passed.alias("passed"),
        )

    kpis = F.array(
        kpi(1, F.col("s_rows"), F.col("t_rows"), True),
        kpi(2, F.lit(n_s), F.lit(n_t), True),
        kpi(3, F.col("s_null_columns"), F.col("t_null_columns"), False),
        kpi(4, F.col("s_null_rows"), F.col("t_null_rows"), False),
        kpi(5, F.col("s_empty"), F.col("t_empty"), False),
        kpi(6, F.col("s_dup"), F.col("t_dup"), False),
        kpi(7, F.col("s_keys"), F.col("t_keys"), False),
        kpi(8, F.col("s_only"), F.col("t_only"), False),
    )
    return one.select(F.inline(kpis))
