"""Keyed reconciliation of a source and a target.

The central plan is the *keyed diff*: each side is reduced to one row per key while
keeping its row count, the two reductions are full-outer-joined on the key, and every
compared column gets one equality flag. All content outputs -- the counters, the
per-column summary, the differing cells, the key samples and the evidence tables --
are filters or aggregates of that one relation, so a check scans each side once.

Plan shape. Keys are compared null-safely, but a ``<=>`` join condition makes Spark
re-partition on ``(coalesce(k), isnull(k))`` after the per-key aggregate. The reduction
therefore groups on those two columns itself, so the join's required distribution is
exactly the aggregates' output partitioning and no second shuffle is planned. The
aggregate combines map-side, so a key that holds a third of all rows is collapsed in
each map task before the shuffle; after it every key occurs once per side, so the join
cannot be skewed.

Repeated keys. A key's rows reduce to the first row ordered by all compared columns
ascending with NULLs first (``min`` over a struct orders exactly so); the surplus rows
are reported as duplicates. Columns of different types are ordered by their values in a
common type, so both sides keep the same row.

Equality. Cells are equal when both are NULL or equal exactly, with NaN equal to NaN and
0.0 equal to -0.0 (see :mod:`parity.functions.equality`).
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from parity.functions.columns import Pairing, col, pair_columns, quote, require, sql_literal
from parity.functions.equality import NUMERIC, cells_equal_sql, orderable_sql
from parity.functions.labels import key_label

MATCHED, MISMATCHED, SOURCE_ONLY, TARGET_ONLY = "matched", "mismatched", "source_only", "target_only"


def _lit(text: str) -> str:
    return sql_literal(text)

CONTENT_SCHEMA = (
    "columns_shared bigint, columns_compared bigint, columns_source_only bigint, columns_target_only bigint, "
    "source_rows bigint, target_rows bigint, source_distinct_keys bigint, target_distinct_keys bigint, "
    "source_duplicate_rows bigint, target_duplicate_rows bigint, rows_matched bigint, rows_mismatched bigint, "
    "rows_source_only bigint, rows_target_only bigint, passed boolean"
)


def _zero_sql(dtype: T.DataType) -> str | None:
    """SQL text of a typed stand-in for NULL in a key, or None when the type has none."""
    if isinstance(dtype, T.StringType):
        return "''"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return f"CAST(0 AS {dtype.simpleString()})"
    if isinstance(dtype, T.BooleanType):
        return "false"
    if isinstance(dtype, T.DateType):
        return "DATE '1970-01-01'"
    if isinstance(dtype, T.TimestampType):
        return "TIMESTAMP '1970-01-01 00:00:00'"
    if isinstance(dtype, T.TimestampNTZType):
        return "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    if isinstance(dtype, T.BinaryType):
        return "X''"
    return None


def _key_parts_sql(df: DataFrame, keys: list[str]) -> list[str]:
    """SQL text of the null-free key columns ``__k<i>`` plus NULL markers ``__n<i>``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for i, k in enumerate(keys):
        zero = _zero_sql(types[k])
        value = f"coalesce({quote(k)}, {zero})" if zero is not None else f"coalesce(CAST({quote(k)} AS STRING), '')"
        parts += [f"{value} AS __k{i}", f"({quote(k)} IS NULL) AS __n{i}"]
    return parts


def _key_parts(df: DataFrame, keys: list[str]) -> list[Column]:
    """Null-free key columns ``__k<i>`` plus NULL markers ``__n<i>``."""
    return [F.expr(e) for e in _key_parts_sql(df, keys)]


def align_key_types(source: DataFrame, target: DataFrame, keys: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Both sides with key pairs of text and another type brought to text.

    Text that parses as the other side's type takes that value's spelling, so '007' meets 7;
    other text stays a key of its own.
    """
    sides = [source, target]
    for pair in keys:
        types = [side.schema[name].dataType for side, name in zip(sides, pair, strict=True)]
        if [isinstance(t, T.StringType) for t in types].count(True) != 1:
            continue
        text = 0 if isinstance(types[0], T.StringType) else 1
        value, other = quote(pair[text]), quote(pair[1 - text])
        spelled = f"coalesce(CAST(TRY_CAST(trim({value}) AS {types[1 - text].simpleString()}) AS STRING), {value})"
        sides[text] = sides[text].withColumn(pair[text], F.expr(spelled))
        sides[1 - text] = sides[1 - text].withColumn(pair[1 - text], F.expr(f"CAST({other} AS STRING)"))
    return sides[0], sides[1]


def key_columns(n_keys: int) -> list[str]:
    return [c for i in range(n_keys) for c in (f"__k{i}", f"__n{i}")]


class KeyedDiff:
    """The keyed diff of ``source`` against ``target``.

    ``keys`` are column names present on both sides (matched ignoring case) or
    (source, target) name pairs. ``column_pairs`` restricts the comparison to listed
    (source, target) pairs; by default every shared non-key column is compared.

    Wide expressions (one per compared column) are written as Spark SQL text, so a
    table with hundreds of columns is planned from a handful of parsed expressions.
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        keys: list[str] | list[tuple[str, str]],
        column_pairs: list[tuple[str, str]] | None = None,
    ):
        if not keys:
            raise ValueError("a keyed comparison needs at least one key column")
        self.pairing: Pairing = pair_columns(source, target, keys, column_pairs)
        source, target = align_key_types(source, target, self.pairing.keys)
        self.source, self.target = source, target
        self._source_types = {f.name: f.dataType for f in source.schema.fields}
        self._target_types = {f.name: f.dataType for f in target.schema.fields}
        self._relation: DataFrame | None = None
        self._counts: DataFrame | None = None

    # ------------------------------------------------------------------ plan
    @property
    def key_names(self) -> list[str]:
        """Key columns under their source spelling."""
        return [s for s, _ in self.pairing.keys]

    @property
    def compared_names(self) -> list[tuple[str, str]]:
        return self.pairing.compared

    def _reduce(self, df: DataFrame, types: dict, names: list[str], key_names: list[str], tag: str) -> DataFrame:
        exprs = _key_parts_sql(df, key_names)
        if names:
            fields = [f"{self.comparable_cell(tag, i)} AS c{i}" for i in range(len(names))]
            fields += [f"{quote(c)} AS r{i}" for i, c in enumerate(names) if self._common_type(i) is not None]
            exprs.append(f"struct({', '.join(fields)}) AS _r")
        aggs = [F.count(F.lit(1)).alias(f"_{tag}_rows")]
        if names:
            aggs.append(F.min("_r").alias(f"_{tag}"))
        return df.selectExpr(*exprs).groupBy(*key_columns(len(key_names))).agg(*aggs)

    def _common_type(self, i: int) -> T.DataType | None:
        """The type in which column ``i`` is ordered where the sides' types differ, else None."""
        s, t = self.pairing.compared[i]
        types = self._source_types[s], self._target_types[t]
        if types[0] == types[1]:
            return None
        if all(isinstance(x, NUMERIC) for x in types):
            return T.DoubleType()
        texts = [isinstance(x, T.StringType) for x in types]
        typed = types[texts.index(False)] if True in texts else T.StringType()
        return T.StringType() if isinstance(typed, (T.MapType, T.ArrayType, T.StructType)) else typed

    def comparable_cell(self, side: str, i: int) -> str:
        """SQL text of compared cell ``i`` of any row on ``side`` (s or t), in the type both sides share."""
        name = self.pairing.compared[i][0 if side == "s" else 1]
        dtype = (self._source_types if side == "s" else self._target_types)[name]
        common = self._common_type(i)
        if common is None:
            return orderable_sql(quote(name), dtype)
        return quote(name) if dtype == common else f"TRY_CAST({quote(name)} AS {common.simpleString()})"

    def cell(self, side: str, i: int) -> tuple[str, T.DataType]:
        """SQL text and type of compared cell ``i`` of the first row on ``side`` (s or t)."""
        return f"_{side}.{'c' if self._common_type(i) is None else 'r'}{i}", self._field_type(side, i)

    def _field_type(self, side: str, i: int) -> T.DataType:
        s, t = self.pairing.compared[i]
        dtype = self._source_types[s] if side == "s" else self._target_types[t]
        return T.ArrayType(T.StructType([T.StructField("key", dtype.keyType), T.StructField("value", dtype.valueType)])) if isinstance(dtype, T.MapType) else dtype

    @property
    def relation(self) -> DataFrame:
        """One row per key on either side.

        Columns: ``__k<i>``/``__n<i>`` (key and NULL marker), ``_s_rows``/``_t_rows``
        (rows of the key per side, NULL when absent), ``_s``/``_t`` (the first row's
        compared cells as a struct ``c0..cn``), ``_m`` (array: is cell i equal) and ``_status``.
        """
        if self._relation is None:
            p = self.pairing
            s = self._reduce(self.source, self._source_types, [a for a, _ in p.compared], [a for a, _ in p.keys], "s")
            t = self._reduce(self.target, self._target_types, [b for _, b in p.compared], [b for _, b in p.keys], "t")
            joined = s.join(t, on=key_columns(len(p.keys)), how="full")
            if not p.compared:
                joined = joined.selectExpr("*", "CAST(NULL AS STRUCT<>) AS _s", "CAST(NULL AS STRUCT<>) AS _t")
            flags = [
                cells_equal_sql(*self.cell("s", i), *self.cell("t", i))
                for i in range(len(p.compared))
            ]
            # The flags live in one array column: a status predicate over it stays one small
            # expression instead of a wide AND tree that the optimizer would copy into filters.
            m = f"array({', '.join(flags)})" if flags else "CAST(array() AS ARRAY<BOOLEAN>)"
            status = (
                f"CASE WHEN _t_rows IS NULL THEN '{SOURCE_ONLY}' WHEN _s_rows IS NULL THEN '{TARGET_ONLY}' "
                f"WHEN NOT array_contains(_m, false) THEN '{MATCHED}' ELSE '{MISMATCHED}' END"
            )
            self._relation = joined.selectExpr("*", f"{m} AS _m").selectExpr("*", f"{status} AS _status")
        return self._relation

    def key_values_sql(self) -> list[str]:
        """SQL text of the original key values (NULL restored), named by their source spelling."""
        out = []
        for i, k in enumerate(self.key_names):
            dtype = self._source_types[k]
            value = f"__k{i}" if _zero_sql(dtype) is not None else f"TRY_CAST(__k{i} AS {dtype.simpleString()})"
            out.append(f"CASE WHEN __n{i} THEN CAST(NULL AS {dtype.simpleString()}) ELSE {value} END AS {quote(k)}")
        return out

    def key_values(self) -> list[Column]:
        """The original key values (NULL restored), named by their source spelling."""
        return [F.expr(e) for e in self.key_values_sql()]

    def key_order(self) -> list[Column]:
        """Ascending key order with NULLs first."""
        return [c.asc_nulls_first() for c in self.key_values()]

    # --------------------------------------------------------------- outputs
    def _row_counters(self) -> list[Column]:
        st = F.col("_status")
        return [
            F.coalesce(F.sum("_s_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce(F.sum("_t_rows"), F.lit(0)).cast("bigint").alias("target_rows"),
            F.count("_s_rows").alias("source_distinct_keys"),
            F.count("_t_rows").alias("target_distinct_keys"),
            F.count_if(st == MATCHED).alias("rows_matched"),
            F.count_if(st == MISMATCHED).alias("rows_mismatched"),
            F.count_if(st == SOURCE_ONLY).alias("rows_source_only"),
            F.count_if(st == TARGET_ONLY).alias("rows_target_only"),
        ]

    def _column_counters(self) -> list[Column]:
        both = "_s_rows IS NOT NULL AND _t_rows IS NOT NULL"
        cells = [F.expr(f"count_if({both} AND NOT _m[{i}]) AS x{i}") for i in range(len(self.pairing.compared))]
        return [F.expr(f"count_if({both}) AS common_rows"), *cells]

    def store_differences(self, path: str) -> None:
        """Write the keys that differ to ``path`` and count everything in the same pass.

        Later outputs read the written rows and counters, so the two sides are read and
        joined once, and matched rows are never stored.
        """
        spark, seen = self.source.sparkSession, Observation()
        differing = self.relation.observe(seen, *self._row_counters(), *self._column_counters()).where(F.col("_status") != MATCHED)
        if not self.pairing.compared:
            differing = differing.drop("_s", "_t")
        differing.write.mode("overwrite").parquet(path)
        self._counts = spark.createDataFrame([tuple(seen.get.values())], ", ".join(f"{c} bigint" for c in seen.get))
        self._relation = spark.read.parquet(path)

    def summary(self) -> DataFrame:
        """The 15 content counters and the verdict, as one row.

        ``passed`` is true exactly when no key is mismatched or one-sided; extra
        columns and duplicate rows are reported but never fail the check.
        """
        p = self.pairing
        counts = self._counts or self.relation.agg(*self._row_counters())
        return counts.select(
            F.lit(p.shared).cast("bigint").alias("columns_shared"),
            F.lit(len(p.compared)).cast("bigint").alias("columns_compared"),
            F.lit(len(p.source_only)).cast("bigint").alias("columns_source_only"),
            F.lit(len(p.target_only)).cast("bigint").alias("columns_target_only"),
            "source_rows",
            "target_rows",
            "source_distinct_keys",
            "target_distinct_keys",
            (F.col("source_rows") - F.col("source_distinct_keys")).alias("source_duplicate_rows"),
            (F.col("target_rows") - F.col("target_distinct_keys")).alias("target_duplicate_rows"),
            "rows_matched",
            "rows_mismatched",
            "rows_source_only",
            "rows_target_only",
            ((F.col("rows_mismatched") + F.col("rows_source_only") + F.col("rows_target_only")) == 0).alias("passed"),
        )

    def column_summary(self, only_mismatched: bool = True) -> DataFrame:
        """Matched and mismatched common keys per compared column, from one aggregate.

        Columns: source_column, target_column, source_rows, target_rows, common_rows,
        matched, mismatched. By default only columns with a mismatch are listed.
        """
        p = self.pairing
        one = self._counts or self.relation.agg(*self._row_counters(), *self._column_counters())
        if p.compared:
            rows = ", ".join(
                f"struct({_lit(s)} AS source_column, {_lit(t)} AS target_column, x{i} AS mismatched)"
                for i, (s, t) in enumerate(p.compared)
            )
            per_column = f"inline(array({rows}))"
        else:
            per_column = "inline(CAST(array() AS ARRAY<STRUCT<source_column: STRING, target_column: STRING, mismatched: BIGINT>>))"
        out = one.selectExpr("source_rows", "target_rows", "common_rows", per_column).selectExpr(
            "source_column",
            "target_column",
            "source_rows",
            "target_rows",
            "common_rows",
            "common_rows - mismatched AS matched",
            "mismatched",
        )
        return out.where(F.col("mismatched") > 0) if only_mismatched else out

    def _common(self) -> DataFrame:
        return self.relation.where(F.col("_s_rows").isNotNull() & F.col("_t_rows").isNotNull())

    def differing_cells(self) -> DataFrame:
        """Every differing cell of a common key, long form, with no cap.

        Columns: the key columns, column_name (source spelling), source_value and
        target_value as text. Cells are filtered to the differing ones before the
        explode, so the output grows with the differences, not with the table width.
        """
        p = self.pairing
        keys = self.key_values_sql()
        if not p.compared:
            return self.relation.selectExpr(*keys).limit(0).selectExpr(
                "*", "CAST(NULL AS STRING) AS column_name", "CAST(NULL AS STRING) AS source_value", "CAST(NULL AS STRING) AS target_value"
            )
        cells = ", ".join(
            f"struct({_lit(s)} AS column_name, CAST({self.cell('s', i)[0]} AS STRING) AS source_value, "
            f"CAST({self.cell('t', i)[0]} AS STRING) AS target_value, _m[{i}] AS eq)"
            for i, (s, _) in enumerate(p.compared)
        )
        return (
            self._common()
            .where(F.col("_status") == MISMATCHED)
            .selectExpr(*keys, f"inline(filter(array({cells}), c -> NOT c.eq))")
            .drop("eq")
        )

    def changes(self) -> DataFrame:
        """What brings the target to the source: one row per key to insert, update or delete.

        Columns: action, changed_columns (the differing columns of an update, else empty), the
        keys, and the source's row (NULL for a delete).
        """
        names = [s for s, _ in self.pairing.compared]
        action = f"CASE _status WHEN '{SOURCE_ONLY}' THEN 'insert' WHEN '{TARGET_ONLY}' THEN 'delete' ELSE 'update' END AS action"
        cells = ", ".join(f"CASE WHEN _status = '{MISMATCHED}' AND NOT _m[{i}] THEN {_lit(n)} END" for i, n in enumerate(names))
        changed = f"filter(CAST(array({cells}) AS ARRAY<STRING>), c -> c IS NOT NULL) AS changed_columns"
        row = [f"{self.cell('s', i)[0]} AS {quote(n)}" for i, n in enumerate(names)]
        return self.relation.where(F.col("_status") != MATCHED).selectExpr(action, changed, *self.key_values_sql(), *row)

    def cell_diffs(self, limit: int = 10) -> DataFrame:
        """Up to ``limit`` differing cells per compared column, the lowest keys first.

        Columns: column_name, key_label, source_value, target_value. The per-column
        ``row_number`` filter plans as a window group limit, so each map task keeps at
        most ``limit`` cells per column before the shuffle however many cells differ.
        """
        keys = self.key_names
        w = Window.partitionBy("column_name").orderBy(*[col(k).asc_nulls_first() for k in keys])
        return (
            self.differing_cells()
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= limit)
            .select("column_name", key_label(keys).alias("key_label"), "source_value", "target_value")
        )

    def key_samples(self, limit: int = 10) -> DataFrame:
        """Up to ``limit`` keys per status (mismatched, source_only, target_only), lowest keys first."""
        keys = self.key_names
        w = Window.partitionBy("status").orderBy(*[col(k).asc_nulls_first() for k in keys])
        return (
            self.relation.where(F.col("_status") != MATCHED)
            .select(F.col("_status").alias("status"), *self.key_values())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= limit)
            .select("status", key_label(keys).alias("key_label"))
        )

    def common_rows(self) -> DataFrame:
        """Keys on both sides with each compared column's two values and match flag."""
        cols = []
        for i, (s, _) in enumerate(self.pairing.compared):
            cols += [f"{self.cell('s', i)[0]} AS {quote(s + '_source')}", f"{self.cell('t', i)[0]} AS {quote(s + '_target')}", f"_m[{i}] AS {quote(s + '_match')}"]
        return self._common().selectExpr(*self.key_values_sql(), *cols, "_status AS status")

    def mismatched_rows(self) -> DataFrame:
        """Common keys with at least one unequal compared cell."""
        return self.common_rows().where(F.col("status") == MISMATCHED).drop("status")

    def one_sided_keys(self, status: str) -> DataFrame:
        """Keys found on one side only (``status`` is source_only or target_only)."""
        return self.relation.where(F.col("_status") == status).select(*self.key_values())

    def status_by(self, column: str) -> DataFrame:
        """Row-status counts grouped by a compared column.

        Each key takes the column's value from its source row when it has one, else
        from its target row. One row per value, NULL included, with rows_matched,
        rows_mismatched, rows_source_only and rows_target_only.
        """
        index = [s.lower() for s, _ in self.pairing.compared].index(column.lower())
        value = F.when(F.col("_s_rows").isNotNull(), F.col(self.cell("s", index)[0])).otherwise(F.col(self.cell("t", index)[0]))
        st = F.col("_status")
        return self.relation.groupBy(value.alias(column)).agg(
            F.count_if(st == MATCHED).alias("rows_matched"),
            F.count_if(st == MISMATCHED).alias("rows_mismatched"),
            F.count_if(st == SOURCE_ONLY).alias("rows_source_only"),
            F.count_if(st == TARGET_ONLY).alias("rows_target_only"),
        )


def recon_content(source: DataFrame, target: DataFrame, keys, column_pairs=None) -> DataFrame:
    """The content check's counters and verdict as one row."""
    return KeyedDiff(source, target, keys, column_pairs).summary()


def recon_count(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts of both sides (all rows, repeats included) and whether they are equal.

    Both sides are read without any column (Parquet answers from its row groups) and
    counted in one aggregate over their union.
    """
    both = source.select(F.lit(True).alias("_s")).unionByName(target.select(F.lit(False).alias("_s")))
    counts = both.agg(F.count_if(F.col("_s")).alias("source_rows"), F.count_if(~F.col("_s")).alias("target_rows"))
    return counts.select("source_rows", "target_rows", (F.col("source_rows") == F.col("target_rows")).alias("passed"))


def combine_rows(*rows: DataFrame) -> DataFrame:
    """Merge one-row aggregates with distinct column names into a single row.

    The rows are unioned (missing columns as NULL) and folded with ``max``, so the
    result is one job over the inputs with no join.
    """
    names = [c for r in rows for c in r.columns]
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def recon_duplicates(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct keys and surplus rows per side, each side judged by itself.

    NULL counts as one key value and keys compare exactly.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        names = require(df.columns, [k if isinstance(k, str) else k[0 if name == "source" else 1] for k in keys], name)
        per_key = df.select(*_key_parts(df, names)).groupBy(*key_columns(len(names))).count()
        return per_key.agg(
            F.lit(name).alias("side"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )

    both = side(source, "source").unionByName(side(target, "target"))
    return both.select(
        "side",
        "row_count",
        "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("duplicate_rows"),
        (F.col("row_count") == F.col("distinct_keys")).alias("passed"),
    )


def _one_sided_rows(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key (compared null-safely) occurs in no row of ``right``.

    Both sides carry the same null-free key columns the keyed diff uses, so the
    distinct right-hand keys are already partitioned the way the anti join needs and
    only the left rows are shuffled.
    """
    names = key_columns(len(left_keys))
    pairs = [(f"__left{i}", f"__right{i}") for i in range(len(left_keys))]
    own = left.select("*", *[col(k).alias(a) for k, (a, _) in zip(left_keys, pairs, strict=True)])
    other = right.select(*[col(k).alias(b) for k, (_, b) in zip(right_keys, pairs, strict=True)])
    own, other = align_key_types(own, other, pairs)
    keys = other.selectExpr(*_key_parts_sql(other, [b for _, b in pairs])).distinct()
    rows = own.selectExpr("*", *_key_parts_sql(own, [a for a, _ in pairs])).drop(*[a for a, _ in pairs])
    return rows.join(keys, on=names, how="left_anti").drop(*names)


def recon_source_only(source: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Every source row (all repeats) whose key occurs in no target row; keys null-safe."""
    p = pair_columns(source, target, keys)
    return _one_sided_rows(source, target, [s for s, _ in p.keys], [t for _, t in p.keys])


def recon_target_only(source: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Every target row (all repeats) whose key occurs in no source row; keys null-safe."""
    p = pair_columns(source, target, keys)
    return _one_sided_rows(target, source, [t for _, t in p.keys], [s for s, _ in p.keys])


def recon_column_overlap(source: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Each distinct column name classed as key, compared, source_only or target_only."""
    p = pair_columns(source, target, keys)
    rows = (
        [(s, "key") for s, _ in p.keys]
        + [(s, "compared") for s, _ in p.compared]
        + [(s, "source_only") for s in p.source_only]
        + [(t, "target_only") for t in p.target_only]
    )
    spark = source.sparkSession
    return spark.createDataFrame(rows, "column_name string, status string")


def recon_null_counts(df: DataFrame, side: str | None = None) -> DataFrame:
    """NULL cells per column in one aggregate pass; columns: [side,] column_name, null_count."""
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_count bigint")
    counts = df.agg(*[F.expr(f"count_if({quote(c)} IS NULL) AS n{i}") for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"struct({sql_literal(c)} AS column_name, n{i} AS null_count)" for i, c in enumerate(df.columns))
    out = counts.selectExpr(f"inline(array({pairs}))")
    return out.select(F.lit(side).alias("side"), "*") if side else out


def recon_nulls(source: DataFrame, target: DataFrame, by_position: bool = False) -> DataFrame:
    """Per shared column, NULL counts on both sides; pairs zero on both sides give no row.

    Columns pair by name ignoring case (or by position with ``by_position``).
    Columns: column_name (source spelling), source_nulls, target_nulls, matched.
    The NULL counts of both sides come from one aggregate each.
    """
    if by_position:
        pairs = list(zip(source.columns, target.columns))
    else:
        pairs = pair_columns(source, target).compared
    if not pairs:
        return source.sparkSession.createDataFrame([], "column_name string, source_nulls bigint, target_nulls bigint, matched boolean")
    s = source.agg(*[F.expr(f"count_if({quote(a)} IS NULL) AS s{i}") for i, (a, _) in enumerate(pairs)])
    t = target.agg(*[F.expr(f"count_if({quote(b)} IS NULL) AS t{i}") for i, (_, b) in enumerate(pairs)])
    rows = ", ".join(f"struct({sql_literal(a)} AS column_name, s{i} AS source_nulls, t{i} AS target_nulls)" for i, (a, _) in enumerate(pairs))
    return (
        combine_rows(s, t)
        .selectExpr(f"inline(array({rows}))")
        .where((F.col("source_nulls") > 0) | (F.col("target_nulls") > 0))
        .withColumn("matched", F.col("source_nulls") == F.col("target_nulls"))
    )
