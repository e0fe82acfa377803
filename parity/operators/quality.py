"""Data-quality rules evaluated as Spark aggregates.

Rules are written by users as (check, column, check type, value) text. They are parsed
and validated first; then all rules of one table are evaluated together:

* row rules (Length, Null, NotBeNull, Regexp, Regexplist, DistinctSet) and the Sum rule
  share one aggregate over the table, so the table is scanned once however many
  rules it has;
* each Unique rule adds one ``groupBy`` on its column (pre-aggregated per map task);
* schema rules (ColumnCount, ColumnOrder) are answered from the schema.

Semantics. Row rules ignore NULL values, except Null (unexpected: non-NULL rows) and
NotBeNull (unexpected: NULL rows). Length counts characters; bounds are inclusive and
may be negative. Patterns are unanchored Java regular expressions. Unique counts every
row whose value occurs more than once. DistinctSet flags values outside the set and
passes only when the distinct values equal the set. Row rules pass when nothing is
unexpected, also on empty tables; the Sum rule fails on empty input. A rule naming a
missing column fails with observed 'column not found' and the others still run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parity.functions.columns import col, quote, resolve, sql_literal

ROW_CHECKS = ("length", "null", "notbenull", "unique", "distinctset", "regexp", "regexplist")
TABLE_CHECKS = ("columncount", "columnorder", "sum")
RESULT_SCHEMA = (
    "rule_id int, table_name string, dq_check string, column_name string, element_count bigint, "
    "unexpected_count bigint, observed string, passed boolean"
)
NOT_FOUND = "column not found"

_RANGE = re.compile(r"^\s*(-?\d+(?:\.\d+)?)\s*-\s*(-?\d+(?:\.\d+)?)\s*$")
_QUOTED = re.compile(r"'((?:[^'\\]|\\.)*)'")


def parse_range(text: str) -> tuple[float, float]:
    """'lo-hi' where either bound may be negative: the separator is the '-' after the first number."""
    m = _RANGE.match(text or "")
    if not m:
        raise ValueError(f"not a range 'lo-hi': {text!r}")
    lo, hi = float(m.group(1)), float(m.group(2))
    if lo > hi:
        raise ValueError(f"range {text!r} has its lower bound above its upper bound")
    return lo, hi


def parse_list(text: str) -> list[str]:
    """A bracketed list of single-quoted items: "['a','b']"."""
    t = (text or "").strip()
    if not (t.startswith("[") and t.endswith("]")):
        raise ValueError(f"not a bracketed list: {text!r}")
    items = _QUOTED.findall(t)
    if not items and t[1:-1].strip():
        raise ValueError(f"list items must be single-quoted: {text!r}")
    return items


def parse_pattern(text: str) -> str:
    """A pattern, with one pair of outer single quotes removed."""
    t = (text or "").strip()
    if len(t) >= 2 and t[0] == t[-1] == "'":
        t = t[1:-1]
    if not t:
        raise ValueError("empty pattern")
    return t


@dataclass
class QualityRule:
    """A validated rule with typed arguments."""

    rule_id: int
    table_name: str
    dq_check: str
    column_name: str
    check_type: str
    rule_value: str
    args: dict = field(default_factory=dict)

    @property
    def kind(self) -> str:
        return self.dq_check.strip().lower()

    @property
    def is_row_rule(self) -> bool:
        return self.kind in ROW_CHECKS


def parse_rule(rule_id, table_name, dq_check, column_name, check_type, rule_value) -> QualityRule:
    """Validate and type one rule's arguments; raises ValueError on a malformed rule."""
    r = QualityRule(int(rule_id), table_name, dq_check, column_name, check_type or "", rule_value or "")
    kind, ctype = r.kind, (check_type or "").strip().lower()
    if kind == "length":
        if ctype == "equal":
            r.args = {"lo": int(rule_value), "hi": int(rule_value)}
        elif ctype == "between":
            lo, hi = parse_range(rule_value)
            r.args = {"lo": int(lo), "hi": int(hi)}
        else:
            raise ValueError(f"rule {rule_id}: Length needs check type Equal or Between, not {check_type!r}")
    elif kind == "sum":
        if ctype != "between":
            raise ValueError(f"rule {rule_id}: Sum needs check type Between")
        lo, hi = parse_range(rule_value)
        r.args = {"lo": lo, "hi": hi}
    elif kind == "distinctset":
        r.args = {"values": parse_list(rule_value)}
    elif kind == "columnorder":
        r.args = {"names": parse_list(rule_value)}
    elif kind == "columncount":
        r.args = {"n": int(rule_value)}
    elif kind == "regexp":
        r.args = {"pattern": parse_pattern(rule_value)}
    elif kind == "regexplist":
        r.args = {"patterns": [parse_pattern(p) for p in parse_list(rule_value)]}
    elif kind not in ("null", "notbenull", "unique"):
        raise ValueError(f"rule {rule_id}: unknown check {dq_check!r}")
    return r


def load_rules(rules: DataFrame, table_name: str | None = None) -> list[QualityRule]:
    """Parse the rule table (a small specification, collected to build the plan)."""
    df = rules if table_name is None else rules.where(F.col("table_name") == table_name)
    rows = sorted(df.collect(), key=lambda r: r["rule_id"])
    return [parse_rule(r["rule_id"], r["table_name"], r["dq_check"], r["column_name"], r["check_type"], r["rule_value"]) for r in rows]


def unexpected(rule: QualityRule, c: Column) -> Column:
    """Row-level condition: is this row unexpected under ``rule``? (Unique is handled apart.)"""
    k = rule.kind
    if k == "null":
        return c.isNotNull()
    if k == "notbenull":
        return c.isNull()
    if k == "length":
        n = F.length(c)
        return c.isNotNull() & ~n.between(rule.args["lo"], rule.args["hi"])
    if k == "regexp":
        return c.isNotNull() & ~c.rlike(rule.args["pattern"])
    if k == "regexplist":
        return c.isNotNull() & ~reduce(lambda a, b: a | b, [c.rlike(p) for p in rule.args["patterns"]])
    if k == "distinctset":
        return c.isNotNull() & ~c.cast("string").isin(rule.args["values"])
    raise ValueError(f"{rule.dq_check} is not a row-level condition")


def unexpected_sql(rule: QualityRule, c: str) -> str:
    """SQL text of :func:`unexpected` for the column expression ``c``."""
    k = rule.kind
    if k == "null":
        return f"{c} IS NOT NULL"
    if k == "notbenull":
        return f"{c} IS NULL"
    if k == "length":
        return f"({c} IS NOT NULL AND NOT (length({c}) BETWEEN {rule.args['lo']} AND {rule.args['hi']}))"
    if k == "regexp":
        return f"({c} IS NOT NULL AND NOT ({c} RLIKE {sql_literal(rule.args['pattern'])}))"
    if k == "regexplist":
        any_match = " OR ".join(f"{c} RLIKE {sql_literal(p)}" for p in rule.args["patterns"])
        return f"({c} IS NOT NULL AND NOT ({any_match}))"
    if k == "distinctset":
        values = ", ".join(sql_literal(v) for v in rule.args["values"]) or "NULL"
        return f"({c} IS NOT NULL AND NOT (CAST({c} AS STRING) IN ({values})))"
    raise ValueError(f"{rule.dq_check} is not a row-level condition")


def _row_sql(rule: QualityRule, unexpected_n: str | None, observed: str, passed: str) -> str:
    """SQL text of one result row as a struct."""
    return (
        f"struct(CAST({rule.rule_id} AS INT) AS rule_id, {sql_literal(rule.table_name)} AS table_name, "
        f"{sql_literal(rule.dq_check)} AS dq_check, {sql_literal(rule.column_name)} AS column_name, "
        f"CAST(_rows AS BIGINT) AS element_count, CAST({unexpected_n or 'NULL'} AS BIGINT) AS unexpected_count, "
        f"CAST({observed} AS STRING) AS observed, {passed} AS passed)"
    )


def evaluate_table(df: DataFrame, rules: list[QualityRule], group_by: list[str] = ()) -> DataFrame:
    """Evaluate ``rules`` on one table; one result row per rule (and group).

    With ``group_by`` the row rules are evaluated separately within each group (Unique
    then looks for repeats inside the group); the group columns lead the output.
    """
    groups = [col(g) for g in group_by]
    cols = df.columns
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    uniques: list[tuple[int, QualityRule, str]] = []
    rows: list[str] = []
    for i, r in enumerate(rules):
        if r.kind in ("columncount", "columnorder"):
            continue
        name = resolve(cols, r.column_name)
        if name is None:
            continue
        c = quote(name)
        if r.kind == "unique":
            uniques.append((i, r, name))
        elif r.kind == "sum":
            aggs.append(F.expr(f"sum({c}) AS _v{i}"))
        else:
            aggs.append(F.expr(f"count_if({unexpected_sql(r, c)}) AS _u{i}"))
            if r.kind == "distinctset":
                aggs += [
                    F.expr(f"max(CAST(CAST({c} AS STRING) = {sql_literal(v)} AS INT)) AS _p{i}_{j}")
                    for j, v in enumerate(r.args["values"])
                ]
    parts = [df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)]
    for i, r, name in uniques:
        repeated = (
            df.where(col(name).isNotNull())
            .groupBy(*groups, col(name))
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
        )
        parts.append(repeated.groupBy(*groups).agg(F.sum("_n").alias(f"_u{i}")) if groups else repeated.agg(F.sum("_n").alias(f"_u{i}")))
    # The per-rule partial results share the group columns; stacking them and taking
    # the one value each column has per group merges them without a join.
    stacked = parts[0]
    for p_ in parts[1:]:
        stacked = stacked.unionByName(p_, allowMissingColumns=True)
    values = [c for c in stacked.columns if c not in group_by]
    base = stacked.groupBy(*groups).agg(*[F.max(c).alias(c) for c in values]) if len(parts) > 1 else parts[0]
    for i, r in enumerate(rules):
        name = resolve(cols, r.column_name)
        if r.kind == "columncount":
            n = len(cols)
            rows.append(_row_sql(r, None, sql_literal(str(n)), "true" if n == r.args["n"] else "false"))
        elif r.kind == "columnorder":
            rows.append(_row_sql(r, None, sql_literal(",".join(cols)), "true" if cols == r.args["names"] else "false"))
        elif name is None:
            rows.append(_row_sql(r, None, sql_literal(NOT_FOUND), "false"))
        elif r.kind == "sum":
            rows.append(_row_sql(r, None, f"_v{i}", f"coalesce(_v{i} BETWEEN {r.args['lo']!r} AND {r.args['hi']!r}, false)"))
        else:
            u = f"coalesce(_u{i}, 0)"
            passed = f"({u} = 0)"
            if r.kind == "distinctset" and r.args["values"] and not group_by:  # a group need not hold every value
                present = " AND ".join(f"coalesce(_p{i}_{j}, 0) = 1" for j in range(len(r.args["values"])))
                passed = f"({passed} AND {present})"
            rows.append(_row_sql(r, u, "NULL", passed))
    if not rows:
        raise ValueError("no rules to evaluate")
    return base.select(*groups, F.expr(f"inline(array({', '.join(rows)}))"))


def evaluate_suite(tables: dict[str, DataFrame], rules: list[QualityRule]) -> DataFrame:
    """Evaluate every rule against its named table; one row per rule (RESULT_SCHEMA).

    A rule whose table is not supplied fails with observed 'table not found'.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    by_table: dict[str, list[QualityRule]] = {}
    for r in rules:
        by_table.setdefault(r.table_name, []).append(r)
    missing_rows = []
    for name, rs in by_table.items():
        df = tables.get(name)
        if df is None:
            missing_rows += [(r.rule_id, r.table_name, r.dq_check, r.column_name, None, None, "table not found", False) for r in rs]
            continue
        parts.append(evaluate_table(df, rs))
    if missing_rows:
        parts.append(spark.createDataFrame(missing_rows, RESULT_SCHEMA))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)


def violation_samples(df: DataFrame, rules: list[QualityRule], limit: int = 10) -> DataFrame:
    """Up to ``limit`` distinct offending values per row rule, most frequent first.

    Ties go to the value ascending with NULL first. One scan of the table explodes only
    the violated (rule, value) pairs of each row; each Unique rule adds one ``groupBy``.
    Columns: rule_id, value (text), occurrences. Rules naming a missing column give no rows.
    """
    cells, uniques = [], []
    for r in rules:
        if not r.is_row_rule:
            continue
        name = resolve(df.columns, r.column_name)
        if name is None:
            continue
        if r.kind == "unique":
            uniques.append((r, name))
            continue
        c = quote(name)
        cells.append(f"struct({r.rule_id} AS rule_id, CAST({c} AS STRING) AS value, {unexpected_sql(r, c)} AS bad)")
    parts = []
    if cells:
        parts.append(
            df.selectExpr(f"inline(filter(array({', '.join(cells)}), x -> x.bad))")
            .groupBy("rule_id", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
    for r, name in uniques:
        parts.append(
            df.where(col(name).isNotNull())
            .groupBy(col(name).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(r.rule_id).alias("rule_id"), "value", "occurrences")
        )
    if not parts:
        return df.sparkSession.createDataFrame([], "rule_id int, value string, occurrences bigint")
    allv = reduce(lambda a, b: a.unionByName(b), parts)
    w = Window.partitionBy("rule_id").orderBy(F.col("occurrences").desc(), F.col("value").asc_nulls_first())
    return (
        allv.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= limit)
        .select(F.col("rule_id").cast("int").alias("rule_id"), "value", "occurrences")
    )
