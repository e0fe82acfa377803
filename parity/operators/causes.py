"""Likely causes of differing cells, so that each load fault shows once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import col, sql_literal
from parity.functions.equality import NUMERIC
from parity.operators.compare import MISMATCHED, KeyedDiff

BLANKS = " \t\n\r"
OFFSET = "DECIMAL(38,2)"


def _offset_sql(s: str, s_type: T.DataType, t: str, t_type: T.DataType) -> str:
    """Actual minus expected in cents, NULL if it is not finite or too large."""
    if isinstance(s_type, (T.FloatType, T.DoubleType)) or isinstance(t_type, (T.FloatType, T.DoubleType)):
        return f"TRY_CAST(CAST({t} AS DOUBLE) - CAST({s} AS DOUBLE) AS {OFFSET})"
    return f"TRY_CAST(try_subtract({t}, {s}) AS {OFFSET})"


def _cause_sql(s: str, s_type: T.DataType, t: str, t_type: T.DataType) -> str:
    rules = [(f"{t} IS NULL", "missing"), (f"{s} IS NULL", "unexpected")]
    if isinstance(s_type, T.StringType) and isinstance(t_type, T.StringType):
        tight = [f"translate({c}, {sql_literal(BLANKS)}, '')" for c in (s, t)]
        rules += [
            (f"lower({s}) = lower({t})", "case"),
            (f"{tight[0]} = {tight[1]}", "white space"),
            (f"lower({tight[0]}) = lower({tight[1]})", "case and white space"),
        ]
    elif isinstance(s_type, NUMERIC) and isinstance(t_type, NUMERIC):
        rules.append((f"{_offset_sql(s, s_type, t, t_type)} IS NOT NULL", "offset"))
    return f"CASE {' '.join(f'WHEN {test} THEN {sql_literal(cause)}' for test, cause in rules)} ELSE 'other' END"


def difference_causes(diff: KeyedDiff, example: str) -> DataFrame:
    """Differing cells of keys found on both sides, grouped by column, cause and offset.

    Causes, the first that applies: missing (only the target is NULL), unexpected (only the source is);
    for text case, white space, or both; for numbers offset, with target minus source in cents;
    else other. ``example`` names the key column whose least value is given as example_id.
    """
    cells = []
    for i, (name, _) in enumerate(diff.pairing.compared):
        (s, s_type), (t, t_type) = diff.cell("s", i), diff.cell("t", i)
        offset = _offset_sql(s, s_type, t, t_type) if isinstance(s_type, NUMERIC) and isinstance(t_type, NUMERIC) else f"CAST(NULL AS {OFFSET})"
        cells.append(f"struct({sql_literal(name)} AS column_name, {_cause_sql(s, s_type, t, t_type)} AS cause, {offset} AS offset, _m[{i}] AS eq)")
    rows = diff.relation.where((F.col("_status") == MISMATCHED) & F.col("_s_rows").isNotNull() & F.col("_t_rows").isNotNull())
    each = rows.selectExpr(*diff.key_values_sql(), f"inline(filter(array({', '.join(cells)}), c -> NOT c.eq))")
    offset = F.when(F.col("cause") == "offset", F.col("offset")).alias("offset")
    return each.groupBy("column_name", "cause", offset).agg(F.count("*").alias("cells"), F.min(col(example)).alias("example_id"))
