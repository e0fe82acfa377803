"""Whole-row hashing.

A row hash is MD5 over the row's values in column-name order. Each value is written
as its text with a length prefix (``<chars>:<text>``) and NULL as the bare marker ``N``;
because every non-NULL value starts with a digit, a NULL, an empty string and a value
containing the separator can never produce the same byte string. Doubles are
normalised first so that -0.0 hashes like 0.0 (NaN already renders as one text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import col
from parity.functions.equality import orderable

NULL_MARKER = "N"
SEPARATOR = "|"


def _normalised(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.TimestampType):  # as text, two instants of a clock change can look alike
        return F.unix_micros(c)
    return orderable(c, dtype)


def value_token(c: Column, dtype: T.DataType) -> Column:
    """``<length>:<text>`` for a value, the NULL marker for NULL."""
    text = _normalised(c, dtype).cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit(NULL_MARKER))


def row_hash(df: DataFrame, columns: list[str] | None = None, order_by_name: bool = True) -> Column:
    """MD5 (32 lower-case hex digits) of the length-prefixed values of ``columns``.

    Columns are taken in name order by default, so that two tables with the same
    columns in a different order hash alike.
    """
    return F.expr(row_hash_sql(df, columns, order_by_name))


def plain_row_hash(df: DataFrame) -> Column:
    """MD5 of the values joined in column order with NULLs skipped.

    This is the simpler, collision-prone form kept for compatibility: a NULL moved
    between neighbouring columns or a value holding the separator can collide.
    """
    return F.md5(F.concat_ws("", *[col(n).cast("string") for n in df.columns]))


def value_token_sql(expr: str, dtype: T.DataType) -> str:
    """SQL text of :func:`value_token`."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        expr = f"(CASE WHEN {expr} = 0 THEN CAST(0.0 AS {dtype.simpleString()}) ELSE {expr} END)"
    elif isinstance(dtype, T.TimestampType):
        expr = f"unix_micros({expr})"
    elif isinstance(dtype, T.MapType):
        expr = f"array_sort(map_entries({expr}))"
    text = f"CAST({expr} AS STRING)"
    return f"coalesce(concat(CAST(length({text}) AS STRING), ':', {text}), '{NULL_MARKER}')"


def row_hash_sql(df: DataFrame, columns: list[str] | None = None, order_by_name: bool = True) -> str:
    """SQL text of :func:`row_hash`."""
    from parity.functions.columns import quote

    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(df.columns)
    if order_by_name:
        names = sorted(names, key=lambda n: (n.lower(), n))
    tokens = ", ".join(value_token_sql(quote(n), fields[n]) for n in names)
    return f"md5(concat_ws('{SEPARATOR}', {tokens}))"


def row_digest(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of a whole row; NULL = NULL, NaN = NaN, 0.0 = -0.0, strings exact."""
    cells = [_normalised(col(f.name), f.dataType) for f in df.schema.fields]
    return F.xxhash64(F.lit(seed), *[col(c).isNull() for c in df.columns], *cells)
