"""Cell equality across two sides that may differ in type.

Cells are equal when both are NULL or both hold the same value. Spark's null-safe
equality already treats NaN as equal to NaN and 0.0 as equal to -0.0, so doubles need
no special handling. Numbers of different types compare as doubles; text facing a typed
column is cast to that type with ``try_cast`` and a failed cast counts as a mismatch;
maps compare as their entries sorted by key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def orderable(c: Column, dtype: T.DataType) -> Column:
    """A form of ``c`` that Spark can sort and compare: maps become sorted entry arrays."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def cells_equal(s: Column, s_type: T.DataType, t: Column, t_type: T.DataType) -> Column:
    """A non-NULL boolean: are the source cell ``s`` and the target cell ``t`` equal?"""
    if s_type == t_type:
        return orderable(s, s_type).eqNullSafe(orderable(t, t_type))
    if isinstance(s_type, NUMERIC) and isinstance(t_type, NUMERIC):
        return s.cast("double").eqNullSafe(t.cast("double"))
    if isinstance(s_type, T.StringType) and not isinstance(t_type, T.StringType):
        cast = s.try_cast(t_type)
        return F.when(s.isNotNull() & cast.isNull(), F.lit(False)).otherwise(cast.eqNullSafe(t))
    if isinstance(t_type, T.StringType) and not isinstance(s_type, T.StringType):
        cast = t.try_cast(s_type)
        return F.when(t.isNotNull() & cast.isNull(), F.lit(False)).otherwise(s.eqNullSafe(cast))
    return s.cast("string").eqNullSafe(t.cast("string"))


def as_text(c: Column) -> Column:
    """Render a cell as text for evidence; NULL stays NULL."""
    return c.cast("string")


def orderable_sql(expr: str, dtype: T.DataType) -> str:
    """SQL text of :func:`orderable`: maps become sorted entry arrays."""
    if isinstance(dtype, T.MapType):
        return f"array_sort(map_entries({expr}))"
    return expr


def cells_equal_sql(s: str, s_type: T.DataType, t: str, t_type: T.DataType) -> str:
    """SQL text of :func:`cells_equal` for two SQL expressions.

    Wide comparisons are built as text so the JVM parses each expression once, instead
    of assembling it from many small ``Column`` calls.
    """
    if s_type == t_type:
        return f"({orderable_sql(s, s_type)} <=> {orderable_sql(t, t_type)})"
    if isinstance(s_type, NUMERIC) and isinstance(t_type, NUMERIC):
        return f"(CAST({s} AS DOUBLE) <=> CAST({t} AS DOUBLE))"
    if isinstance(s_type, T.StringType) and not isinstance(t_type, T.StringType):
        cast = f"TRY_CAST({s} AS {t_type.simpleString()})"
        return f"(CASE WHEN {s} IS NOT NULL AND {cast} IS NULL THEN false ELSE {cast} <=> {t} END)"
    if isinstance(t_type, T.StringType) and not isinstance(s_type, T.StringType):
        cast = f"TRY_CAST({t} AS {s_type.simpleString()})"
        return f"(CASE WHEN {t} IS NOT NULL AND {cast} IS NULL THEN false ELSE {s} <=> {cast} END)"
    return f"(CAST({s} AS STRING) <=> CAST({t} AS STRING))"
