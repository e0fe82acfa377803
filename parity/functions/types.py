"""Declared type names, as written in mapping specs, and their Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

# Spec type names that are not Spark DDL names, and the Spark type each stands for.
TYPE_ALIASES = {"datetime": "date", "integer": "int", "long": "bigint", "text": "string", "varchar": "string"}

_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


def _blank(v) -> bool:
    return v is None or str(v).strip() == ""


def declared_type(name: str, length: str | None = None, scale: str | None = None) -> T.DataType:
    """The Spark type of a declared column; raises ValueError for an unknown name.

    ``decimal`` takes its precision and scale from ``length`` and ``scale`` (default
    decimal(10,0)); other types ignore the size, which only matters for schema text.
    """
    base = TYPE_ALIASES.get(str(name).strip().lower(), str(name).strip().lower())
    if base == "decimal":
        precision = 10 if _blank(length) else int(length)
        return T.DecimalType(precision, 0 if _blank(scale) else int(scale))
    if base not in _SIMPLE:
        raise ValueError(f"unknown declared type {name!r}")
    return _SIMPLE[base]


def sized_type_text(name: str, length: str | None, scale: str | None) -> str:
    """Lower-cased type name with ``(length)`` or ``(length,scale)`` only when a length is set."""
    base = str(name).strip().lower()
    if _blank(length):
        return base
    if _blank(scale):
        return f"{base}({str(length).strip()})"
    return f"{base}({str(length).strip()},{str(scale).strip()})"


def spark_type_name(dtype: T.DataType) -> str:
    """Spark's simple type name, e.g. ``int``, ``decimal(18,2)``, ``map<string,string>``."""
    return dtype.simpleString()
