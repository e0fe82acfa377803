"""Readable labels for composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parity.functions.columns import col


def key_label(keys: list[str], values: list[Column] | None = None) -> Column:
    """``a=1, b=NULL``: each key part as name=value, a NULL part written as the word NULL.

    ``values`` defaults to the columns named by ``keys``; values are not trimmed or re-cased.
    """
    values = values if values is not None else [col(k) for k in keys]
    parts = [F.concat(F.lit(f"{k}="), F.coalesce(v.cast("string"), F.lit("NULL"))) for k, v in zip(keys, values)]
    return F.concat_ws(", ", *parts)
