"""Changes in the distribution of numeric columns from one period to the next, by sketches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import col, sql_literal

#: Size of a sketch. Ranks are off by 0.1% or so, at some 100 kB for each column and period.
SKETCH_SIZE = 4000
#: A sketch is read at so many evenly spaced ranks.
POINTS = 1000


def period_sketches(df: DataFrame, columns: list[str], period: Column) -> DataFrame:
    """(column_name, period, n, sketch): a mergeable quantile sketch of each column and period.

    NaN counts as one value above all others.
    """

    def value(name: str) -> Column:
        v = col(name).cast("double")
        infinite = F.lit(float("inf"))
        return F.when(F.isnan(v), infinite).when(v == infinite, F.lit(1.7976931348623157e308)).otherwise(v)

    sketches = [F.kll_sketch_agg_double(value(c), F.lit(SKETCH_SIZE)).alias(f"s{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(period.alias("period")).agg(*[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(columns)], *sketches)
    cells = ", ".join(f"struct({sql_literal(c)} AS column_name, n{i} AS n, s{i} AS sketch)" for i, c in enumerate(columns))
    return wide.selectExpr("period", f"inline(array({cells}))").where("n > 0").select("column_name", "period", "n", "sketch")


def _quantiles(sketch: str) -> Column:
    ranks = ", ".join(f"{i / POINTS}D" for i in range(POINTS + 1))
    return F.expr(f"kll_sketch_get_quantile_double({sketch}, array({ranks}))")


@F.pandas_udf(T.DoubleType())
def quantile_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """The largest difference between the shares of values up to any point, from evenly spaced quantiles.

    A share is at least i / POINTS at a point exactly if the ith quantile is not above it.
    """

    def distance(x: np.ndarray, y: np.ndarray) -> float:
        at = np.concatenate([x, y])
        below = [np.maximum(np.searchsorted(q, at, side="right") - 1, 0) for q in (x, y)]
        return float(np.abs(below[0] - below[1]).max()) / POINTS

    return pd.Series([distance(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def drift(sketches: DataFrame) -> DataFrame:
    """Each period against the latest earlier one with values, from their sketches alone.

    Columns: column_name, period, previous_period, value_count, previous_count, distance (0 for equal
    distributions, 1 for ranges that don't overlap).
    """
    by_time = Window.partitionBy("column_name").orderBy("period")
    before = [F.lag(c).over(by_time).alias(f"previous_{c}") for c in ("period", "n", "sketch")]
    pairs = sketches.select("*", *before).where("previous_period IS NOT NULL")
    return pairs.select("column_name", "period", "previous_period", F.col("n").alias("value_count"), F.col("previous_n").alias("previous_count"), quantile_distance(_quantiles("sketch"), _quantiles("previous_sketch")).alias("distance"))
