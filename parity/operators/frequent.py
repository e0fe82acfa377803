"""Frequent values of many columns at once, exact, without grouping the table by each column.

One pass keeps a frequent-items sketch per column. A value missing from the sketch is proven to be
rare, so a second pass counts only the few values it names. Neither pass shuffles more than the
sketches and the counts of those values, however many distinct values there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import col, require, sql_literal
from parity.functions.hashing import value_token

#: The least share of a column's values that can be asked for; it sets the size of the sketches.
LEAST_SHARE = 0.001
#: A sketch of n slots names every value with more than 7 / n of all values, and fills 3/4 of its slots.
TRACKED = 6144


def frequent_values(df: DataFrame, columns: list[str] | None = None, share: float = 0.01) -> DataFrame:
    """Every value that makes up at least ``share`` of its column's non-NULL values.

    Columns: column_name, value (as text), frequency (exact), value_count (non-NULL values of the
    column), rank (by frequency, then value). NaN is a value, and 0.0 and -0.0 are one.
    """
    if not LEAST_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {LEAST_SHARE} and 1, not {share}")
    names = require(df.columns, columns if columns is not None else df.columns, "dataset")
    tokens = df.select(*[F.when(col(c).isNotNull(), value_token(col(c), df.schema[c].dataType)).alias(f"v{i}") for i, c in enumerate(names)])
    hashed = [F.when(F.col(f"v{i}").isNotNull(), F.xxhash64(f"v{i}")).alias(f"h{i}") for i in range(len(names))]
    sketches = [F.expr(f"approx_top_k(h{i}, {TRACKED}, {TRACKED})").alias(f"s{i}") for i in range(len(names))]
    wide = tokens.select(*hashed).agg(*[F.count(f"h{i}").alias(f"n{i}") for i in range(len(names))], *sketches)
    each = ", ".join(f"struct({i} AS at, {sql_literal(c)} AS column_name, n{i} AS value_count, s{i} AS found)" for i, c in enumerate(names))
    # An estimate is never below the true count, so candidates are at most a few thousand per column.
    named = wide.selectExpr(f"inline(array({each}))").selectExpr("at", "column_name", "value_count", "inline(found)")
    named = named.where(F.col("count") >= F.col("value_count") * share).select("at", F.col("item").alias("hash"), "column_name", "value_count")

    cells = ", ".join(f"struct({i} AS at, v{i} AS token)" for i in range(len(names)))
    long = tokens.selectExpr(f"inline(array({cells}))").where("token IS NOT NULL").withColumn("hash", F.xxhash64("token"))
    counted = long.join(F.broadcast(named), ["at", "hash"]).groupBy("column_name", "value_count", "token").agg(F.count("*").alias("frequency"))
    value = F.expr("substring(token, instr(token, ':') + 1)")
    rows = counted.where(F.col("frequency") >= F.col("value_count") * share).select("column_name", value.alias("value"), "frequency", "value_count")
    return rows.selectExpr("*", "CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) AS INT) AS rank")
