"""Suggest a source-to-target column mapping from names, types and value overlap.

Each column of both tables gets an HLL sketch of its distinct values (as text), built
in one pass per table. Candidate pairs are the pairs of column indexes, a table the
size of the two schemas, joined to the sketches by index; the overlap of two columns
is estimated from the union of their sketches, so no value is shuffled.

Scores, each in [0, 1]: ``name_score`` (1 for the same name ignoring case and
separators, else the Jaccard similarity of the names' character trigrams),
``type_score`` (1 for the same type, 0.5 for the same family: numbers, text, time),
``value_overlap`` (Jaccard similarity of the distinct value sets). The suggestion for
each source column is its best-scoring target column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from parity.functions.columns import quote
from parity.functions.equality import NUMERIC

WEIGHTS = {"name": 0.5, "type": 0.2, "value": 0.3}


def _family(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC):
        return "number"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time"
    if isinstance(dtype, T.StringType):
        return "text"
    return dtype.simpleString()


def _grams(name: str) -> set[str]:
    s = re.sub(r"[^a-z0-9]", "", name.lower())
    return {s[i : i + 3] for i in range(max(1, len(s) - 2))}


def name_similarity(a: str, b: str) -> float:
    if re.sub(r"[^a-z0-9]", "", a.lower()) == re.sub(r"[^a-z0-9]", "", b.lower()):
        return 1.0
    ga, gb = _grams(a), _grams(b)
    return len(ga & gb) / len(ga | gb) if ga | gb else 0.0


def _sketches(df: DataFrame, lg_k: int) -> DataFrame:
    fields = df.schema.fields
    one = df.agg(*[F.expr(f"hll_sketch_agg(CAST({quote(f.name)} AS STRING), {lg_k}) AS h{i}") for i, f in enumerate(fields)])
    return one.selectExpr(f"inline(array({', '.join(f'struct({i} AS idx, h{i} AS sketch)' for i in range(len(fields)))}))")


def mapping_suggest(source: DataFrame, target: DataFrame, lg_k: int = 12, min_score: float = 0.0) -> DataFrame:
    """Scored candidate pairs with the best target per source column flagged.

    Columns: source_column, target_column, name_score, type_score, value_overlap,
    score, rank (1 = the suggestion). Pairs below ``min_score`` are left out.
    """
    spark = source.sparkSession
    sf, tf = source.schema.fields, target.schema.fields
    pairs = []
    for i, a in enumerate(sf):
        for j, b in enumerate(tf):
            type_score = 1.0 if a.dataType == b.dataType else (0.5 if _family(a.dataType) == _family(b.dataType) else 0.0)
            pairs.append((i, j, a.name, b.name, name_similarity(a.name, b.name), type_score))
    candidates = spark.createDataFrame(
        pairs, "s_idx int, t_idx int, source_column string, target_column string, name_score double, type_score double"
    )
    s = _sketches(source, lg_k).withColumnRenamed("idx", "s_idx").withColumnRenamed("sketch", "s_sketch")
    t = _sketches(target, lg_k).withColumnRenamed("idx", "t_idx").withColumnRenamed("sketch", "t_sketch")
    j = candidates.join(s, "s_idx").join(t, "t_idx")
    ns, nt = F.hll_sketch_estimate("s_sketch"), F.hll_sketch_estimate("t_sketch")
    union = F.hll_sketch_estimate(F.hll_union("s_sketch", "t_sketch"))
    inter = F.greatest(ns + nt - union, F.lit(0))
    overlap = F.when(union > 0, inter / union).otherwise(F.lit(0.0))
    scored = j.select(
        "source_column",
        "target_column",
        "name_score",
        "type_score",
        F.least(overlap, F.lit(1.0)).alias("value_overlap"),
    ).withColumn(
        "score",
        F.col("name_score") * WEIGHTS["name"] + F.col("type_score") * WEIGHTS["type"] + F.col("value_overlap") * WEIGHTS["value"],
    )
    w = Window.partitionBy("source_column").orderBy(F.col("score").desc(), F.col("target_column"))
    return scored.where(F.col("score") >= min_score).withColumn("rank", F.row_number().over(w))
