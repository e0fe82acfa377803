"""Schema comparison: a dataset's schema as rows, a mapping's declared schema, and their diff.

Schemas are tiny (one row per column), so they are built as small literal DataFrames
from ``df.schema`` -- no data is read. The declared side is computed from the mapping
column table with DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.shape import flatten_nested

DIFF_SCHEMA = "column_name string, declared_type string, actual_type string, status string"


def schema_describe(df: DataFrame, flatten: bool = True) -> DataFrame:
    """One row per column: position (1-based), column_name, data_type (Spark simple type name).

    With ``flatten`` nested data is flattened first (structs to ``parent_child``
    columns, arrays to their element type, maps kept). Only the plan is built, no job runs.
    """
    shaped = flatten_nested(df) if flatten else df
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(shaped.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def _sized(datatype, length, scale):
    t = F.lower(F.trim(datatype))
    ln, sc = F.trim(F.coalesce(length, F.lit(""))), F.trim(F.coalesce(scale, F.lit("")))
    return (
        F.when(ln == "", t)
        .when(sc == "", F.concat(t, F.lit("("), ln, F.lit(")")))
        .otherwise(F.concat(t, F.lit("("), ln, F.lit(","), sc, F.lit(")")))
    )


def schema_from_mapping(columns: DataFrame) -> DataFrame:
    """Each declared column as mapping_id, layer, lower-cased column_name and sized type text.

    The type gets ``(length)`` or ``(length,scale)`` only when a length is declared, so
    an unsized type never renders as ``type(,)``.
    """
    return columns.select(
        "mapping_id",
        F.col("tabletype").alias("layer"),
        F.lower("columnname").alias("column_name"),
        _sized(F.col("datatype"), F.col("length"), F.col("scale")).alias("data_type"),
    )


def declared_spark_types(columns: DataFrame, mapping_id: str, layer: str = "target") -> DataFrame:
    """A layer's declared columns with Spark type names: (column_name lower-cased, declared_type).

    'datetime' reads as date and 'integer' as int; decimal takes its length and scale;
    other types ignore the length.
    """
    t = F.lower(F.trim("datatype"))
    ln, sc = F.trim("length"), F.trim("scale")
    spark_type = (
        F.when(t == "datetime", F.lit("date"))
        .when(t == "integer", F.lit("int"))
        .when(t == "long", F.lit("bigint"))
        .when(
            t == "decimal",
            F.concat(
                F.lit("decimal("),
                F.when(ln == "", F.lit("10")).otherwise(ln),
                F.lit(","),
                F.when(sc == "", F.lit("0")).otherwise(sc),
                F.lit(")"),
            ),
        )
        .otherwise(t)
    )
    return columns.where((F.col("mapping_id") == mapping_id) & (F.lower("tabletype") == layer)).select(
        F.lower("columnname").alias("column_name"), spark_type.alias("declared_type")
    )


def actual_types(df: DataFrame) -> DataFrame:
    rows = [(f.name.lower(), f.dataType.simpleString()) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, actual_type string")


def schema_diff(declared: DataFrame, actual: DataFrame) -> DataFrame:
    """Classify each column name as matched, type_mismatch, declared_only or actual_only.

    ``declared`` has (column_name, declared_type), ``actual`` (column_name, actual_type);
    names compare lower-cased; order and nullability play no part.
    """
    d = declared.select(F.lower("column_name").alias("column_name"), "declared_type")
    a = actual.select(F.lower("column_name").alias("column_name"), "actual_type")
    j = d.join(a, "column_name", "full")
    status = (
        F.when(F.col("actual_type").isNull(), F.lit("declared_only"))
        .when(F.col("declared_type").isNull(), F.lit("actual_only"))
        .when(F.col("declared_type") == F.col("actual_type"), F.lit("matched"))
        .otherwise(F.lit("type_mismatch"))
    )
    return j.select("column_name", "declared_type", "actual_type", status.alias("status"))


def schema_summary(diff: DataFrame) -> DataFrame:
    """Six counters and a verdict: passes when every column matches."""
    st = F.col("status")
    return diff.agg(
        F.count_if(F.col("declared_type").isNotNull()).alias("declared_columns"),
        F.count_if(F.col("actual_type").isNotNull()).alias("actual_columns"),
        F.count_if(st == "matched").alias("matched"),
        F.count_if(st == "type_mismatch").alias("type_mismatch"),
        F.count_if(st == "declared_only").alias("declared_only"),
        F.count_if(st == "actual_only").alias("actual_only"),
    ).withColumn("passed", (F.col("type_mismatch") + F.col("declared_only") + F.col("actual_only")) == 0)
