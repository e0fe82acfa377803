"""Format round trips: write a dataset as delimited text, JSON lines and Avro, read it back.

Proves that a dataset survives each file format unchanged under its own schema:
empty strings stay empty, NULL stays NULL, blanks, tabs and Unicode are kept and
doubles come back exactly. Each format goes to its own fresh folder under the work
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.session import scratch_dir
from parity.sources import readers

ROUND_TRIP_SCHEMA = "format string, rows_written bigint, rows_read bigint, rows_differing bigint"


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Delimited text with a header that keeps NULL and '' apart and keeps blanks.

    NULL is written as an empty unquoted field and '' as a quoted empty field; values
    are quoted only when they need it, so no text stands in for NULL.
    """
    (
        df.write.option("header", "true")
        .option("sep", delimiter)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .mode("overwrite")
        .csv(path)
    )


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of a and b counted by how far their multiplicities differ, as one count."""
    names = a.columns
    tagged = a.select(*names, F.lit(1).alias("_w")).unionByName(b.select(*names, F.lit(-1).alias("_w")))
    per_row = tagged.groupBy(*names).agg(F.sum("_w").alias("_d"))
    return per_row.agg(F.coalesce(F.sum(F.abs("_d")), F.lit(0)).cast("bigint").alias("differing"))


def round_trip(df: DataFrame) -> DataFrame:
    """One row per format: rows_written, rows_read, rows_differing (multiset difference both ways)."""
    spark = df.sparkSession
    base = scratch_dir(spark, "round-trip")
    schema = df.schema
    written = df.count()
    out = []
    for fmt in ("delimited", "json", "avro"):
        path = f"{base}/{fmt}"
        if fmt == "delimited":
            write_delimited(df, path)
            back = readers.read_delimited(spark, path, schema, multiline=True)
        elif fmt == "json":
            df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
            back = spark.read.schema(schema).json(path)
        else:
            df.write.mode("overwrite").format(readers.AVRO_FORMAT).save(path)
            back = spark.read.format(readers.AVRO_FORMAT).schema(schema).load(path)
        read_n = back.count()
        diff = multiset_difference(df, back).collect()[0]["differing"]
        out.append((fmt, written, read_n, diff))
    return spark.createDataFrame(out, ROUND_TRIP_SCHEMA)
