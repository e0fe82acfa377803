"""Readers for every supported source, selected by ``read(spark, spec)``.

All readers stay lazy: they build a DataFrame and never trigger a job, so filters and
column selections reach the scan (Parquet ``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.functions.columns import col, resolve
from parity.operators.shape import flatten_nested
from parity.sources.spec import WAREHOUSE_FORMATS, DatasetSpec

# What the CSV parser reports for an unquoted empty field; no written value can hold it.
UNQUOTED_EMPTY = "\u0000null\u0000"

# The Avro source's class name; the short name "avro" needs the external module registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_parquet(spark: SparkSession, path: str, **options) -> DataFrame:
    return spark.read.options(**options).parquet(path)


def read_delimited(
    spark: SparkSession, path: str, schema=None, delimiter: str = ",", header: bool = True, multiline: bool = False, **options
) -> DataFrame:
    """Delimited text with a header. Without a schema every column is a string.

    Quoted fields may hold the delimiter and doubled quotes. Quoted empty fields read back as empty
    strings and unquoted ones as NULL, so a file written with ``write_delimited`` comes back as it
    was. Fields may hold line breaks only with ``multiline``; a file is then read by one task,
    while otherwise Spark splits large files.
    """
    reader = spark.read.option("header", str(header).lower()).option("sep", delimiter)
    reader = reader.option("emptyValue", "").option("nullValue", UNQUOTED_EMPTY).option("escape", '"').option("multiLine", str(multiline).lower())
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).csv(path)


def read_json(spark: SparkSession, path: str, schema=None, multiline: bool = False, **options) -> DataFrame:
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).json(path)


def read_avro(spark: SparkSession, path: str, **options) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).options(**options).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def exclude_columns(df: DataFrame, names, order_by_name: bool = False) -> DataFrame:
    """Drop the named columns (matched ignoring case; unknown names are ignored).

    With ``order_by_name`` the remaining columns are ordered by name ignoring case,
    ties broken by the exact name.
    """
    dropped = {resolve(df.columns, n) for n in names} - {None}
    kept = [c for c in df.columns if c not in dropped]
    if order_by_name:
        kept = sorted(kept, key=lambda c: (c.lower(), c))
    return df.select(*[col(c) for c in kept])


def sql_dataset(df: DataFrame, alias: str, query: str) -> DataFrame:
    """Define a side by hand-written Spark SQL over ``df`` registered under ``alias``.

    The query is analysed at once, so the result keeps the dataset the alias named at
    that moment; a later side may reuse the same alias for another dataset.
    """
    df.createOrReplaceTempView(alias)
    out = df.sparkSession.sql(query)
    out.schema
    return out


def load(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """The raw dataset of a spec, before query, filter and exclusion."""
    fmt = spec.format.lower()
    opts = dict(spec.options)
    if fmt == "parquet":
        return read_parquet(spark, spec.path, **opts)
    if fmt in ("delimited", "csv"):
        return read_delimited(spark, spec.path, spec.schema, spec.delimiter, spec.header, spec.multiline, **opts)
    if fmt == "json":
        return read_json(spark, spec.path, spec.schema, spec.multiline, **opts)
    if fmt == "avro":
        return read_avro(spark, spec.path, **opts)
    if fmt == "table":
        return read_table(spark, spec.table)
    if fmt == "jdbc":
        from parity.sources.jdbc import read_jdbc

        return read_jdbc(spark, table=spec.table, query=spec.query, **opts)
    if fmt in WAREHOUSE_FORMATS:
        from parity.sources.connectors import read_warehouse

        return read_warehouse(spark, fmt, spec.table, spec.query, **opts)
    reader = spark.read.format(fmt).options(**opts)
    if spec.schema is not None:
        reader = reader.schema(spec.schema)
    return reader.load(spec.path) if spec.path else reader.load()


def read(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """One side of a check: load, flatten, then the side's SQL, filter and column exclusion."""
    df = load(spark, spec)
    if spec.flatten:
        df = flatten_nested(df)
    if spec.query and not spec.queried_at_source:
        df = sql_dataset(df, spec.alias or "src", spec.query)
    if spec.filter:
        df = df.where(spec.filter)
    if spec.exclude or spec.order_by_name:
        df = exclude_columns(df, spec.exclude, spec.order_by_name)
    return df
