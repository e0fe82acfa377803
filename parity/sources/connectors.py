"""Connector-backed sources: Delta tables, cloud warehouses and object stores.

Each needs a connector jar or service that a plain Spark install lacks; these
functions build the reader so the rest of a check is unchanged once it is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.sources import readers
from parity.sources.spec import WAREHOUSE_FORMATS


def read_delta(spark: SparkSession, path: str, predicate: str | None = None, version: int | None = None) -> DataFrame:
    """A Delta table by path, optionally at a version and filtered (the filter reaches the scan)."""
    reader = spark.read.format("delta")
    if version is not None:
        reader = reader.option("versionAsOf", str(version))
    df = reader.load(path)
    return df.where(predicate) if predicate else df


def warehouse_options(kind: str, table: str | None = None, query: str | None = None, **options) -> tuple[str, dict]:
    """The source name and options for a warehouse table or query read."""
    if kind not in WAREHOUSE_FORMATS:
        raise ValueError(f"unknown warehouse {kind!r}; expected one of {sorted(WAREHOUSE_FORMATS)}")
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    opts = {k: str(v) for k, v in options.items()}
    if kind == "snowflake":
        opts["dbtable" if table else "query"] = table or query
        opts.setdefault("autopushdown", "on")
    elif kind == "bigquery":
        if table:
            opts["table"] = table
        else:
            opts.update(query=query, viewsEnabled="true")
    else:
        opts["dbtable" if table else "query"] = table or query
    return WAREHOUSE_FORMATS[kind], opts


def read_warehouse(spark: SparkSession, kind: str, table: str | None = None, query: str | None = None, **options) -> DataFrame:
    fmt, opts = warehouse_options(kind, table, query, **options)
    return spark.read.format(fmt).options(**opts).load()


def object_store_options(uri: str, credentials: dict[str, str] | None = None) -> dict[str, str]:
    """Per-read Hadoop options for an object-store URI (abfss://, s3a://, gs://)."""
    scheme = uri.split("://", 1)[0].lower() if "://" in uri else ""
    if scheme not in ("abfss", "abfs", "wasbs", "s3a", "s3", "gs"):
        raise ValueError(f"not an object-store URI: {uri!r}")
    return dict(credentials or {})


def read_object_store(spark: SparkSession, uri: str, fmt: str, credentials: dict[str, str] | None = None, **kw) -> DataFrame:
    """Parquet, delimited, JSON or Avro files from object storage, read by the plain file readers."""
    opts = object_store_options(uri, credentials)
    if fmt == "parquet":
        return readers.read_parquet(spark, uri, **opts)
    if fmt in ("delimited", "csv"):
        return readers.read_delimited(spark, uri, **kw, **opts)
    if fmt == "json":
        return readers.read_json(spark, uri, **kw, **opts)
    if fmt == "avro":
        return readers.read_avro(spark, uri, **opts)
    raise ValueError(f"unsupported object-store format {fmt!r}")
