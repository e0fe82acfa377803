"""Dataset specifications: where one side of a check comes from and how it is shaped."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

# Spark source names of the warehouse connectors.
WAREHOUSE_FORMATS = {
    "snowflake": "net.snowflake.spark.snowflake",
    "bigquery": "bigquery",
    "redshift": "io.github.spark_redshift_community.spark.redshift",
}


@dataclass(frozen=True)
class DatasetSpec:
    """One side of a check.

    format       parquet, delimited (csv), json, avro, orc, table (catalog), jdbc,
                 snowflake, bigquery, redshift, delta, or any other Spark source name
    path         file or folder (or URI) for file formats
    table        catalog table name (format "table"), database or warehouse table
    alias        view name under which ``query`` sees the dataset
    query        hand-written Spark SQL over ``alias`` that defines the side; a database or
                 warehouse runs it itself, in its own dialect
    flatten      expand structs and explode arrays of nested records, before ``query`` and ``filter``
    delimiter    field separator for delimited text; ``header`` says if a header row is present
    schema       DDL string or StructType to read untyped files under
    exclude      columns to drop (unknown names are ignored)
    order_by_name  order the remaining columns by name, as an exclusion list does
    filter       a SQL predicate applied before the exclusion, so it may use excluded columns
    multiline    JSON documents, or fields of delimited text, that span several lines; such files are not split
    options      extra reader options passed through to Spark
    """

    format: str = "parquet"
    path: str | None = None
    table: str | None = None
    alias: str | None = None
    query: str | None = None
    delimiter: str = ","
    header: bool = True
    schema: Any = None
    exclude: tuple[str, ...] = ()
    order_by_name: bool = False
    filter: str | None = None
    multiline: bool = False
    flatten: bool = False
    options: dict[str, str] = field(default_factory=dict)

    @property
    def queried_at_source(self) -> bool:
        """Whether the source runs ``query`` itself and only its result is read."""
        return self.format.lower() in ("jdbc", *WAREHOUSE_FORMATS)

    @staticmethod
    def from_dict(d: dict) -> "DatasetSpec":
        d = dict(d)
        if "exclude" in d and isinstance(d["exclude"], str):
            d["exclude"] = tuple(x.strip() for x in d["exclude"].split(",") if x.strip())
        elif "exclude" in d:
            d["exclude"] = tuple(d["exclude"])
        return DatasetSpec(**d)
