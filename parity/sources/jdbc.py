"""JDBC sources: whole tables read in parallel partitions, or a query run in the database.

These need the database's JDBC driver on the classpath and a reachable database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    table: str | None = None,
    query: str | None = None,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
    predicate: str | None = None,
) -> dict[str, str]:
    """Reader options for a table or a query.

    A table with ``partition_column`` and bounds is read by ``num_partitions``
    parallel range queries instead of one task. A ``predicate`` is pushed into the
    database by wrapping the table in a filtered subquery.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    opts = {"url": url}
    if query is not None:
        if partition_column:
            raise ValueError("a query read cannot be partitioned; read a table instead")
        opts["query"] = query
    else:
        opts["dbtable"] = f"(SELECT * FROM {table} WHERE {predicate}) parity_src" if predicate else table
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    for k, v in (("user", user), ("password", password), ("driver", driver), ("fetchsize", fetch_size)):
        if v is not None:
            opts[k] = str(v)
    return opts


def read_jdbc(spark: SparkSession, url: str | None = None, table: str | None = None, query: str | None = None, **kw) -> DataFrame:
    """A whole database table (optionally partitioned by a numeric bound) or a query's result."""
    opts = jdbc_options(url=url, table=table, query=query, **kw)
    return spark.read.format("jdbc").options(**opts).load()


def catalog_query(table: str, dialect: str = "ansi") -> str:
    """SQL listing a table's column names and types from the database catalog, lower-cased."""
    if dialect == "oracle":
        return (
            "SELECT LOWER(column_name) AS column_name, LOWER(data_type) AS data_type "
            f"FROM all_tab_columns WHERE UPPER(table_name) = UPPER('{table}') ORDER BY column_id"
        )
    return (
        "SELECT LOWER(column_name) AS column_name, LOWER(data_type) AS data_type "
        f"FROM information_schema.columns WHERE LOWER(table_name) = LOWER('{table}') ORDER BY ordinal_position"
    )


def schema_from_database(spark: SparkSession, url: str, table: str, dialect: str = "ansi", **kw) -> DataFrame:
    """A database table's columns as (column_name, data_type) rows, read from its catalog."""
    return read_jdbc(spark, url=url, query=catalog_query(table, dialect), **kw)
