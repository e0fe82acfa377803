"""Which columns refer to which keys, found from the values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import quote

WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
REFERENCE_SCHEMA = "table_name string, column_name string, parent_table string, parent_column string, distinct_values bigint, missing_values bigint, orphan_rows bigint, parent_values bigint"


def _cells(df: DataFrame, places: list[tuple[int, str]]) -> DataFrame:
    """(kind, value, place) of every cell in the given columns; whole numbers compare whatever their width."""
    cells = []
    for place, name in places:
        kind = "text" if isinstance(df.schema[name].dataType, T.StringType) else "number"
        cells.append(f"struct('{kind}' AS kind, CAST({quote(name)} AS STRING) AS value, {place} AS place)")
    return df.selectExpr(f"inline(array({', '.join(cells)}))").where("value IS NOT NULL")


def discover_references(tables: dict[str, DataFrame], missing_percent: int = 1) -> DataFrame:
    """One row per referring column: its parent, and how many of its values and rows have none.

    Whole-number and text columns take part; NULLs are ignored. A parent is a column in which
    no value repeats. A column refers to a parent if at most ``missing_percent`` of its distinct
    values are absent from it; of several parents the smallest wins, then the first by name.

    Every value is brought together once with the columns that hold it. Values held by the same
    columns are then counted as one group, so columns are compared over a few groups and not over values.
    """
    columns = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, (*WHOLE, T.StringType))]
    of_table = {t: [(i, c) for i, (own, c) in enumerate(columns) if own == t] for t in tables}
    cells = reduce(DataFrame.unionByName, [_cells(tables[t], places) for t, places in of_table.items() if places])
    counts = cells.groupBy("kind", "value", "place").agg(F.count("*").alias("n"))
    held = counts.groupBy("kind", "value").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("held"))
    groups = held.select(F.expr("transform(held, h -> h.place)").alias("places"), F.inline("held"))
    groups = groups.groupBy("places", "place").agg(F.count("*").alias("n_values"), F.sum("n").alias("n_rows"))
    # One row per set of columns and member: a handful, whatever the size of the tables.
    found = groups.collect()

    sizes: dict[int, list[int]] = {}
    common: dict[tuple[int, int], list[int]] = {}
    for g in found:
        for total in [sizes.setdefault(g["place"], [0, 0]), *[common.setdefault((g["place"], p), [0, 0]) for p in g["places"] if p != g["place"]]]:
            total[0] += g["n_values"]
            total[1] += g["n_rows"]
    best: dict[int, tuple] = {}
    for (child, parent), (n_values, n_rows) in common.items():
        missing = sizes[child][0] - n_values
        if sizes[parent][0] == sizes[parent][1] and 100 * missing <= missing_percent * sizes[child][0]:
            choice = (sizes[parent][0], *columns[parent], missing, sizes[child][1] - n_rows)
            best[child] = min(best.get(child, choice), choice)
    rows = [(*columns[c], table, column, sizes[c][0], missing, orphans, size) for c, (size, table, column, missing, orphans) in sorted(best.items())]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, REFERENCE_SCHEMA)


def orphan_rows(tables: dict[str, DataFrame], references: list) -> DataFrame | None:
    """The rows of each reference without a parent: table, column, parent, value and the row as JSON."""
    out = []
    for r in references:
        if not r["missing_values"]:
            continue
        child, parent = tables[r["table_name"]], tables[r["parent_table"]]
        value = F.col(quote(r["column_name"])).cast("string").alias("value")
        rows = child.select(*[F.lit(r[c]).alias(c) for c in ("table_name", "column_name", "parent_table", "parent_column")], value, F.to_json(F.struct("*")).alias("row_json"))
        keys = parent.select(F.col(quote(r["parent_column"])).cast("string").alias("value"))
        out.append(rows.where("value IS NOT NULL").join(keys, "value", "left_anti").select(rows.columns))
    return reduce(DataFrame.unionByName, out) if out else None
