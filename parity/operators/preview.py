"""Ad hoc SQL over a dataset, keeping the first rows of each query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import col
from parity.sources.sinks import first_rows

PREVIEW_SCHEMA = "query_id string, position int, row_json string, error string"


def sql_batch_preview(df: DataFrame, view: str, queries: list[tuple[str, str]], limit: int = 3) -> DataFrame:
    """Run each (query_id, sql) against ``df`` registered as ``view``; keep ``limit`` rows each.

    Each result is ordered by all its columns ascending, NULLs first, and planned as a
    top-k, and fetched at once. A query that fails, while planned or while it runs, gives
    one row with its error text and the others still run. Columns: query_id, position,
    row_json, error.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(view)
    out = []
    for qid, sql in queries:
        try:
            result = spark.sql(sql)
            top = first_rows(result, [], limit)
            row = F.to_json(F.struct(*[col(c) for c in result.columns]))
            out += [(qid, r[0], r[1], None) for r in top.select("position", row).collect()]
        except Exception as e:
            out.append((qid, None, None, str(e).strip() or type(e).__name__))
    return spark.createDataFrame(out, PREVIEW_SCHEMA)
