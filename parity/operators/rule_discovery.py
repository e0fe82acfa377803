"""Quality rules that a table satisfies today, proposed for checking its later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.operators.shape import cell_text_sql

RULE_SCHEMA = "table_name string, dq_check string, column_name string, check_type string, rule_value string"
#: A text column with at most so many distinct values gets a rule that lists them.
LISTED_VALUES = 50
PLAIN = "Not Required"


def quoted_list(values: list[str]) -> str:
    return "[" + ",".join(f"'{v}'" for v in values) + "]"


def discover_rules(df: DataFrame, table_name: str, listed_values: int = LISTED_VALUES) -> list[tuple]:
    """Rules (RULE_SCHEMA) that ``df`` passes: NULLs, uniqueness, text lengths, value sets, columns.

    One shuffle of distinct (column, value) cells answers all columns; only summaries and
    the values of columns with few of them are collected. An empty table gets only the rules
    on its columns.
    """
    fields = df.schema.fields
    rules = [(table_name, "ColumnCount", "Table", PLAIN, str(len(fields))), (table_name, "ColumnOrder", "Table", PLAIN, quoted_list(df.columns))]
    cells = ", ".join(f"struct({i} AS ci, {cell_text_sql(f.name, f.dataType)} AS v)" for i, f in enumerate(fields))
    values = df.selectExpr(f"inline(array({cells}))").groupBy("ci", "v").agg(F.count("*").alias("n"))
    present = F.col("v").isNotNull()
    stats = values.groupBy("ci").agg(
        F.sum(F.when(~present, F.col("n"))).alias("nulls"),
        F.count("v").alias("distinct"),
        F.max(F.when(present, F.col("n"))).alias("most"),
        F.min(F.length("v")).alias("shortest"),
        F.max(F.length("v")).alias("longest"),
        F.coalesce(F.bool_or(F.col("v").rlike(r"['\\]")), F.lit(False)).alias("unlistable"),
    ).collect()
    text = {i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)}
    few = [r["ci"] for r in stats if r["ci"] in text and 0 < r["distinct"] <= listed_values and not r["unlistable"]]
    listed: dict[int, list[str]] = {}
    if few:
        names = ", ".join(f"struct({i} AS ci, {cell_text_sql(fields[i].name, fields[i].dataType)} AS v)" for i in few)
        for r in df.selectExpr(f"inline(array({names}))").where(present).distinct().collect():
            listed.setdefault(r["ci"], []).append(r["v"])
    for r in sorted(stats, key=lambda r: r["ci"]):
        name = fields[r["ci"]].name
        if not r["nulls"]:
            rules.append((table_name, "NotBeNull", name, PLAIN, ""))
        if not r["distinct"]:
            rules.append((table_name, "Null", name, PLAIN, ""))
            continue
        if r["most"] == 1:
            rules.append((table_name, "Unique", name, PLAIN, ""))
        if r["ci"] in text:
            lo, hi = r["shortest"], r["longest"]
            rules.append((table_name, "Length", name, *(("Equal", str(lo)) if lo == hi else ("Between", f"{lo}-{hi}"))))
        if r["ci"] in listed:
            rules.append((table_name, "DistinctSet", name, PLAIN, quoted_list(sorted(listed[r["ci"]]))))
    return rules
