"""Formats of text columns, learned from their values and written as regular expressions.

A value's shape has one x for each unbroken run of letters and digits; all other characters
stay. For each run of a shape the lengths and kinds of characters seen are kept, which gives one
regular expression per shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import col, quote, sql_literal

RUN = r"[\p{L}0-9]+"
#: Kinds of characters in a run: how to find one, and how a pattern's character class names it.
KINDS = [("[0-9]", "0-9"), (r"\p{Lu}", r"\p{Lu}"), (r"\p{Ll}", r"\p{Ll}"), (r"[\p{Lt}\p{Lm}\p{Lo}]", r"\p{Lt}\p{Lm}\p{Lo}")]


def shape(value: Column) -> Column:
    return F.regexp_replace(value, RUN, "x")


def _literal(text: Column) -> Column:
    """Characters other than letters and digits as a pattern; ASCII ones by their code."""
    single = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.when(F.ascii(c) < 128, F.concat(F.lit("\\x"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c))
    return F.array_join(single, "")


def value_patterns(df: DataFrame) -> DataFrame:
    """(column_name, shape, value_count, pattern): one row per shape of each text column.

    The pattern matches a text exactly if the whole text has the shape and each run has a length
    and only kinds of characters that were seen at its place: digits, upper-case, lower-case and other
    letters. So every value matches the pattern of its own shape and no other. NULL is skipped, '' is
    a value.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = df.selectExpr(f"inline(array({', '.join(f'struct({sql_literal(c)} AS column_name, {quote(c)} AS value)' for c in texts)}))")
    # Values alike in shape, lengths and kinds are counted as one from here on.
    runs = F.transform(
        F.regexp_extract_all("value", F.lit(f"({RUN})"), 1),
        lambda r: F.struct(F.length(r).alias("size"), F.array(*[r.rlike(k).cast("int") for k, _ in KINDS]).alias("kinds")),
    )
    alike = cells.where("value IS NOT NULL").groupBy("column_name", shape(F.col("value")).alias("shape"), runs.alias("runs")).agg(F.count("*").alias("n"))
    by_shape = ["column_name", "shape"]
    places = alike.select(*by_shape, F.posexplode("runs").alias("place", "run"))
    seen = [F.max(F.col("run.kinds")[i]).alias(f"k{i}") for i in range(len(KINDS))]
    places = places.groupBy(*by_shape, "place").agg(F.min("run.size").alias("shortest"), F.max("run.size").alias("longest"), *seen)
    letters = F.concat(*[F.when(F.col(f"k{i}") == 1, F.lit(name)).otherwise("") for i, (_, name) in enumerate(KINDS)])
    run = F.format_string("[%s]{%d,%d}", letters, "shortest", "longest")
    listed = places.groupBy(*by_shape).agg(F.sort_array(F.collect_list(F.struct("place", run.alias("run")))).alias("runs"))
    counted = alike.groupBy(*by_shape).agg(F.sum("n").alias("value_count")).join(listed, by_shape, "left")
    # The text between runs alternates with the runs.
    between = F.transform(F.split("shape", "x"), _literal)
    inner = F.coalesce(F.expr("transform(runs, r -> r.run)"), F.array().cast("array<string>"))
    pattern = F.array_join(F.flatten(F.zip_with(between, inner, lambda b, r: F.array(b, F.coalesce(r, F.lit(""))))), "")
    return counted.select(*by_shape, "value_count", F.concat(F.lit(r"\A"), pattern, F.lit(r"\z")).alias("pattern"))


def pattern_rules(patterns: DataFrame, table_name: str) -> DataFrame:
    """One Regexplist rule per column, in the form in which quality rules are kept."""
    listed = F.concat(F.lit("["), F.array_join(F.sort_array(F.collect_list(F.concat(F.lit("'"), "pattern", F.lit("'")))), ","), F.lit("]"))
    rules = patterns.groupBy("column_name").agg(listed.alias("rule_value"))
    fixed = [F.lit(v).alias(c) for c, v in (("table_name", table_name), ("dq_check", "Regexplist"), ("check_type", ""))]
    return rules.select(*fixed, "column_name", "rule_value").select("table_name", "dq_check", "column_name", "check_type", "rule_value")


def failing_values(df: DataFrame, patterns: DataFrame) -> DataFrame:
    """Values that no pattern of their column matches, with their rows; only the pattern of a value's own shape can."""
    columns = [r[0] for r in patterns.select("column_name").distinct().collect()]
    cells = [df.where(col(c).isNotNull()).select(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns]
    if not cells:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    values = reduce(DataFrame.unionByName, cells).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    known = values.withColumn("shape", shape(F.col("value"))).join(patterns.select("column_name", "shape", "pattern"), ["column_name", "shape"], "left")
    return known.where(~F.coalesce(F.expr("value RLIKE pattern"), F.lit(False))).select("column_name", "value", "n")
