"""A key, group or value holding a third of all rows: results stay exact and pre-aggregate."""

from pyspark.sql import functions as F

from parity.operators import profile, quality
from parity.operators.compare import KeyedDiff

ROWS = 150_000


def skewed(spark):
    # a third of the rows share key 'hot'; the rest have unique keys
    return spark.range(ROWS).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        (F.col("id") % 7).cast("double").alias("v"),
        F.when(F.col("id") % 3 == 0, F.lit("r1")).otherwise(F.concat(F.lit("r"), (F.col("id") % 5).cast("string"))).alias("region"),
    )


def test_hot_key_reconciles_exactly(spark):
    df = skewed(spark)
    other = df.withColumn("v", F.when(F.col("k") == "1", F.col("v") + 1).otherwise(F.col("v")))
    diff = KeyedDiff(df, other, ["k"])
    r = diff.summary().collect()[0]
    hot_rows = ROWS // 3
    assert r["source_rows"] == ROWS and r["source_distinct_keys"] == ROWS - hot_rows + 1
    assert r["source_duplicate_rows"] == hot_rows - 1
    assert (r["rows_mismatched"], r["rows_source_only"], r["rows_target_only"]) == (1, 0, 0)
    plan = diff.summary()._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_count" in plan


def test_grouped_rules_with_hot_group(spark):
    df = skewed(spark)
    rule = quality.parse_rule(1, "t", "Unique", "k", "", "")
    out = {r["region"]: (r["element_count"], r["unexpected_count"]) for r in quality.evaluate_table(df, [rule], ["region"]).collect()}
    assert out["r1"][1] == ROWS // 3
    assert sum(e for e, _ in out.values()) == ROWS


def test_quantiles_with_dominant_value(spark):
    df = spark.range(ROWS).select(F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.col("id").cast("double")).alias("x"))
    got = {r["p"]: r["value"] for r in profile.exact_quantiles(df, ["x"], ranges=16).collect()}
    values = sorted(5.0 if i % 3 == 0 else float(i) for i in range(ROWS))
    import math

    for p in (0.25, 0.5, 0.75):
        assert got[p] == values[max(1, math.ceil(p * ROWS)) - 1]
