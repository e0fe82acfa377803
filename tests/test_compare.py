"""Keyed diff semantics on small tables built here, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from parity.operators import compare
from parity.operators.compare import KeyedDiff

SCHEMA = "k string, a double, b string"


def summary(spark, src_rows, tgt_rows, schema=SCHEMA, keys=("k",)):
    s = spark.createDataFrame(src_rows, schema)
    t = spark.createDataFrame(tgt_rows, schema)
    return KeyedDiff(s, t, list(keys)).summary().collect()[0].asDict()


def test_equal_tables_reconcile(spark):
    rows = [("x", 1.0, "p"), ("y", None, None), (None, 2.0, "q")]
    r = summary(spark, rows, rows)
    assert r["rows_matched"] == 3 and r["passed"] is True
    assert r["rows_mismatched"] == r["rows_source_only"] == r["rows_target_only"] == 0


def test_nan_and_negative_zero_are_equal(spark):
    r = summary(spark, [("x", float("nan"), "p"), ("y", 0.0, "q")], [("x", float("nan"), "p"), ("y", -0.0, "q")])
    assert r["rows_matched"] == 2


def test_null_key_is_one_key_value(spark):
    r = summary(spark, [(None, 1.0, "p"), (None, 1.0, "p")], [(None, 1.0, "p")])
    assert r["source_distinct_keys"] == 1 and r["source_duplicate_rows"] == 1
    assert r["rows_matched"] == 1 and r["passed"] is True


def test_repeated_key_uses_first_row_nulls_first(spark):
    # the source's repeated key has a NULL row, which sorts first and matches the target
    r = summary(spark, [("x", 5.0, "p"), ("x", None, "p")], [("x", None, "p")])
    assert r["rows_matched"] == 1 and r["source_duplicate_rows"] == 1


def test_swapping_sides_swaps_one_sided_counts(spark):
    src = [("x", 1.0, "p"), ("y", 2.0, "q"), ("z", 3.0, None)]
    tgt = [("x", 1.5, "p"), ("w", 2.0, "q")]
    a, b = summary(spark, src, tgt), summary(spark, tgt, src)
    assert (a["rows_source_only"], a["rows_target_only"]) == (b["rows_target_only"], b["rows_source_only"])
    assert a["rows_matched"] + a["rows_mismatched"] + a["rows_source_only"] == a["source_distinct_keys"]


def test_empty_sides(spark):
    r = summary(spark, [], [("x", 1.0, "p")])
    assert r["source_rows"] == 0 and r["rows_target_only"] == 1 and r["passed"] is False
    r = summary(spark, [], [])
    assert r["passed"] is True and r["target_rows"] == 0


def test_key_only_tables(spark):
    s = spark.createDataFrame([("x",), ("y",)], "k string")
    t = spark.createDataFrame([("x",)], "k string")
    r = KeyedDiff(s, t, ["k"]).summary().collect()[0]
    assert (r["rows_matched"], r["rows_source_only"], r["columns_compared"]) == (1, 1, 0)


def test_text_against_numbers_counts_failed_cast_as_mismatch(spark):
    s = spark.createDataFrame([("x", "1.5"), ("y", "abc"), ("z", None)], "k string, v string")
    t = spark.createDataFrame([("x", 1.5), ("y", None), ("z", None)], "k string, v double")
    r = KeyedDiff(s, t, ["k"]).summary().collect()[0]
    assert (r["rows_matched"], r["rows_mismatched"]) == (2, 1)


def test_columns_pair_ignoring_case_and_report_extras(spark):
    s = spark.createDataFrame([("x", 1, 2)], "ID string, Val int, extra int")
    t = spark.createDataFrame([("x", 1, 3)], "id string, val int, other int")
    r = KeyedDiff(s, t, ["id"]).summary().collect()[0]
    assert (r["columns_shared"], r["columns_compared"], r["columns_source_only"], r["columns_target_only"]) == (2, 1, 1, 1)
    assert r["passed"] is True


def test_missing_key_is_rejected(spark):
    s = spark.createDataFrame([("x",)], "k string")
    with pytest.raises(ValueError):
        KeyedDiff(s, s.withColumnRenamed("k", "j"), ["k"])


def test_maps_compare_as_sorted_entries(spark):
    s = spark.sql("select 'x' k, map('a', '1', 'b', '2') m")
    t = spark.sql("select 'x' k, map('b', '2', 'a', '1') m")
    assert KeyedDiff(s, t, ["k"]).summary().collect()[0]["rows_matched"] == 1


def test_cell_diffs_and_samples(spark):
    s = spark.createDataFrame([(str(i), float(i), "p") for i in range(30)], SCHEMA)
    t = spark.createDataFrame([(str(i), float(i) + (1 if i % 2 else 0), "p") for i in range(30)], SCHEMA)
    d = KeyedDiff(s, t, ["k"])
    cells = d.cell_diffs(10).collect()
    assert len(cells) == 10 and {c["column_name"] for c in cells} == {"a"}
    assert cells[0]["key_label"].startswith("k=")
    assert d.differing_cells().count() == 15
    cs = d.column_summary().collect()
    assert [(c["source_column"], c["matched"], c["mismatched"]) for c in cs] == [("a", 15, 15)]


def test_one_join_and_no_python_in_plan(spark):
    s = spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    plan = KeyedDiff(s, s, ["k"]).summary()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_source_and_target_only_rows_null_safe(spark):
    s = spark.createDataFrame([("x", 1.0, "p"), (None, 2.0, "q"), ("y", 3.0, "r"), ("y", 3.0, "r")], SCHEMA)
    t = spark.createDataFrame([("x", 1.0, "p"), (None, 9.0, "q")], SCHEMA)
    assert sorted(r["k"] for r in compare.recon_source_only(s, t, ["k"]).collect()) == ["y", "y"]
    assert compare.recon_target_only(s, t, ["k"]).count() == 0


def test_nulls_pair_by_name(spark):
    s = spark.createDataFrame([(1, None), (2, 3)], "A int, B int")
    t = spark.createDataFrame([(None, 1), (2, 3)], "b int, a int")
    rows = {r["column_name"]: r for r in compare.recon_nulls(s, t).collect()}
    assert "A" not in rows
    assert rows["B"]["source_nulls"] == 1 and rows["B"]["target_nulls"] == 1 and rows["B"]["matched"]


def test_nan_is_not_null(spark):
    s = spark.createDataFrame([(float("nan"),)], "a double")
    assert compare.recon_nulls(s, s).count() == 0
    assert not math.isnan(0.0)


def test_scan_count_does_not_grow_with_width(spark):
    narrow = spark.range(50).selectExpr("cast(id as string) k", "id a")
    wide = spark.range(50).selectExpr("cast(id as string) k", *[f"id + {i} c{i}" for i in range(60)])
    for df in (narrow, wide):
        plan = KeyedDiff(df, df, ["k"]).summary()._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Range (") == 2
    wide_nulls = compare.recon_nulls(wide, wide)._jdf.queryExecution().executedPlan().toString()
    assert wide_nulls.count("Range (") == 2
