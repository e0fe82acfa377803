"""Quality rules: argument parsing and evaluation on small tables built here."""

import pytest

from parity.operators import quality


def rule(*a):
    return quality.parse_rule(*a)


def test_ranges_with_negative_bounds():
    assert quality.parse_range("-900000000--1") == (-900000000.0, -1.0)
    assert quality.parse_range("4-23") == (4.0, 23.0)
    with pytest.raises(ValueError):
        quality.parse_range("5-1")


def test_lists_and_patterns():
    assert quality.parse_list("['M','F']") == ["M", "F"]
    assert quality.parse_list("['^S\\\\d{8}$', 'x']") == ["^S\\\\d{8}$", "x"]
    assert quality.parse_pattern("'^[A-Z]'") == "^[A-Z]"
    with pytest.raises(ValueError):
        quality.parse_list("M,F")


def test_unknown_check_is_rejected():
    with pytest.raises(ValueError):
        rule(1, "t", "Sometimes", "c", "", "")


def test_rules_evaluate_together(spark):
    df = spark.createDataFrame(
        [("AB", "M", 1.0, "S12345678"), ("ABC", "F", 2.0, "X"), (None, "M", None, None), ("AB", "U", -1.0, "S99123456")],
        "code string, g string, amount double, drv string",
    )
    rules = [
        rule(1, "t", "Length", "code", "Equal", "2"),
        rule(2, "t", "DistinctSet", "g", "Not Required", "['M','F']"),
        rule(3, "t", "Unique", "code", "", ""),
        rule(4, "t", "NotBeNull", "amount", "", ""),
        rule(5, "t", "Sum", "amount", "Between", "0-10"),
        rule(6, "t", "Regexplist", "drv", "", r"['^S\d{8}$','^S99\d{6}$']"),
        rule(7, "t", "ColumnCount", "Table", "", "4"),
        rule(8, "t", "ColumnOrder", "Table", "", "['code','g','amount','drv']"),
        rule(9, "t", "Length", "missing", "Equal", "2"),
        rule(10, "t", "Null", "code", "", ""),
    ]
    out = {r["rule_id"]: r for r in quality.evaluate_table(df, rules).collect()}
    assert out[1]["unexpected_count"] == 1 and not out[1]["passed"]
    assert out[2]["unexpected_count"] == 1 and not out[2]["passed"]
    assert out[3]["unexpected_count"] == 2
    assert out[4]["unexpected_count"] == 1
    assert out[5]["observed"] == "2.0" and out[5]["passed"] and out[5]["unexpected_count"] is None
    assert out[6]["unexpected_count"] == 1
    assert out[7]["passed"] and out[8]["passed"]
    assert out[9]["observed"] == quality.NOT_FOUND and out[9]["passed"] is False
    assert out[10]["unexpected_count"] == 3
    assert all(r["element_count"] == 4 for r in out.values())


def test_empty_table_row_rules_pass_sum_fails(spark):
    df = spark.createDataFrame([], "v double")
    out = {r["rule_id"]: r for r in quality.evaluate_table(df, [rule(1, "t", "NotBeNull", "v", "", ""), rule(2, "t", "Sum", "v", "Between", "0-1")]).collect()}
    assert out[1]["passed"] and not out[2]["passed"]


def test_distinct_set_needs_every_value(spark):
    df = spark.createDataFrame([("M",), ("M",)], "g string")
    out = quality.evaluate_table(df, [rule(1, "t", "DistinctSet", "g", "", "['M','F']")]).collect()[0]
    assert out["unexpected_count"] == 0 and out["passed"] is False


def test_grouped_unique_and_null_group(spark):
    df = spark.createDataFrame([("r1", "a"), ("r1", "a"), ("r2", "a"), (None, "b"), (None, "b")], "l2 string, id string")
    out = {r["l2"]: r["unexpected_count"] for r in quality.evaluate_table(df, [rule(1, "t", "Unique", "id", "", "")], ["l2"]).collect()}
    assert out == {"r1": 2, "r2": 0, None: 2}


def test_violation_samples_order(spark):
    df = spark.createDataFrame([("abc",), ("abc",), ("x",), (None,), ("ab",)], "v string")
    rows = quality.violation_samples(df, [rule(1, "t", "Length", "v", "Equal", "2"), rule(2, "t", "NotBeNull", "v", "", "")], 10).collect()
    got = [(r["rule_id"], r["value"], r["occurrences"]) for r in rows]
    assert (1, "abc", 2) in got and (1, "x", 1) in got and (2, None, 1) in got and len(got) == 3
