"""Mapping-driven expected targets on small specs built here."""

import pytest
from pyspark.sql import functions as F

from parity.operators import mapping as m

RULES = "rule_id int, mapping_id string, srccolumnname string, tgtcolumnname string, transformationtype string, selectsqlexpression string, lookuptablename string, lookupjoincolumnname string, lookupreturnexpression string, filteroutnulls string, convertcase string, trim_strings string"
COLS = "mapping_id string, tabletype string, columnname string, datatype string, length string, scale string, primarykey string"


def spec(spark, rules, cols):
    return m.load_mapping(spark.createDataFrame(rules, RULES), spark.createDataFrame(cols, COLS), "M")


def test_expected_target_all_rule_kinds(spark):
    rules = [
        (1, "M", "id", "id", "Direct", None, None, None, None, "Y", None, "N"),
        (2, "M", "g", "g", "Derived", "CASE WHEN g = 'M' THEN '1' ELSE '0' END", None, None, None, "N", None, "N"),
        (3, "M", "st", "st_name", "Lookup", None, "codes", "st", "name", "N", None, "N"),
        (4, "M", "city", "city", "Direct", None, None, None, None, "N", "U", "N"),
        (5, "M", "amt", "amt", "Direct", None, None, None, None, "N", None, "N"),
        (6, "M", None, "load_ts", "Autogenerated", None, None, None, None, "N", None, "N"),
    ]
    cols = [
        ("M", "target", "id", "string", "", "", "Y"),
        ("M", "target", "g", "string", "", "", "N"),
        ("M", "target", "st_name", "string", "", "", "N"),
        ("M", "target", "city", "string", "", "", "N"),
        ("M", "target", "amt", "decimal", "18", "2", "N"),
        ("M", "target", "load_ts", "timestamp", "", "", "N"),
    ]
    mp = spec(spark, rules, cols)
    src = spark.createDataFrame(
        [("1", "M", "AA", "paris", 1.005), (None, "F", "AA", "x", 1.0), ("2", "F", "ZZ", None, float("nan")), ("3", None, "BB", "rome", 2.0)],
        "id string, g string, st string, city string, amt double",
    )
    codes = spark.createDataFrame([("AA", "Alpha"), ("BB", "Beta"), ("BB", "Beta2")], "st string, name string")
    out = m.expected_target(src, mp, {"codes": codes})
    assert out.columns == ["id", "g", "st_name", "city", "amt"]
    rows = sorted(out.collect(), key=lambda r: (r["id"], r["st_name"] or ""))
    assert [r["id"] for r in rows] == ["1", "2", "3", "3"]
    assert rows[0]["g"] == "1" and rows[0]["st_name"] == "Alpha" and rows[0]["city"] == "PARIS"
    assert rows[1]["st_name"] is None and rows[1]["amt"] is None
    assert {r["st_name"] for r in rows[2:]} == {"Beta", "Beta2"}


def test_undeclared_target_is_rejected(spark):
    rules = [(1, "M", "id", "id", "Direct", None, None, None, None, "N", None, "N"), (2, "M", "x", "y", "Direct", None, None, None, None, "N", None, "N")]
    cols = [("M", "target", "id", "string", "", "", "Y")]
    with pytest.raises(ValueError):
        spec(spark, rules, cols).validate()


def test_unknown_type_is_rejected(spark):
    rules = [(1, "M", "id", "id", "Direct", None, None, None, None, "N", None, "N")]
    cols = [("M", "target", "id", "strang", "", "", "Y")]
    with pytest.raises(ValueError):
        spec(spark, rules, cols).validate()


def test_typed_text_rejects_malformed_values(spark):
    df = spark.createDataFrame([(" 2024-01-31 ", "3", "1.5"), ("31/01/2024", "N/A", "1,5"), ("", "3.0", " 7 ")], "d string, i string, x string")
    out = df.select(
        m.typed_text(F.trim("d"), m.declared_type_for("date")).alias("d"),
        m.typed_text(F.trim("i"), m.declared_type_for("integer")).alias("i"),
        m.typed_text(F.trim("x"), m.declared_type_for("double")).alias("x"),
    ).collect()
    assert str(out[0]["d"]) == "2024-01-31" and out[0]["i"] == 3 and out[0]["x"] == 1.5
    assert out[1]["d"] is None and out[1]["i"] is None and out[1]["x"] is None
    assert out[2]["d"] is None and out[2]["i"] is None and out[2]["x"] == 7.0


def test_one_lookup_table_serves_two_source_columns(spark):
    names = spark.createDataFrame([("a", "Alpha"), ("b", "Beta")], "code string, name string")
    rules = [
        (1, "M", "x", "x_name", "Lookup", None, "names", "code", "name", None, None, None),
        (2, "M", "y", "y_name", "Lookup", None, "names", "code", "name", None, None, None),
    ]
    columns = [("M", "target", c, "string", "", "", "N") for c in ("x_name", "y_name")]
    mapping = spec(spark, rules, columns)
    source = spark.createDataFrame([("a", "b"), ("b", None)], "x string, y string")
    found = m.expected_target(source, mapping, {"names": names}).collect()
    assert sorted(map(tuple, found), key=str) == [("Alpha", "Beta"), ("Beta", None)]
