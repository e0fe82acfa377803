"""Row hashes, checksums and duplicate analyses on small tables built here."""

from parity.functions.hashing import row_hash
from parity.operators import fingerprint


def test_row_hash_separates_moved_nulls_and_separators(spark):
    df = spark.createDataFrame(
        [("a", None, "b"), (None, "a", "b"), ("a|", "b", None), ("a", "|b", None), ("", None, None), (None, "", None)],
        "x string, y string, z string",
    )
    hashes = [r[0] for r in df.select(row_hash(df)).collect()]
    assert len(set(hashes)) == len(hashes)
    assert all(len(h) == 32 for h in hashes)


def test_row_hash_equal_rows_and_column_order(spark):
    a = spark.createDataFrame([(1.0, "p"), (float("nan"), "q"), (-0.0, "r")], "v double, s string")
    b = spark.createDataFrame([("p", 1.0), ("q", float("nan")), ("r", 0.0)], "s string, v double")
    ha = sorted(r[0] for r in a.select(row_hash(a)).collect())
    hb = sorted(r[0] for r in b.select(row_hash(b)).collect())
    assert ha == hb


def test_checksum_diff_ignores_multiplicity_and_swaps(spark):
    s = spark.createDataFrame([("x", 1.0), ("x", 1.0), ("y", 2.0)], "k string, v double")
    t = spark.createDataFrame([("x", 1.0), ("z", 3.0)], "K string, V double")
    d = {(r["side"], r["k"], r["occurrences"]) for r in fingerprint.fp_checksum_diff(s, t, ["k"]).collect()}
    assert d == {("source", "y", 1), ("target", "z", 1)}
    assert fingerprint.fp_checksum_diff(s, s, ["k"]).count() == 0


def test_scorecard_kpis(spark):
    s = spark.createDataFrame([("x", " "), ("x", " "), (None, None)], "k string, v string")
    t = spark.createDataFrame([("x", " "), (None, None)], "k string, v string")
    k = {r["kpi"]: r for r in fingerprint.fp_scorecard(s, t, ["k"]).collect()}
    assert (k[1]["source_value"], k[1]["target_value"], k[1]["passed"]) == (3, 2, False)
    assert k[2]["passed"]
    assert (k[3]["source_value"], k[4]["source_value"], k[5]["source_value"]) == (2, 1, 2)
    assert (k[6]["source_value"], k[6]["target_value"]) == (1, 0)
    assert (k[7]["source_value"], k[8]["source_value"], k[8]["target_value"]) == (1, 0, 0)


def test_empty_values_trim_spaces_only(spark):
    df = spark.createDataFrame([("  ",), ("\t",), ("",), (None,)], "v string")
    rows = fingerprint.fp_empty_values(df, "source").collect()
    assert [(r["column_name"], r["empty_count"]) for r in rows] == [("v", 2)]


def test_duplicate_values_cap_and_nulls(spark):
    df = spark.createDataFrame([(str(i % 60),) for i in range(120)] + [(None,), (None,)], "v string")
    rows = fingerprint.fp_duplicate_values(df, ["v"], 50).collect()
    assert len(rows) == 50 and rows[0]["value"] is None


def test_duplicate_rows_counts_surplus(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", -0.0), ("a", 0.0), (None, None)], "k string, v double")
    assert fingerprint.fp_duplicate_rows(df).collect()[0]["duplicate_rows"] == 2
