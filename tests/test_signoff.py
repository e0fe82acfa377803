"""Change lists, balances, proposed rules, one-sided suite cases, excluded columns and restarted streams."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from parity.operators import balance, history, profile, quality, shape
from parity.operators.compare import KeyedDiff
from parity.operators.mapping import Mapping, Rule, DeclaredColumn, expected_target
from parity.operators.rule_discovery import discover_rules
from parity.plans import catalog, jobs
from parity.plans.suite import run_suite, validate_suite


def test_changes_repair_the_target(spark):
    source = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, None), ("e", 5, "same")], "id string, n int, v string")
    target = spark.createDataFrame([("a", 1, "z"), ("c", 4, "w"), ("d", 9, "q"), ("e", 5, "same")], "id string, n int, v string")
    found = {r.id: (r.action, r.changed_columns, r.n, r.v) for r in KeyedDiff(source, target, ["id"]).changes().collect()}
    assert found == {
        "a": ("update", ["v"], 1, "x"),
        "b": ("insert", [], 2, "y"),
        "c": ("update", ["n", "v"], 3, None),
        "d": ("delete", [], None, None),
    }


def test_stored_differences_give_the_same_counters(spark, tmp_path):
    source = spark.createDataFrame([(i, i % 7, "x") for i in range(50)] + [(None, 1, "n")], "id int, n int, v string")
    target = source.where("id % 10 <> 3").withColumn("n", F.when(F.col("id") % 5 == 0, -1).otherwise(F.col("n")))
    lazy, stored = KeyedDiff(source, target, ["id"]), KeyedDiff(source, target, ["id"])
    stored.store_differences(str(tmp_path / "d"))
    assert spark.read.parquet(str(tmp_path / "d")).where("_status = 'matched'").isEmpty()
    for output in (KeyedDiff.summary, KeyedDiff.column_summary, KeyedDiff.differing_cells, KeyedDiff.changes):
        assert sorted(output(lazy).collect(), key=str) == sorted(output(stored).collect(), key=str)


def test_content_check_without_compared_columns(spark):
    ids = spark.range(5)
    assert jobs.content_check(spark, ids, ids, ["id"]).passed and not jobs.content_check(spark, ids, spark.range(4), ["id"]).passed


def test_control_totals_add_up(spark):
    schema = "cur string, region string, price double"
    source = spark.createDataFrame([("USD", "n", 1.005), ("USD", None, 2.0), (None, "n", float("nan")), ("USD", "s", None)], schema)
    target = spark.createDataFrame([("USD", "n", 1.01), ("USD", None, 2.5), (None, "n", float("inf")), ("EUR", "s", 1.0)], schema)
    rows = {(r.level, r.cur, r.region): r for r in balance.control_totals(source, target, ["cur", "region"], "price").collect()}
    cents = decimal.Decimal
    assert len(rows) == 8
    assert (rows[1, "USD", None].source_price, rows[1, "USD", None].target_price) == (cents("3.01"), cents("3.51"))
    assert rows[2, "USD", "n"].matched and not rows[2, "USD", None].matched and rows[2, None, "n"].matched
    assert (rows[1, None, None].source_rows, rows[1, None, None].source_price) == (1, cents("0.00"))
    assert (rows[1, "EUR", None].source_rows, rows[1, "EUR", None].target_rows) == (0, 1)


def test_whole_rows_match_as_often_as_both_sides_have_them(spark):
    source = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, float("nan")), (None, None)], "a int, b double")
    target = spark.createDataFrame([(1, 0.0), (2, float("nan")), (None, None), (None, None)], "a int, b double")
    row = jobs.row_check(spark, source, target).result.first()
    assert tuple(row) == (4, 4, 3, 1, 1, False)
    assert tuple(jobs.row_check(spark, source.limit(0), target.limit(0)).result.first()) == (0, 0, 0, 0, 0, True)
    for gather in (["a"], ["b"], ["a", "b"]):
        assert tuple(jobs.row_check(spark, source, target, gather=gather).result.first()) == (4, 4, 3, 1, 1, False)


def test_proposed_rules_pass_on_their_table(spark):
    rows = [("a", "x", None, 1), ("b", "x ", None, 2), ("cc", "", None, 2), ("d'", None, None, 3)]
    df = spark.createDataFrame(rows, "id string, kind string, gone string, n int")
    rules = discover_rules(df, "t")
    found = {(r[1], r[2]): r[4] for r in rules}
    assert found[("DistinctSet", "kind")] == "['','x','x ']" and ("DistinctSet", "id") not in found
    assert {("Unique", "id"), ("Null", "gone"), ("NotBeNull", "n")} <= set(found) and ("Unique", "n") not in found
    assert found[("Length", "id")] == "1-2" and ("Length", "gone") not in found
    parsed = [quality.parse_rule(i, *r) for i, r in enumerate(rules)]
    assert all(r.passed for r in quality.evaluate_table(df, parsed).collect())
    assert [r[1] for r in discover_rules(df.limit(0), "t")] == ["ColumnCount", "ColumnOrder"]


def test_signoff_mixes_check_types(spark, sf0001):
    found = {r.case_name: r for r in catalog.signoff_suite_job(spark, sf0001).collect()}
    assert {r.check_type for r in found.values()} == {"schema", "quality", "mapping", "content"}
    summary = catalog.schema_check_job(spark, sf0001).first()
    assert found["patients_schema"].failed == summary.type_mismatch + summary.declared_only + summary.actual_only
    renamed = catalog.recon_renamed_columns(spark, sf0001).first()
    assert found["indicators_renamed"].failed == renamed.rows_mismatched + renamed.rows_source_only + renamed.rows_target_only
    assert found["patients_mapping"].failed <= catalog.migration_repair_job(spark, sf0001).count()
    only = catalog.signoff_suite_job(spark, sf0001, names=["patients_schema"]).collect()
    assert [r.case_name for r in only] == ["patients_schema"]


def test_a_suite_names_what_a_section_lacks(spark):
    case = {"name": "q", "check_type": "quality", "target": {"path": "/x"}, "quality": {"rules": {}}}
    with pytest.raises(ValueError, match="table_name"):
        validate_suite({"cases": [case]})
    case["quality"]["table_name"] = "t"
    case["quality"]["rules"] = {"path": "/none"}
    assert run_suite(spark, {"cases": [case]}).first().status == "Execution Error"


def _mapping():
    rules = [Rule(1, "id", "id", "direct", filter_nulls=True), Rule(2, "name", "name", "direct", convert_case="U"), Rule(3, None, "both", "derived", "id || name")]
    columns = [DeclaredColumn(c, "string") for c in ("id", "name", "both")]
    return Mapping("m", rules, {"stage": columns, "target": columns}, trim_strings=True)


def test_only_the_target_layer_is_cleaned(spark):
    df = spark.createDataFrame([("1", " ann "), (None, "bob")], "id string, name string")
    assert sorted(map(tuple, expected_target(df, _mapping(), target_layer="stage").collect()), key=str) == [("1", " ann ", "1 ann "), (None, "bob", None)]
    assert [tuple(r) for r in expected_target(df, _mapping()).collect()] == [("1", "ANN", "1 ann")]


def test_excluded_columns_still_feed_expressions(spark):
    df = spark.createDataFrame([("1", "ann")], "id string, name string")
    assert expected_target(df, _mapping().without(target_columns=["NAME"])).first().asDict() == {"id": "1", "both": "1ann"}
    assert expected_target(df, _mapping().without(source_columns=["name"])).columns == ["id", "both"]


@pytest.mark.parametrize("name", ["landing_file_counts", "landing_quarantine", "records_latest", "history_daily", "batch_reconcile"])
def test_a_restarted_stream_reads_only_new_files(spark, sf0001, tmp_path, name):
    query = getattr(catalog, f"stream_{name}")
    streamed = {"landing_file_counts": "listings_landed", "landing_quarantine": "listings_landed", "records_latest": "patient_records", "history_daily": "run_history", "batch_reconcile": "patients_loaded"}[name]
    for t in ("mapping_rules", "mapping_columns", "state_codes", "patients", streamed):
        (tmp_path / f"{t}.parquet").symlink_to(f"{sf0001}/{t}.parquet") if t != streamed else None
    rows = spark.read.parquet(f"{sf0001}/{streamed}.parquet")
    part = F.pmod(F.xxhash64(*[c for c, t in rows.dtypes if t == "string"][:2]), F.lit(2))
    landing, state = f"{tmp_path}/{streamed}.parquet", f"{tmp_path}/state"
    rows.where(part == 0).coalesce(1).write.parquet(landing)
    query(spark, str(tmp_path), state).collect()
    rows.where(part == 1).coalesce(1).write.mode("append").parquet(landing)
    found = query(spark, str(tmp_path), state).collect()
    assert sorted(map(str, found)) == sorted(map(str, query(spark, sf0001).collect()))
    taken = len(list((tmp_path / "state" / "checkpoint" / "commits").glob("[0-9]*")))
    query(spark, str(tmp_path), state).collect()
    assert len(list((tmp_path / "state" / "checkpoint" / "commits").glob("[0-9]*"))) == taken == 2


def test_anomalies_are_exact_about_unique_values_and_zeros(spark):
    df = spark.range(20_000).select("id", F.when(F.col("id") == 5, 0).otherwise(1).alias("one_zero"), (F.col("id") % 5).alias("zeros"), F.greatest("id", F.lit(1)).alias("one_repeat"))
    alerts = {(r.column_name, r.alert) for r in profile.profile_anomalies(df).collect()}
    assert ("id", "unique") in alerts and ("one_repeat", "unique") not in alerts
    assert ("zeros", "zeros") in alerts and ("one_zero", "zeros") not in alerts


def test_key_discovery_tests_survivors_on_all_rows(spark):
    # the pair (a, b) repeats only in the last row, far beyond the first probe
    df = spark.range(5000).selectExpr("CAST(least(id, 4998) AS BIGINT) % 100 AS a", "CAST(least(id, 4998) AS BIGINT) DIV 100 AS b", "id DIV 50 AS c", "id % 50 AS d")
    found = [r.key_columns for r in shape.key_discovery(df).collect()]
    assert ["c", "d"] in found and ["a", "b"] not in found


def test_running_sums_do_not_look_ahead(spark):
    rows = [("k", i, int(i % 3 == 0), str(i)) for i in range(40)] + [("other", 1, 1, "x")]
    df = spark.createDataFrame(rows, "case_name string, at int, bad int, v string")
    found = history.with_next(df, "case_name", ["at"], "v", ("bad",), ranges=5).where("case_name = 'k'").orderBy("at").collect()
    assert [r.bad_so_far for r in found] == [i // 3 + 1 for i in range(40)] and found[-1].next_v is None and found[0].next_v == "1"


def test_forecast_ranks_later_runs(spark):
    """Cases that fail often keep failing: the forecast, learned from early runs, must tell them apart later."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(run, f"c{case}", "Failed" if (run * 7 + case) % 10 < (8 if case % 2 else 1) else "Passed", "00:00:05", start + dt.timedelta(days=run)) for case in range(20) for run in range(30)]
    df = spark.createDataFrame(rows, "run_id long, case_name string, test_result string, runtime string, protocol_start timestamp")
    chance = {r.case_name: r.next_failure_probability for r in history.history_failure_forecast(df).collect()}
    assert min(chance[f"c{i}"] for i in range(1, 20, 2)) > max(chance[f"c{i}"] for i in range(0, 20, 2))
