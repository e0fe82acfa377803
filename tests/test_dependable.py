"""Inputs and failures that a nightly run meets: mixed key types, broken queries, clock changes, replays."""

import pytest
from pyspark.sql import functions as F

from parity.operators import fingerprint, profile, quality, shape
from parity.operators.compare import KeyedDiff, recon_source_only
from parity.operators.mapping import expected_target, load_mapping
from parity.operators.preview import sql_batch_preview
from parity.operators.rule_discovery import discover_rules
from parity.plans import catalog, jobs
from parity.session import scratch_dir
from parity.sources.readers import read
from parity.sources.roundtrip import write_delimited
from parity.sources.sinks import RunContext, append_history, first_rows, history_row, read_history
from parity.sources.spec import DatasetSpec
from parity.streaming import monitors, upsert


def test_text_keys_meet_numbers(spark):
    text = spark.createDataFrame([("1", "a"), (" 02", "b"), ("n/a", "c"), (None, "d"), ("5", "e")], "id string, v string")
    numbers = spark.createDataFrame([(1, "a"), (2, "x"), (None, "d"), (7, "g")], "id int, v string")
    row = KeyedDiff(text, numbers, ["id"]).relation.groupBy("_status").count().collect()
    assert sorted(r["count"] for r in row) == [1, 1, 2, 2]
    assert {r.id for r in recon_source_only(text, numbers, ["id"]).collect()} == {"n/a", "5"}
    assert {r.id for r in recon_source_only(numbers, text, ["id"]).collect()} == {7}


def test_a_region_need_not_hold_every_listed_value(spark):
    rows = spark.createDataFrame([("a", "USD"), ("b", "EUR"), ("c", "XXX")], "region string, currency string")
    rule = [quality.parse_rule(1, "t", "DistinctSet", "currency", "", "['USD','EUR']")]
    found = quality.evaluate_table(rows, rule, group_by=["region"]).collect()
    assert {r.region: r.passed for r in found} == {"a": True, "b": True, "c": False}


def test_a_query_failing_at_run_time_costs_only_itself(spark):
    df = spark.createDataFrame([("1",), ("x",)], "v string")
    found = sql_batch_preview(df, "t", [("bad", "SELECT raise_error(v) FROM t"), ("good", "SELECT v FROM t"), ("typo", "SELEC 1")]).collect()
    assert [r.query_id for r in found if r.error is None] == ["good", "good"]
    assert {r.query_id for r in found if r.error} == {"bad", "typo"}


def test_delimited_text_survives_the_public_reader(spark):
    rows = [('say "hi", ok', 1), ("line\nbreak", 2), ("", 3), (None, 4), (" padded ", 5), ("a,b", None)]
    df = spark.createDataFrame(rows, "t string, n int")
    path = scratch_dir(spark, "delimited-test")
    write_delimited(df, path)
    back = read(spark, DatasetSpec(format="delimited", path=path, schema=df.schema, multiline=True))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_instants_of_a_clock_change_differ(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.range(2).select(F.timestamp_seconds(F.lit(1730611800) + F.col("id") * 3600).alias("t"))
        assert fingerprint.fp_duplicate_rows(df).first().duplicate_rows == 0
        assert fingerprint.fp_duplicate_columns(df).count() == 0 and fingerprint.fp_duplicate_values(df, ["t"]).count() == 0
        assert fingerprint.fp_duplicate_values_diff(df.union(df), df, ["t"]).count() == 2
        assert [r.key_columns for r in shape.key_discovery(df).collect()] == [["t"]]
        assert {r.distinct_count for r in profile.profile_columns(df).collect()} == {2}
        assert ("t", "Unique", "t") in {r[:3] for r in discover_rules(df, "t")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_scorecard_counts_duplicates_over_all_columns(spark):
    source = spark.createDataFrame([(1, "a")], "id int, v string")
    target = spark.createDataFrame([(1, "a", 1), (1, "a", 2)], "id int, v string, extra int")
    kpis = {r.kpi: r for r in fingerprint.fp_scorecard(source, target, ["id"]).collect()}
    assert (kpis[6].source_value, kpis[6].target_value) == (0, 0)


def test_history_appends_keep_every_row(spark):
    ctx = RunContext.for_session(spark)
    for i in range(3):
        append_history(spark, ctx, [history_row(ctx, f"case {i}", "Passed", 1.0, "count")])
    found = read_history(spark, ctx).where(F.col("run_id") == ctx.run_id)
    assert {r.case_name for r in found.collect()} == {"case 0", "case 1", "case 2"} and "entry" not in found.columns


def test_unreadable_output_is_an_error_and_missing_output_is_empty(spark, tmp_path):
    assert monitors.latest_per_key(spark, f"{tmp_path}/none", ["k"], "k int, v int").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer|schema"):
        monitors.latest_per_key(spark, f"{tmp_path}/broken", ["k"], "k int, v int").count()


def test_compacting_a_committed_batch_again_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("a", "f1", 1.0)], "id string, _file_name string, price double").withColumn("_ingested_at", F.current_timestamp())
    rows.write.parquet(f"{tmp_path}/changes/epoch=0")
    for _ in range(2):
        upsert.compact(spark, str(tmp_path), 0)
        assert upsert.read_table(spark, str(tmp_path)).count() == 1


def test_text_copy_of_repeated_keys_matches(spark):
    """Rows of a repeated key are ordered by value on both sides, not as text on one of them."""
    typed = spark.createDataFrame([(1, 10, 1.5), (1, 9, 2.5), (2, None, 1.0), (2, 100, 0.5), (2, 20, 7.0)], "id int, n int, x double")
    text = typed.selectExpr("id", "CAST(n AS STRING) AS n", "CAST(x AS DECIMAL(9,2)) AS x")
    for s, t in ((text, typed), (typed, text)):
        assert KeyedDiff(s, t, ["id"]).summary().first().passed
    other = text.withColumn("n", F.when(F.col("n") == "9", "nine").otherwise(F.col("n")))
    cells = KeyedDiff(other, typed, ["id"]).differing_cells().collect()
    assert [(r.column_name, r.source_value, r.target_value) for r in cells if r.column_name == "n"] == [("n", "nine", "9")]


def test_large_delimited_files_are_split(spark):
    df = spark.range(200_000).selectExpr("id", "repeat('x', 30) AS t").coalesce(1)
    path = scratch_dir(spark, "split-test")
    write_delimited(df, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        back = read(spark, DatasetSpec(format="delimited", path=path, schema=df.schema))
        assert back.rdd.getNumPartitions() > 4 and back.distinct().count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_history_has_totals_also_of_a_check_that_cannot_run(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "id int, v string")
    ctx = RunContext.for_session(spark)
    jobs.null_check(spark, a, a.na.fill("y"), "nulls", ctx)
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.null_check(spark, a, DatasetSpec(path="/no/such/table"), "missing", ctx)
    jobs.content_check(spark, a, a, ["id"], "content", ctx)
    found = {r.case_name: (r.test_result, r.checked, r.failed) for r in read_history(spark, ctx).where(F.col("run_id") == ctx.run_id).collect()}
    assert found == {"nulls": ("Failed", 1, 1), "missing": ("Execution Error", None, None), "content": ("Passed", 2, 0)}


def test_default_case_applies_where_a_rule_has_none(spark):
    names = "rule_id int, mapping_id string, srccolumnname string, tgtcolumnname string, transformationtype string, selectsqlexpression string, lookuptablename string, lookupjoincolumnname string, lookupreturnexpression string, filteroutnulls string, convertcase string, trim_strings string, default_case string"
    rules = spark.createDataFrame([(i, "m", c, c, "Direct", None, None, None, None, "N", case, "N", "U") for i, (c, case) in enumerate([("a", None), ("b", "L")])], names)
    columns = spark.createDataFrame([("m", "target", c, "string", "", "", "N") for c in "ab"], "mapping_id string, tabletype string, columnname string, datatype string, length string, scale string, primarykey string")
    rows = spark.createDataFrame([("xY", "xY")], "a string, b string")
    assert tuple(expected_target(rows, load_mapping(rules, columns, "m")).first()) == ("XY", "xy")
    assert tuple(expected_target(rows, load_mapping(rules.drop("default_case"), columns, "m")).first()) == ("xY", "xy")


def test_sources_samples_and_common_rows(spark, tmp_path):
    """Rows made for this test, through each reader and the keyed outputs."""
    df = spark.createDataFrame([(2, "b", 1.0), (1, None, None), (3, "c", 3.0)], "id int, v string, x double")
    df.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(f"{tmp_path}/a.avro")
    df.write.mode("overwrite").saveAsTable("three_rows")
    try:
        for spec in (DatasetSpec(format="avro", path=f"{tmp_path}/a.avro"), DatasetSpec(format="table", table="three_rows")):
            assert sorted(map(tuple, read(spark, spec).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    finally:
        spark.sql("DROP TABLE three_rows")
    assert [tuple(r) for r in first_rows(df, ["id"], 2).collect()] == [(1, 1, None, None), (2, 2, "b", 1.0)]
    diff = KeyedDiff(df, df.where("id < 3").withColumn("v", F.upper("v")), ["id"])
    rows = [(1, None, None, True, None, None, True, "matched"), (2, "b", "B", False, 1.0, 1.0, True, "mismatched")]
    assert sorted(map(tuple, diff.common_rows().collect()), key=str) == rows
    assert [tuple(r) for r in diff.mismatched_rows().collect()] == [rows[1][:-1]]


def test_latest_records_are_upserted_across_runs(spark, sf0001, tmp_path):
    first = sorted(map(tuple, catalog.stream_records_latest(spark, sf0001, str(tmp_path / "state")).collect()))
    again = sorted(map(tuple, catalog.stream_records_latest(spark, sf0001, str(tmp_path / "state")).collect()))
    assert first == again and (tmp_path / "state" / "out" / "base").exists()
