"""Readers, round trips, suites and streams on small tables written here."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from parity.plans.suite import load_suite, run_suite, select_cases
from parity.sources import connectors, jdbc
from parity.sources.readers import exclude_columns, read
from parity.sources.roundtrip import round_trip
from parity.sources.sinks import RunContext, read_history
from parity.sources.spec import DatasetSpec
from parity.streaming import monitors
from parity.streaming.upsert import upsert_landed


def scratch():
    return tempfile.mkdtemp(prefix="parity-test-")


def test_round_trip_keeps_odd_values(spark):
    # made-up rows: blanks, tabs, separators, quotes, newlines, Unicode, NaN and extreme doubles
    rows = [("", " a ", "x,\"y\"\n", 1.0), (None, "\t", "ünï", float("nan")), ("N", "\\N", None, -0.0), ("a", None, "", 1e-310)]
    df = spark.createDataFrame(rows, "s string, t string, u string, d double")
    out = {r["format"]: r for r in round_trip(df).collect()}
    for fmt in ("delimited", "json", "avro"):
        assert out[fmt]["rows_read"] == 4 and out[fmt]["rows_differing"] == 0, fmt


def test_spec_flattens_nested_json(spark, tmp_path):
    (tmp_path / "orders.json").write_text('{"id": 1, "buyer": {"name": "Ann"}, "items": [{"sku": "a"}, {"sku": "b"}]}\n{"id": 2, "buyer": null, "items": []}\n')
    df = read(spark, DatasetSpec(format="json", path=str(tmp_path), flatten=True, query="SELECT id, buyer_name, items_sku FROM src"))
    assert sorted(map(tuple, df.collect()), key=str) == [(1, "Ann", "a"), (1, "Ann", "b"), (2, None, None)]


def test_spec_names_a_warehouse_connector(spark):
    with pytest.raises(Exception, match="net.snowflake.spark.snowflake"):
        read(spark, DatasetSpec(format="Snowflake", query="SELECT 1", options={"sfURL": "example"}))
    with pytest.raises(ValueError, match="exactly one"):
        read(spark, DatasetSpec(format="bigquery"))


def test_spec_filter_uses_excluded_column(spark):
    path = scratch() + "/t"
    spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n int, secret string").write.parquet(path)
    df = read(spark, DatasetSpec(path=path, filter="secret = 'y'", exclude=("secret", "nosuch")))
    assert df.columns == ["k", "n"] and df.collect()[0]["k"] == "b"
    assert exclude_columns(df, [], order_by_name=True).columns == ["k", "n"]


def test_query_side_and_pushdown(spark):
    path = scratch() + "/t"
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int").write.parquet(path)
    df = read(spark, DatasetSpec(path=path, alias="src", query="SELECT k FROM src WHERE n > 1"))
    assert [r["k"] for r in df.collect()] == ["b"]
    plan = read(spark, DatasetSpec(path=path, filter="n > 1")).select("k")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(n), GreaterThan(n,1)]" in plan


def test_jdbc_options():
    o = jdbc.jdbc_options("jdbc:x", table="t", partition_column="id", lower_bound=0, upper_bound=100, num_partitions=4, predicate="a > 1")
    assert o["numPartitions"] == "4" and o["dbtable"].startswith("(SELECT * FROM t WHERE a > 1)")
    assert jdbc.jdbc_options("jdbc:x", query="select 1")["query"] == "select 1"
    with pytest.raises(ValueError):
        jdbc.jdbc_options("jdbc:x", query="q", partition_column="id", lower_bound=0, upper_bound=1, num_partitions=2)
    assert "information_schema.columns" in jdbc.catalog_query("patients")


def test_connector_options():
    fmt, o = connectors.warehouse_options("snowflake", query="select 1", sfUrl="u")
    assert fmt == "net.snowflake.spark.snowflake" and o["query"] == "select 1" and o["autopushdown"] == "on"
    with pytest.raises(ValueError):
        connectors.object_store_options("/local/path")


def suite_for(tmp, spark):
    a, b = f"{tmp}/a", f"{tmp}/b"
    spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int").write.parquet(a)
    spark.createDataFrame([("x", 1), ("y", 3)], "k string, v int").write.parquet(b)
    return {
        "name": "s",
        "cases": [
            {"name": "same", "check_type": "content", "source": {"path": a}, "target": {"path": a}, "keys": ["k"]},
            {"name": "diff", "check_type": "content", "source": {"path": a}, "target": {"path": b}, "keys": ["k"]},
            {"name": "broken", "check_type": "count", "source": {"path": a}, "target": {"path": f"{tmp}/missing"}},
            {"name": "off", "check_type": "count", "execute": False, "source": {"path": a}, "target": {"path": a}},
        ],
    }


def test_suite_isolates_errors_and_resumes(spark):
    tmp = scratch()
    suite = suite_for(tmp, spark)
    ctx = RunContext(root=tmp + "/work")
    out = {r["case_name"]: r for r in run_suite(spark, suite, ctx=ctx).collect()}
    assert set(out) == {"same", "diff", "broken"}
    assert out["same"]["status"] == "Passed" and out["diff"]["status"] == "Failed"
    assert out["broken"]["status"] == "Execution Error" and out["broken"]["reason"]
    history = read_history(spark, ctx).where(F.col("run_id") == ctx.run_id)
    assert history.count() == 3
    again = RunContext(root=ctx.root)
    resumed = {r["case_name"]: r for r in run_suite(spark, json.dumps(suite), run_id=ctx.run_id, ctx=again).collect()}
    assert resumed["diff"]["reason"] == "recorded earlier in this run"
    assert read_history(spark, ctx).where(F.col("run_id") == ctx.run_id).count() == 3


def test_suite_validation_and_selection():
    with pytest.raises(ValueError):
        load_suite({"cases": [{"name": "a", "check_type": "nope", "source": {}, "target": {}}]})
    data = load_suite("cases:\n  - {name: a, check_type: count, source: {path: x}, target: {path: y}}\n")
    assert [c["name"] for c in select_cases(data, names=["a"])] == ["a"]


def test_stream_restart_does_not_double_count(spark):
    tmp = scratch()
    src = f"{tmp}/records"
    rows = [(1, "p1", "2025-01-01 00:00:00"), (2, "p1", "2025-01-03 00:00:00"), (3, "p2", "2025-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "record_id bigint, patient_id string, received_at string").withColumn("received_at", F.to_timestamp("received_at"))
    df.where("record_id < 3").write.mode("append").parquet(src)
    schema = df.schema
    out, cp = f"{tmp}/out", f"{tmp}/cp"
    monitors.run_partial_stream(monitors.read_stream(spark, src, schema), monitors.records_latest_stream, out, cp)
    # a late record arrives in a new file; the restarted stream takes only that file
    df.where("record_id = 3").write.mode("append").parquet(src)
    monitors.run_partial_stream(monitors.read_stream(spark, src, schema), monitors.records_latest_stream, out, cp)
    got = {r["patient_id"]: (r["record_id"], r["records"]) for r in monitors.records_latest(spark, out).collect()}
    assert got == {"p1": (2, 2), "p2": (3, 1)}
    # the stateful form over the same files gives the same answer
    out2, cp2 = f"{tmp}/out2", f"{tmp}/cp2"
    monitors.run_stream(monitors.records_latest_stream(monitors.read_stream(spark, src, schema)), out2, cp2)
    got2 = {r["patient_id"]: (r["record_id"], r["records"]) for r in monitors.latest_per_key(spark, out2, ["patient_id"], "patient_id string").collect()}
    assert got2 == got


@pytest.mark.parametrize("compact_every", [0, 1])
def test_upsert_latest_ingest_wins_across_runs(spark, compact_every):
    from parity.operators.mapping import DeclaredColumn, Mapping, Rule

    mp = Mapping(
        "M",
        [Rule(1, "id", "id", "direct"), Rule(2, "price", "price", "direct"), Rule(3, "cur", "cur", "direct", convert_case="U")],
        {"target": [DeclaredColumn("id", "string", primary_key=True), DeclaredColumn("price", "double"), DeclaredColumn("cur", "string")]},
        trim_strings=True,
    )
    tmp = scratch()
    landed = f"{tmp}/landed"
    schema = "id string, price string, cur string, _file_name string, _ingested_at timestamp"

    def land(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landed)

    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    land([(" a ", "1.0", "usd", "f1", t0), ("b", "N/A", "eur", "f1", t0), (" ", "3", "usd", "f1", t0)])
    args = (spark, landed, mp, f"{tmp}/table", f"{tmp}/quarantine", f"{tmp}/cp", None, compact_every)
    upsert_landed(*args)
    land([("a", "2.5", "usd", "f2", t0 + dt.timedelta(days=1)), ("b", "9", "eur", "f0", t0 - dt.timedelta(days=1))])
    table = {r["id"]: (r["price"], r["cur"]) for r in upsert_landed(*args).collect()}
    assert table == {"a": (2.5, "USD"), "b": (None, "EUR")}
    assert spark.read.parquet(f"{tmp}/quarantine").count() == 1


def test_landing_intake_merges_batches_exactly(spark):
    from parity.operators.mapping import DeclaredColumn, Mapping, Rule

    mp = Mapping(
        "M",
        [Rule(1, "id", "id", "direct"), Rule(2, "rooms", "rooms", "direct")],
        {"target": [DeclaredColumn("id", "string"), DeclaredColumn("rooms", "integer")]},
    )
    tmp = scratch()
    landed = f"{tmp}/landed"
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    schema = "id string, rooms string, _file_name string, _ingested_at timestamp"
    spark.createDataFrame([("a", "1", "f1", t0), (" ", "2", "f1", t0), ("b", "N/A", "f2", t0)], schema).write.mode("append").parquet(landed)
    args = (mp, f"{tmp}/out", f"{tmp}/quarantine", f"{tmp}/cp")
    monitors.run_landing_intake(monitors.read_stream(spark, landed, spark.read.parquet(landed).schema), *args)
    # a second file of f1 rows arrives; the restarted stream takes only the new file
    spark.createDataFrame([(None, "", "f1", t0 + dt.timedelta(hours=1))], schema).write.mode("append").parquet(landed)
    monitors.run_landing_intake(monitors.read_stream(spark, landed, spark.read.parquet(landed).schema), *args)
    got = {r["_file_name"]: (r["rows"], r["null_id_rows"], r["unparseable_rows"]) for r in monitors.landing_file_counts(spark, f"{tmp}/out").collect()}
    assert got == {"f1": (3, 2, 0), "f2": (1, 0, 1)}
    assert spark.read.parquet(f"{tmp}/quarantine").count() == 3


def test_suite_command_line(spark, capsys):
    from parity.plans.suite import main

    tmp = scratch()
    suite = suite_for(tmp, spark)
    import yaml

    path = f"{tmp}/suite.yaml"
    with open(path, "w") as f:
        yaml.safe_dump(suite, f)
    main(["--suite", path, "--check-type", "content"])
    lines = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    assert sorted(r["case_name"] for r in lines) == ["diff", "same"]
