"""Laws that tie the named checks together, on the sf0.01 tables."""

from pyspark.sql import functions as F

from parity.plans import catalog


def test_region_counts_sum_to_load_counters(spark, sf001):
    by_region = catalog.recon_content_by_region(spark, sf001).agg(
        *[F.sum(c).alias(c) for c in ("rows_matched", "rows_mismatched", "rows_source_only", "rows_target_only")]
    ).collect()[0]
    job = catalog.listing_load_mapping_job(spark, sf001).collect()[0]
    for c in ("rows_matched", "rows_mismatched", "rows_source_only", "rows_target_only"):
        assert by_region[c] == job[c]


def test_cell_table_keys_equal_mismatched_rows(spark, sf001):
    cells = catalog.recon_cell_diff_table(spark, sf001)
    keys = cells.select("CountryCode", "IndicatorCode").distinct().count()
    assert keys == catalog.content_check_job(spark, sf001).collect()[0]["rows_mismatched"]


def test_duplicate_keys_sum_to_duplicate_rows(spark, sf001):
    surplus = catalog.fp_duplicate_keys(spark, sf001).agg(F.sum(F.col("occurrences") - 1)).collect()[0][0]
    source = [r for r in catalog.duplicate_check_job(spark, sf001).collect() if r["side"] == "source"][0]
    assert surplus == source["duplicate_rows"]


def test_latest_batch_has_no_target_duplicates(spark, sf001):
    r = catalog.latest_batch_reconcile(spark, sf001).collect()[0]
    assert r["target_duplicate_rows"] == 0
    assert r["rows_matched"] + r["rows_mismatched"] + r["rows_source_only"] == r["source_distinct_keys"]


def test_column_overlap_matches_content_shared(spark, sf001):
    overlap = catalog.recon_column_overlap(spark, sf001)
    shared = overlap.where(F.col("status").isin("key", "compared")).count()
    assert shared == 25


def test_correlations_in_range(spark, sf001):
    rows = catalog.profile_correlations(spark, sf001).collect()
    assert len(rows) == 28 and all(r["correlation"] is None or -1 <= r["correlation"] <= 1 for r in rows)


def test_round_trip_is_exact(spark, sf001):
    for r in catalog.format_round_trip(spark, sf001).collect():
        assert r["rows_read"] == r["rows_written"] and r["rows_differing"] == 0, r["format"]


def test_approximate_profile_close_to_exact(spark, sf001):
    exact = {r["column_name"]: r for r in catalog.profile_job(spark, sf001).collect()}
    approx = {r["column_name"]: r for r in catalog.profile_columns_approx(spark, sf001).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert (a["row_count"], a["null_count"], a["min_value"], a["max_value"]) == (e["row_count"], e["null_count"], e["min_value"], e["max_value"])
        assert abs(a["distinct_count"] - e["distinct_count"]) <= max(2, 0.05 * e["distinct_count"])


def test_key_overlap_close_to_exact(spark, sf001):
    r = catalog.recon_key_overlap_approx(spark, sf001).collect()[0]
    landed = catalog.table(spark, sf001, "listings_landed").select(F.trim("id").alias("k")).where(F.col("k") != "").distinct().count()
    listings = catalog.table(spark, sf001, "listings").select("id").where(F.col("id").isNotNull()).distinct().count()
    assert abs(r["source_keys"] - landed) <= 0.02 * landed and abs(r["target_keys"] - listings) <= 0.02 * listings


def test_suite_reports_every_case(spark, sf001):
    out = {r["case_name"]: r for r in catalog.suite_run_job(spark, sf001).collect()}
    assert len(out) == 8 and out["broken_case"]["status"] == "Execution Error"
    assert out["content_check_job"]["check_type"] == "content"
    assert all(r["status"] in ("Passed", "Failed") for n, r in out.items() if n != "broken_case")


def test_runtime_quantiles_within_rank_tolerance(spark, sf001):
    import math

    from parity.functions.runtime import runtime_seconds

    hist = catalog.table(spark, sf001, "run_history").dropDuplicates()
    parsed = hist.select("case_name", runtime_seconds(F.col("runtime")).alias("s")).where(F.col("s").isNotNull())
    values = {}
    for r in parsed.collect():
        values.setdefault(r["case_name"], []).append(r["s"])
    for r in catalog.history_case_runtime_quantiles(spark, sf001).collect():
        v = sorted(values[r["case_name"]])
        assert r["runs"] == len(v)
        slack = max(1, math.ceil(0.01 * len(v)))
        for p, got in ((0.5, r["p50_seconds"]), (0.95, r["p95_seconds"])):
            exact_rank = max(1, math.ceil(p * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= slack


def test_flatten_row_count_per_record(spark, sf001):
    records = catalog.table(spark, sf001, "patient_records").select("record_id", "addresses", "telecom").collect()
    want = {}
    for r in records:
        addresses = r["addresses"] or []
        per_address = sum(max(1, len(a["line"] or [])) if a is not None else 1 for a in addresses) if addresses else 1
        want[r["record_id"]] = per_address * max(1, len(r["telecom"] or []))
    got = {r["record_id"]: r["n"] for r in catalog.flatten_nested(spark, sf001).groupBy("record_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
