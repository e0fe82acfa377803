"""Exact quantiles, flaky cases and next-run lookups against brute force, with a dominant key."""

import datetime as dt
import math
import random

from parity.operators import history, profile, shape


def brute_quantile(values, p):
    v = sorted(values)
    rank = max(1, math.ceil(p * len(v)))
    return v[rank - 1]


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    a = [rnd.choice([1.0, 1.0, 1.0, 2.0, 5.0]) for _ in range(300)] + [float(i) for i in range(200)]
    b = [rnd.gauss(0, 1) for _ in range(500)]
    df = spark.createDataFrame(list(zip(a, b)) + [(None, None)], "a double, b double")
    got = {(r["ci"], r["p"]): r["value"] for r in profile.exact_quantiles(df, ["a", "b"], ranges=7).collect()}
    for ci, vals in enumerate((a, b)):
        for p in (0.25, 0.5, 0.75):
            assert got[(ci, p)] == brute_quantile(vals, p)


def test_profile_counts(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "y"), (3, None)], "n int, s string")
    rows = {r["column_name"]: r for r in profile.profile_columns(df).collect()}
    assert (rows["n"]["null_count"], rows["n"]["distinct_count"], rows["n"]["min_value"], rows["n"]["max_value"]) == (1, 2, "1", "3")
    assert rows["n"]["median"] == 1.0 and rows["s"]["q1"] is None and rows["s"]["distinct_count"] == 2


def history_rows(n_hot=400):
    rnd = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n_hot):
        rows.append((i, "hot_case", rnd.choice(["Passed", "Passed", "Failed", "Execution Error"]), "0:00:10", start + dt.timedelta(hours=i)))
    for i in range(30):
        rows.append((1000 + i, f"case_{i % 3}", "Passed" if i % 4 else "Failed", "0:01:00", start + dt.timedelta(days=i)))
    return rows


def brute_flips(rows):
    by = {}
    for run_id, case, result, _, ts in sorted(rows, key=lambda r: (r[4], r[0])):
        by.setdefault(case, []).append(result)
    return {c: (len(v), sum(1 for x, y in zip(v, v[1:]) if x != y), v[-1]) for c, v in by.items()}


def test_flaky_cases_match_brute_force_across_ranges(spark):
    rows = history_rows()
    df = spark.createDataFrame(rows, "run_id bigint, case_name string, test_result string, runtime string, protocol_start timestamp")
    got = {r["case_name"]: (r["runs"], r["flips"], r["last_result"]) for r in history.history_flaky_cases(df, ranges=9).collect()}
    want = {c: v for c, v in brute_flips(rows).items() if v[1] > 0}
    assert got == want


def test_with_next_matches_brute_force(spark):
    rows = history_rows(150)
    df = spark.createDataFrame(rows, "run_id bigint, case_name string, test_result string, runtime string, protocol_start timestamp")
    got = {r["run_id"]: r["next_test_result"] for r in history.with_next(df, "case_name", ["protocol_start", "run_id"], "test_result", ranges=5).collect()}
    by = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        by.setdefault(r[1], []).append(r)
    want = {}
    for seq in by.values():
        for x, y in zip(seq, seq[1:] + [None]):
            want[x[0]] = y[2] if y else None
    assert got == want


def test_duration_buckets_boundaries(spark):
    rows = [(1, "a", "Passed", t, None) for t in ("0:00:45", "0:02:00", "0:05:00", "0:00:44.9", "", None, "junk")]
    df = spark.createDataFrame(rows, "run_id bigint, case_name string, test_result string, runtime string, check_type string")
    got = {r["bucket"]: r["cases"] for r in history.history_duration_buckets(df).collect()}
    assert got == {"0-45": 1, "45-120": 1, "120-300": 1, "300+": 1}


def test_key_discovery_matches_brute_force(spark):
    rows = [("a", 1, "x", None), ("a", 2, "x", 1.0), ("b", 1, "y", 1.0), ("b", 2, "y", None)]
    df = spark.createDataFrame(rows, "c1 string, c2 int, c3 string, c4 double")
    got = {tuple(r["key_columns"]) for r in shape.key_discovery(df).collect()}
    names = df.columns
    brute = set()
    for i in range(4):
        if len({r[i] for r in rows}) == len(rows):
            brute.add((names[i],))
    for i in range(4):
        for j in range(i + 1, 4):
            if (names[i],) in brute or (names[j],) in brute:
                continue
            if len({(r[i], r[j]) for r in rows}) == len(rows):
                brute.add((names[i], names[j]))
    assert got == brute
