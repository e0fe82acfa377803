"""Discovery and linkage operators against plain-Python versions, on invented rows."""

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from parity.operators import as_of, causes, change_points, dependencies, distant, drift, linkage, patterns, quality, references
from parity.operators.compare import KeyedDiff
from parity.plans import catalog, discovery


def test_lookup_as_of_matches_brute_force(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    versions = [(rng.choice("aab") if i % 9 else None, start + dt.timedelta(hours=rng.randint(0, 200)), i % 3, rng.choice([None, "x", "y"])) for i in range(60)]
    versions += versions[:5]
    records = [(i, rng.choice("aaabc") if i % 10 else None, start + dt.timedelta(hours=rng.randint(-20, 260)) if i % 11 else None) for i in range(120)]
    v = spark.createDataFrame(versions, "id string, since timestamp, batch int, name string").repartition(3)
    r = spark.createDataFrame(records, "n int, id string, at timestamp").repartition(3)
    expected = set()
    for n, key, at in records:
        current = [x for x in versions if key is not None and at is not None and x[0] == key and x[1] <= at]
        best = min(current, key=lambda x: (-x[1].timestamp(), -x[2], x[3] is not None, x[3] or ""), default=(None,) * 4)
        expected.add((n, key, at, best[1], best[2], best[3]))
    for grain in ("DAY", "MONTH"):
        found = as_of.lookup_as_of(r, v, ("id", "id"), "at", "since", ["since", "batch", "name"], [-F.col("batch"), F.col("name")], grain).collect()
        assert len(found) == len(records) and {tuple(x) for x in found} == expected
    assert as_of.lookup_as_of(r, v.limit(0), ("id", "id"), "at", "since", ["name"]).where("name IS NULL").count() == len(records)


def test_references_match_brute_force(spark):
    tables = {
        "town": spark.createDataFrame([(i, f"t{i}", None) for i in range(200)], "id long, name string, note string"),
        "person": spark.createDataFrame([(i, i % 199 + (5000 if i == 7 else 0), f"t{i % 50}", i % 7) for i in range(400)], "id int, town int, town_name string, small smallint"),
        "empty": spark.createDataFrame([], "id int"),
    }
    columns = {(t, c): [r[0] for r in df.select(c).collect() if r[0] is not None] for t, df in tables.items() for c in df.columns}
    expected = set()
    for (t, c), values in columns.items():
        choices = []
        for (pt, pc), parent in columns.items():
            if (pt, pc) != (t, c) and parent and len(set(parent)) == len(parent) and values:
                missing = set(values) - set(parent)
                if 100 * len(missing) <= len(set(values)):
                    choices.append((len(parent), pt, pc, len(missing), sum(v in missing for v in values)))
        if choices:
            n, pt, pc, missing, orphans = min(choices)
            expected.add((t, c, pt, pc, len(set(values)), missing, orphans, n))
    found = references.discover_references(tables).collect()
    assert ("person", "town", "town", "id", 200, 1, 1, 200) in expected and {tuple(r) for r in found} == expected
    orphans = references.orphan_rows(tables, found).collect()
    assert len(orphans) == sum(r.orphan_rows for r in found) and any(r.value == "5007" for r in orphans)


def test_dependencies_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        a, b = rng.choice("abcd"), rng.choice([None, "", "p"])
        rows.append((a, b, "k" if i % 300 else "z", f"{a}-{b}" if i % 200 else "odd", rng.choice("uvwx"), a.upper() if i % 50 else None))
    names = list("ABCDEF")

    def violations(x, a, data):
        groups = defaultdict(Counter)
        for r in data:
            groups[tuple(r[i] for i in x)][r[a]] += 1
        return sum(sum(g.values()) - max(g.values()) for g in groups.values())

    for data in (rows, rows * 2):
        expected = set()
        for a in range(6):
            minimal = []
            for size in range(6):
                for x in itertools.combinations([i for i in range(6) if i != a], size):
                    if not any(set(m) <= set(x) for m in minimal) and 100 * violations(x, a, data) <= len(data):
                        minimal.append(x)
                        expected.add((tuple(names[i] for i in x), names[a], violations(x, a, data)))
        df = spark.createDataFrame(data, ", ".join(f"{n} string" for n in names)).repartition(3)
        assert ((), "C") in {e[:2] for e in expected}
        assert {(tuple(r[0]), r[1], r[2]) for r in dependencies.discover_dependencies(df, names).collect()} == expected


def test_patterns_match_exactly_their_values(spark):
    texts = ["2024-01-03", "2024-1-13", "N/A", "", "Ünal ß", "中文 x", "a\nb", "it's [x]{2}\\", "\U0001d400b", "1,5 ", None, "N/A", "x" * 3000]
    df = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)], "a string, `b.c` string")
    found = patterns.value_patterns(df)
    rows = found.collect()
    own = [r for r in rows if r.column_name == "a"]
    assert sum(r.value_count for r in own) == len(texts) - 1
    for t in filter(lambda t: t is not None, texts):
        hits = [r.shape for r in own if regex.search(r.pattern, t)]
        assert hits == [regex.sub(r"[\p{L}0-9]+", "x", t)], t
    dates = next(r.pattern for r in own if r.shape == "x-x-x")
    assert not any(re.search(dates.replace("\\z", "\\Z"), t) for t in ("2024-01-03\n", "20245-01-03", "2024-0a-03", " 2024-01-03"))
    assert patterns.failing_values(df, found).count() == 0
    rules = [quality.parse_rule(i, *r) for i, r in enumerate(patterns.pattern_rules(found, "t").collect())]
    assert [r.passed for r in quality.evaluate_table(df, rules).collect()] == [True, True]
    assert patterns.failing_values(spark.createDataFrame([("20240103", "1")], df.schema), found).count() == 1


def test_drift_is_close_to_the_exact_distance(spark):
    rng = np.random.default_rng(5)
    months = {
        1: rng.normal(0, 1, 20_000),
        2: rng.normal(0.3, 1, 9_000),
        4: np.round(rng.normal(0.3, 1, 500)),
        5: np.array([1.0, 2.0, 2.0, math.nan]),
        6: np.array([math.nan, math.inf, 1.0]),
        7: np.array([50.0]),
    }
    rows = [(m, float(v), None if m == 5 else 1) for m, values in months.items() for v in values]
    df = spark.createDataFrame([*rows, (3, None, 1)], "m int, x double, one int").repartition(4)
    sketches = drift.period_sketches(df, ["x", "one"], F.col("m"))
    for data, times in ((sketches, 1), (drift.period_sketches(df.union(df), ["x", "one"], F.col("m")), 2)):
        found = {(r.column_name, r.period): r for r in drift.drift(data).collect()}
        assert [r.period for k, r in sorted(found.items()) if k[0] == "x"] == [2, 4, 5, 6, 7]
        for before, month in itertools.pairwise(months):
            a, b = np.sort(months[before]), np.sort(months[month])  # NaN sorts last
            at = np.concatenate([a, b])
            exact = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            r = found["x", month]
            assert abs(r.distance - exact) <= 0.01 and (r.previous_period, r.value_count, r.previous_count) == (before, times * len(b), times * len(a))
        assert found["one", 6].distance == 0 and found["one", 6].previous_period == 4


def brute_force_segments(days):
    """Segments of [(day, [levels])] at the least cost, by trying every division."""
    values = [v for _, own in days for v in own]
    n, mean = len(values), sum(values) / len(values)
    penalty = 3 * sum((v - mean) ** 2 for v in values) / n * math.log(n)

    def cost(starts):
        total = penalty * (len(starts) - 1)
        for a, b in itertools.pairwise([*starts, len(days)]):
            own = [v for _, d in days[a:b] for v in d]
            total += sum((v - sum(own) / len(own)) ** 2 for v in own)
        return total

    choices = [(0, *c) for k in range(len(days)) for c in itertools.combinations(range(1, len(days)), k)]
    costs = {c: cost(c) for c in choices}
    least = min(costs.values())
    return min((c for c in choices if costs[c] <= least * (1 + 1e-9) + 1e-12), key=lambda c: (len(c), c))


def test_change_points_match_brute_force(spark):
    rng = random.Random(6)
    series = {"steady": [[5.0]] * 9, "shift": [[rng.gauss(3 * (d > 4), 0.2) for _ in range(4)] for d in range(10)], "one": [[2.0]]}
    series |= {f"r{i}": [[float(rng.random() < (0.1 if d < 5 else 0.9)) for _ in range(rng.randint(1, 6))] for d in range(9)] for i in range(12)}
    rows = [(name, dt.date(2024, 1, 1) + dt.timedelta(days=3 * d), v, v) for name, days in series.items() for d, own in enumerate(days) for v in own]
    df = spark.createDataFrame(rows, "name string, day date, value double, level double").repartition(4)
    found = defaultdict(list)
    for r in change_points.change_points(df, ["name"]).orderBy("segment").collect():
        found[r.name].append(r)
    for name, days in series.items():
        starts = brute_force_segments(list(enumerate(days)))
        assert [(r.first_day - dt.date(2024, 1, 1)).days // 3 for r in found[name]] == list(starts), name
        assert sum(r.runs for r in found[name]) == sum(map(len, days)) and [r.segment for r in found[name]] == list(range(1, len(starts) + 1))
    assert len(found["shift"]) == 2 and len(found["steady"]) == 1 and found["one"][0].mean_value == 2


def test_causes_of_differing_cells(spark):
    source = [(1, "Ann", 1.0, 5), (2, "Bo b", 2.0, 6), (3, "Cy", 3.0, 7), (4, None, 4.0, 8), (5, "Eve", float("nan"), 9), (6, "same", 1.0, 1)]
    target = [(1, "ANN", 1.125, 4), (2, "bob\t", 3.0, None), (3, "C y", 4.0, 7), (4, "D", 4.0, 8), (5, "Eva", 5.0, 9), (6, "same", 1.0, 1)]
    schema = "id int, name string, x double, n int"
    diff = KeyedDiff(spark.createDataFrame(source, schema), spark.createDataFrame(target, schema), ["id"])
    found = {(r.column_name, r.cause, None if r.offset is None else str(r.offset), r.cells, r.example_id) for r in causes.difference_causes(diff, "id").collect()}
    assert found == {
        ("name", "case", None, 1, 1), ("name", "case and white space", None, 1, 2), ("name", "white space", None, 1, 3),
        ("name", "unexpected", None, 1, 4), ("name", "other", None, 1, 5), ("x", "offset", "0.13", 1, 1), ("x", "offset", "1.00", 2, 2),
        ("x", "other", None, 1, 5), ("n", "offset", "-1.00", 1, 1), ("n", "missing", None, 1, 2),
    }


def test_differing_rows_of_distant_copies(spark):
    rng = random.Random(7)
    values = [None, "", "a", "b"], [None, 0.0, -0.0, float("nan"), 1.5]
    rows = [(rng.choice(values[0]), rng.choice(values[1]), i % 900) for i in range(3000)]
    target = [r for i, r in enumerate(rows) if i % 4] + [("new", 2.0, 1)] * 3 + [(None, "a" and None, 5)]
    schema = "s string, x double, n int"

    def normal(r):
        return r[0], "nan" if r[1] is not None and math.isnan(r[1]) else r[1], r[2]

    a, b = Counter(map(normal, rows)), Counter(map(normal, target))
    expected = {(k, a[k], b[k]) for k in a | b if a[k] != b[k]}
    s, t = spark.createDataFrame(rows, schema).repartition(3), spark.createDataFrame(target, schema)
    found, report = distant.differing_rows(s, t)
    assert {(normal(r), r.source_count, r.target_count) for r in found.collect()} == expected
    rounds = report.collect()
    assert rounds[0].too_small == 1 and rounds[-1].too_small == 0  # some 700 differences need more than one table
    swapped, _ = distant.differing_rows(t, s)
    assert {(normal(r), r.target_count, r.source_count) for r in swapped.collect()} == expected
    same, report = distant.differing_rows(s, s)
    assert same.count() == 0 and report.count() == 1


def test_distant_copies_are_compared_where_they_are(spark, capsys):
    """Equal rows are neither shuffled nor sorted, and cells are added up once per core."""
    source = spark.range(4000).selectExpr("id % 1500 AS a", "if(id % 2 = 0, 'x', NULL) AS b").repartition(40)
    target = source.where("a <> 7").union(spark.createDataFrame([(8, "x")] * 3 + [(-1, None)], "a long, b string"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        found, _ = distant.differing_rows(source, target)
        found.explain()
        rows = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.set(setting, before)
    assert rows == {(7, None, 3, 0), (8, "x", 3, 6), (-1, None, 0, 1)}
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    many = spark.range(0, 1000, 1, 200).withColumnRenamed("id", "number")
    few = distant.summarise(many, 0, None)
    few.explain()
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in capsys.readouterr().out


def test_linked_records_are_found(spark):
    """People under changed keys; names and faults are made up."""
    rng = random.Random(8)
    first, last = ["Ana", "Bert", "Cleo", "Dirk", "Elsa", "Finn"], [f"{a}{b}son" for a in "BDGKLMPR" for b in ("ar", "en", "ol", "ur")]
    people = [(i, rng.choice(first), rng.choice(last), dt.date(1950, 1, 1) + dt.timedelta(days=rng.randint(0, 20_000)), rng.choice(["Rome", "Oslo"]), f"{i} Road") for i in range(900)]
    moved = []
    for i, f, l, born, city, road in people[:600]:
        if i % 2:
            f = f[0]
        else:
            l = l[:-1]
        moved.append((10_000 + i, f, l, born + dt.timedelta(days=i % 3 == 0), city, None if i % 5 == 0 else road))
    moved += [(20_000 + i, rng.choice(first), rng.choice(last), dt.date(1950, 1, 1) + dt.timedelta(days=rng.randint(0, 20_000)), "Rome", None) for i in range(300)]
    schema = "id int, first string, last string, born date, city string, road string"
    s, t = spark.createDataFrame([*people, people[0], (None, "Ana", None, None, None, None)], schema), spark.createDataFrame(moved, schema)
    blocks = [f"transform(array(born, date_add(born, 1)), d -> {c} || d)" for c in ("first", "last")]
    found = linkage.link_records(s, t, "id", ["first", "last", "born", "city", "road"], blocks).collect()
    right = sum(r.target_id == 10_000 + r.source_id for r in found)
    assert right >= 0.98 * len(found) and right >= 0.98 * 600
    assert len({r.source_id for r in found}) == len({r.target_id for r in found}) == len(found)
    assert linkage.link_records(s, t.limit(0), "id", ["first", "last", "born"], blocks).count() == 0


def test_named_checks_keep_their_laws(spark, sf001):
    found = discovery.difference_causes_job(spark, sf001)
    assert found.agg(F.sum("cells")).first()[0] >= catalog.patient_mapping_job(spark, sf001).first().rows_mismatched > 0
    moved = discovery.intake_drift_job(spark, sf001)
    assert moved.columns == ["column_name", "month", "previous_month", "value_count", "previous_count", "distance"] and moved.count() > 0
    segments = discovery.history_change_points(spark, sf001)
    runs = catalog.table(spark, sf001, "run_history").distinct().count()
    assert segments.where("measure = 'failed'").agg(F.sum("runs")).first()[0] == runs


@pytest.mark.parametrize("name", ["dependency_discovery_job", "reference_discovery_job", "pattern_rules_job", "map_lookup_as_of", "history_change_points", "intake_drift_job", "difference_causes_job"])
def test_named_checks_accept_odd_rows(spark, data_root, name):
    import os

    folder = f"{data_root}/odd"
    if not os.path.exists(folder):
        pytest.skip("no odd tables")
    assert getattr(discovery, name)(spark, folder).collect() is not None
