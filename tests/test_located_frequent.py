"""Located differences against the full comparison, frequent values against counting everything."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parity.operators import frequent, located
from parity.operators.compare import KeyedDiff
from parity.plans import catalog, discovery


def sides(spark):
    """Invented rows: a key with a third of them, repeated and NULL keys, text that is no number."""
    rng = random.Random(9)
    rows = [(None if i % 97 == 0 else "hot" if i % 3 == 0 else f"k{i % 800}", i % 50, rng.choice([None, 0.0, 1.5, float("nan")]), str(i % 7)) for i in range(2400)]
    rows += rows[:20]
    changed = [(k, n, -0.0 if x == 0 else x, ("x" if i % 400 == 5 else v)) for i, (k, n, x, v) in enumerate(rows) if i % 500 != 3]
    changed += [("new", 1, None, None)]
    source = spark.createDataFrame(rows, "name string, n int, x double, v string").withColumn("v", F.expr("try_cast(v AS int)"))
    return source.repartition(5), spark.createDataFrame(changed, "NAME string, N long, X double, V string").repartition(3)


@pytest.mark.parametrize("keys", [["name", "n"], ["n"], ["name"]])
def test_located_differences_match_full_comparison(spark, keys):
    source, target = sides(spark)
    for s, t in ((source, target), (source, source), (source, target.limit(0)), (source.limit(0), target.limit(0)), (source.withColumn("more", F.lit(1)), target)):
        full, found = KeyedDiff(s, t, keys), located.locate_differences(s, t, keys)
        assert found.summary.collect() == full.summary().collect()
        assert found.summary.schema.names == full.summary().schema.names
        cells = [sorted(map(str, d.differing_cells().collect())) for d in (found.diff, full)]
        assert cells[0] == cells[1]


def test_equal_ranges_are_not_compared_again(spark):
    source = spark.range(50_000).selectExpr("id", "id * 2 AS x", "CAST(id AS STRING) AS name")
    target = source.withColumn("x", F.when(F.col("id") == 7, 0).otherwise(F.col("x")))
    found = located.locate_differences(source, target, ["id"])
    assert found.diff.source.count() < 10
    wrong = found.ranges.where("differing_parts > 0").collect()
    assert len(wrong) == 1 and wrong[0].from_key is None and sum(r.source_rows for r in found.ranges.collect()) == 50_000


def test_located_job_has_the_counters_of_the_content_check(spark, sf0001):
    assert discovery.located_differences_job(spark, sf0001).collect() == catalog.recon_content(spark, sf0001).collect()


def test_frequent_values_match_counting_everything(spark):
    rng = random.Random(2)
    common = [f"v:{i}" for i in range(300)]
    values = [rng.choice(common) if i % 2 else f"rare {i}" for i in range(60_000)]
    rows = [(v, None if i % 4 else i % 3, (0.0, -0.0, float("nan"), 2.5)[i % 4], "" if i % 5 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a string, b int, `c.d` double, e string").withColumn("empty", F.lit(None).cast("date")).repartition(6)
    for share in (0.001, 0.01, 0.5):
        expected = set()
        for at, name in enumerate(["a", "b", "c.d", "e"]):
            known = [str(abs(r[at]) if at == 2 else r[at]).replace("nan", "NaN") for r in rows if r[at] is not None]
            expected |= {(name, v, n, len(known)) for v, n in Counter(known).items() if n >= share * len(known)}
        found = frequent.frequent_values(df, share=share).collect()
        assert {tuple(r)[:4] for r in found} == expected and len(found) == len(expected)
        ordered = sorted((r.column_name, -r.frequency, r.value) for r in found)
        assert ordered == [(r.column_name, -r.frequency, r.value) for r in sorted(found, key=lambda r: (r.column_name, r.rank))]
    assert frequent.frequent_values(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        frequent.frequent_values(df, share=0.0001)


def test_frequent_values_job_on_listings(spark, sf0001):
    listings = catalog.table(spark, sf0001, "listings")
    found = {(r.value, r.frequency) for r in discovery.frequent_values_job(spark, sf0001).where("column_name = 'property_type'").collect()}
    known = listings.where("property_type IS NOT NULL")
    least = known.count() * 0.01
    assert found == {(r[0], r[1]) for r in known.groupBy("property_type").count().collect() if r[1] >= least}
