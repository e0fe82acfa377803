"""Property tests: the keyed diff against a brute-force reconciliation of random small tables."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from parity.operators.compare import KeyedDiff

KEYS = st.sampled_from([None, "a", "b", "c", "d"])
NUMS = st.sampled_from([None, 0.0, -0.0, 1.0, 2.5, float("nan")])
TEXT = st.sampled_from([None, "", " ", "x", "x ", "X"])
ROWS = st.lists(st.tuples(KEYS, NUMS, TEXT), max_size=8)


def _num_key(v):
    # NULL first, then numbers, NaN largest; -0.0 sorts with 0.0
    if v is None:
        return (0, 0.0)
    if math.isnan(v):
        return (2, 0.0)
    return (1, v + 0.0)


def _text_key(v):
    return (0, "") if v is None else (1, v)


def _same(x, y):
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) and math.isnan(x):
        return isinstance(y, float) and math.isnan(y)
    return x == y


def brute(src, tgt):
    def reduce_side(rows):
        groups = {}
        for r in rows:
            groups.setdefault(r[0], []).append(r)
        return {k: (len(v), min(v, key=lambda r: (_num_key(r[1]), _text_key(r[2])))) for k, v in groups.items()}

    s, t = reduce_side(src), reduce_side(tgt)
    out = {"source_rows": len(src), "target_rows": len(tgt), "source_distinct_keys": len(s), "target_distinct_keys": len(t)}
    matched = mismatched = 0
    for k in s.keys() & t.keys():
        a, b = s[k][1], t[k][1]
        if _same(a[1], b[1]) and _same(a[2], b[2]):
            matched += 1
        else:
            mismatched += 1
    out.update(rows_matched=matched, rows_mismatched=mismatched, rows_source_only=len(s.keys() - t.keys()), rows_target_only=len(t.keys() - s.keys()))
    return out


@settings(max_examples=25, deadline=None)
@given(ROWS, ROWS)
def test_keyed_diff_matches_brute_force(spark, src, tgt):
    schema = "k string, a double, b string"
    s, t = spark.createDataFrame(src, schema), spark.createDataFrame(tgt, schema)
    want = brute(src, tgt)
    got = KeyedDiff(s, t, ["k"]).summary().collect()[0].asDict()
    assert {k: got[k] for k in want} == want
    again = KeyedDiff(s.repartition(3), t.repartition(2), ["k"]).summary().collect()[0].asDict()
    assert again == got
