"""Corpus-wide statistics and exact search against plain-Python versions, odd rows included."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parity.llm import collocations, exact_search, personal_data, queries, similar_vectors, source_divergence, url_policy
from parity.llm.storage import stored
from tests.llm.brute_force import low

SCHEMA = "doc_id long, text string, lang string, source string"


def compare_sources(rows, top):
    """{(lang, source, part, item, value, rank)} of (text, lang, source) rows."""
    counts, frequency, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low(text))
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        frequency[lang or ""].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = sorted((t for t, n in frequency[lang].items() if n >= 3), key=str.encode)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pair = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            term = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pair), ("term", sorted(term, key=lambda x: (-x[0], x[1].encode()))[:top])):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def collocated(rows, top, least):
    """{(lang, rank, phrase, a, l, r, n, score)} of (text, lang) rows."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inner = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]}
        scored = []
        for p in candidates:
            if p not in inner:
                score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented documents (text, lang, source) of few words, so that phrases repeat; copies and odd texts."""
    rng = random.Random(8)
    words = ["The", "the", "new", "york", "times", "é", "straße", "x1y", "a-b", "of"] + [f"w{i}" for i in range(12)]
    joins = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!"]
    out = []
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice(joins) for _ in range(rng.randint(1, 80)))
        out.append((text.replace("york", "york times") if i % 3 else text, ["en", "de", None][i % 3], [f"s{i % 4}", None][i % 7 == 0]))
    odd = [None, "", " .,\t", "a\0b", "one", "New York\rTimes"]
    return out + out[:30] * 3 + [(t, "en", "s1") for t in odd] + [("", "xx", "s1"), ("12 34", "xx", "s2"), ("alone", "yy", None)]


def table(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA).select("*", *[F.lit(1).alias(c) for c in ("n", "rank", "term", "words")]).repartition(3)


def test_sources_match_brute_force(spark, rows, monkeypatch):
    expected = compare_sources(rows, 5)
    assert {tuple(r) for r in source_divergence.compare_sources(table(spark, rows), 5).collect()} == expected
    monkeypatch.setattr(source_divergence, "BUCKET_ROWS", 20)  # terms of a language in several tasks
    monkeypatch.setattr(source_divergence, "COUNT_BYTES", 50)
    assert {tuple(r) for r in source_divergence.compare_sources(table(spark, rows), 5).collect()} == expected
    assert source_divergence.compare_sources(table(spark, rows[:0] or [(None, None, None)])).count() == 0
    assert source_divergence.compare_sources(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("least", [3, 30])
def test_collocations_match_brute_force(spark, rows, least):
    expected = collocated([r[:2] for r in rows], 40, least)
    assert expected and {tuple(r) for r in collocations.collocations(table(spark, rows), 40, least).collect()} == expected
    assert collocations.collocations(table(spark, rows).limit(0)).count() == 0


def test_index_lists_every_phrase():
    words = "b a b a b . a b b . a".split()
    import pyarrow as pa

    stretches = np.array([True, False, False, False, False, True, False, False, True])
    listed, before = collocations.build_index(pa.chunked_array([pa.array([w for w in words if w != "."])]), stretches)
    found, texts = Counter(), None
    for first, rest, count in collocations.phrases(before):
        own = [listed[i].as_py() for i in first]
        texts = own if texts is None else [f"{a} {texts[b]}" for a, b in zip(own, rest)]
        found.update(dict(zip(texts, count.tolist())))
    assert found == Counter(" ".join(s[i : i + n]) for s in (["b", "a", "b", "a", "b"], ["a", "b", "b"], ["a"]) for n in range(1, 5) for i in range(len(s) - n + 1))


def test_search_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(0, 0.3, (260, 6)))}
    vectors |= {i: vectors[40] for i in range(300, 380)}  # ties beyond k
    vectors |= {400: [0.0] * 6, 401: [1e6, -1e6, 0.5, 0.0, 0.0, 0.0]}
    odd = [(500, None), (520, [None] + [1.0] * 5), (540, [float("nan")] * 6), (560, [float("inf")] * 6), (None, [1.0] * 6), (580, [1.0, 2.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(4)
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in [i for i in vectors if i % 20 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    for block in (4096, 50):
        monkeypatch.setattr(exact_search, "BLOCK", block)
        assert {tuple(r) for r in exact_search.best_matches(table, table.where("vec_id % 20 = 0"), 7).collect()} == expected
    few = exact_search.best_matches(table.where("vec_id < 5"), table.where("vec_id = 0 OR vec_id = 580"), 7).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4] and {r.query_id for r in few} == {0}
    assert exact_search.best_matches(table.limit(0), table, 7).count() == 0


def test_queries_on_tables(spark, rows, tmp_path):
    """The registered forms: default limits, types and column order."""
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(60).selectExpr("id AS vec_id", "array(float(id), 1f) AS embedding").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.source_differences(spark, str(tmp_path))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"] and {tuple(r) for r in found.collect()} == compare_sources(rows, 200)
    found = queries.document_collocations(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == collocated([r[:2] for r in rows], 2000, 30)
    found = queries.nearest_embeddings(spark, str(tmp_path)).where("query_id = 20").orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(59, 39, -1)) and found[0].score == 59 * 64 * 20 * 64 + 4096


@pytest.mark.parametrize("dimensions", [2, 8, 12, 24, 100, 384])
def test_close_vectors_meet_at_any_length(dimensions):
    """Pairs at a cosine of exactly 0.9 share a cell nearly always."""
    rng = np.random.default_rng(dimensions)
    a, b = rng.normal(size=(2, 2000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    met = similar_vectors.cells(a, 0.9) == similar_vectors.cells(0.9 * a + np.sqrt(0.19) * b, 0.9)
    assert met.any(axis=1).mean() >= 0.99


def test_short_vectors_are_linked(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 8))
    near = base + rng.normal(size=base.shape) * 0.25
    vectors = np.concatenate([base, near])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in similar_vectors.similar_vectors(table).collect()}
    assert sum(found.values()) >= 0.99 * links.sum() and all(found[i] <= n for i, n in enumerate(links))


def test_texts_full_of_matches_take_seconds(spark):
    """Made-up addresses and tags that are never closed, far more than real pages hold."""
    addresses = " ".join(f"u{i}@ex.org" for i in range(60_000))
    docs = spark.createDataFrame([(1, addresses)], "doc_id long, text string")
    started = time.monotonic()
    spans = personal_data.find_personal_data(docs, {}).first().spans
    assert len(spans) == 60_000 and all(addresses[s.start : s.end].startswith("u") and addresses[s.end - 1] == "g" for s in spans[::997])
    page = spark.createDataFrame([("https://a.org/x", "<link rel=canonical " * 50_000 + "<link rel='canonical' href='/y'>")], "url string, html string")
    assert "https://a.org/y" in {r.alias for r in url_policy.page_links(page).collect()}
    assert time.monotonic() - started < 60


def test_mixed_order_reaches_the_token_files(spark, tmp_path):
    """Sources stay interleaved at their weights in the stored sequences."""
    pytest.importorskip("corpus_pipeline")
    import corpus_pipeline

    rows = [(i, f"word{i} and some more of it", "en", "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = stored(corpus_pipeline.mix_to_weights(spark, docs, ""), "mix-test")
    found = corpus_pipeline.write_tokens(spark, mixed, "", str(tmp_path / "files")).orderBy("start").collect()
    sources = ["abc"[r.doc_id % 3] for r in found]
    assert len(found) == mixed.count()
    for lo in range(0, len(found) - 120, 120):  # sources weigh 1, 2 and 3
        part = Counter(sources[lo : lo + 120])
        assert abs(part["a"] - 20) <= 3 and abs(part["b"] - 40) <= 3 and abs(part["c"] - 60) <= 3
