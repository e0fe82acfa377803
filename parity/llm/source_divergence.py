"""How the sources of each language differ in their words.

Sources often hold the same texts. Identical texts of a language are therefore grouped with
the number of copies that each source has, cut into terms once, and counted that often.
Two sources are compared over all terms of their language, but only terms that a source has are
touched; for the rest its share is the same constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.storage import stored
from parity.llm.words import cut_words, text_chunks

#: A term counts from so many documents of its language on.
LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
#: Bytes of text whose terms are counted together.
COUNT_BYTES = 4 << 20
#: Counts of terms that are compared in one task.
BUCKET_ROWS = 250_000


def _sums(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, and the exact sum of each of ``values`` over them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return [keys[starts], *[np.add.reduceat(v[order], starts) if len(starts) else v[:0] for v in values]]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of texts (lang, text, copies: how many each source has)."""
    for batch in batches:
        for lo, hi, raw, offsets in text_chunks(batch.column(1), COUNT_BYTES):
            words = cut_words(raw, offsets, "letters")
            coded = words.texts().dictionary_encode()
            terms = len(coded.dictionary)
            if not terms:
                continue
            pair, n = np.unique(words.row * terms + coded.indices.to_numpy(), return_counts=True)
            text, term = pair // terms, pair % terms
            copies = batch.column(2).slice(lo, hi - lo)
            held, each = copies.flatten(), pa.compute.list_value_length(copies).to_numpy()
            langs = batch.column(0).slice(lo, hi - lo).take(pa.array(np.repeat(np.arange(hi - lo), each))).dictionary_encode()
            sources = held.field("source").dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            # One line for each term of a text and each source that has the text.
            lines = each[text]
            entry = np.repeat((np.cumsum(each) - each)[text] - (np.cumsum(lines) - lines), lines) + np.arange(lines.sum())
            times = held.field("n").to_numpy()[entry]
            key, count, docs = _sums(group[entry] * terms + np.repeat(term, lines), np.repeat(n, lines) * times, times)
            lang, source = np.divmod(key // terms, len(sources.dictionary))
            own = langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source))
            yield pa.record_batch([*own, coded.dictionary.take(pa.array(key % terms)), pa.array(count), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, source, term, n, docs) over whole texts, and each (lang, source) that occurs."""
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    same = ["lang", "key_a", "key_b"]
    rows = rows.select("*", *[F.xxhash64(F.lit(i), "text").alias(k) for i, k in enumerate(same[1:])])
    # The copies of a text: one entry for each source that has it.
    copies = stored(rows.groupBy(*same, "source").agg(F.count("*").alias("n")), "source-copies")
    held = copies.groupBy(*same).agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = rows.groupBy(*same).agg(F.min("text").alias("text")).join(held, same).select("lang", "text", "copies")
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return stored(counted, "source-terms"), copies.select("lang", "source").distinct()


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), exactly."""
    return F.expr(f"1 + (CAST({n} + 1 AS DECIMAL(20,0)) * {SCALE}) div CAST({total} + {terms} AS DECIMAL(20,0))")


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_sources(sources: dict[str, tuple[list[str], np.ndarray]]):
    """Sums over some terms of a language (source, term, p) for each pair of its ``sources``.

    ``sources`` holds for each language the names in order and p of a term that is absent.
    """

    def run(rows: pa.Table) -> pa.Table:
        lang = rows.column("lang")[0].as_py()
        names, absent = sources[lang]
        source = pa.compute.index_in(rows.column("source").combine_chunks(), pa.array(names)).to_numpy()
        order = np.argsort(source, kind="stable")
        source, p = source[order], rows.column("p").to_numpy()[order]
        term = rows.column("term").combine_chunks().dictionary_encode().indices.to_numpy()[order]
        first = np.searchsorted(source, np.arange(len(names) + 1))
        out = []
        for b in range(len(names)):
            q = np.full(term.max() + 1, absent[b])
            q[term[first[b] : first[b + 1]]] = p[first[b] : first[b + 1]]
            # All terms as if absent from the other source, then what its own terms change.
            value, times = np.unique(q, return_counts=True)
            total = sum(n * _excess(absent, v) for v, n in zip(value, times, strict=True))
            change = np.concatenate([[0], np.cumsum(_excess(p, q[term]) - _excess(absent[source], q[term]))])
            out.append(total + change[first[1:]] - change[first[:-1]])
        a, b = (x.ravel() for x in np.meshgrid(np.arange(len(names)), np.arange(len(names)), indexing="ij"))
        other, listed = a != b, pa.array(names)
        values = np.column_stack(out).ravel()[other]
        return pa.table({"lang": pa.repeat(lang, len(values)), "source": listed.take(pa.array(a[other])), "item": listed.take(pa.array(b[other])), "value": values})

    return run


def compare_sources(docs: DataFrame, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart within its language.

    Terms are runs of letters (all of Unicode beyond ASCII counts), lower-cased in A-Z, that at least
    three documents of a language have. A source gives each term a share p of its terms in
    billionths, smoothed by one. Part ``pair`` lists the other sources by the sum of
    (p - q)**2 / q over all terms, q being the other's share. Part ``term`` lists the ``top`` terms that
    the source uses more than its language does, by the same measure. Highest values come
    first, ties by item.

    NULL lang, source and text count as ''. Repeated rows count each time. A source without terms is
    compared all the same; a language without terms has values of 0, and a source that is alone
    in its language no pairs. An empty table gives an empty result. The names of all sources are
    shared with every task: a result with one row for each pair of them is far larger.
    """
    counts, occurring = term_counts(docs)
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")
    known = stored(counts.drop("docs").join(kept, ["lang", "term"]), "source-terms")
    sizes = known.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count("*").alias("entries"))
    terms = known.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_size"))
    groups = occurring.join(sizes, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    groups = stored(groups, "source-groups")

    shares = known.join(groups, ["lang", "source"]).select("lang", "source", "term", _share("n", "size", "terms").alias("p"), _share("lang_n", "lang_size", "terms").alias("q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    marked = marked.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)

    listed: dict[str, tuple[list[str], list[int]]] = {}
    entries: dict[str, int] = {}
    for g in groups.where("terms > 0").orderBy("lang", "source").toLocalIterator():
        names, absent = listed.setdefault(g["lang"], ([], []))
        names.append(g["source"])
        absent.append(1 + SCALE // (g["size"] + g["terms"]))
        entries[g["lang"]] = entries.get(g["lang"], 0) + g["entries"]
    buckets = 1 + max(entries.values(), default=0) // BUCKET_ROWS
    dealt = shares.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"))
    compare = _compare_sources({lang: (names, np.array(absent, dtype=np.int64)) for lang, (names, absent) in listed.items()})
    pairs = dealt.applyInArrow(compare, "lang string, source string, item string, value long")
    empty = groups.where("terms = 0").select("lang", "source")
    nothing = empty.join(empty.select("lang", F.col("source").alias("item")), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.unionByName(nothing).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return pairs.unionByName(marked)
