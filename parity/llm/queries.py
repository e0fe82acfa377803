"""The corpus operators applied to whole tables, with digests that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import (
    collocations,
    contamination,
    exact_search,
    language,
    near_duplicates,
    personal_data,
    quality,
    similar_vectors,
    source_divergence,
    source_mix,
    token_files,
    toxicity,
    url_policy,
)
from parity.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document is kept from training: a fixed share of ids."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that repeat benchmark items, the items, and the verdict."""
    found = contamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    items = F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256)
    return found.select("row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def token_file_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, and report where each lies, as read back."""
    path = scratch_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer)
    return token_files.read_documents(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    model = language.fit_languages(docs, ~_held_out(3, 1))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=4)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = source_mix.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "finish").orderBy("finish")


#: Which addresses may be crawled, by host and path; subdomains are included.
URL_RULES = [
    url_policy.Rule("allow", "org", "/"),
    url_policy.Rule("block", "example.org", "/es/"),
    url_policy.Rule("block", "example.org", "/en/1"),
    url_policy.Rule("allow", "com", "/fr/"),
    url_policy.Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules above and the links between aliases."""
    pages = _table(spark, folder, "pages")
    judged = url_policy.judge_urls(pages.select("page_id", "url"), url_policy.page_links(pages), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return similar_vectors.similar_vectors(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each whole text is good, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), ~_held_out(5, 0))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("row.doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each whole text is toxic, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), ~_held_out(5, 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("row.doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each whole text has personal data, by kind, and a digest of the pattern matches."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifiers(docs))
    base = personal_data.MATCHED
    counts = [personal_data.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in base]
    matched = F.filter("spans", lambda s: s["kind"] < len(base))
    return found.select("row.doc_id", *counts, F.sha2(personal_data.listed(matched), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ from one another, and the terms that mark each."""
    return source_divergence.compare_sources(_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most closely bound phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    vectors = _table(spark, folder, "embeddings")
    return exact_search.best_matches(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
