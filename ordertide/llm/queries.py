"""The corpus operators applied to whole tables of a data folder, with digests of what they return."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import (
    collocations,
    compression,
    decontamination,
    licences,
    merkle,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    secrets,
    sharding,
    token_counts,
    url_filters,
)
from ordertide.llm.tables import materialise
from ordertide.sources.tables import read_table

#: Which pages to take, as (verdict, host, beginning of the path).
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 1024 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    return packing.pack(docs, rank_file(), keep_ids=False).drop("ids")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight contiguous shards of nearly equal text bytes, in the order of ``doc_id``."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(rows, "size", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the words and benchmark items of its verbatim matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_test_passages(docs, read_table(spark, sf_dir, "benchmark"))
    n_hit = decontamination.hit_words("matches")
    return found.select(
        "doc_id",
        "matches.n_words",
        n_hit.alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "matches.longest_item",
        "matches.longest_start",
        "matches.longest_words",
    )


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its group of near duplicates, named by the smallest ``doc_id``, and whether it stays."""
    rows = near_duplicates.group_near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    rows = materialise(rows.select("doc_id", "row", "group_row"), "near-duplicates")
    groups = rows.groupBy("group_row").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "group_row").select("doc_id", "group_id", "group_size", (F.col("row") == F.col("group_row")).alias("kept"))


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count_kind(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    known = F.filter("secrets", lambda s: s.kind != "learned")

    counts = [_count_kind("secrets", kind) for kind in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def find_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    found = licences.find_licences(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def count_section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of every line of every document, adding up to those of the whole text."""
    return token_counts.count_section_tokens(read_table(spark, sf_dir, "documents"), rank_file())


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels, by ``doc_id``, is held out for measuring it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = compression.learn_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = compression.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures of every document, whether it fails the base limits, and whether the learned rules keep it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    measured = materialise(quality_rules.measure(docs).drop("text"), "measures")
    rules = quality_rules.learn_rules(measured, read_table(spark, sf_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge(measured, rules).select("doc_id", *counts, "base_failed", "kept", "rejected_by")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document: counts of the fixed patterns, a digest of their spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = [_count_kind("known", kind) for kind in personal_data.PATTERNS]
    spans = F.concat("known", "learned")
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every page its host and path, the rule that fits it best, and whether to take it."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    judged = url_filters.judge_urls(pages, url_filters.rule_table(spark, PAGE_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_word")


def prove_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The digests of every document and its groups, and whether tampering with a third of the texts shows.

    The tampered texts, chosen by a checksum of ``doc_id``, have lower-case
    letters only.  ``verified`` tells whether the text at hand, with the
    digests of the others, still leads to the root.
    """
    docs = read_table(spark, sf_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0) & (lower != F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.row_digest(*others, F.col("text"))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, merkle.row_digest(*others, lower)).alias("tampered"))
    proven = merkle.build_manifest(rows, "leaf", "lang", "doc_id")
    folded = merkle.fold(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root")
    proven = proven.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"), folded)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def find_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together most strongly."""
    return collocations.find_collocations(read_table(spark, sf_dir, "documents"))
