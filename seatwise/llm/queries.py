"""Corpus jobs over a snapshot folder: each reads its whole tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import (circulant_minhash, decontamination, language, lexical_search, ngram_join, packing, pii, quality_rules,
                          sharding, token_files, toxicity, url_filter)
from seatwise.session import work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 256


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens, one row per piece."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path())


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as files and describe each document as read back from them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_path())
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule ledger of all documents with the verdict of the base rules and of the standard policy."""
    book = quality_rules.ledger(_table(spark, folder, "documents"))
    return book.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       quality_rules.fails(quality_rules.BASE).alias("base_failed"),
                       (~quality_rules.fails(quality_rules.STANDARD)).alias("kept"), "failed")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document."""
    docs = _table(spark, folder, "documents").select("doc_id")
    return sharding.place(docs, "doc_id", [f"shard-{i:04d}" for i in range(SHARDS)]).select("doc_id", "slot", "shard")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    return url_filter.judge(_table(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and whether that makes it unfit for training."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"), "matches")


def _span_list(spans) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document: counts and a digest of the plain identifiers, and all spans."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    plain = found.withColumn("plain", F.filter("spans", lambda s: s["plain"]))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return plain.select("doc_id", *[count(k) for k in pii.KINDS], F.sha2(_span_list("plain"), 256).alias("base_sha256"),
                        _span_list("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.grade(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents joined by nearly equal sets of three-word shingles."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"), size=3, percent=90)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, by weighted words."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies by MinHash; the document with the least id of each is kept."""
    found = circulant_minhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
