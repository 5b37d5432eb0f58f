"""Corpus jobs over a data folder: each reads whole tables and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import (cap_filters, importance_resampling, mixing, packing, quality_classifier, quality_rules, simhash, source_divergence, substring_dedup,
                         suffix_dedup, token_files, toxicity, warc)
from bizlens.llm.labelled import labelled_sample
from bizlens.llm.staging import Staging
from bizlens.sources.tables import table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 4,096-id training sequences, with a checksum per piece."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file(), end_id=2)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as seekable token files and list what the files hold."""
    path = Staging(spark, "token-files").path("files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=1)
    return token_files.read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the rule cascade's verdict for every document."""
    return quality_rules.filter_by_rules(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_quality(spark: SparkSession, data_dir: str, per_class: int = 2500) -> DataFrame:
    """Quality score of every document, by a classifier fitted to at most about ``per_class``
    labelled documents of each class outside the held-out third."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality_classifier.train(*labelled_sample(docs, labels, "quality", _fold("doc_id", 3) != 1, per_class))
    return _scored(quality_classifier.classify(docs, model), _fold("id", 3) == 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; the held-out fifth of the labels is never learnt from."""
    docs = table(spark, data_dir, "documents")
    model = toxicity_model(docs, table(spark, data_dir, "labels"))
    scores = toxicity.score_rows(docs.select("doc_id", "text"), model).select(F.col("row.doc_id").alias("id"), "score")
    return _scored(scores, _fold("id", 5) == 0)


def toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> toxicity.ToxicityModel:
    """Class models from at most about ``per_class`` labelled documents of each class, which
    back off to the n-grams of all ``docs``."""
    return toxicity.train(*labelled_sample(docs, labels, "toxic", _fold("doc_id", 5) != 0, per_class), toxicity.continuations(docs))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the fifty-word passages that an earlier document already holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.98 to each other's neighbours, per label."""
    found = cap_filters.near_duplicate_vectors(table(spark, data_dir, "embeddings"), cosine=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents with tempered shares of sources, languages and topics."""
    drawn = mixing.mix(table(spark, data_dir, "documents"))
    return drawn.select("row.doc_id", "row.source", "row.lang", "topic", "n_tokens", "probability")


def strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the fifty-byte strings that an earlier document already holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_strings(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn by it."""
    found = importance_resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), percent=10, seed=2024)
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and list what the archives hold."""
    path = Staging(spark, "page-archives").path("archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).where("problem is null").select(
        warc.page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id("refers_to").alias("refers_to"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.divergence(table(spark, data_dir, "documents"), least_docs=3, top=200)
