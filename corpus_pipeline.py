"""From raw documents to training sequences, in five stages.

Each stage reads the whole table that the one before it wrote.  All but the last return the
columns of ``documents``; the last returns the packed pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import jobs, mixing, packing, simhash, substring_dedup, toxicity
from bizlens.llm.staging import Staging, small_batches
from bizlens.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half.  Null and empty texts stay."""
    small_batches(spark)
    scores = toxicity.score_rows(docs, jobs.toxicity_model(docs, table(spark, data_dir, "labels")))
    return scores.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id.  Rows without an id stay."""
    small_batches(spark)
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    copies = found.where("id <> component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the fifty-word passages that an earlier one holds.  Texts that lose
    nothing keep their white space; a text that loses every word is dropped."""
    small_batches(spark)
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.char_length(text).cast("long"))}
    return cut.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with tempered shares of sources, languages and topics."""
    small_batches(spark)
    return mixing.mix(docs).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of 4,096-id training sequences with their token ids."""
    small_batches(spark)
    return packing.pack(docs, jobs.tokenizer_file(), end_id=2, cached_pieces=200_000).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every result is written before the next stage."""
    staging, docs = Staging(spark, "corpus"), table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staging.keep(stage(spark, docs, data_dir), name)
    return docs
