"""Rule-based quality filter as a short-circuit cascade.

Text statistics are computed once per document.  The rules that read them differ in cost and
in how much they reject, so both are measured on a sample and the rules are ordered by
rejected documents per second.  A document leaves the cascade at the first rule it breaks.
The order changes only the time taken: a document is kept when it breaks no rule.  Everything
is a column expression and runs inside Spark's JVM."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, WORD_CHAR = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``broken`` is true for a document to reject; it may use the statistics and ``body``."""
    name: str
    broken: Column


def default_rules() -> list[Rule]:
    letters, capitals = F.regexp_count("body", F.lit(r"\p{L}")), F.regexp_count("body", F.lit(r"\p{Lu}"))
    lettered = F.regexp_count("body", F.lit(r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]*\p{L}"))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 3 * F.regexp_count("body", F.lit(r"(?m)^.*[^\x20\x09-\x0D]"))),
        Rule("capitals", 2 * capitals > letters),
        Rule("words_without_letters", 10 * lettered < 7 * F.col("n_words")),
    ]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, body`` and the statistics of every whole text; null text counts as empty.

    ``n_repeat_words`` counts the words inside five-word windows that occur at least twice.
    The windows' hashes are compared first; only texts with a repeat sort them by position."""
    words = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")) \
        .withColumn("words", F.array_remove(F.split("body", BLANK), ""))
    at = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))
    hashed = words.withColumn("windows", F.when(F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), at))
                              .otherwise(F.array().cast("array<bigint>")))
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashed = hashed.withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ranked))
    same = lambda x, i: x["h"] == F.get("ranked", i)["h"]
    twice = F.filter("ranked", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    start = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(F.sort_array(F.transform(twice, lambda x: x["i"])), start,
                          lambda a, i: F.struct((a["covered"] + F.least(F.lit(WINDOW), i - a["last"])).alias("covered"), i.alias("last")),
                          lambda a: a["covered"])
    lines = hashed.withColumn("lines", F.filter(F.split("body", "\n"), lambda x: x.rlike(WORD_CHAR)))
    return lines.select(
        "id", "body", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ranked").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"))


def rank_rules(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 1000) -> list[Rule]:
    """Rules by rejections per second, measured on up to ``sample_rows`` documents.  These are
    fetched first, so that Spark reads only as many files as it takes to find them."""
    few = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sample = text_statistics(docs.sparkSession.createDataFrame(few.take(sample_rows), few.schema), "id").cache()

    def seconds(column: Column) -> tuple[float, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.avg(column.cast("double"))).first()[0] or 0.0
        return time.perf_counter() - began, rejected

    sample.count()
    idle = min(seconds(F.length("id") > F.lit(-1))[0] for _ in range(2))
    measured = [(rule, *seconds(rule.broken)) for rule in rules]
    sample.unpersist()
    return [rule for rule, _, _ in sorted(measured, key=lambda m: -m[2] / max(m[1] - idle, 1e-3))]


def filter_by_rules(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    A text with fewer than ten words, or with over a fifth of its words in repeated windows,
    fails before the cascade; so do null and empty texts.  Null and repeated ids are returned
    as they are; other columns are ignored."""
    stats = text_statistics(docs, id_col, text_col).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    broken = F.col("base_failed")
    for rule in rank_rules(docs, default_rules() if rules is None else rules, id_col, text_col):
        broken = broken | rule.broken
    return stats.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~broken).alias("kept"))
