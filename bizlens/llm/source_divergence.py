"""Audit how the sources of a corpus differ in their use of words, language by language.

Two passes over all texts.  The first counts in how many documents of its language each term
occurs, exactly, and keeps the frequent ones.  They are cut into shards, and Spark tasks build a
minimal perfect hash for each.  The second pass looks every term up in these hashes, checks it
against the stored key, and adds to a dense array of slots per (language, source).

A source's share of a term is compared with that of every other source and of the whole language
by the chi-square distance, in whole numbers, so results do not depend on how rows are dealt."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.perfect_hash import ShardedHash, build
from bizlens.llm.staging import Staging

_TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000
#: Terms a task counts before it passes its counts on, and slots it holds in all its arrays.
HELD_TERMS, HELD_SLOTS = 500_000, 8_000_000


def _terms(text: str) -> list[bytes]:
    return _TERM.findall(text.encode("utf-8").lower())


def document_frequencies(texts: DataFrame) -> DataFrame:
    """``(lang, term, docs)``: in how many of ``texts(lang, body)`` each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(Counter), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("body")):
                counts[lang].update(set(_terms(text.as_py())))
                held += 1
                if held % 64 == 0 and sum(map(len, counts.values())) > HELD_TERMS:
                    yield from emit(counts)
                    counts.clear()
        yield from emit(counts)

    def emit(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            if found:
                yield pa.record_batch([pa.array([lang] * len(found)), pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                                      names=["lang", "term", "docs"])

    return texts.select("lang", "body").mapInArrow(run, "lang string, term string, docs long").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def hashed_shards(terms: DataFrame, shard_terms: int) -> DataFrame:
    """``(lang, shard, shards, pilots, keys, hashed)``: a perfect hash for every shard of the
    distinct ``terms(lang, term)``, about ``shard_terms`` terms each."""
    shards = terms.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / shard_terms).cast("int").alias("shards"))
    h = F.xxhash64("term")
    dealt = terms.join(shards, "lang").select("lang", "shards", "term", h.alias("h"), (F.shiftrightunsigned(h, 32) % F.col("shards")).cast("int").alias("shard"))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        hashes = table["h"].to_numpy().view(np.uint64)
        pilots, owner = build(hashes)
        keys = table["term"].take(pa.array(owner)).combine_chunks()
        return pa.table({"lang": [key[0].as_py()], "shard": pa.array([key[1].as_py()], pa.int32()), "shards": table["shards"][:1], "pilots": [pilots.tobytes()],
                         "keys": pa.array([keys.to_pylist()], pa.list_(pa.string())), "hashed": pa.array([len(np.unique(hashes))], pa.int32())})

    # Without this, the join's exchange would leave all shards of a language in one task.
    return dealt.repartition("lang", "shard").groupBy("lang", "shard").applyInArrow(run, "lang string, shard int, shards int, pilots binary, keys array<string>, hashed int")


def slot_counts(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """``(lang, source, shard, slot, n)``: occurrences of the terms of ``shards`` in the texts of
    each source.  ``shards`` is broadcast, so the caller bounds its size."""
    by_lang = defaultdict(list)
    for row in shards.toArrow().to_pylist():
        by_lang[row["lang"], row["shards"]].append((row["shard"], np.frombuffer(row["pilots"], np.uint32), pa.array([k.encode() for k in row["keys"]], pa.binary()), row["hashed"]))
    sent = texts.sparkSession.sparkContext.broadcast({lang: ShardedHash(found, total) for (lang, total), found in by_lang.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, slots = sent.value, {}
        for batch in batches:
            found = defaultdict(Counter)
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("body")):
                if lang in tables:
                    found[lang, source].update(_terms(text.as_py()))
            for group, counts in found.items():
                terms, table = list(counts), tables[group[0]]
                slot = table.find(terms, np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms)))
                if group not in slots:
                    if sum(map(len, slots.values())) + len(table.keys) > HELD_SLOTS:
                        yield from emit(slots, tables)
                        slots.clear()
                    slots[group] = np.zeros(len(table.keys), np.int64)
                known = slot >= 0
                slots[group][slot[known]] += np.fromiter(counts.values(), np.int64, len(terms))[known]
        yield from emit(slots, tables)

    def emit(slots: dict, tables: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in slots.items():
            used, table = np.flatnonzero(counts), tables[lang]
            part = np.searchsorted(table.first_slot, used, side="right") - 1
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()), pa.array(table.numbers[part], pa.int32()),
                                   pa.array(used - table.first_slot[part], pa.int32()), pa.array(counts[used])], names=["lang", "source", "shard", "slot", "n"])

    return texts.mapInArrow(run, "lang string, source string, shard int, slot int, n long").groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + the smoothed shares in billionths, rounded down; ``total`` includes the smoothing."""
    if counts.size and counts.max() >= 9_000_000_000:  # the product would not fit 64 bits
        return (1 + (counts.astype(object) + 1) * SCALE // total.astype(object)).astype(np.int64)
    return 1 + (counts + 1) * SCALE // total


def _compare(top: int):
    """Compares all sources of a language over the terms of one shard."""
    def run(key: tuple, counts: pa.Table, shard: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return pa.table({"source": pa.array([], pa.string()), "part": pa.array([], pa.string()), "item": pa.array([], pa.string()), "value": pa.array([], pa.int64())})
        info = shard.to_pylist()[0]
        sources = {g["source"]: i for i, g in enumerate(info["groups"])}
        keys, totals = info["keys"], np.array([g["total"] for g in info["groups"]], np.int64)
        matrix = np.zeros((len(sources), len(keys)), np.int64)
        rows = np.fromiter((sources[s] for s in counts["source"].to_pylist()), np.int64, counts.num_rows)
        matrix[rows, counts["slot"].to_numpy()] = counts["n"].to_numpy()
        shares = _shares(matrix, (totals + info["terms"])[:, None])
        whole = _shares(matrix.sum(axis=0), np.int64(totals.sum() + info["terms"]))
        order = np.argsort(np.argsort(np.array([k.encode() for k in keys], object)))
        out, names = [], list(sources)
        for i, p in enumerate(shares):
            distance = ((p - shares) ** 2 // shares).sum(axis=1)
            out += [(names[i], "pair", other, int(d)) for other, d in zip(names, distance) if other != names[i]]
            over = np.flatnonzero((matrix[i] > 0) & (p > whole))
            value = (p[over] - whole[over]) ** 2 // whole[over]
            best = np.lexsort((order[over], -value))[:top]  # no term below these can be among the source's first ones
            out += [(names[i], "term", keys[k], int(v)) for k, v in zip(over[best].tolist(), value[best])]
        source, part, item, value = zip(*out) if out else ((),) * 4
        return pa.table({"lang": pa.array([info["lang"]] * len(out), pa.string()), "source": pa.array(source, pa.string()), "part": pa.array(part, pa.string()),
                         "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})
    return run


def divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
               shard_terms: int = 4096, pass_terms: int = 1_000_000) -> DataFrame:
    """``(lang, source, part, item, value, rank)``.  Part ``pair`` ranks the other sources of the
    language by their distance from this source over all kept terms, part ``term`` the ``top``
    terms that the source uses more than the language does.  Larger distances come first, then
    items in byte order.

    A term is kept for a language if at least ``least_docs`` of its documents have it.  A null
    text, language or source counts as an empty one.  A source without kept terms still has its
    pairs; where a language keeps no term, all distances are 0.  Repeated rows are separate
    documents.  An empty table gives an empty result.

    A pass broadcasts the hashes of about ``pass_terms`` terms at most; a larger vocabulary takes
    more passes over the texts."""
    spark, blank = docs.sparkSession, F.lit("")
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), blank).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "body"))))
    staging = Staging(spark, "divergence")
    terms = staging.keep(document_frequencies(texts).where(F.col("docs") >= least_docs).select("lang", "term"), "terms")
    shards = staging.keep(hashed_shards(terms, shard_terms), "shards")
    passes = terms.count() // pass_terms + 1
    turn = F.pmod(F.xxhash64("lang", "shard"), F.lit(passes))
    counts = staging.keep(reduce(DataFrame.unionByName, [slot_counts(texts, shards.where(turn == i)) for i in range(passes)]), "counts")

    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = texts.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0, ["total"])
    totals = staging.keep(totals, "totals")
    # The result has a row for every pair of a language's sources, so a list of them is small beside it.
    groups = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
    compared = counts.groupBy("lang", "shard").cogroup(shards.select("lang", "shard", "keys").join(groups, "lang").join(kept, "lang").repartition("lang", "shard").groupBy("lang", "shard")) \
        .applyInArrow(_compare(top), "lang string, source string, part string, item string, value long")
    compared = staging.keep(compared, "compared")

    other = totals.select("lang", F.col("source").alias("item"))
    pairs = totals.join(other, "lang").where("source <> item").select("lang", "source", "item", F.lit(0).cast("long").alias("value")) \
        .unionByName(compared.where("part = 'pair'").drop("part")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = compared.where("part = 'term'").drop("part").withColumn("rank", place).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", place).withColumn("part", F.lit("pair")).select(columns).unionByName(best.withColumn("part", F.lit("term")).select(columns))
