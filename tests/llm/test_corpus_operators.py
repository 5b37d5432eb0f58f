"""Corpus operators against brute force on small, odd tables.  All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from bizlens.llm import (cap_filters, labelled, mixing, packing, quality_classifier, quality_rules, simhash, substring_dedup, suffix_dedup,
                         token_files, toxicity)
from bizlens.llm.components import components
from bizlens.llm.staging import Staging
from bizlens.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, row long, id string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, whole = prose(70), prose(120)
    rows = {i: prose(rng.randint(1, 200)) for i in range(1, 30)}
    rows |= {30: whole, 31: whole, 32: whole, 33: whole + " " + word(), 34: prose(40) + "\t" + passage + "\n" + prose(9), 35: passage, 36: passage + " " + prose(60)}
    rows |= {40: "", 41: None, 42: " \n\t ", 43: "one two", 44: "ab " * 3000, 45: "AB ab " * 60, 46: "<|endoftext|> x", 47: prose(6000)}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like the operators' own, and nulls everywhere but in the id."""
    rows = [(i, t, None if i % 7 == 0 else "en" if i % 2 else "de", f"s{i % 3}", None, "x", i, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def covered(units: list, size: int, seen: set) -> list[bool]:
    windows = [tuple(units[i:i + size]) for i in range(len(units) - size + 1)]
    gone = [False] * len(units)
    for i, w in enumerate(windows):
        if w in seen:
            gone[i:i + size] = [True] * size
    seen.update(windows)
    return gone


def test_repeated_passages(docs, texts, nothing):
    got = {r["row"]["doc_id"]: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    seen = set()
    for i, text in sorted(texts.items()):
        words = WORDS.findall(text or "")
        gone = covered(words, 50, seen)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), sum(gone)), i
        assert bytes(got[i]["kept"]).decode() == " ".join(w for w, g in zip(words, gone) if not g)
    assert got[35]["n_removed"] == 70 and got[31]["row"]["fp"] == "x"
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_passages_with_other_white_space(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(60)]
    gaps = [" ", "  ", "\n\n", "\r\n", "\n    ", " \t"]
    frame = spark.createDataFrame([(i, gap + gap.join(words) + gap + f"end{i}") for i, gap in enumerate(gaps)], "doc_id long, text string")
    got = {r["row"]["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"]).decode()) for r in substring_dedup.remove_repeated_passages(frame).collect()}
    assert got == {0: (61, 0, " ".join([*words, "end0"]))} | {i: (61, 60, f"end{i}") for i in range(1, len(gaps))}


def test_repeated_strings(docs, texts, nothing):
    got = {r["row"]["doc_id"]: r for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    seen = set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = covered(list(data), 50, seen)
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g), i
        assert got[i]["n_spans"] == sum(g and not before for before, g in zip([False, *gone], gone))
    assert suffix_dedup.remove_repeated_strings(nothing).count() == 0


def test_strings_that_one_document_repeats(spark):
    """Every occurrence goes, whichever shard holds the earlier document."""
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    texts = {}
    for i in range(0, 60, 3):
        line = prose(130)
        texts |= {i: prose(40) + line + prose(30), i + 1: line + prose(60) + line + prose(5) + line, i + 2: prose(9) + line[20:110] + prose(70) + line[20:110]}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["row"]["doc_id"]: r for r in suffix_dedup.remove_repeated_strings(frame, shard_text_bytes=2000).collect()}
    seen = set()
    for i, text in sorted(texts.items()):
        gone = covered(list(text.encode()), 50, seen)
        assert bytes(got[i]["kept"]).decode() == "".join(c for c, g in zip(text, gone) if not g), i


def test_suffix_array():
    rng = np.random.default_rng(2)
    for _ in range(500):
        values = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        assert suffix_array(values).tolist() == sorted(range(len(values)), key=lambda i: values[i:].tolist())


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 150), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links, Staging(spark, "test")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {150: 100, 200: 100}
    assert components(links.where("a < 0"), Staging(spark, "test")).count() == 0


def plain_fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, texts, nothing):
    got = {r["id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert all(got[i]["fp"] % (1 << 64) == plain_fingerprint(t) for i, t in texts.items())
    assert got[31]["component_id"] == got[32]["component_id"] == 30
    assert got[40]["component_id"] == got[41]["component_id"] == got[42]["component_id"] == 40
    assert simhash.near_duplicates(nothing).count() == 0


def test_golay_keys_find_every_close_pair():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    near = base.copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, len(base), dtype=np.uint64)
    row_a, key_a, home = simhash.keys_of(base)
    row_b, key_b, _ = simhash.keys_of(near)
    homes = set(zip(row_a[home].tolist(), key_a[home].tolist()))
    assert {r for r, k in zip(row_b.tolist(), key_b.tolist()) if (r, k) in homes} == set(range(len(base)))
    cluster = np.unique(base[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64)))
    fps = np.concatenate([cluster, cluster])
    moved, _ = simhash.forest(np.zeros(len(fps), np.int64), fps, np.repeat([True, False], len(cluster)), block=8)
    assert len(moved) == len(cluster) - 1


def test_packing(docs, texts, nothing, tokenizer):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer)
    pieces = packing.pack(docs, tokenizer, end_id=2, capacity=512).collect()
    whole, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p["id"], p["start"])):
        assert p["start"] == len(whole.setdefault(p["id"], []))
        whole[p["id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert whole == {i: known.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == 512 or n & (n - 1) == 0 for n in filled.values()) and max(filled.values()) == 512
    assert packing.pack(nothing, tokenizer, end_id=2).count() == 0


def test_best_fill():
    assert packing.best_fill({5: 2, 3: 3}, 11) == {5: 1, 3: 2}
    assert packing.best_fill({7: 1}, 6) == {}


@pytest.mark.parametrize("length", [3000, 4095, 2500])
def test_lengths_that_never_fill_a_sequence(length):
    packer = packing.Packer(4096)
    assert [list(packer.add(doc, length)) for doc in range(300)] == [[]] * 300
    full = list(packer.fill(last=False, cut=True))
    assert packer.waiting_tokens() < 4096 + length and all(sum(n for _, _, n in pieces) == 4096 for pieces in full)
    placed = sorted(piece for pieces in [*full, *packer.fill(last=True)] for piece in pieces)
    assert [sum(n for d, _, n in placed if d == doc) for doc in range(300)] == [length] * 300
    assert all(start == sum(n for d, s, n in placed if d == doc and s < start) for doc, start, _ in placed)


def test_token_files_are_read_in_the_order_of_their_numbers(spark, tokenizer, tmp_path):
    for number, doc in ((99_999, 1), (100_000, 2)):
        rows = spark.createDataFrame([(doc, "tea " * doc)], "doc_id long, text string")
        token_files.write_token_files(rows, str(tmp_path / "one" / str(doc)), tokenizer, 1)
        part = next((tmp_path / "one" / str(doc)).glob("part-*"))
        (tmp_path / "all").mkdir(exist_ok=True)
        (tmp_path / "all" / part.name.replace("part-00000", f"part-{number}")).write_bytes(part.read_bytes())
    assert [(r["id"], r["start"]) for r in token_files.read_token_files(spark, str(tmp_path / "all")).orderBy("id").collect()] == [(1, 0), (2, 2)]


def test_vectors_of_extreme_size(spark):
    rows = [(i, [x * size for x in vector], "a") for i, (vector, size) in enumerate((v, s) for v in ([3.0, 4.0, 0.5], [4.0, -3.0, 1.0]) for s in (1.0, 1e-200, 1e200, 1e-300))]
    found = cap_filters.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (3, i // 4 * 4) for i in range(8)}


def test_token_files_round_trip(spark, docs, texts, nothing, tokenizer):
    from tokenizers import Tokenizer

    known, path = Tokenizer.from_file(tokenizer), Staging(spark, "test").path("files")
    token_files.write_token_files(docs, path, tokenizer, end_id=1, file_text_bytes=20_000)
    rows, before = token_files.read_token_files(spark, path).orderBy("id").collect(), 0
    assert [r["id"] for r in rows] == sorted(texts)
    for r in rows:
        ids = known.encode(texts[r["id"]] or "", add_special_tokens=False).ids + [1]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (before, ids)
        before += len(ids)
    assert [r["id"] for r in token_files.read_token_files(spark, path, wanted=[30, 47]).orderBy("id").collect()] == [30, 47]
    token_files.write_token_files(nothing, empty := Staging(spark, "test").path("files"), tokenizer, end_id=1)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_damaged_frames_are_reported():
    builder = token_files.FileBuilder(wide=True)
    builder.add(None, np.arange(9))
    content = builder.finish() + token_files.SEEK_MAGIC.to_bytes(4, "little")
    assert [(k, i.tolist()) for k, _, i in token_files.documents_in(content)] == [(None, list(range(9)))]
    with pytest.raises(ValueError):
        list(token_files.documents_in(content[:-1]))


def test_quality_rules(docs, texts, nothing):
    got = {r["id"]: r for r in quality_rules.filter_by_rules(docs).collect()}
    for i, text in texts.items():
        words = WORDS.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often, hit = Counter(windows), set()
        for k, w in enumerate(windows):
            hit |= set(range(k, k + 5)) if often[w] > 1 else set()
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(hit)), i
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * len(hit) > 20 * len(words))
    assert got[47]["kept"] and not got[44]["kept"]
    assert quality_rules.filter_by_rules(nothing).count() == 0


def test_vector_groups(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(150, 24))
    rows = [(i, (base[i % 150] + 0.03 * rng.normal(size=24) * (i >= 150)).tolist(), i % 150 % 3) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 1), (302, rows[0][1], None), (303, None, 0), (304, [0.0] * 24, 0), (305, [float("nan")] * 24, 0), (306, [None] * 24, 0), (307, [1.0], 0)]
    got = {r["id"]: r for r in cap_filters.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    ok = [(i, np.array(v) / np.linalg.norm(v), g) for i, v, g in rows if i < 302]
    true = {i: sum(j != i and h == g and float(v @ w) >= 0.98 for j, w, h in ok) for i, v, g in ok}
    assert sum(got[i]["n_links"] for i in true) >= 0.95 * sum(true.values()) and all(got[i]["n_links"] <= n for i, n in true.items())
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(302, 308)) and got[300]["component_id"] == 0


def test_raking_meets_targets():
    cells, margins = np.array([50.0, 30, 15, 5]), [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    chance = mixing.rake(cells, margins, [np.array([0.6, 0.4]), np.array([0.6, 0.4])], volume=0.4)
    drawn = cells * chance
    assert chance.max() <= 1 and np.allclose([drawn[:2].sum(), drawn[::2].sum(), drawn.sum()], [24, 24, 40], atol=1e-3)


def test_mixing(docs, nothing):
    drawn = mixing.mix(docs, volume=0.5, topics=2)
    assert set(drawn.columns) == {"row", "topic", "n_tokens", "probability"} and 0 < drawn.count() < docs.count()
    assert mixing.mix(nothing).count() == 0


def test_topics_come_from_the_whole_table(spark):
    """Subjects that only the end of an ordered table has get topics of their own."""
    rng = random.Random(6)
    subjects = [["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(40)] for _ in range(3)]
    of = lambda i: 0 if i < 2400 else 1 + i % 2
    frame = spark.createDataFrame([(i, " ".join(rng.choices(subjects[of(i)], k=30)), "en", "s") for i in range(3600)], "doc_id long, text string, lang string, source string")
    found = {(of(r["row"]["doc_id"]), r["topic"]) for r in mixing.mix(frame.coalesce(1), volume=0.9).collect()}
    assert all(len({s for s, t in found if t == topic}) == 1 for _, topic in found)


def test_rare_and_null_sources_are_mixed_on_their_own(spark):
    rows = [(i, f"word{i % 9} " * 20, None if i % 100 == 0 else "en", "rare" if i < 4 else None if i < 40 else f"small{i % 3}" if i < 49 else "big") for i in range(8000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    chances = lambda **k: {r[0]: r[1] for r in mixing.mix(frame, topics=1, **k).where("row.lang = 'en'").groupBy("row.source").agg(F.max("probability")).collect()}
    lifted = chances(volume=0.3, targets={"source": {"rare": 0.01, "big": 0.99}})
    assert lifted["rare"] > 0.99 and lifted[None] > 0.3
    tempered = chances(volume=0.05, exponent=0.5)
    assert tempered[None] > 2 * tempered["big"]
    assert np.allclose(mixing.shares(["a", None, "b"], np.array([90.0, 9, 1]), {"b": 0.4}, 1), [0.6 * 90 / 99, 0.6 * 9 / 99, 0.4])
    assert np.allclose(mixing.shares(["a", None, "b"], np.array([90.0, 9, 1]), {"a": 1, "b": 1}, 1), [0.455, 0.09, 0.455])


def test_classifiers_learn_and_handle_odd_rows(spark, docs, nothing):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    body = lambda i: " ".join("zwixo" if i % 2 and k % 9 == 4 else word() for k in range(80))
    bodies = [body(i) for i in range(200)]
    sample, counts = pa.table({"body": bodies, "label": pa.array([i % 2 for i in range(200)], pa.int32())}), {0: 100, 1: 100}
    fresh = spark.createDataFrame([(i, body(i)) for i in range(60)], "doc_id long, text string")
    model = quality_classifier.train(sample, counts, steps=2000)
    assert np.mean([(r["score"] >= 0.5) == r["id"] % 2 for r in quality_classifier.classify(fresh, model).collect()]) > 0.9
    shared = toxicity.continuations(fresh)
    toxic = toxicity.train(sample, counts, shared)
    assert np.mean([(r["score"] >= 0.5) == r["row"]["doc_id"] % 2 for r in toxicity.score_rows(fresh, toxic).collect()]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_rows(docs, toxic).collect())
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.classify(docs, model).collect())
    assert toxicity.score_rows(nothing, toxic).count() == 0


def test_quality_scores_do_not_depend_on_the_texts_around(spark):
    model = quality_classifier.SubwordModel(np.linspace(-1, 1, 1 << quality_classifier.BUCKET_BITS), 0.1)
    texts = ["some longer text", "", "a", "ab", "abc", "", "x", None]
    found = {r["id"]: r["score"] for r in quality_classifier.classify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), model).collect()}
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        assert found[i] == pytest.approx(model.score(data, np.array([0, len(data)]))[0])


def test_labelled_sample(spark, docs, nothing):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    sample, counts = labelled.labelled_sample(docs, labels, "toxic", F.col("doc_id") < 20, per_class=100)
    assert counts == {0: 9, 1: 10} and sample.num_rows == 19
    empty, counts = labelled.labelled_sample(docs, labels, "toxic", F.lit(False), per_class=5)
    assert empty.num_rows == 0 and not counts
    assert 0 < quality_classifier.train(empty, counts).score(np.zeros(0, np.uint8), np.array([0, 0]))[0] < 1
    assert toxicity.train(empty, counts, toxicity.continuations(nothing)).score(np.zeros(0, np.uint8), np.array([0, 0])).shape == (1,)


def test_pipeline_keeps_the_document_columns(spark, docs):
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
