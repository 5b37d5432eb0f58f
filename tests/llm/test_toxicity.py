"""The shared backoff of the toxicity models, against plain counting."""

from collections import defaultdict

import numpy as np

from bizlens.llm import toxicity

TEXTS = ["the cat sat on the mat", "a cat, a hat", "", None, "the", "that hat is the cats", "sat sat sat on on"]


def packed(text: str) -> int:
    return int.from_bytes(text.encode(), "big")


def test_ngrams_count_the_characters_before_them(spark):
    followed = toxicity.continuations(spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(3))
    before = defaultdict(set)
    for text in TEXTS:
        text = (text or "").replace(",", " ")
        for i in range(len(text) - 3):
            for n in range(1, 4):
                before[n, packed(text[i + 4 - n:i + 4])].add(text[i + 3 - n])
    assert {(r["size"], r["gram"]): r["before"] for r in followed.collect()} == {k: len(v) for k, v in before.items()}


def test_shared_chances_sum_to_one(spark):
    followed = toxicity.continuations(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    for context in ("ca", "t ", "zz"):
        every = np.array([packed(context) << 8 | c for c in range(256)])
        chance = toxicity.shared_chances(followed, every)
        assert abs(chance.sum() - 1) < 1e-9 and (chance > 0).all()
    likely, rare = toxicity.shared_chances(followed, np.array([packed("cat"), packed("caz")]))
    assert likely > 10 * rare


def test_counts_merged_in_pieces_are_those_of_all_texts():
    texts = [np.frombuffer((t or "").encode(), np.uint8) for t in TEXTS * 3]
    want = defaultdict(int)
    for text in TEXTS * 3:
        text = (text or "").replace(",", " ")
        for gram in {packed(text[i:i + 6]) for i in range(len(text) - 5)}:
            want[gram] += 1
    for held in (1, 40, 10_000):
        assert dict(zip(*(a.tolist() for a in toxicity.document_counts(texts, held)))) == want
    assert not len(toxicity.document_counts([])[0])
