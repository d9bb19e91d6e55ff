from __future__ import annotations

import random

from .corpus_rows import clashing
from pyspark.sql import functions as F

from cohortlearn.llm.fingerprints import likeness, phrases, signature, text_fingerprints


def slow_phrases(text):
    seen, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.add(text[start:end])
            start = end
    return seen


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def test_phrases_are_those_of_a_plain_parse():
    texts = [b"", b"a", b"aaaaaaaa", words(1, 400).encode(), "éàé\x00\x00".encode() * 50]
    for text in texts:
        assert len(set(phrases(text).tolist())) == len(slow_phrases(text))
    # Shared phrases have the same hash whatever text they are in.
    a, b = words(1, 300).encode(), words(1, 200).encode() + words(2, 100).encode()
    common = set(phrases(a).tolist()) & set(phrases(b).tolist())
    assert len(common) == len(slow_phrases(a) & slow_phrases(b))


def test_likeness_estimates_the_overlap_of_phrases():
    errors = []
    for seed in range(20):
        a = words(seed, 500).encode()
        b = a[:len(a) * (seed + 1) // 20] + words(seed + 100, 500).encode()[len(a) * (seed + 1) // 20:]
        x, y = slow_phrases(a), slow_phrases(b)
        errors.append((signature(a) == signature(b)).mean() - len(x & y) / len(x | y))
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / 20) < 0.04


def test_odd_rows(documents):
    texts = [None, "", "a", "same text", "same text", "x" * 2_000_000]
    rows = text_fingerprints(clashing(documents(texts))).collect()
    found = {r.doc_id: r.fingerprint for r in rows}
    assert found[1] == found[2] == "00" * 128 and found[4] == found[5]
    assert all(len(f) == 256 for f in found.values()) and "00" not in [found[3][i:i + 2] for i in range(0, 256, 2)]
    frame = text_fingerprints(documents(texts))
    near = frame.select("doc_id", likeness(F.col("fingerprint"), F.lit(found[4])).alias("near"),
                        likeness(F.col("fingerprint"), F.lit(None).cast("string")).alias("none"))
    assert {r.doc_id for r in near.collect() if r.near == 1 and r.none is None} == {4, 5}
    assert text_fingerprints(documents(["a"]).where("false")).count() == 0
