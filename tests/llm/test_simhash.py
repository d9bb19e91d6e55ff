from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from .corpus_rows import clashing

from cohortlearn.llm.simhash import (codeword_indices, golay_corrections, near_duplicates, near_links, one_of_each)
from cohortlearn.session import materialise


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = words.replace(" ", " ").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values):
    """Smallest position reachable over links of up to two bits."""
    group = list(range(len(values)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 2:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return [top(i) for i in range(len(values))]


def test_documents_match_brute_force(documents):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(60)] + ["É", "The"]
    texts = [None, "", "one", "One", "one two", "a b c", "A  b\tc", "a b c d"]
    for _ in range(30):
        base = [rng.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(3):
            base = list(base)
            base[rng.randrange(400)] = rng.choice(words)
            texts.append("\n".join(base))
    values = [slow_fingerprint(t) for t in texts]
    want = {(i + 1, f"{v:016x}", g + 1) for i, (v, g) in enumerate(zip(values, slow_groups(values)))}
    docs = clashing(documents(texts))
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g for _, _, g in want}


@pytest.mark.parametrize("distance", [1, 2])
def test_links_reach_every_close_pair_even_in_crowded_keys(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(300)}
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(43, 64)}
    values |= {v ^ (1 << rng.randrange(64)) for v in list(values)[:200]}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    table = materialise(spark.createDataFrame([(v,) for v in signed], "fp long"), "test-values")
    links = near_links(table, distance).collect()
    mask = (1 << 64) - 1
    assert all(0 < ((a ^ b) & mask).bit_count() <= distance for a, b in links)
    # What the links connect equals what all close pairs connect.
    place = {v: i for i, v in enumerate(signed)}

    def connected(pairs):
        group = list(range(len(signed)))

        def top(i):
            while group[i] != i:
                i = group[i]
            return i
        for a, b in pairs:
            x, y = sorted((top(a), top(b)))
            group[y] = x
        return [top(i) for i in range(len(signed))]

    every = [(i, j) for i in range(len(signed)) for j in range(i)
             if ((signed[i] ^ signed[j]) & mask).bit_count() <= distance]
    assert connected([(place[a], place[b]) for a, b in links]) == connected(every)


def test_golay_code_shares_an_index_within_two_flips():
    corrections = golay_corrections()
    assert len(set(corrections.tolist())) == 2048
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 300)
    for flips in (1, 2):
        other = words.copy()
        for _ in range(flips):
            other ^= 1 << rng.integers(0, 23, 300)
        for a, b in zip(codeword_indices(words, 23, corrections), codeword_indices(other, 23, corrections)):
            assert set(a.tolist()) & set(b.tolist()) and len(set(a.tolist())) <= 6


def test_empty_table(documents):
    assert near_duplicates(documents(["a"]).where("false")).count() == 0
