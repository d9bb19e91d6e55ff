from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from .corpus_rows import clashing
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlearn.llm.jobs import tokenizer_definition
from cohortlearn.llm.packing import assign_slots, pack, plan_slots, sequences, tokenized_pieces
from cohortlearn.session import materialise

TEXTS = [None, "", "  ", "It's A Test, isn't it?", "café café ΣΑΣ  x y", "a\x1cb",
         "<|endoftext|> in the text<|endoftext|>", "word " * 5000, "123 45!!", "x" * 9000, "same", "same"]


def whole_text_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_hold_the_ids_of_whole_texts_and_fill_sequences_without_gaps(documents):
    rows = pack(clashing(documents(TEXTS)), tokenizer_definition()).collect()
    found, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id].append((r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array(whole_text_ids(text), "<u4")
        assert found[i + 1] == [(s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes()))
                                for s in range(0, len(ids), 2048)]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_sequences_read_back_to_the_texts(documents):
    pieces = materialise(tokenized_pieces(documents(TEXTS), tokenizer_definition(), capacity=64), "test-pieces")
    placed = materialise(assign_slots(pieces, ["doc_id", "piece"], 64), "test-placed")
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(placed).collect()}
    found = defaultdict(list)
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id].extend(whole[r.sequence_id][r.offset:r.offset + r.length].tolist())
    assert found == {i + 1: whole_text_ids(t) for i, t in enumerate(TEXTS)}


def test_plan_places_every_rank_once_and_is_tight():
    random = np.random.default_rng(2)
    counts = Counter(np.minimum(random.geometric(0.003, 20_000), 2048).tolist())
    used, ranks = Counter(), defaultdict(list)
    for length, first, last, sequence, _ in plan_slots(counts):
        ranks[length].extend(range(first, last + 1))
        for i in range(last - first + 1):
            used[sequence + i] += length
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
    assert max(used.values()) <= 2048
    assert len(used) <= 1.01 * sum(k * n for k, n in counts.items()) / 2048 + 1


def test_repeated_rows_and_empty_tables(documents):
    docs = documents(["one two", "three"])
    rows = pack(docs.unionByName(docs), tokenizer_definition())
    assert rows.count() == 4
    assert rows.select("sequence_id", "offset").distinct().count() == 4
    assert pack(docs.where(F.lit(False)), tokenizer_definition()).count() == 0
