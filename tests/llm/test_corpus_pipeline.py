from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
from .corpus_rows import clashing


def stored(spark, docs, labels, folder):
    clashing(docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_rejected_documents_and_copies_go_and_all_others_are_packed(spark, documents, tmp_path):
    # Made-up texts: words for good documents, runs of signs for bad ones.
    rng = random.Random(1)
    good = [" ".join(rng.choice(["red", "green", "blue", "old", "new", "house"]) for _ in range(80)) for _ in range(60)]
    bad = [" ".join(rng.choice(["@@", "##", "%%"]) for _ in range(80)) for _ in range(60)]
    copies = [text.replace(" ", "\n") for text in good[:10]]
    texts = good + bad + copies + [None, "", " "]
    labels = [(i + 1, int(i < 60), 0) for i in range(120)] + [(None, 1, None), (5, None, 0)]
    rows = stored(spark, documents(texts), labels, tmp_path)
    found = {r.doc_id for r in rows}
    assert set(range(1, 61)) <= found and found <= set(range(1, 61)) | {131, 132, 133}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_no_documents_give_no_sequences(spark, documents, tmp_path):
    assert stored(spark, documents(["a"]).where("false"), [], tmp_path) == []
