"""Supervised text quality from learned subword embeddings.

A document is the average of learned vectors, one for each hashed word, each
word that repeats the one before it, and each hashed character n-gram of its
text. A fixed number of zero vectors joins every average, so a few odd
characters do not decide on a short text. A softmax layer turns the average
into class probabilities. Vectors and layer are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled texts.

Both layers are linear, so for scoring they fold into one number per hash
bucket: a score is the mean of these numbers over the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.llm.text import IS_SPACE, WINDOW_BYTES, find_words, hash_words, slices, utf8

BUCKETS = 1 << 18       # half for words, half for n-grams
DIMENSIONS = 16
NGRAMS = (3, 4)         # bytes; white space counts only as a word's border
TRAINING_DOCS = 4_000   # labelled texts that are learned from, about
EPOCHS = 5
RATE = 0.5
ZERO_VECTORS = 50

_HALF = BUCKETS // 2
_REPEATED = 0  # the bucket of all words equal to the word before them


class Model(NamedTuple):
    """``bias`` plus the average of ``weight[bucket]`` is the log-odds of class 1."""

    weight: np.ndarray
    bias: float


def _windows(data: np.ndarray, offsets: np.ndarray):
    """Feature buckets of all texts as ``(text number per feature, bucket)``, in bounded windows."""
    words = find_words(data, offsets)
    text, word = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first)), hash_words(data, words)
    yield text, (word % np.uint64(_HALF - 1)).astype(np.int64) + 1
    again = text[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])]
    yield again, np.full(len(again), _REPEATED)
    space = IS_SPACE[data]
    byte = np.where(space, np.uint8(32), data)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    for at in range(0, len(data), WINDOW_BYTES):
        for n in NGRAMS:
            end = min(at + WINDOW_BYTES, len(data) - n + 1)
            if end <= at:
                continue
            code = np.zeros(end - at, np.uint32)
            whole = np.ones(end - at, bool)
            for i in range(n):
                code = (code ^ byte[at + i:end + i]) * np.uint32(0x01000193)
                if i:
                    whole &= ~first[at + i:end + i]
                if 0 < i < n - 1:
                    whole &= ~space[at + i:end + i]
            code ^= code >> np.uint32(15)
            place = np.flatnonzero(whole)
            yield (np.searchsorted(offsets, place + at, "right") - 1,
                   _HALF + (code[place] % np.uint32(_HALF)).astype(np.int64))


def _collect(batches):
    for batch in slices(batches, 1):
        found = [np.zeros((0,), np.int64)]
        for text, bucket in _windows(*utf8(batch.column(1))):
            found.append(text * BUCKETS + bucket)
        seen, times = np.unique(np.concatenate(found), return_counts=True)
        cuts = np.searchsorted(seen, np.arange(batch.num_rows + 1) * BUCKETS).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.ListArray.from_arrays(pa.array(cuts), pa.array((seen % BUCKETS).astype(np.int32))),
            pa.ListArray.from_arrays(pa.array(cuts), pa.array(times.astype(np.float32)))],
            ["label", "bucket", "times"])


def fit(texts: DataFrame, label: str = "label", text: str = "text", seed: int = 1) -> Model:
    """Learn from labelled texts (label 0 or 1), a table already bounded to about ``TRAINING_DOCS`` rows.

    Their hashed features are brought to the driver. Without any rows, or with
    one class only, the model still scores: towards that class, or 0.5.
    """
    rows = texts.select(F.col(label).cast("int").alias("label"), F.col(text).alias("text")).mapInArrow(
        _collect, "label int, bucket array<int>, times array<float>").toArrow().combine_chunks()
    labels = rows.column("label").to_numpy()
    examples = []
    for i in range(rows.num_rows):
        bucket, times = rows.column("bucket")[i].values, rows.column("times")[i].values
        if len(bucket):
            share = times.to_numpy(zero_copy_only=False)
            examples.append((bucket.to_numpy(zero_copy_only=False), share / (share.sum() + ZERO_VECTORS), labels[i]))
    random = np.random.default_rng(seed)
    # An order that does not depend on how the rows arrived.
    examples.sort(key=lambda e: (len(e[0]), e[0][:8].tolist(), e[1][:8].tolist(), e[2]))
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(examples)):
            bucket, share, target = examples[i]
            average = share @ vectors[bucket]
            odds = np.exp((z := average @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[target] -= 1
            back = layer @ error
            layer -= rate * np.outer(average, error)
            bias -= rate * 0.1 * error
            # Shares shrink with a text's length; the root keeps long texts' vectors moving too.
            vectors[bucket] -= (rate * np.sqrt(len(bucket))) * np.outer(share, back)
    contrast = layer[:, 1] - layer[:, 0]
    return Model((vectors @ contrast).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """Probability of class 1 for each text; a text without features gets the bias alone."""
    n = len(offsets) - 1
    total, count = np.zeros(n), np.zeros(n)
    for text, bucket in _windows(data, offsets):
        total += np.bincount(text, model.weight[bucket], n)
        count += np.bincount(text, minlength=n)
    return 1 / (1 + np.exp(-(model.bias + total / (count + ZERO_VECTORS))))


def training_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality", limit: int = TRAINING_DOCS) -> DataFrame:
    """About ``limit`` labelled texts ``(label, text)``, chosen by a hash of their key.

    Labels other than 0 and 1 are ignored. The sample is the same in every run.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("label"))
    share = limit / max(known.count(), limit)
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("label", "text")


def quality_scores(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row; NULL counts as empty, repeated texts score alike."""
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def run(batches):
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score_texts(*utf8(batch.column(1)), model))], ["id", "score"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", key)


def good_documents(docs: DataFrame, model: Model, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns."""
    place = docs.columns.index(text)

    def run(batches):
        for batch in slices(batches, place):
            yield batch.filter(pa.array(score_texts(*utf8(batch.column(place)), model) >= least))

    return docs.mapInArrow(run, docs.schema)
