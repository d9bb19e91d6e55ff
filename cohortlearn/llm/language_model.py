"""A hidden Markov language model of word sequences.

A text is a sequence of words, closed by an end token. Each token belongs to a
class: frequent words are classes of their own, all others share the class of
their last letters. A hidden state moves from token to token and emits
classes; the class emits the token in proportion to its count in the corpus.
The states are trained by Baum-Welch: every partition adds up the expected
moves and emissions of its texts, Spark sums them, and the next model follows
from the sums. A text's probability is exact, by the scaled forward recursion
over the whole text.

The counts of frequent words travel with the model. The counts of all other
words, whose number grows with the corpus, stay in a table and are joined to
the words of the texts.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.llm.text import LOWER, find_words, hash_words, mix, slices, utf8
from cohortlearn.session import materialise

STATES = 8
FREQUENT_WORDS = 20_000   # words with a class and a broadcast count of their own
ENDINGS = 4_096           # classes of all other words, by their last bytes
ENDING_BYTES = 3
TOLERANCE = 1e-4          # training ends when a round gains less log10 probability a token
STEP = 1.8                # how far training follows each Baum-Welch step; plain steps have 1
PART_TOKENS = 512         # training cuts texts into parts of this length; scoring never does
BLOCK = 4_096             # sums that travel in one row
SCORED_BYTES = 4 << 20    # texts scored side by side
PRIOR = 0.1               # added to every count
_END = np.uint64(0x0E0F0D0C0B0A0901)  # stands for the end token among word hashes


class Vocabulary(NamedTuple):
    """Frequent words by ascending hash with their counts, and the totals of all words.

    Class ``i`` below ``len(hashes)`` is the word ``hashes[i]``; the classes
    after it are endings. ``class_counts`` and ``class_words`` give each class's
    tokens and distinct words in training.
    """

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int
    class_counts: np.ndarray
    class_words: np.ndarray


class Model(NamedTuple):
    start: np.ndarray   # states
    move: np.ndarray    # states x states
    emit: np.ndarray    # states x classes


class Counts(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    score: float        # log10 probability of the counted texts


def _token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, end tokens included, and where each text's tokens begin."""
    data, offsets = utf8(column)
    data = LOWER[data]
    words = find_words(data, offsets)
    last = words.start + words.length - 1
    code = np.zeros(len(last), np.uint32)
    for i in range(ENDING_BYTES):
        code = code * np.uint32(0x01000193) + np.where(words.length > i, data[np.maximum(last - i, 0)], 0)
    ending = (code ^ code >> np.uint32(15)) % np.uint32(ENDINGS)
    hashes = np.insert(hash_words(data, words), words.first[1:], _END)
    ending = np.insert(ending, words.first[1:], 0)
    return hashes, ending, words.first + np.arange(len(words.first))


def _classes(hashes: np.ndarray, ending: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token, and whether it is a frequent word."""
    place = np.searchsorted(frequent, hashes)
    known = frequent[np.minimum(place, len(frequent) - 1)] == hashes if len(frequent) else np.zeros(len(hashes), bool)
    return np.where(known, place, len(frequent) + ending).astype(np.int32), known


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, ending, n`` for each distinct token of all texts; a word is its 64-bit hash.

    Counts are combined within each batch first, so frequent words send one row per batch.
    """
    def run(batches):
        for batch in slices(batches, 0):
            hashes, ending, _ = _token_hashes(batch.column(0))
            word, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(ending[first].astype(np.int32)), pa.array(n)],
                ["word", "ending", "n"])

    counts = docs.select(text).mapInArrow(run, "word long, ending int, n long")
    return counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, frequent: int = FREQUENT_WORDS) -> Vocabulary:
    """What the driver keeps of a stored table of word counts: ``frequent`` words and sums by ending."""
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    top["hash"] = top["word"].to_numpy(np.int64).view(np.uint64)
    top = top.sort_values("hash")
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    count, words = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    count[sums["ending"]], words[sums["ending"]] = sums["n"], sums["words"]
    tokens, distinct = int(count.sum()), int(words.sum())
    np.subtract.at(count, top["ending"].to_numpy(np.int64), top["n"].to_numpy(np.int64))
    np.subtract.at(words, top["ending"].to_numpy(np.int64), 1)
    own = top["n"].to_numpy(np.int64)
    return Vocabulary(top["hash"].to_numpy(np.uint64), own, tokens, distinct,
                      np.concatenate((own, count)), np.concatenate((np.ones(len(own), np.int64), words)))


def _steps(first: np.ndarray):
    """Texts by falling length, and for each step how many of them are that long."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    sizes = length[order]
    return order, np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1 if len(sizes) else 1), "right")


def forward(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of each text's class sequence, all texts side by side."""
    order, active = _steps(first)
    result, begin = np.zeros(len(order)), first[:-1][order]
    forth, state = np.ascontiguousarray(model.move.T), np.repeat(model.start[:, None], len(order), axis=1)
    for t, n in enumerate(active):
        state = forth @ state[:, :n] if t else state[:, :n]
        state = state * np.take(model.emit, classes[begin[:n] + t], axis=1)
        scale = state.sum(axis=0)
        state /= scale
        result[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = result
    return out


def expected_counts(model: Model, classes: np.ndarray, first: np.ndarray, begins: np.ndarray | None = None) -> Counts:
    """Expected starts, moves and emissions of the texts under the model (Baum-Welch).

    ``begins`` tells which sequences begin a text (default: all). The others go
    on from an earlier part: their states start in the model's long-run shares
    and do not count as starts.
    """
    order, active = _steps(first)
    begin, states, kind = first[:-1][order], len(model.start), model.emit.dtype
    begins = np.ones(len(order), bool) if begins is None else begins[order]
    # Tokens lie step by step, so that each step of all texts is one slice.
    at = np.concatenate(([0], np.cumsum(active)))
    classes = classes[np.concatenate([begin[:n] + t for t, n in enumerate(active)] or [begin])]
    seen = np.take(model.emit, classes, axis=1)
    alphas, scales = np.empty_like(seen), np.empty(len(classes), kind)
    forth = np.ascontiguousarray(model.move.T)
    state = np.where(begins, model.start[:, None], _long_run(model.move)[:, None]).astype(kind)
    for t, n in enumerate(active):
        now = seen[:, at[t]:at[t + 1]]
        state = forth @ state[:, :n] if t else state
        state *= now
        share = 1 / np.sum(state, axis=0, out=scales[at[t]:at[t + 1]])
        state *= share
        now *= share
        alphas[:, at[t]:at[t + 1]] = state
    moves, back = np.zeros((states, states)), np.empty((states, 0), kind)
    for t in range(len(active) - 1, -1, -1):
        now, state, ahead = seen[:, at[t]:at[t + 1]], alphas[:, at[t]:at[t + 1]], back.shape[1]
        moves += state[:, :ahead] @ back.T
        # Texts that end here start with an even backward message.
        message = model.move @ back
        now[:, :ahead] *= message
        state[:, :ahead] *= message
        back = now
    emissions = np.stack([np.bincount(classes, state, model.emit.shape[1]) for state in alphas])
    return Counts(alphas[:, :len(order)][:, begins].sum(axis=1, dtype=float), moves * model.move, emissions,
                  np.log10(scales).sum(dtype=float))


def _long_run(move: np.ndarray) -> np.ndarray:
    """Share of each state far from the start of a text."""
    far = np.linalg.matrix_power(move.astype(float), 1 << 10)[0]
    return far / far.sum()


def train(docs: DataFrame, words: Vocabulary, text: str = "text", states: int = STATES,
          iterations: int | None = None, seed: int = 1, tolerance: float = TOLERANCE) -> Model:
    """Baum-Welch over all texts of ``docs``, until it has converged or for at most ``iterations`` rounds.

    It has converged when a round raises the log10 probability of the texts by
    less than ``tolerance`` a token. Early rounds can gain little while the
    states are still alike; as long as the gains grow, training goes on.

    States start from the corpus's class shares, tilted at random, and tend to
    persist. Each round goes ``STEP`` times as far as the Baum-Welch step, so that
    fewer rounds are needed; where that lowers the probability of the
    texts, training returns to the plain step. Long texts are learned from in
    parts. Class sequences are stored once in the shared folder, as bytes that
    need no conversion when every round reads them. Each partition returns sums of the size of the model, which
    are added up block by block.
    """
    frequent, width = words.hashes, len(words.class_counts)
    kind = _class_type(width)

    def encode(batches):
        for batch in slices(batches, 0):
            hashes, ending, first = _token_hashes(batch.column(0))
            classes, _ = _classes(hashes, ending, frequent)
            ends = (first * kind.itemsize).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(classes.astype(kind))]
            ).cast(pa.binary())], ["classes"])

    stored = materialise(docs.select(text).mapInArrow(encode, "classes binary"), "word-classes")
    random = np.random.default_rng(seed)
    share = (words.class_counts + PRIOR) / (words.class_counts + PRIOR).sum()
    emit = share * random.uniform(0.5, 1.5, (states, width))
    move = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(move, 0.9)
    model = _normal(Model(np.ones(states), move, emit), share)
    plain, score, gain = model, -np.inf, np.inf
    for _ in itertools.count() if iterations is None else range(iterations):
        counts = _all_counts(stored, model)
        now = counts.score / max(counts.emit.sum(), 1)
        if now < score and model is not plain:
            model = plain
            continue
        last_gain, gain, score = gain, now - score, now
        plain = _normal(Model(*counts[:3]), share)
        if gain < tolerance and gain <= max(last_gain, 0):
            break
        model = _further(model, plain)
    return plain


def _class_type(width: int) -> np.dtype:
    """The smallest type that stored class sequences of ``width`` classes need."""
    return np.dtype(np.uint16 if width <= 1 << 16 else np.int32)


def _all_counts(stored: DataFrame, model: Model) -> Counts:
    """Expected counts of all stored class sequences under the model."""
    states, width = model.emit.shape
    sent = stored.sparkSession.sparkContext.broadcast(Model(*(part.astype(np.float32) for part in model)))

    def expect(batches):
        total = None
        for batch in _sequences(batches, _class_type(width)):
            counts = expected_counts(sent.value, *batch)
            total = counts if total is None else Counts(*(a + b for a, b in zip(total, counts)))
        if total is not None:
            sums = np.concatenate([np.ravel(part) for part in total])
            yield _blocks({at: sums[at:at + BLOCK] for at in range(0, len(sums), BLOCK)})

    def add(batches):
        total = {}
        for batch in batches:
            ends, values = batch.column(1).offsets.to_numpy(), batch.column(1).values.to_numpy()
            for at, begin, end in zip(batch.column(0).to_pylist(), ends, ends[1:]):
                total[at] = total.get(at, 0) + values[begin:end]
        if total:
            yield _blocks(total)

    schema = "at int, sums array<double>"
    rows = stored.mapInArrow(expect, schema).repartition("at").mapInArrow(add, schema).toArrow()
    sent.destroy()
    sums = np.zeros(states + states * states + states * width + 1)
    for at, part in zip(rows["at"].to_pylist(), rows["sums"]):
        sums[at:at + len(part)] = part.values.to_numpy()
    start, move, emit = np.split(sums[:-1], [states, states + states * states])
    return Counts(start, move.reshape(states, states), emit.reshape(states, width), sums[-1])


def _blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows of sums with the place where each begins."""
    ends = np.cumsum([0, *map(len, sums.values())]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.ListArray.from_arrays(pa.array(ends), np.concatenate([*sums.values()]))],
        ["at", "sums"])


def _further(old: Model, new: Model) -> Model:
    """``new``, gone past by ``STEP`` times the way from ``old``, on the scale of logarithms."""
    def rows(a, b):
        x = b * (b / a) ** (STEP - 1)
        return x / x.sum(axis=-1, keepdims=True)

    return Model(*(rows(a, b) for a, b in zip(old, new)))


def _normal(model: Model, share: np.ndarray) -> Model:
    """Counts turned into probabilities; every state keeps a little of the corpus's class shares."""
    def rows(x):
        return x / x.sum(axis=-1, keepdims=True)

    return Model(rows(model.start + PRIOR), rows(model.move + PRIOR),
                 0.99 * rows(model.emit + 1e-9) + 0.01 * share)


def _sequences(batches, kind: np.dtype, tokens: int = 800_000):
    """Stored class sequences as ``(classes, first, begins)``, in parts and in groups of bounded size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(0).cast(pa.large_binary())
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] // kind.itemsize
        values = np.frombuffer(data, kind, offsets[-1])
        cuts = np.union1d(offsets, np.arange(offsets[0], offsets[-1], PART_TOKENS))
        at = 0
        while at < len(cuts) - 1:
            to = max(at + 1, int(np.searchsorted(cuts, cuts[at] + tokens, "right")) - 1)
            yield values[cuts[at]:cuts[to]], cuts[at:to + 1] - cuts[at], np.isin(cuts[at:to], offsets)
            at = to


def score_texts(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: Model, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Log10 probability of every text, and how many of its tokens were seen in training.

    Returns ``key, n_tokens, n_known, base_score, score`` with a row for every
    row of ``docs``, a stored table, also where keys repeat or are NULL.
    ``counts`` is the stored table that ``words`` came from. ``base_score`` treats tokens as independent: it sums
    ``log10((c + 0.1) / (N + 0.1 * (V + 1)))``. NULL and blank texts hold the
    end token alone.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    log_own = np.log10(words.counts + PRIOR)
    # log10 of the denominator of a token's share in its class.
    log_class = np.log10(words.class_counts + PRIOR * (words.class_words + 1))
    log_class[:len(words.counts)] = log_own
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, 2, SCORED_BYTES):
            hashes, ending, first = _token_hashes(batch.column(2))
            classes, known = _classes(hashes, ending, words.hashes)
            n = np.diff(first)
            path = forward(model, classes, first) / np.log(10) - np.add.reduceat(log_class[classes], first[:-1])
            own = np.where(known, log_own[np.minimum(classes, len(log_own) - 1)], 0) if len(log_own) else known * 0.0
            # One row per text for its frequent words, and one for each other distinct word.
            doc = np.repeat(np.arange(len(n)), n)[~known]
            rare = hashes[~known]
            order = np.lexsort((rare, doc))
            doc, rare = doc[order], rare[order]
            new = np.flatnonzero(np.diff(doc, prepend=-1).astype(bool) | np.append(True, rare[1:] != rare[:-1])[:len(rare)])
            times = np.diff(np.append(new, len(rare)))
            row = batch.column(0).to_numpy()

            def for_texts(values):
                return pa.concat_arrays([values, pa.nulls(len(new), values.type)])

            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((row, row[doc[new]]))),
                for_texts(batch.column(1)),
                # Rows of texts look up no word; numbers of their own spread them over the tasks of the join.
                pa.array(np.concatenate((mix(row.astype(np.uint64)), rare[new])).view(np.int64)),
                pa.array(np.concatenate((n, times)).astype(np.int64)),
                for_texts(pa.array(np.add.reduceat(known.astype(np.int64), first[:-1]))),
                for_texts(pa.array(np.add.reduceat(own, first[:-1]))),
                for_texts(pa.array(path)),
            ], ["row", "id", "word", "n", "known", "own", "path"])

    parts = source.mapInArrow(run, f"row long, id {id_type}, word long, n long, known long, own double, path double")
    is_text, seen = F.col("path").isNotNull(), F.col("count").isNotNull()
    joined = parts.join(counts.select("word", F.col("n").alias("count")), "word", "left")
    total = joined.groupBy("row").agg(
        F.any_value("id", True).alias("id"),
        F.sum(F.when(is_text, F.col("n"))).alias("n_tokens"),
        F.sum(F.when(is_text, F.col("known")).when(seen, F.col("n"))).alias("n_known"),
        F.sum(F.when(is_text, F.col("own")).otherwise(
            F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + PRIOR))).alias("own"),
        F.sum("path").alias("path"))
    everything = float(np.log10(words.tokens + PRIOR * (words.words + 1)))
    return total.select(F.col("id").alias(key), "n_tokens", "n_known",
                        (F.col("own") - F.col("n_tokens") * everything).alias("base_score"),
                        (F.col("own") + F.col("path")).alias("score"))
