"""Toxic texts found by a support vector machine on string subsequences.

Two words are alike by the subsequences of three letters they share, with the
word's borders as letters. One that is spread over more letters counts less, so
``idiiot`` still resembles ``idiot``. A sentence is compared with a word by the sum, over its own distinct
words, of a power of their likeness: a string kernel on sentences in which only
similar words count. The Nyström method places sentences in a small space by
their kernel values with some landmark words, in which a linear machine is
trained.

Labels belong to whole documents, and a toxic one is toxic in some sentence
only. Training therefore alternates between picking the most toxic sentence of
each toxic document and separating the picked ones from all harmless ones.

Where words are inflected or compounded, an insult has many forms, each of them
rare, and the forms are spread over the text. They share a beginning, so
beginnings are learned too: those with which several different words of toxic
texts start, but hardly ever several of a harmless one. A document is scored by its
worst sentence and by how many words with such beginnings it has for its length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.llm.quality import training_sample
from cohortlearn.llm.text import IS_SPACE, LOWER, Words, hash_words, slices, utf8
from cohortlearn.session import materialise

SPAN = 6                # letters that a subsequence may be spread over
DECAY = 0.7             # weight of a subsequence for each letter of its spread
POWER = 3               # of the likeness of two words
LEAST = 0.4             # less likeness counts as none
ALTERED = 0.7           # likeness of a short word to itself with a letter put in
SENTENCE_WORDS = 25     # a sentence ends here at the latest
TRAINING_DOCS = 6_000   # labelled texts that are learned from, about
TOXIC_LANDMARKS, COMMON_LANDMARKS = 24, 8
LANDMARK_SHARE = 0.05   # of the toxic texts hold a toxic landmark
TRAINING_SENTENCES = 4  # of each text: those most like the toxic landmarks
STEM_LETTERS = range(4, 9)
STEM_WORDS = 2          # different words of a text that make a beginning count
STEM_SHARE = 0.01       # of the toxic texts have so many words with a toxic beginning
STEM_ODDS = 2           # toxic texts for each harmless one that has them
STEMS = 1_000           # at most, the clearest ones
SLICE_BYTES = 1 << 18

_LETTERS = 32           # a to z, and five classes of other letters
_CODES = _LETTERS ** 3
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))
# First bytes of UTF-8 sequences that hold signs, not letters.
_SIGNS = np.isin(np.arange(256), [0xC2, 0xE2, 0xEF, 0xF0])


class Model(NamedTuple):
    """Landmarks with their weights, toxic beginnings, and what turns a text's two values into log-odds."""

    table: np.ndarray
    weight: np.ndarray
    stems: np.ndarray
    slope: np.ndarray     # for the worst sentence, and for words with toxic beginnings
    level: float


class Spelling(NamedTuple):
    """Words of several texts: their letters (1 to 31), and where each word and each text begins."""

    letters: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray      # number of each word's text
    sentence: np.ndarray  # number of each word's sentence, counted over all texts


def spell(data: np.ndarray, offsets: np.ndarray) -> Spelling:
    """Words in lower case without the signs inside them.

    Letters that signs or single spaces keep apart (``i-d-i-o-t``, ``i d i o t``,
    ``id*iot``) are one word: parts join if one has at most two letters and no
    space is between them, or if both are single letters.
    """
    whole = (data & 0xC0) != 0x80  # one place for each character
    after = np.append(data[1:], np.uint8(0))[whole]
    byte, offsets = LOWER[data[whole]], np.append(0, np.cumsum(whole))[offsets]
    letter = np.where((byte >= 97) & (byte <= 122), byte - 96, 0)
    letter = np.where((byte >= 0xC0) & ~_SIGNS[byte], 27 + after % 5, letter).astype(np.uint8)
    inside = np.concatenate([[False], letter > 0, [False]])
    fresh = np.zeros(len(byte) + 1, bool)
    fresh[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    length, gap = end - start, start[1:] - end[:-1]
    spaces = np.append(0, np.cumsum(IS_SPACE[byte]))
    spaced = spaces[start[1:]] > spaces[end[:-1]]
    short = np.minimum(length[1:], length[:-1])
    single = np.maximum(length[1:], length[:-1]) == 1
    joined = (text[1:] == text[:-1]) & np.where(spaced, single & (gap == 1), (short <= 2) & (gap <= 3))
    first = np.flatnonzero(np.append(True, ~joined))[:len(start)]
    sizes = np.add.reduceat(length, first) if len(first) else length
    text = text[first]
    # Sentences: numbered by the ends before a word, then cut to a bounded number of words.
    mark = np.append(0, np.cumsum(_ENDS[byte]))[start[first]] + text
    new = np.append(True, mark[1:] != mark[:-1])[:len(first)] if len(first) else np.zeros(0, bool)
    place = np.arange(len(first)) - np.maximum.accumulate(np.where(new, np.arange(len(first)), 0))
    sentence = np.cumsum(new | (place % SENTENCE_WORDS == 0)) - 1
    return Spelling(letter[letter > 0], np.append(0, np.cumsum(sizes))[:-1].astype(np.int64), sizes, text, sentence)


def subsequences(letters: np.ndarray, word: np.ndarray):
    """``(places of first letters, codes, weight)`` of all subsequences, one way of spreading them at a time."""
    wide = letters.astype(np.int32)
    for last in range(2, SPAN):
        places = np.flatnonzero(word[last:] == word[:-last]) if len(word) > last else np.zeros(0, np.int64)
        for middle in range(1, last):
            yield places, (wide[places] << 10) | (wide[places + middle] << 5) | wide[places + last], DECAY ** last


def _norms(letters: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    """Length of each word's vector of subsequence weights."""
    keys, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
    for places, codes, weight in subsequences(letters, word):
        keys.append(word[places].astype(np.int64) * _CODES + codes)
        weights.append(np.full(len(places), weight))
    keys, weights = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[:len(keys)]
    total = np.add.reduceat(weights[order], first) if len(first) else weights
    return np.sqrt(np.bincount(keys[first] // _CODES, total ** 2, n))


def landmark_table(words: list[bytes]) -> np.ndarray:
    """Weight of each subsequence (row) in each landmark (column), columns of length 1.

    Landmarks are given by their letters as numbers, see :class:`Spelling`.
    """
    table = np.zeros((_CODES, len(words)), np.float32)
    for column, word in enumerate(words):
        letters = np.frombuffer(b"\0" + word + b"\0", np.uint8)
        for _, codes, weight in subsequences(letters, np.zeros(len(letters), int)):
            np.add.at(table[:, column], codes, weight)
    return table / np.maximum(np.linalg.norm(table, axis=0), 1e-12)


def _spread(length: np.ndarray) -> np.ndarray:
    """The least length of a word's vector: that of a word without repeated subsequences."""
    each = [np.maximum(length - last, 0) * (last - 1) * DECAY ** (2 * last) for last in range(2, SPAN)]
    return np.sqrt(np.sum(each, axis=0))


def likeness(words: Spelling, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel values of words with all landmarks.

    Returns the values for some distinct words, the places of the words that
    have one, and for each place its row of values. All other words have fewer
    than three letters or are less like every landmark than ``LEAST``, which
    counts as zero.
    """
    hashes = hash_words(words.letters, Words(words.start, words.length, words.start))
    _, chosen, place = np.unique(hashes, return_index=True, return_inverse=True)

    def take(chosen):
        """Letters, word number and first places of some words."""
        length = words.length[chosen] + 2  # a border, 0, on each side
        word = np.repeat(np.arange(len(chosen)), length)
        begin = np.append(0, np.cumsum(length))[:-1]
        letters = words.letters.take(np.repeat(words.start[chosen] - 1 - begin, length) + np.arange(len(word)),
                                     mode="clip")
        letters[begin] = letters[begin + length - 1] = 0
        return letters, word, begin

    # No landmark shares more of a subsequence than the largest of them, so most words need no closer look.
    letters, word, _ = take(chosen)
    most, bound = table.max(axis=1, initial=0), np.zeros(len(letters), np.float32)
    for places, codes, weight in subsequences(letters, word):
        bound[places] += most[codes] * np.float32(weight)
    least = 0.999 * LEAST * _spread(words.length[chosen] + 2)
    near = np.flatnonzero((np.bincount(word, bound, len(chosen)) >= least) & (words.length[chosen] > 2))
    letters, word, begin = take(chosen[near])
    shared = np.zeros((len(letters), table.shape[1]), np.float32)
    for places, codes, weight in subsequences(letters, word):
        hit = most[codes] > 0
        shared[places[hit]] += table[codes[hit]] * np.float32(weight)
    total = np.add.reduceat(shared, begin, axis=0) if len(begin) else shared
    # The exact length of a vector takes longest; only words that may be like one landmark need it.
    kept = total.max(axis=1, initial=0) >= least[near]
    near, total = near[kept], total[kept]
    letters, word, begin = take(chosen[near])
    alike = total / _norms(letters, word, len(begin))[:, None]
    row = np.full(len(chosen), -1)
    row[near] = np.arange(len(near))
    found = np.flatnonzero(row[place] >= 0)
    return np.where(alike >= LEAST, alike, 0) ** POWER, found, row[place[found]]


def _by_sentence(words: Spelling, found: np.ndarray, row: np.ndarray):
    """Sentences with a word like some landmark: ``(text of each, sentence and row of each distinct word)``."""
    rows = row.max(initial=0) + 1
    pairs, first = np.unique(words.sentence[found] * rows + row, return_index=True)
    sentence, place = np.unique(pairs // rows, return_inverse=True)
    text = np.zeros(len(sentence), int)
    text[place] = words.text[found[first]]
    return text, place, pairs % rows


def beginnings(words: Spelling) -> np.ndarray:
    """The first letters of each word as one number, five bits a letter, zeros after a short word."""
    code = np.zeros(len(words.start), np.int64)
    for i in range(STEM_LETTERS[-1]):
        code = (code << 5) | np.where(i < words.length, words.letters.take(words.start + i, mode="clip"), 0)
    return code


def _distinct(words: Spelling, chosen: np.ndarray) -> np.ndarray:
    """The places in ``chosen`` without words that repeat another one of their text."""
    hashes = hash_words(words.letters, Words(words.start[chosen], words.length[chosen], words.start[chosen]))
    _, word = np.unique(hashes, return_inverse=True)
    return chosen[np.unique(words.text[chosen] * (len(chosen) + 1) + word, return_index=True)[1]]


def stem_share(words: Spelling, stems: np.ndarray, n: int) -> np.ndarray:
    """Different words of each of ``n`` texts that begin with a stem, over the root of its length.

    By chance a long text has some, too; their number strays by that root.
    """
    if not len(stems):
        return np.zeros(n)
    code = beginnings(words)
    stem = np.searchsorted(stems[:, 0], code, "right") - 1
    found = _distinct(words, np.flatnonzero((stem >= 0) & (code <= stems[stem, 1])))
    return np.bincount(words.text[found], minlength=n) / np.sqrt(
        np.bincount(words.text, minlength=n) + SENTENCE_WORDS)


def _shared_beginnings(batches):
    """``label, stem`` for every beginning that several different words of a text share."""
    for batch in slices(batches, 1, SLICE_BYTES):
        words = spell(*utf8(batch.column(1)))
        chosen = _distinct(words, np.arange(len(words.start)))
        code, text = beginnings(words)[chosen], words.text[chosen]
        for size in STEM_LETTERS:
            long = words.length[chosen] >= size
            stem, place = np.unique(code[long] >> 5 * (STEM_LETTERS[-1] - size), return_inverse=True)
            pairs, times = np.unique(text[long] * (len(stem) + 1) + place, return_counts=True)
            pairs = pairs[times >= STEM_WORDS]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(pairs // (len(stem) + 1))),
                                              pa.array(stem[pairs % (len(stem) + 1)], pa.int64())], ["label", "stem"])


def choose_stems(sample: DataFrame) -> np.ndarray:
    """Beginnings that mark toxic texts, as rows of the least and the greatest number of :func:`beginnings`."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    counts = sample.mapInArrow(_shared_beginnings, "label int, stem long").groupBy("stem").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    odds = (F.col("toxic") + 1) / (F.col("clean") + 1 + sizes.get(0, 0) / 1000)
    often = counts.where((F.col("toxic") > max(2.0, STEM_SHARE * sizes.get(1, 0))) & (odds > STEM_ODDS))
    stems = []
    for row in sorted(often.orderBy(odds.desc(), "stem").limit(STEMS).collect(), key=lambda r: r["stem"]):
        # Shorter ones come first, as no letter is zero; they include the longer ones.
        rest = 5 * STEM_LETTERS[-1] - 5 * -(-row["stem"].bit_length() // 5)
        least = row["stem"] << rest
        if not any(a <= least <= b for a, b in stems):
            stems.append((least, least + (1 << rest) - 1))
    return np.array(sorted(stems), np.int64).reshape(-1, 2)


def _distinct_words(batches):
    """``label, word`` for every distinct word of each text."""
    for batch in slices(batches, 1, SLICE_BYTES):
        words = spell(*utf8(batch.column(1)))
        letters = words.letters.tobytes()
        seen = {(text, letters[a:a + n]) for text, a, n in
                zip(words.text.tolist(), words.start.tolist(), words.length.tolist()) if n > 2}
        texts = pa.array([text for text, _ in seen], pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(texts), pa.array([w for _, w in seen], pa.binary())],
                                         ["label", "word"])


def choose_landmarks(sample: DataFrame) -> list[bytes]:
    """Words that mark toxic texts most clearly, and the most common words of the others."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    counts = materialise(sample.mapInArrow(_distinct_words, "label int, word binary").groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")), "words")
    odds = (F.col("toxic") + 1) / (F.col("clean") + 1 + sizes.get(0, 0) / 1000)
    often = counts.where(F.col("toxic") > max(2.0, LANDMARK_SHARE * sizes.get(1, 0)))
    toxic = often.orderBy(odds.desc(), "word").limit(TOXIC_LANDMARKS)
    common = counts.orderBy(F.desc("clean"), "word").limit(COMMON_LANDMARKS)
    return list(dict.fromkeys(bytes(r["word"]) for r in [*toxic.collect(), *common.collect()]))


def _sentences(table: np.ndarray, stems: np.ndarray):
    """``label, sentences, stems``: kernel values of a text's sentences most like any landmark, and its stem share."""
    def run(batches):
        for batch in slices(batches, 1, SLICE_BYTES):
            words = spell(*utf8(batch.column(1)))
            values, found, row = likeness(words, table)
            text, place, row = _by_sentence(words, found, row)
            total = np.zeros((len(text), table.shape[1]), np.float32)
            np.add.at(total, place, values[row])
            picked = [np.zeros((1, table.shape[1]), np.float32)] * batch.num_rows
            for i in np.unique(text):
                rows = np.flatnonzero(text == i)
                strongest = rows[np.argsort(-total[rows].max(axis=1), kind="stable")[:TRAINING_SENTENCES]]
                picked[i] = np.concatenate([picked[i], total[strongest]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p.tobytes() for p in picked], pa.binary()),
                                              pa.array(stem_share(words, stems, batch.num_rows))],
                                             ["label", "sentences", "stems"])
    return run


def _separate(points: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    weight, inside = np.zeros(points.shape[1]), np.ones(len(points), bool)
    ridge = np.eye(points.shape[1])
    ridge[-1, -1] = 1e-6  # the constant is not held back
    for _ in range(50):
        rows = points[inside]
        weight = np.linalg.solve(ridge + rows.T @ rows, rows.T @ side[inside])
        now = side * (points @ weight) < 1
        if (now == inside).all():
            break
        inside = now
    return weight


def _log_odds(values: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and level of a logistic regression on a few numbers, held back a little."""
    x = np.column_stack([values, np.ones(len(values))])
    at = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ at)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(at)), x.T @ (label - p) - 0.01 * at)
        at += step
        if np.abs(step).max() < 1e-8:
            break
    return at[:-1], float(at[-1])


def fit(sample: DataFrame) -> Model:
    """Learn from ``label, text`` (label 0 or 1), a stored table bounded to about ``TRAINING_DOCS`` rows.

    Landmarks, beginnings and a few sentences of each text, as numbers, reach
    Spark's driver. Without any rows every text scores 0.5; with one class only, all
    score alike, towards that class.
    """
    words = choose_landmarks(sample)
    table, stems = landmark_table(words), choose_stems(sample)
    rows = sample.mapInArrow(_sentences(table, stems), "label int, sentences binary, stems double").collect()
    label = np.array([r["label"] for r in rows], float)
    if len(set(label)) < 2 or not words:
        odds = np.log((label.sum() + 1) / (len(label) - label.sum() + 1))
        return Model(table, np.zeros(len(words)), stems, np.zeros(2), float(odds))
    # An order that does not depend on how the rows arrived.
    rows.sort(key=lambda r: (r["label"], bytes(r["sentences"]), r["stems"]))
    label.sort()
    sentences = [np.frombuffer(r["sentences"], np.float32).reshape(-1, len(words)) for r in rows]
    first = np.append(0, np.cumsum([len(s) for s in sentences]))[:-1]
    text = np.repeat(np.arange(len(rows)), [len(s) for s in sentences])
    values = np.concatenate(sentences).astype(float)
    # Nyström: the inverse root of the landmarks' own kernel matrix makes inner products of kernel values.
    own = np.maximum(table.T @ table, 0).astype(float)
    size, axes = np.linalg.eigh(np.where(own >= LEAST, own, 0) ** POWER)
    kept = size > 1e-6
    root = axes[:, kept] / np.sqrt(size[kept])
    points = np.column_stack([values @ root, np.ones(len(values))])
    toxic = label[text] == 1
    # The first pick is the sentence most like a landmark; later ones are the most toxic.
    worst, picked = values.max(axis=1), None
    for _ in range(20):
        order = np.lexsort((-worst, text))
        chosen = np.zeros(len(text), bool)
        chosen[order[first]] = True
        if picked is not None and (chosen == picked).all():
            break
        picked = chosen
        used = picked | ~toxic
        weight = _separate(points[used], np.where(toxic, 1.0, -1.0)[used])
        worst = points @ weight
    folded = root @ weight[:-1]
    # A tenth of the toxic texts count again, as if an inserted letter disguised their words.
    evidence = np.column_stack([np.maximum.reduceat(values @ folded, first), [r["stems"] for r in rows]])
    disguised = evidence[label == 1][::10] * [ALTERED ** POWER, 1]
    slope, level = _log_odds(np.concatenate([evidence, disguised]), np.append(label, np.ones(len(disguised))))
    return Model(table, folded, stems, slope, level)


def score_texts(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """Probability that each text is toxic; one without words scores as a harmless sentence."""
    words = spell(data, offsets)
    values, found, row = likeness(words, model.table)
    text, place, row = _by_sentence(words, found, row)
    worst = np.zeros(len(offsets) - 1)
    np.maximum.at(worst, text, np.bincount(place, (values @ model.weight)[row], len(text)))
    evidence = np.column_stack([worst, stem_share(words, model.stems, len(worst))])
    return 1 / (1 + np.exp(-(evidence @ model.slope + model.level)))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Model:
    """A model learned from about ``TRAINING_DOCS`` labelled documents, chosen by a hash of their key."""
    sample = training_sample(docs, labels, label="toxic", limit=TRAINING_DOCS)
    return fit(materialise(sample.dropDuplicates(["label", "text"]), "toxicity-sample"))


def toxicity_scores(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row; NULL counts as empty, repeated texts score alike."""
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def run(batches):
        for batch in slices(batches, 1, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score_texts(*utf8(batch.column(1)), model))], ["id", "score"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", key)
