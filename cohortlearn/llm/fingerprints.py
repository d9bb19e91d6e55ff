"""Document fingerprints whose likeness follows how well texts compress together.

A text is parsed into dictionary phrases as in Lempel-Ziv compression: each
phrase is the shortest string not seen as a phrase before. Texts that share
long passages share many phrases. The phrase set is summarised by minimum
hashes, one for each of ``SLOTS`` parts of the hash range, and the share of
equal minima estimates the overlap of two phrase sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlearn.llm.text import mix, slices, utf8

SLOTS = 128
_FACTOR, _MASK, _EMPTY = 0x9E3779B97F4A7D, 0xFFFFFFFFFFFF00, 0x3C6EF372FE9500


def phrases(text: bytes) -> np.ndarray:
    """Hashes of the text's phrases, each made from the phrase it extends and the byte added.

    The end of a text that only repeats an earlier phrase adds nothing.
    """
    known: dict[int, int] = {}
    find = known.get
    phrase: int | None = _EMPTY
    for byte in text:
        step = phrase + byte
        phrase = find(step)
        if phrase is None:
            known[step] = step * _FACTOR & _MASK
            phrase = _EMPTY
    return np.fromiter(known.values(), np.uint64, len(known))


def signature(text: bytes) -> np.ndarray:
    """The smallest phrase hash in each part of the hash range, cut to a byte from 1 to 255.

    A part without phrases borrows the minimum of the next part that has one,
    mixed with the distance. An empty text gives zeros.
    """
    hashes = np.sort(mix(phrases(text)))
    if not len(hashes):
        return np.zeros(SLOTS, np.uint8)
    slot = (hashes >> np.uint64(57)).astype(np.int64)  # SLOTS is 2 ** 7
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    filled = np.append(slot[first], slot[first[0]] + SLOTS)
    place = np.searchsorted(filled, np.arange(SLOTS))
    distance = (filled[place] - np.arange(SLOTS)).astype(np.uint64)
    least = hashes[first][place % len(first)]
    return (mix(least + distance) % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def text_fingerprints(docs: DataFrame, key: str = "doc_id", **texts: str) -> DataFrame:
    """The key of every row and the fingerprints of one or more of its texts.

    ``texts`` gives each new column the column it is made from; without any,
    ``fingerprint`` is made from ``text``. A fingerprint is two hex digits for
    each slot. Equal texts have equal fingerprints. NULL counts as empty, and
    an empty text has a fingerprint of zeros. Repeated rows give repeated
    rows; other columns are ignored.
    """
    texts = texts or {"fingerprint": "text"}
    source = docs.select(F.col(key).alias("id"), *(F.col(c).alias(f"t{i}") for i, c in enumerate(texts.values())))
    names = [f"f{i}" for i in range(len(texts))]

    def run(batches):
        for batch in slices(batches, 1):
            marks = []
            for column in batch.columns[1:]:
                data, offsets = utf8(column)
                marks.append(pa.array([signature(data[a:b].tobytes()).tobytes().hex()
                                       for a, b in zip(offsets[:-1], offsets[1:])], pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *marks], ["id", *names])

    id_type = source.schema["id"].dataType.simpleString()
    made = source.mapInArrow(run, ", ".join([f"id {id_type}", *(f"{n} string" for n in names)]))
    return made.toDF(key, *texts)


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree, from 0 to 1; NULL if either is missing."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        both = [np.frombuffer(utf8(x)[0].tobytes(), np.uint16).reshape(-1, SLOTS) for x in (a, b)]
        return pa.array((both[0] == both[1]).mean(axis=1))

    return F.when(a.isNotNull() & b.isNotNull(), compare(F.coalesce(a, F.lit("0" * 2 * SLOTS)),
                                                         F.coalesce(b, F.lit("0" * 2 * SLOTS))))
