"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut only where they exceed a sequence. Which pieces share a
sequence is planned from the histogram of piece lengths alone: best fit,
longest first, places whole groups of equal lengths at once. The plan says for
each length which ranks take which slots; pieces then look up their slot by
their rank among the pieces of the same length. The plan's size depends on the
sequence length, not on the number of documents.
"""

from __future__ import annotations

import array
import functools
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cohortlearn.llm.text import slices, utf8
from cohortlearn.session import materialise

SEQUENCE_TOKENS = 2048
# A worker remembers the tokens of words up to this many bytes in total.
REMEMBERED_BYTES = 80 << 20
# Ranks within a length are counted in groups of about this many pieces.
RANK_ROWS = 50_000

# A comma or full stop between a letter and white space.
_CLOSING = re.compile(rb"(?<=[a-z])([.,])(?=\s|$)")


class WordTokenizer:
    """Token ids of texts for a tokenizer that treats words apart from each other.

    Each distinct word is tokenised once and remembered. This is exact only for
    byte-level tokenizers that ignore case, drop white space and split there
    and at punctuation.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self._tokenizer = Tokenizer.from_str(definition)
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Words in use, and those not used since the last change of generations, which the next one forgets.
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._size = 0
        sample = "Red, gr\u00fcn\nblue. "
        whole = array.array("I", self._tokenizer.encode(sample, add_special_tokens=False).ids).tobytes()
        if self.encode([sample.encode()]) != [whole]:
            raise ValueError("this tokenizer does not treat words apart from each other")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        split = [self._split(text) for text in texts]
        if self._size > REMEMBERED_BYTES // 2:
            self._known, self._older, self._size = {}, self._known, 0
        known, older = self._known, self._older
        for words in split:
            for word in set(words).difference(known):
                ids = older.get(word)
                if ids is None:
                    ids = array.array("I", self._word_ids(word.decode())).tobytes()
                known[word] = ids
                self._size += len(word) + len(ids) + 150
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _split(self, text: bytes) -> list[bytes]:
        low = text.lower()
        if any(name in low for name in self._special):  # their case matters
            return text.split()
        return _CLOSING.sub(rb" \1", low).split()

    def _word_ids(self, word: str) -> list[int]:
        if word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            # Nothing to normalise or to split: the model can take the word as it is.
            if not word.isascii():
                word = self._bytes.pre_tokenize_str(word)[0][0]
            return [token.id for token in self._tokenizer.model.tokenize(word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenized_pieces(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text",
                     end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each text's token ids, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    ``definition`` is the tokenizer's JSON text. Returns ``key, piece, start,
    length, ids``: the piece's number from 0, the ids before it, and its own
    ids as little-endian unsigned 32-bit numbers. NULL and blank texts give one
    piece holding the end alone; repeated rows give repeated pieces.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches):
        encoder = _tokenizer(definition)
        for batch in slices(batches, 1):
            data, offsets = utf8(batch.column(1))
            ids = [x + end for x in encoder.encode([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])])]
            counts = [-(-len(x) // step) for x in ids]
            number = np.concatenate([np.arange(n) for n in counts])
            pieces = [x[i:i + step] for x in ids for i in range(0, len(x), step)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(ids)), counts))),
                pa.array(number.astype(np.int32)), pa.array(number * capacity),
                pa.array(np.array([len(x) // 4 for x in pieces])), pa.array(pieces, pa.binary()),
            ], ["id", "piece", "start", "length", "ids"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, piece int, start long, length long, ids binary"
                             ).withColumnRenamed("id", key)


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best fit over a histogram of lengths.

    Returns ``(length, first rank, last rank, sequence, offset)``: the first
    of these ranks goes to that sequence, each further one to the next
    sequence, all at the same offset.
    """
    plan, free, sequence = [], {}, 0  # free: room left -> groups of (first sequence, number)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left and (room := next((r for r in range(length, capacity) if free.get(r)), None)):
            first, number = free[room].pop()
            used = min(number, left)
            if number > used:
                free[room].append((first + used, number - used))
            plan.append((length, rank, rank + used - 1, first, capacity - room))
            free.setdefault(room - length, []).append((first, used))
            rank, left = rank + used, left - used
        each = capacity // length
        for fill, number in ((each, left // each), (left % each, 1)):
            if fill and number:
                for i in range(fill):
                    plan.append((length, rank, rank + number - 1, sequence, i * length))
                    rank += number
                free.setdefault(capacity - fill * length, []).append((sequence, number))
                sequence += number
    return plan


def assign_slots(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces``, a stored table, with the ``sequence_id`` and ``offset`` each piece takes.

    Pieces have a ``length`` from 1 to ``capacity``. ``order`` names the columns
    that tell pieces apart; pieces equal in all of them are interchangeable.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = max(1, sum(counts.values()) // RANK_ROWS)
    plan = pd.DataFrame(plan_slots(counts, capacity), dtype="int64",
                        columns=["length", "_first", "_last", "_sequence", "offset"])
    schema = T.StructType([T.StructField(c, T.LongType()) for c in plan.columns])
    slots = F.broadcast(pieces.sparkSession.createDataFrame(plan, schema))
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = rows.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_group", (F.sum("_n").over(Window.partitionBy("length").orderBy("_group"))
                             - F.col("_n")).alias("_before"))
    ranked = rows.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy(*order)) - 1)
    return (ranked.join(before, ["length", "_group"])
            .withColumn("_rank", F.col("_rank") + F.col("_before")).join(slots, "length")
            .where(F.col("_rank").between(F.col("_first"), F.col("_last")))
            .select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
                    "offset"))


def pack(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", end_id: int = 0,
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``key, piece, start, length, ids_crc32, sequence_id, offset``; the
    checksum is that of the piece's ids (see :func:`tokenized_pieces`). Ids
    themselves are not shuffled; :func:`sequences` gathers them.
    """
    pieces = tokenized_pieces(docs, definition, key, text, end_id, capacity)
    light = materialise(pieces.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                        "token-pieces")
    return assign_slots(light, [key, "piece", "ids_crc32"], capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """Training sequences ``(sequence_id, ids)`` from placed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
