"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

1. Every partition of the corpus computes a 48-bit fingerprint of each text
   without white space, and sends its sorted distinct fingerprints to the
   owners of their value ranges. The gaps between sorted fingerprints are
   Golomb-coded (with a power-of-two parameter).
2. An owner decodes what it received and answers each partition with a bitmap
   that marks the fingerprints other partitions sent too.
3. Documents marked there, or repeated within their own partition, are
   suspects. Only the suspects' texts are shuffled, and grouped by their bytes.

An owner's range is sized to about ``OWNER_ROWS`` fingerprints, so no task
grows with the corpus, and copies of one text reach an owner once per
partition at most.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.llm.tables import SPACE, select_ids
from cohortlearn.llm.text import slices, utf8
from cohortlearn.operators.skew import join_by_key
from cohortlearn.session import materialise

FINGERPRINT_BITS = 48
OWNER_ROWS = 1_000_000
_SPACE_BYTES = b" \t\n\v\f\r"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct fingerprints as ``(parameter bits, unary quotients, remainders)``."""
    gaps = np.diff(values, prepend=np.int64(0))
    bits = max(0, int(np.mean(gaps)).bit_length() - 1) if len(gaps) else 0
    ends = np.cumsum((gaps >> bits) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(bits)) & 1
    return bits, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(count: int, bits: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The fingerprints that :func:`golomb_encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1) << bits
    if bits:
        low = np.unpackbits(np.frombuffer(rest, np.uint8), count=count * bits).reshape(count, bits)
        gaps += low.astype(np.int64) @ (np.int64(1) << np.arange(bits))
    return np.cumsum(gaps)


def _digests(batches):
    part = TaskContext.get().partitionId()
    for batch in slices(batches, 1):
        data, offsets = utf8(batch.column(1))
        digests = [hashlib.sha256(data[a:b].tobytes().translate(None, _SPACE_BYTES)).digest()
                   for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(np.full(len(digests), part, np.int32)),
            pa.array([int.from_bytes(d[:FINGERPRINT_BITS // 8], "big") for d in digests], pa.int64()),
            pa.array(digests, pa.binary()),
            pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64()),
        ], ["id", "part", "fingerprint", "digest", "n_chars"])


def _suspects(digests: DataFrame, total: int) -> DataFrame:
    """Ids of the documents whose fingerprint occurs more than once."""
    owners = max(1, -(-total // OWNER_ROWS))

    def send(table: pa.Table) -> pa.Table:
        own = np.unique(table.column("fingerprint").to_numpy())
        rows = []
        for owner in range(owners):
            low, high = (-(-(o << FINGERPRINT_BITS) // owners) for o in (owner, owner + 1))
            values = own[np.searchsorted(own, low):np.searchsorted(own, high)]
            if len(values):
                rows.append((owner, table.column("part")[0].as_py(), len(values),
                             *golomb_encode(values)))
        return pa.table(list(zip(*rows)), schema=sent)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        lists = [golomb_decode(r["n"], r["bits"], r["quotients"], r["remainders"]) for r in rows]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        return pa.table([[r["owner"] for r in rows], [r["part"] for r in rows],
                         [r["n"] for r in rows],
                         [np.packbits(np.isin(x, shared)).tobytes() for x in lists]],
                        schema=answered)

    def receive(table: pa.Table, bitmaps: pa.Table) -> pa.Table:
        values, place, counts = np.unique(table.column("fingerprint").to_numpy(),
                                          return_inverse=True, return_counts=True)
        answers = sorted(bitmaps.to_pylist(), key=lambda r: r["owner"])
        marks = np.concatenate([np.unpackbits(np.frombuffer(r["bitmap"], np.uint8), count=r["n"])
                                for r in answers])
        return table.select(["id"]).filter(pa.array(((counts > 1) | (marks == 1))[place]))

    sent = pa.schema([("owner", pa.int32()), ("part", pa.int32()), ("n", pa.int64()),
                      ("bits", pa.int32()), ("quotients", pa.binary()), ("remainders", pa.binary())])
    answered = pa.schema([("owner", pa.int32()), ("part", pa.int32()), ("n", pa.int64()),
                          ("bitmap", pa.binary())])
    rows = digests.select("id", "part", "fingerprint")
    messages = rows.groupBy("part").applyInArrow(
        send, "owner int, part int, n long, bits int, quotients binary, remainders binary")
    answers = messages.groupBy("owner").applyInArrow(
        answer, "owner int, part int, n long, bitmap binary")
    id_type = digests.schema["id"].dataType.simpleString()
    return (rows.groupBy("part").cogroup(answers.groupBy("part"))
            .applyInArrow(receive, f"id {id_type}").where(F.col("id").isNotNull()).distinct())


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with the one that stands for all texts equal to its own.

    Texts are equal when identical after removing every space, tab, line feed,
    vertical tab, form feed and carriage return; NULL counts as empty. Of equal
    texts the one with the most code points stays, then the smallest key.

    Returns ``key, keep_id, group_size, kept, text_sha256`` with a row per
    input row (SHA-256 of the text without white space, in hex). Rows without
    a key cannot be referred to: each stays, as a group of its own. An empty
    table gives an empty result. Other columns are ignored.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    digests = materialise(source.mapInArrow(
        _digests, f"id {id_type}, part int, fingerprint long, digest binary, n_chars long"),
        "text-digests")
    total = digests.count()
    suspects = materialise(_suspects(digests, total), "duplicate-suspects")
    copies = select_ids(source, suspects, "id", keep=True)
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, "")
    best = F.max(F.struct(F.coalesce(F.length("text"), F.lit(0)), -F.col("id"))).alias("best")
    groups = materialise(
        copies.groupBy(bare.alias("bare")).agg(best, F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.unhex(F.sha2("bare", 256)).alias("digest"), (-F.col("best.col2")).alias("keep_id"),
                F.col("n").alias("group_size"), "n"), "duplicate-groups")
    joined = join_by_key(digests.where("id is not null"), groups, "digest", "n", total, "left")
    alone = digests.where("id is null").withColumns(
        {"keep_id": F.lit(None).cast(id_type), "group_size": F.lit(1).cast("long")})
    keep = F.coalesce("keep_id", "id")
    return joined.unionByName(alone).select(
        F.col("id").alias(key), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(keep == F.col("id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns. Rows that share a key stay or go together."""
    dropped = materialise(duplicate_groups(docs, key, text).where("not kept").select(key),
                          "dropped-duplicates")
    return select_ids(docs, dropped, key, keep=False)
