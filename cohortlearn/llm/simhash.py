"""Near-duplicates by SimHash fingerprints, looked up through the Golay code.

A text's 64-bit fingerprint is the bitwise majority of the hashes of its word
shingles. To find fingerprints that differ in up to two bits without comparing
all pairs, a fingerprint is cut into three segments. Two errors leave at least
one segment untouched, and the next segment has at most two. Segments fit the
perfect binary Golay code of length 23: every word within one flip of a
segment is decoded to its nearest codeword, which gives up to six codeword
indices, and two segments at most two flips apart always have one in common.
An exact segment with a codeword index of the next one is a key; fingerprints
that share a key are verified bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.llm.components import components
from cohortlearn.llm.tables import select_ids
from cohortlearn.llm.text import LOWER, slices, utf8
from cohortlearn.operators.skew import join_by_key
from cohortlearn.session import materialise

HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length of each part of the fingerprint
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1

# Comparing all pairs of a key's n fingerprints takes n/2 comparisons for each;
# beyond this n it is cheaper to meet at the 65 values within one flip of each.
PAIRWISE = 130

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(data: np.ndarray, width: int) -> int:
    """SimHash of one lower-cased UTF-8 text; 0 for a text without words."""
    words = data.tobytes().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in
                          zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())),
                         "<u8", len(words) - width + 1)
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8, dtype=np.int64) * 256
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little"), "little")


def fingerprints(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``(id, fp)`` of every row; fp holds the 64 bits as a signed long."""
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def run(batches):
        for batch in slices(batches, 1):
            data, offsets = utf8(batch.column(1))
            values = [fingerprint(LOWER[data[a:b]], width) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fp"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fp long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator, over GF(2)."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return words


def golay_corrections() -> np.ndarray:
    """For each of the 2,048 remainders, the one pattern of up to three errors that has it."""
    flips = np.concatenate(([0], 1 << np.arange(23)))
    errors = np.unique(flips[:, None, None] ^ flips[:, None] ^ flips)
    out = np.zeros(2048, np.int64)
    out[_remainder(errors)] = errors
    return out


def codeword_indices(segment: np.ndarray, length: int, corrections: np.ndarray) -> np.ndarray:
    """Indices of the codewords nearest to each segment and its one-flip neighbours (n x length+1)."""
    near = segment[:, None] ^ np.concatenate(([0], 1 << np.arange(length)))
    return (near ^ corrections[_remainder(near)]) >> 11


def _keys(batches):
    corrections = golay_corrections()
    for batch in batches:
        fp = batch.column(0).to_numpy(zero_copy_only=False)
        parts = [(fp >> first) & ((1 << length) - 1) for first, length in SEGMENTS]
        for i, exact in enumerate(parts):
            j = (i + 1) % len(parts)
            index = np.sort(codeword_indices(parts[j], SEGMENTS[j][1], corrections), axis=1)
            row, column = np.nonzero(np.diff(index, axis=1, prepend=-1))
            key = (np.int64(i) << 34) | (exact[row] << 12) | index[row, column]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fp[row])], ["key", "fp"])


def near_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints within ``max_distance`` bits.

    ``values`` is a stored table of distinct fingerprints ``fp``. Every such
    pair is joined directly or through others of the result.
    """
    keys = materialise(values.mapInArrow(_keys, "key long, fp long"), "fingerprint-keys")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    small = keys.join(sizes.where(F.col("n") <= PAIRWISE), "key").select("key", "fp")
    left, right = small.withColumnRenamed("fp", "a"), small.withColumnRenamed("fp", "b")
    pairs = left.join(right, "key").where((F.col("a") < F.col("b")) & close).select("a", "b")
    # Crowded keys: two values within two flips have a value within one flip of both.
    crowded = select_ids(keys, materialise(sizes.where(F.col("n") > PAIRWISE).select("key"),
                                           "crowded-keys"), "key", keep=True).select("fp").distinct()
    flips = [F.lit(0)] + [F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)]
    balls = crowded.select("fp", F.explode(F.transform(
        F.array(*flips), lambda x: F.col("fp").bitwiseXOR(x))).alias("point"))
    met = balls.groupBy("point").agg(F.collect_list("fp").alias("near")).where(F.size("near") > 1)
    if max_distance == 2:
        # All members are within two flips of each other: hanging them on one links them.
        linked = met.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    else:
        linked = met.select(F.explode("near").alias("a"), "near").select("a", F.explode("near").alias("b"))
    return pairs.unionByName(linked.where((F.col("a") != F.col("b")) & close)).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates.

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    shingles are ``width`` words, repeats included (all words if there are
    fewer). A fingerprint bit is set when over half of the shingle hashes have
    it. Documents whose fingerprints differ in at most ``max_distance`` bits (0
    to 2) are linked, and a group is all that links reach.

    Returns ``key, fingerprint, component_id``: 16 hex digits and the smallest
    key of the group. NULL and blank texts have fingerprint zero and are
    linked like any other. A row without a key takes part, but never names a
    group that has a key. Other columns are ignored.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    rows = materialise(fingerprints(docs, key, text, width), "fingerprints")
    values = materialise(rows.groupBy("fp").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")),
                         "distinct-fingerprints")
    total = rows.count()
    if max_distance:
        linked = materialise(components(near_links(values.select("fp"), max_distance))
                             .withColumnRenamed("node", "fp"), "fingerprint-components")
        members = values.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
        names = members.groupBy("component").agg(F.min("first").alias("component_id"))
        values = materialise(members.join(names, "component").select("fp", "component_id", "n"),
                             "fingerprint-names")
    else:
        values = values.withColumnRenamed("first", "component_id")
    return join_by_key(rows, values, "fp", "n", total).select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                max_distance: int = 2) -> DataFrame:
    """The document with the smallest key of each group, with all its columns.

    Rows without a key stay.
    """
    groups = near_duplicates(docs, key, text, width, max_distance)
    dropped = materialise(groups.where(F.col(key) != F.col("component_id")).select(key), "near-copies")
    return select_ids(docs, dropped, key, keep=False)
