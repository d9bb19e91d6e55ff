from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from cohortlearn.llm import fill_in_middle as fim
from .corpus_rows import clashing


def plain_version(key, text):
    """The same rearrangement, one text at a time in Python."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(units), "plain", text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, len(units))))
    if draws[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


# Texts made up for the test, several of them odd.
ODD = [None, "", " ", "a", "\n\n", "word", "a <P> b", "$1 \\2 {3}", "<S", "S><M", "<<P", "naïve Straße 日本語 🙂🙂 x\u0000y",
       "line one\r\nline two three\u0085four", "ab " * 200_000, "x" * 1_000_000, "é" * 300_000] \
      + [f"The {i}th text, with <tags> & signs: {'word ' * (i % 7)}" for i in range(300)] + ["same text"] * 3


def test_equals_a_plain_version_and_restores_every_text(documents):
    rows = fim.fill_in_middle(clashing(documents(ODD)))
    assert rows.columns == ["doc_id", "n", "form", "output"]
    got = rows.withColumn("back", fim.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(ODD)
    forms = set()
    for row in got:
        text = ODD[row.doc_id - 1]
        assert (row.n, row.form, row.output) == plain_version(row.doc_id, text)
        assert row.back == (text or "")
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_parts_and_empty_tables(documents):
    docs = documents(["some words in a row"] * 50)
    rows = fim.fill_in_middle(docs)
    prefix, middle, suffix = fim.parts(F.col("output"), F.col("form"))
    for r in rows.select("form", prefix.alias("p"), middle.alias("m"), suffix.alias("s")).collect():
        assert (r.p is None) == (r.m is None) == (r.s is None) == (r.form == "plain")
        assert r.form == "plain" or r.p + r.m + r.s == "some words in a row"
    assert fim.fill_in_middle(docs.where("false")).count() == 0


def test_a_missing_key_draws_like_an_empty_one(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two")], "doc_id long, text string")
    got = {(r.n, r.form, r.output) for r in fim.fill_in_middle(docs).collect()}
    assert got == {plain_version("", "one two")}
