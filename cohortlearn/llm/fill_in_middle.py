"""Texts rearranged so that a model learns to fill in a missing middle.

A text of ``n`` units (a word of ASCII letters, or any other single character)
is cut after two of them, drawn by a hash of its key. One regular expression
per row, with the two counts in it, captures prefix, middle and suffix in a
single match, and its replacement puts them in the order that is learned from.
Counted groups are possessive: they never backtrack, so long texts take time
in proportion to their length and no stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
UNIT = "[A-Za-z]++|[^A-Za-z]"
PLAIN_PERCENT = 10         # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those that start with their suffix

# The captured parts in the order of each form.
LAYOUTS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the SHA-256 digest of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``key, n, form, output`` for every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the unchanged text, which is also what empty texts
    and texts holding a marker give. A NULL text counts as empty. Equal keys
    draw equal cuts; a NULL key draws like an empty one.
    """
    first, second, share, order = _draws(F.col("key"), seed)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = rows.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | F.col("text").contains(marker)
    form = (F.when((F.col("n") == 0) | marked | (share % 100 >= 100 - plain_percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = [cut % (F.col("n") + 1) for cut in (first, second)]
    drawn = counted.select("*", form.alias("form"), F.least(*cuts).alias("from"), F.greatest(*cuts).alias("to"))
    pattern = F.format_string(f"(?s)\\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\\z",
                              F.col("from"), F.col("to") - F.col("from"))
    layout = F.when(F.col("form") == "spm", LAYOUTS["spm"]).otherwise(LAYOUTS["psm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, layout))
    return drawn.select(F.col("key").alias(key), "n", "form", output.alias("output"))


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix read back from an output; NULL where it is plain.

    Markers share no beginning with an end of one another, so text beside a
    marker cannot form another one.
    """
    pieces = F.when(form != "plain", F.split(output, "|".join(MARKERS)))
    suffix_first = form == "spm"
    return (F.when(suffix_first, pieces[2]).otherwise(pieces[1]), pieces[3],
            F.when(suffix_first, pieces[1]).otherwise(pieces[2]))


def restore(output: Column, form: Column) -> Column:
    """The original text of an output."""
    return F.coalesce(F.concat(*parts(output, form)), output)
