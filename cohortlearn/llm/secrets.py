"""Scan of texts for credentials, with a random forest that removes false alarms.

Any long run of letters, digits and the signs of common encodings is a
candidate, and so is whatever is assigned to a password, token, key or secret.
Most are harmless: checksums, order numbers, file names.
A random forest tells them apart by their length, how often they change
between kinds of characters, how much of them is ordinary words, the path of
the document and the words around them. It learns from findings that people
have labelled.

All steps are DataFrame and SQL functions and MLlib.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlearn.llm.tables import SPACE

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
# The end of an assignment to a name such as api_key, with the assigned value as group 1.
ASSIGNED = (r"(?i)(?:passw(?:or)?d|passphrase|passcode|pwd|token|key|secret)[\w\-.\])\"'`]*+"
            r" ?[:=]=?+>?+ ?([^ ]+)\z")
DICTIONARY_WORDS = 500
TRAINING_FINDINGS = 20_000   # labelled findings that are learned from, about
TREES, DEPTH = 30, 8
HASHED_FEATURES = 256

NUMBERS = ["length", "digit_changes", "case_changes", "digits", "capitals", "signs", "distinct", "coverage"]
WORDS = ["path", "attached", "before", "before_that", "after"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``key, word_number, finding`` and surroundings of every candidate in the whole of every text.

    ``word_number`` counts the text's words from 0. An assigned value reaches to
    the end of its word or, in quotes, to the closing quote, with one space
    between its words. NULL texts and paths count as empty; repeated rows give
    repeated findings.
    """
    words = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                        F.split(F.coalesce(F.col(text), F.lit("")), SPACE).alias("words"))

    def near(i: Column) -> Column:
        return F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), F.get("words", i))

    def may_hold(i: Column) -> Column:
        word, before = F.get("words", i), F.coalesce(F.get("words", i - 1), F.lit(""))
        sign = word.contains("=") | word.contains(":") | before.contains("=") | before.contains(":")
        return ((F.length(word) >= 16) & word.rlike(CANDIDATE)) | (sign & near(i).rlike(ASSIGNED))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), may_hold)
    at = F.col("word_number")
    found = words.select("*", F.explode(places).alias("word_number")).select(
        "*", F.get("words", at).alias("word"), F.regexp_extract(near(at), ASSIGNED, 1).alias("value"))
    quote = F.substring("value", 1, 1)
    quoted = quote.isin('"', "'", "`")

    def closing(value: Column) -> Column:
        """Place of the closing quote, or 0; a quote after a backslash does not close."""
        return F.call_function("locate", quote, F.regexp_replace(value, r"(?s)\\.", "__"), F.lit(2))

    following = F.concat_ws(" ", F.slice("words", at + 2, F.size("words")))
    found = found.select(
        "_key", "path", "word_number", "word", "value", F.get("words", at - 1).alias("before"),
        F.get("words", at - 2).alias("before_that"), F.get("words", at + 1).alias("after"),
        F.when(quoted & (closing(F.col("value")) == 0), following).alias("following"))
    whole = F.concat_ws(" ", "value", "following")
    end = closing(whole)
    value = (F.when(quoted & (end > 0), F.substring(whole, F.lit(2), end - 2))
             .when(quoted, F.expr("substring(value, 2)")).otherwise(F.col("value")))
    runs = F.regexp_extract_all("word", F.lit(f"({CANDIDATE})"))
    # A value that is itself a run counts once; a run that occurs twice in a word counts twice.
    findings = F.when(F.array_contains(runs, value), runs).otherwise(F.concat(runs, F.array(value)))
    found = found.withColumn("finding", F.explode(findings))

    def letters(word: Column) -> Column:
        return F.regexp_replace(F.lower(F.coalesce(word, F.lit(""))), r"[^\p{L}=]+", "")

    return found.where(F.col("finding") != "").select(
        F.col("_key").alias(key), "word_number", "finding", "path",
        letters(F.expr("substring_index(concat_ws(' ', word, following), finding, 1)")).alias("attached"),
        *(letters(F.col(c)).alias(c) for c in ("before", "before_that", "after")))


def common_words(docs: DataFrame, text: str = "text", limit: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of 4 to 12 ASCII letters over all texts."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE),
                     lambda w: F.length(w).between(4, 12))
    counts = (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("word").rlike("^[a-z]+$")))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the numbers that describe their characters."""
    finding = F.col("finding")
    size = F.length(finding).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(finding, F.lit(pattern)) / size

    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    left = F.length(F.regexp_replace(F.lower(finding), words, ""))
    return found.withColumns({
        "length": size,
        "digit_changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "signs": share("[^A-Za-z0-9]"),
        "distinct": F.size(F.array_distinct(F.split(finding, ""))) / size,
        "coverage": 1 - left / size})


def fit(labelled: DataFrame, dictionary: list[str], label: str = "is_secret", seed: int = 1) -> PipelineModel:
    """Random forest from labelled candidates (see :func:`candidates`; label 0 or 1, both must occur).

    About ``TRAINING_FINDINGS`` of them are used, chosen by a hash. Rare
    labels weigh more, so that both weigh the same together.
    """
    known = labelled.where(F.col(label).isin(0, 1)).withColumn("label", F.col(label).cast("double"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        raise ValueError("training needs findings of both labels")
    total = sum(counts.values())
    part = int(min(1.0, TRAINING_FINDINGS / total) * (1 << 20))
    chosen = known.where(F.pmod(F.xxhash64("finding", "before", "word_number"), F.lit(1 << 20)) < part)
    weight = reduce(lambda done, item: done.when(F.col("label") == item[0], total / item[1]), counts.items(), F)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, weightCol="weight",
                                    featureSubsetStrategy="0.3")
    hasher = FeatureHasher(inputCols=NUMBERS + WORDS, outputCol="features", numFeatures=HASHED_FEATURES)
    return Pipeline(stages=[hasher, forest]).fit(with_features(chosen, dictionary).withColumn("weight", weight))


def judge(found: DataFrame, dictionary: list[str], model: PipelineModel, key: str = "doc_id") -> DataFrame:
    """``key, word_number, finding, score, is_secret`` of every candidate; the score is the share of trees' votes."""
    judged = model.transform(with_features(found, dictionary))
    score = vector_to_array("probability")[1]
    return judged.select(key, "word_number", "finding", score.alias("score"), (score >= 0.5).alias("is_secret"))
