"""Corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlearn.llm import (exact_dedup, fill_in_middle, html_text, language_model, mixing, packing, quality,
                             simhash, toxicity)
from cohortlearn.session import materialise, ship_package
from cohortlearn.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def split_number(key: str, parts: int) -> Column:
    """A stable split of documents: CRC-32 of the key as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts))


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    """JSON text of a tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents equal but for white space."""
    return exact_dedup.duplicate_groups(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they link."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """Quality model from two thirds of the labelled documents; the rest is held out."""
    return quality.fit(quality.training_sample(docs, labels.where(split_number("doc_id", 3) != 1)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = read(spark, folder, "documents")
    model = quality_model(docs, read(spark, folder, "labels"))
    return quality.quality_scores(docs, model).select(
        "doc_id", (split_number("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 2,048 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_definition())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mix = mixing.mixed_counts(read(spark, folder, "documents"), weight=mixing.letter_share("text"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("times")).alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, folder, "pages")
    texts = html_text.extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = read(spark, folder, "documents")
    seen = docs.where(split_number("doc_id", 10) != 0)
    counts = materialise(language_model.count_words(seen), "word-counts")
    words = language_model.vocabulary(counts)
    model = language_model.train(seen, words)
    scores = language_model.score_texts(docs, counts, words, model)
    return scores.select("doc_id", (split_number("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored from that as a proof."""
    made = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    output, form = F.col("output"), F.col("form")
    prefix, middle, _ = fill_in_middle.parts(output, form)
    return made.select("doc_id", "n", "form", F.length(prefix).cast("long").alias("prefix_chars"),
                       F.length(middle).cast("long").alias("middle_chars"), F.sha2(output, 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore(output, form), 256).alias("restored_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = split_number("doc_id", 5) == 0
    model = toxicity.toxicity_model(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
