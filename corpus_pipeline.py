"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before kept and ``folder`` holds the other tables, and returns the documents
it keeps with all their columns. The last one returns the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlearn.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from cohortlearn.session import materialise, ship_package


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, jobs.read(spark, folder, "labels"))
    return quality.good_documents(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of several documents that are equal but for white space."""
    return exact_dedup.without_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source up to its target share, repeating small sources."""
    return mixing.mixed_documents(docs, weight=mixing.letter_share("text"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return packing.pack(docs, jobs.tokenizer_definition())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near-duplicates", no_near_copies),
    ("source mix", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored before the next."""
    ship_package(spark)
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
