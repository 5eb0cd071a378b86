"""From raw documents to an ordered training corpus, in five stages.

Every stage takes what the one before it kept and returns a DataFrame; ``run``
writes each result before the next stage reads it. Up to the last stage the
columns are those of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, mixing, secrets, simhash, toxicity
from tallyspark.session import stored
from tallyspark.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.learn(toxicity.labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask and their length counted again."""
    masked = secrets.without_secrets(docs, secrets.learn(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in an order that keeps every stretch at the sources' target weights."""
    return mixing.mix(docs, mixing.flattened_weights(docs)).repartitionByRange("mix_position").sortWithinPartitions("mix_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
