"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and stores its result, so a
failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import fertility, near_duplicates, packing, personal_data, quality
from riskspark.llm.tables import documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    scores = quality.scored(docs, quality.train(docs, labels), with_text=True)
    return scores.where("predicted = 1").select(docs.columns)


def regular_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or tokenise unlike their language."""
    measures = stored(fertility.measured(docs, with_text=True), "measures")
    return fertility.judged(measures).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    masked = personal_data.masked(docs, personal_data.train(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with their token ids, in training
    sequences; ``packing.sequences`` puts the ids of each sequence together."""
    return packing.packed_tokens(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", regular_documents),
    ("near duplicates", distinct_documents),
    ("personal data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
