"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents of poor quality go, one
document of each near-duplicate class stays, passages that an earlier document
has are cut out, documents that hold benchmark items go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scramblelab.llm import decontaminate, packing, passages, quality, simhash
from scramblelab.llm.common import read_table
from scramblelab.session import fresh_dir, ship_package


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"), quality.learnable(F.col("doc_id")))
    return docs.where(quality.quality(model, F.col("text")) >= quality.THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    ship_package(spark)
    return simhash.one_of_each(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    ship_package(spark)
    return passages.without_passages(docs, passages.repeated_passages(docs))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    ship_package(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("decontamination", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
