"""Prepare raw documents for language-model training, stage by stage.

Toxic documents go, near-duplicates are reduced to one document each, documents that hold benchmark
items go, the sources are mixed to their target weights, and the mix is dealt to shards. Every stage
reads what the one before has written as Parquet under the shared state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.decontamination import without_contained_items
from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.near_duplicates import without_near_duplicates
from ledgerlens.llm.sharding import shard_documents
from ledgerlens.llm.toxicity import train_severity, without_toxic
from ledgerlens.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a model fitted on the labelled ones does not find toxic."""
    return without_toxic(docs, train_severity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return without_contained_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
