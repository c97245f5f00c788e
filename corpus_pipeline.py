"""Prepare the documents table for training, one written table per stage.

Each stage takes (spark, docs, tables_root), works on all rows that the stage
before kept, and returns the next table of documents; the last one returns them
encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft.llm import bpe, decontamination, near_duplicates, toxicity
from lendcraft.llm.queries import default_tokenizer
from lendcraft.sources.publish import publish_parquet
from lendcraft.sources.tables import table_path
from lendcraft.sources.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    model = toxicity.train(docs, spark.read.parquet(table_path(tables_root, "labels")))
    return docs.where(toxicity.toxicity("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Documents are told apart by ``doc_id``, which must be unique. Rows without one stay.
    """
    groups = near_duplicates.near_duplicates(docs, shingle_words=5, similarity=0.8)
    repeats = groups.where(~F.col("kept")).select(F.col("id").alias("doc_id"))
    return docs.join(repeats, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_root, "benchmark"))
    found = decontamination.find_passages(docs, benchmark, output="_leaks")
    return found.where(F.col("_leaks.n_hit") == 0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Every remaining document with its token ids in place of its text, and whether they decode to it."""
    return bpe.encode_documents(docs, "text", default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(tables_root, "documents"))
    for name, stage in STAGES:
        docs = publish_parquet(stage(spark, docs, tables_root), f"{folder}/{name}")
    return docs
