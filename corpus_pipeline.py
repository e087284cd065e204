"""Builds training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, folder) and returns the documents it keeps, all columns included; the last one returns
the packed pieces. `folder` holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from poolwise.llm.decontamination import drop_contaminated
from poolwise.llm.exact_dedup import drop_exact_copies
from poolwise.llm.frames import read_table, shared_folder
from poolwise.llm.packing import pack_documents
from poolwise.llm.quality import drop_poor_texts
from poolwise.llm.simhash import drop_near_copies


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier, taught by the labelled documents, rejects."""
    return drop_poor_texts(docs, read_table(spark, folder, "labels"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly identical texts."""
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_of_equal_texts),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result being written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    place = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        written = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
