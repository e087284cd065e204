"""The corpus operators applied to whole tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolwise.llm.decontamination import contaminated
from poolwise.llm.exact_dedup import exact_copies
from poolwise.llm.frames import read_table
from poolwise.llm.infill import framed, infill_digests, infilled
from poolwise.llm.language_model import score_documents
from poolwise.llm.packing import pack_documents
from poolwise.llm.quality import judge_quality
from poolwise.llm.secret_scan import secrets_in_documents
from poolwise.llm.simhash import near_copies
from poolwise.llm.source_audit import source_divergence
from poolwise.llm.substring_dedup import remove_repeated_passages
from poolwise.llm.url_filter import judge_urls
from poolwise.llm.vector_search import integer_vector, most_similar


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents; the newest (largest id) of each stays."""
    return exact_copies(read_table(spark, folder, "documents"), keep="largest")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl, by URL alone."""
    return judge_urls(read_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys in every document."""
    return secrets_in_documents(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same words."""
    return near_copies(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores learnt from the labelled documents."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that occur earlier in the corpus are removed."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is from all others."""
    return score_documents(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product of whole numbers."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return most_similar(vectors, vectors.where("vec_id % 50 = 0"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words each prefers."""
    return source_divergence(read_table(spark, folder, "documents"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fill-in-the-middle training texts, by digest, with digests of what they restore to."""
    return infill_digests(infilled(framed(read_table(spark, folder, "documents"))))
