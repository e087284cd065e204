"""Small helpers shared by the corpus operators: tables, stable checkpoints and sizes."""

from __future__ import annotations

import math
import re
import tempfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the two columns an operator works on, as doc_id and text; a missing text counts as empty."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share (spark.checkpoint.dir).

    A session whose tasks all run in this process gets a new folder if none is set; a cluster must name one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        place = spark.conf.get("spark.checkpoint.dir", None)
        if not place and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(place or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared folder, where it survives lost executors."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def small(frame: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """The frame, computed once, and sent to all executors in joins if it has at most `most_rows` rows."""
    frame = checkpointed(frame)
    return F.broadcast(frame) if frame.count() <= most_rows else frame


def parts_for(docs: DataFrame, bytes_per_part: int, column: str = "text") -> int:
    """How many parts of about `bytes_per_part` a text column makes, at least one."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / bytes_per_part))


def in_blocks(docs: DataFrame, bytes_per_block: int) -> tuple[DataFrame, int]:
    """doc_id, text and block, and how many blocks there are.

    Blocks hold about `bytes_per_block` of text each. The texts are shuffled by block, and every use of the frame in
    one plan shares that shuffle.
    """
    texts = id_and_text(docs)
    blocks = parts_for(texts, bytes_per_block)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    return texts.withColumn("block", block).repartition(blocks, "block"), blocks


def ordered_block(block: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Ids and texts of a block in an order that does not depend on how its rows arrived."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].combine_chunks(), block["text"].combine_chunks()


def row_key() -> Column:
    """64 bits of a row's doc_id and text, which tell rows apart also where ids are missing or repeated."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.coalesce(F.col("text").cast("string"), F.lit("")))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text with each row's key in place of its id, for operators whose results decide on rows."""
    return docs.select(row_key().alias("doc_id"), "text")


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of `docs`, all columns kept, whose key is not in the one-column frame `keys`.

    Rows that are equal in id and text share a key. Other rows share one about once in 2**64 pairs.
    """
    gone = keys.toDF("__gone_key")
    return docs.join(gone, row_key() == gone["__gone_key"], "left_anti")
