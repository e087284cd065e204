"""Exact deduplication of texts by a 128-bit content hash whose groups are compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolwise.llm.frames import checkpointed, id_and_text


def content_hash(text: Column) -> Column:
    """128 bits of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def exact_copies(
    docs: DataFrame, keep: str = "smallest", hashed: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. `keep` says whether the smallest or the
    largest id of a group stays.

    Only ids and hashes are shuffled for all documents. The texts of groups with several members are then
    grouped by their bytes, copies being merged before the shuffle. Different texts under one hash are told
    apart by grouping those few on the text itself.

    A missing text counts as empty. Rows repeated under one id count towards group_size and share one
    decision. A missing id stays only where no member of its group has an id. An empty table gives no rows.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    hashes = id_and_text(docs).withColumn("hash", hashed(F.col("text")))
    groups = hashes.groupBy("hash").agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

    repeated = groups.where("group_size > 1").select("hash")
    distinct_texts = hashes.select("hash", "text").join(repeated, "hash", "left_semi").distinct()
    collisions = checkpointed(distinct_texts.groupBy("hash").count().where("count > 1").select("hash"))

    members = hashes.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    if collisions.isEmpty():
        grouped = members.join(groups, "hash")
    else:
        clear = members.join(collisions, "hash", "left_anti").join(groups, "hash")
        mixed = hashes.join(collisions, "hash", "left_semi")
        by_text = mixed.groupBy("text").agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        told_apart = mixed.join(by_text, "text").withColumn("text_sha256", F.sha2("text", 256))
        grouped = clear.unionByName(told_apart.select(clear.columns))
    return grouped.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of each group of equal texts, with all its columns: the one with the smallest or the largest id.

    Rows are grouped by hash and text, so equal hashes alone never join them, and copies are merged before the shuffle.
    A row without an id stays only if no row of its group has one, and repeated rows are copies like any other. A missing
    text counts as empty.
    """
    id_known = F.col("doc_id").isNotNull()
    chosen, order = (F.min_by, ~id_known) if keep == "smallest" else (F.max_by, id_known)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    others = F.struct(F.col("text").isNull().alias("no_text"), F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))
    rows = docs.select(
        content_hash(text).alias("hash"), text.alias("text"), F.struct(order, F.col("doc_id")).alias("order"), others.alias("row")
    )
    kept = rows.groupBy("hash", "text").agg(chosen("row", "order").alias("row"))
    original = F.when(~F.col("row.no_text"), F.col("text")).alias("text")
    return kept.select(*(original if c == "text" else F.col("row.rest")[c].alias(c) for c in docs.columns))
