"""Secret scanning over all versions of all files, each distinct content being scanned once per rule set.

Every version is addressed by the hash of its content (its blob). A ledger on shared storage keeps the findings of every
(blob, rule_version) pair, so a run scans only new pairs, and findings are joined back to every path with that content.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.llm.frames import shared_folder


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern and, where a part must have a least length, that group and length."""

    kind: str
    pattern: str
    value_group: int = 0
    least_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        least_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

FINDINGS = "array<struct<start:int,rule:int,end:int,kind:string>>"
LEDGER = f"blob binary, findings {FINDINGS}, rule_version string"


def rule_version(rules: tuple[SecretRule, ...]) -> str:
    """A name for a rule set that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def blob_id(content: Column) -> Column:
    """Content address: SHA-256 of the UTF-8 bytes, a missing content counting as empty."""
    return F.unhex(F.sha2(F.coalesce(content, F.lit("")), 256))


def _pieces(number: int, rule: SecretRule) -> Column:
    """Per match of a rule in `content`: the length of the text before it since the last match, and its own."""
    content = F.col("content")
    matches = F.transform(
        F.arrays_zip(
            F.split(content, rule.pattern, -1).alias("gap"),
            F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(0)).alias("hit"),
            F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(rule.value_group)).alias("value"),
        ),
        lambda x, i: F.struct(
            F.lit(number).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            i.alias("nth"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["hit"]).alias("size"),
            (F.length(x["value"]) >= rule.least_length).alias("holds"),
        ),
    )
    # The text after the last match has no match of its own.
    return F.when(content.rlike(rule.pattern), F.filter(matches, lambda x: x["size"].isNotNull())).otherwise(F.array())


def scan_new_blobs(
    versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Scan contents not yet in the ledger: one row per newly scanned blob, also where nothing was found.

    `versions` has a column content. Returns blob, rule_version and findings (start, rule, end, kind; positions in
    characters, end exclusive, ordered by start). Its first two columns are the rows to add to the ledger.
    """
    version = rule_version(rules)
    blobs = versions.select(blob_id(F.col("content")).alias("blob"), F.coalesce("content", F.lit("")).alias("content"))
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    pieces = F.concat(*(_pieces(number, rule) for number, rule in enumerate(rules)))
    found = blobs.dropDuplicates(["blob"]).select("blob", F.explode_outer(pieces).alias("piece")).select("blob", "piece.*")
    before = Window.partitionBy("blob", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(before).cast("int")
    placed = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    spans = F.collect_list(F.when(F.col("holds"), F.struct("start", "rule", "end", "kind")))
    return placed.groupBy("blob").agg(F.array_sort(spans).cast(FINDINGS).alias("findings")).select(
        "blob", F.lit(version).alias("rule_version"), "findings"
    )


def scan_into_ledger(versions: DataFrame, place: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in the folder `place` lacks, enter it there and return the whole ledger.

    The folder is made if it does not exist. Each entry is complete by itself, so a scan that stops half-way goes on from
    there next time. Scans that run at the same time may enter a blob twice, which changes no findings.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").partitionBy("rule_version").parquet(place)
    seen = spark.read.schema(LEDGER).parquet(place)
    scan_new_blobs(versions, seen, rules).write.mode("append").partitionBy("rule_version").parquet(place)
    return spark.read.schema(LEDGER).parquet(place)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Every version (path) with what the given rules found in its content, by a ledger of any number of rule sets.

    A content without findings gets an empty list. Repeated versions give repeated rows. Only contents with findings
    take part in the join, so frequent harmless ones, such as the empty text, cannot crowd a task.
    """
    addressed = versions.select("path", blob_id(F.col("content")).alias("blob"))
    found = ledger.where((F.col("rule_version") == rule_version(rules)) & (F.size("findings") > 0))
    return addressed.join(found.select("blob", "findings").dropDuplicates(["blob"]), "blob", "left").select(
        "path", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")
    )


def span_list(findings: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))),
        ",",
    )


def secrets_in_documents(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans as text.

    `ledger` is the folder in which scans are remembered; without one, a new ledger is started in the shared folder. A
    missing text counts as empty. Rows without an id and repeated rows stay, and an empty table gives none.
    """
    versions = docs.select(F.col("doc_id").alias("path"), F.col("text").cast("string").alias("content"))
    place = ledger or f"{shared_folder(docs.sparkSession)}/secret-ledger-{uuid.uuid4().hex}"
    found = findings_by_path(versions, scan_into_ledger(versions, place))
    base = F.filter("findings", lambda x: x["rule"] < len(BASE_RULES))
    kinds = F.transform("findings", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    return found.select(
        F.col("path").alias("doc_id"),
        *counts,
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )
