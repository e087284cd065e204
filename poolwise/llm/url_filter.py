"""URL filter: host and path rules first, then gradient-boosted trees on the URL's own characters.

The rules are also the teacher: URLs that a rule decides are the labelled examples from which the trees learn to
judge the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FEATURES = [
    "length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "host_labels", "suffix_pages", "suffix_length",
]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path that starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for a missing URL or one without '://'."""
    parsed = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(parsed(1), UPPER, LOWER), parsed(2)


def ruled(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds host, path and the longest fitting rule with its verdict (both NULL where none fits)."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumn("host", host).withColumn("path", path)
    longest_first = sorted(rules, key=lambda rule: -len(rule.text))
    pick = lambda value: F.coalesce(
        *(F.when(rule.fits(F.col("host"), F.col("path")), F.lit(value(rule))) for rule in longest_first),
        F.lit(None).cast("string"),
    )
    return parsed.withColumn("rule", pick(lambda r: r.text)).withColumn("rule_verdict", pick(lambda r: r.verdict))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Adds the FEATURES of each URL; the suffix statistics count all pages of the table."""
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    shares = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    )
    entropy = F.aggregate(
        shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(F.lit(0.0))
    )
    lexical = pages.withColumns(
        {
            "length": F.length(url).cast("double"),
            "depth": F.regexp_count("path", F.lit("/")).cast("double"),
            "digit_ratio": count("[0-9]") / size,
            "entropy": entropy,
            "parameters": count("[?&]"),
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "host_labels": F.regexp_count("host", F.lit(r"\.")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )
    suffixes = lexical.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_pages"), F.avg("length").alias("suffix_length")
    )
    return lexical.join(suffixes, "suffix").drop("suffix")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, max_examples: int = 20_000) -> DataFrame:
    """Verdict for every page: page_id, host, path, rule, verdict and the trees' block_score (NULL if untrained).

    A fitting rule decides. Other URLs are judged by boosted trees trained on at most `max_examples` distinct
    URLs that rules decided, taken in hash order. Where the rules label no URL, or all alike, there is nothing to
    learn and the remaining URLs are allowed.

    A missing URL has an empty host and path and is judged like any other. Repeated pages give repeated rows,
    and an empty table gives none.
    """
    known = pages.select("page_id", F.col("url").cast("string").alias("url"))
    featured = lexical_features(ruled(known, rules))
    examples = (
        featured.where(F.col("rule_verdict").isNotNull())
        .select(*FEATURES, (F.col("rule_verdict") == "block").cast("double").alias("label"), "url")
        .dropDuplicates(["url"])
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_examples)
        .drop("url")
    )
    labels = {row["label"] for row in examples.select("label").distinct().collect()}
    if len(labels) < 2:
        judged = featured.withColumn("block_score", F.lit(None).cast("double"))
    else:
        trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=7)
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(examples)
        from pyspark.ml.functions import vector_to_array

        judged = model.transform(featured).withColumn("block_score", vector_to_array("probability")[1])
    learnt = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", learnt).alias("verdict"), "block_score"
    )
