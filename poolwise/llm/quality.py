"""Text quality by a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolwise.llm.frames import checkpointed, id_and_text

#: Kinds of bytes that statistics count: capitals, small letters (with all non-ASCII), digits, white space, sentence
#: signs and other signs.
BYTE_KINDS = np.full(256, 5)
BYTE_KINDS[ord("A") : ord("Z") + 1] = 0
BYTE_KINDS[ord("a") : ord("z") + 1] = BYTE_KINDS[128:] = 1
BYTE_KINDS[ord("0") : ord("9") + 1] = 2
BYTE_KINDS[[9, 10, 11, 12, 13, 32]] = 3
BYTE_KINDS[[ord("."), ord(",")]] = 4
KIND_OF_BYTE = np.eye(6)[BYTE_KINDS]
STATISTICS = 10


def document_statistics(texts: list[str]) -> np.ndarray:
    """One row of transformed statistics per text: logarithms of sizes and square roots of shares."""
    histograms, sizes = np.zeros((len(texts), 256)), np.zeros((len(texts), 4))
    for row, text in enumerate(texts):
        data = text.encode()
        histograms[row] = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words = data.split()
        capitalised = sum(word[:1].isupper() for word in words)
        sizes[row] = len(data), len(words), len(set(words)), capitalised
    kinds = histograms @ KIND_OF_BYTE
    length, words, distinct, capitalised = sizes.T
    letters = np.maximum(kinds[:, 0] + kinds[:, 1], 1)
    shares = np.stack(
        [
            kinds[:, 0] / letters,
            *(kinds[:, k] / np.maximum(length, 1) for k in (2, 3, 4, 5)),
            capitalised / np.maximum(words, 1),
        ],
        axis=1,
    )
    logarithms = np.stack(
        [
            np.log1p(length),
            np.log1p(letters / np.maximum(words, 1)),
            np.log1p(distinct) / np.log1p(np.maximum(words, 1)),
            np.log1p(histograms[:, ord("|")]),
        ],
        axis=1,
    )
    return np.hstack([np.sqrt(shares), logarithms])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            statistics = document_statistics(part["text"].to_pylist())
            values = pa.ListArray.from_arrays(
                np.arange(0, statistics.size + 1, STATISTICS, dtype=np.int32), statistics.ravel()
            )
            yield pa.RecordBatch.from_arrays([part["doc_id"], values], names=["doc_id", "statistics"])


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every whole text; a missing text is measured as an empty one."""
    return id_and_text(docs).mapInArrow(_measured, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class Gaussian:
    """One class: its share of the examples, mean, and the inverse Cholesky factor of its covariance."""

    share: float
    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, share: float, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(share, mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Log density times the class's share, without the constant that all classes have in common."""
        distance = np.square((x - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(self.share) + np.log(np.diag(self.whitening)).sum() - distance / 2


def fit_classes(measured: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> dict[int, Gaussian]:
    """The classes 0 and 1 of the column label, from all labelled documents.

    Counts, sums and products are aggregated on the executors, so the driver sees one row per class. Each covariance is
    shrunk towards the diagonal of the pooled one, which keeps it positive definite for few examples.
    """
    labelled = measured.join(labels.select("doc_id", "label").where("label in (0, 1)"), "doc_id")
    x = [F.col("statistics")[i] for i in range(STATISTICS)]
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i, STATISTICS)]
    rows = labelled.groupBy("label").agg(
        F.count("*"), F.array(*map(F.sum, x)), F.array(*(F.sum(x[i] * x[j]) for i, j in pairs))
    ).collect()
    total = sum(row[1] for row in rows)
    moments = {}
    for label, n, sums, products in rows:
        mean, second = np.array(sums) / n, np.zeros((STATISTICS, STATISTICS))
        for (i, j), value in zip(pairs, products):
            second[i, j] = second[j, i] = value / n
        moments[label] = n, mean, second - np.outer(mean, mean)
    pooled = sum(n / total * np.diag(covariance) for n, _, covariance in moments.values())
    return {
        label: Gaussian.of(n / total, mean, (1 - shrinkage) * covariance + np.diag(shrinkage * pooled + 1e-6))
        for label, (n, mean, covariance) in moments.items()
    }


def class_scores(classes: dict[int, Gaussian], x: np.ndarray) -> np.ndarray:
    """How likely class 1 is (0 to 1) for each row of statistics."""
    if len(classes) < 2:
        return np.full(len(x), 0.0 if 0 in classes else 1.0)
    gap = classes[1].log_density(x) - classes[0].log_density(x)
    return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def _scored(classes: dict[int, Gaussian]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = class_scores(classes, batch["statistics"].flatten().to_numpy().reshape(-1, STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher for better text) of every document.

    `labels` has doc_id and label (1 for good text). Only the text enters a score. With examples of one class alone
    every score is that class's label, and without any examples it is 1. Missing and empty texts are scored as empty.
    Repeated rows are scored each, and an empty table gives no rows.
    """
    measured = checkpointed(measure(docs))
    return measured.mapInArrow(_scored(fit_classes(measured, labels)), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def _learnt_from(labels: DataFrame) -> DataFrame:
    """The labels of documents that are not held out."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores with a decision: doc_id, held_out, score and predicted (1 from `threshold` on).

    `labels` has doc_id and quality; those of held-out documents are not used.
    """
    return score_quality(docs, _learnt_from(labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_poor_texts(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, whose quality is not rejected.

    Each row is judged where it stands, by its text alone, so ids only matter for the labels and nothing is shuffled.
    """
    classes = fit_classes(measure(docs), _learnt_from(labels))

    @F.pandas_udf("boolean")
    def is_good(texts: pd.Series) -> pd.Series:
        parts = [document_statistics(texts[first : first + 1000].tolist()) for first in range(0, len(texts), 1000)]
        return pd.Series(np.concatenate([np.empty(0), *(class_scores(classes, part) for part in parts)]) >= threshold)

    return docs.where(is_good(F.coalesce(F.col("text").cast("string"), F.lit(""))))
