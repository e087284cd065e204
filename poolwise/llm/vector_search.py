"""Exact top-k search by integer inner product, with score bounds that spare most of the work (MaxScore).

Each dimension is a query term with a posting list: what every vector of a shard has there, and the largest and smallest
of it. The terms of a query are split by what they can add to a score. Vectors that gain nothing on the essential terms
cannot reach the top, so only those postings are traversed in full. The others are probed for vectors that stay
competitive, and the best of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.llm.frames import checkpointed

#: Least and most vectors of a shard, and the shards to aim for in between.
SHARD_ROWS = (2048, 65_536)
SHARDS = 64


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; NULL if the vector or a component is missing or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Shard:
    """Posting lists of some vectors, one for each dimension."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, k: int):
        """`values` has a row for each dimension and a column for each id."""
        order = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[order], np.ascontiguousarray(values[:, order])
        self.low, self.high = self.postings.min(axis=1), self.postings.max(axis=1)
        ends = min(k + 1, ids.size)
        ranked = np.argpartition(self.postings, [ends - 1, ids.size - ends], axis=1)
        self.lowest, self.highest = ranked[:, :ends], ranked[:, ids.size - ends :]

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, own id left out; equal scores go to the smaller id."""
        ends = np.sort(np.stack([query * self.low, query * self.high]), axis=0)
        least, most = ends
        terms = np.argsort(least - most, kind="stable")  # those that can add most come first

        # A few promising vectors set the score to beat.
        leaders = [(self.highest if query[term] > 0 else self.lowest)[term] for term in terms[:8]]
        leaders = np.unique(np.concatenate(leaders)) if leaders else np.arange(min(k + 1, self.ids.size))
        leaders = leaders[self.ids[leaders] != own]
        scores = query @ self.postings[:, leaders]
        beat = np.partition(scores, scores.size - k)[scores.size - k] if scores.size >= k else least.sum()

        # Terms are non-essential as long as all they can add together does not reach the score to beat.
        gains = (most - least)[terms]
        essential = int(np.count_nonzero(np.cumsum(gains[::-1])[::-1] >= beat - least.sum()))
        partial = np.zeros(self.ids.size, np.int64)
        for term in terms[:essential]:
            partial += query[term] * self.postings[term]
        rest = int(most[terms[essential:]].sum())
        alive = np.flatnonzero((partial + rest >= beat) & (self.ids != own))
        partial = partial[alive]
        for first in range(essential, terms.size, 4):
            probed = terms[first : first + 4]
            partial += query[probed] @ self.postings[np.ix_(probed, alive)]
            rest -= int(most[probed].sum())
            competitive = partial + rest >= beat
            alive, partial = alive[competitive], partial[competitive]
        best = np.lexsort((self.ids[alive], -partial))[:k]
        return self.ids[alive[best]], partial[best]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as columns; shorter ones are filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(sizes.size), sizes)
    place = np.arange(values.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((int(sizes.max(initial=0)), sizes.size), np.int64)
    out[place, row] = values
    return out


def _padded(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    return np.pad(matrix, ((0, max(0, dimensions - matrix.shape[0])), (0, 0)))[:dimensions]


def _searched(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search shards that arrive one after the other, each with its vectors first and then all queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, values, shard = None, [], [], None
        for batch in batches:
            numbers, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            edges = [0, *edges.tolist(), batch.num_rows] if batch.num_rows else [0]
            for first, last in zip(edges[:-1], edges[1:]):
                if numbers[first] != number:
                    number, ids, values, shard = numbers[first], [], [], None
                rows = batch.slice(first, last - first)
                keys, matrix = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
                if not asks[first]:
                    ids.append(keys)
                    values.append(matrix)
                    continue
                if shard is None:
                    if not ids:
                        continue
                    dimensions = max(part.shape[0] for part in values)
                    columns = np.concatenate([_padded(part, dimensions) for part in values], axis=1)
                    shard, values = Shard(np.concatenate(ids), columns, k), []
                queries = np.ascontiguousarray(_padded(matrix, shard.postings.shape[0]).T)
                found = [shard.search(key, query, k) for key, query in zip(keys.tolist(), queries)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(keys, [best.size for best, _ in found])),
                        pa.array(np.concatenate([best for best, _ in found])),
                        pa.array(np.concatenate([scores for _, scores in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def most_similar(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for every query: query_id, rank (from 1), vec_id and score.

    Both frames have vec_id and vector, an array of whole numbers. A query never finds rows with its own id, and equal
    scores go to the smaller id. Scores are exact while they fit in 64 bits.

    Rows without an id or a vector take no part, and a vector shorter than another counts as filled with zeros. If
    several queries share an id, the smallest vector asks. Repeated vectors each take a rank. Where either table is
    empty, there are no rows.
    """
    present = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    key, vector = F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")
    vectors = checkpointed(vectors.where(present).select(key, vector))
    queries = queries.where(present).select(key, vector).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = vectors.count()
    shards = max(1, math.ceil(rows / min(max(rows // SHARDS, SHARD_ROWS[0]), SHARD_ROWS[1])))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    stored = vectors.select(own.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector")
    asking = queries.select(every.alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector")
    dealt = stored.unionByName(asking).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    found = dealt.mapInArrow(_searched(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
