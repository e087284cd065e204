"""Top-k search against scoring every pair. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolwise.llm import vector_search

VECTORS = "vec_id long, vector array<long>, shard string, score int"


def best(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> list[tuple]:
    out = []
    for query in queries:
        scores = sorted((-int(vectors[query] @ vector), key) for key, vector in vectors.items() if key != query)
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", ["spread", "clustered", "equal", "sparse"])
def test_search_finds_the_best_of_all_pairs(spark, monkeypatch, shape):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", (60, 90))
    rng = np.random.default_rng(5)
    values = rng.integers(-99, 100, (400, 12))
    if shape == "clustered":
        values = values[rng.integers(0, 5, 400)] + rng.integers(-2, 3, (400, 12))
    elif shape == "equal":
        values = values[rng.integers(0, 3, 400)]
    elif shape == "sparse":
        values = np.where(rng.random((400, 12)) < 0.1, np.abs(values), 0)
    vectors = {int(key): value for key, value in zip(rng.permutation(400), values)}
    frame = spark.createDataFrame([(key, value.tolist(), "s", 1) for key, value in vectors.items()], VECTORS)
    found = vector_search.most_similar(frame, frame.where("vec_id % 9 = 0"))
    assert sorted(map(tuple, found.collect())) == best(vectors, list(range(0, 400, 9)), 5)


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (2, None), (3, [3]), (None, [9, 9]), (4, [1, 2]), (4, [1, 2]), (5, []), (1, [0, 5])]
    frame = spark.createDataFrame([(*row, "s", 1) for row in rows], VECTORS)
    found = vector_search.most_similar(frame, frame.where("vec_id in (1, 2, 5)"), k=9)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 4, 10), (1, 2, 4, 10), (1, 3, 3, 0), (1, 4, 5, 0),
        (5, 1, 1, 0), (5, 2, 1, 0), (5, 3, 3, 0), (5, 4, 4, 0), (5, 5, 4, 0),
    ]
    nothing = frame.where("false")
    assert vector_search.most_similar(frame, nothing).count() == vector_search.most_similar(nothing, frame).count() == 0


def test_components_become_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "x array<float>").select(vector_search.integer_vector(F.col("x")))
    assert [row[0] for row in frame.collect()] == [[128, -1], None, None, None, None, []]
