"""Language-model scores against counting by hand."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from poolwise.llm import language_model


def by_hand(texts: dict[int, str | None], order: int) -> dict[int, tuple[int, float]]:
    words = {key: re.findall(r"[a-z0-9]+", (text or "").lower()) for key, text in texts.items()}
    grams = lambda w: Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    own = {key: grams(w) for key, w in words.items()}
    total, n_total = sum(own.values(), Counter()), sum(map(len, words.values()))
    scores = {}
    for key, w in words.items():
        others = lambda gram: total[gram] - own[key][gram] if gram else n_total - len(w)

        def score(gram: tuple[str, ...]) -> float:
            if len(gram) == 1:
                return math.log10(max(others(gram), 1) / max(others(()), 1))
            if others(gram) > 0:
                return math.log10(others(gram) / others(gram[:-1]))
            return math.log10(0.4) + score(gram[1:])

        scores[key] = len(w), sum(score(tuple(w[max(0, i - order + 1) : i + 1])) for i in range(len(w)))
    return scores


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_counting_by_hand(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 60)  # several blocks
    texts = {
        1: "the cat sat on the mat",
        2: "The cat sat, on the hat!",
        3: "a dog",
        4: "",
        5: None,
        6: "the the the cat",
        7: "... !",
        8: "the cat sat on the mat and a dog sat on the cat " * 3,
    }
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, n_words string")
    found = {r["doc_id"]: (r["n_words"], r["log10_score"]) for r in language_model.score_documents(docs, order).collect()}
    expected = by_hand(texts, order)
    assert found.keys() == expected.keys()
    for key, (count, score) in expected.items():
        assert found[key] == (count, pytest.approx(score)), key


def test_empty_table(spark):
    assert language_model.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
