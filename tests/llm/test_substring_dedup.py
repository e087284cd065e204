"""Removal of repeated passages against a search through all earlier windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from poolwise.llm import substring_dedup
from poolwise.llm.substring_dedup import remove_repeated_passages


def by_hand(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = set()
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                gone.update(range(start, start + length))
            seen.add(window)
        kept[key] = bytes(value for place, value in enumerate(data) if place not in gone)
    return kept


@pytest.mark.parametrize("anchor_bytes", [substring_dedup.ANCHOR_BYTES, 1_000, 0])
def test_matches_search_through_all_windows(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(substring_dedup, "ANCHOR_BYTES", anchor_bytes)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    passage, longer = noise(130), noise(400)
    texts = {
        0: noise(300) + passage + noise(90),
        1: passage[20:],
        2: noise(40) + longer + longer + noise(10),
        3: longer,
        4: longer,
        5: "ab" * 300,
        6: "ba" * 200 + passage,
        7: None,
        8: "",
        9: passage[:60],
        10: "x" * 5_000,
        11: noise(7) + "x" * 150 + longer[:250] + passage,
        12: "\x00" * 150 + "y",
        13: "\x00" * 120,
    }
    texts |= {key: noise(50) + passage + noise(50) for key in range(20, 60)}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, block int")
    rows = remove_repeated_passages(docs).collect()
    expected = by_hand(texts, 100)
    assert len(rows) == len(texts)
    for row in rows:
        whole = (texts[row["doc_id"]] or "").encode()
        assert bytes(row["kept"]) == expected[row["doc_id"]], row["doc_id"]
        assert row["n_bytes"] == len(whole)
        assert sum(end - start for start, end in row["spans"]) == len(whole) - len(row["kept"])


def test_passage_in_very_many_surroundings_is_not_sent_to_one_transform(monkeypatch):
    monkeypatch.setattr(substring_dedup, "ANCHOR_BYTES", 1 << 20, raising=False)
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefgh ", k=110))
    texts = [f"{rng.getrandbits(200):050x}{passage}{rng.getrandbits(200):050x}" for _ in range(20_000)]
    block = pa.table({"doc_id": range(len(texts)), "text": texts, "block": pa.array([0] * len(texts), pa.int32())})
    asked = substring_dedup._compare(100)(substring_dedup._announce(1, 100)(block))
    sent = substring_dedup._answer(1, 100)(block, asked)
    segments = [data for _, data, _ in substring_dedup._received(sent, "text", substring_dedup.SEGMENT)]
    found = np.concatenate([np.empty(0, substring_dedup.SEGMENT), *segments])
    _, anchor = np.unique(found["anchor"], return_inverse=True)
    assert np.bincount(anchor, found["windows"] + 99.0, minlength=1).max() <= 1 << 20
    spans = substring_dedup._transform(100)(sent)
    kept = substring_dedup._remove(block, spans)["kept"].to_pylist()
    assert kept[0].decode() == texts[0] and all(passage.encode() not in text for text in kept[1:])


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
