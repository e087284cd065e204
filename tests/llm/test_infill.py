"""Fill-in-the-middle texts against cuts made on plain strings. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
import zstandard

from poolwise.llm import infill

TEXTS = {
    1: None, 2: "", 3: "<P>", 4: "a<S", 5: "x" * 5_000, 6: "ünï 你好 \x00\n" * 40, 7: "One, two; <M> three", 8: "<" * 9,
    None: "no id at all", **{key: f"Text no. {key}: café and 你好, {'word ' * (key % 7)}<P" for key in range(10, 150)},
}


def expected(key: int | None, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 90:
        return len(units), "plain", None, None, text
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [7, 1 << 16])
def test_texts_are_cut_at_units_and_restored(spark, frame_bytes):
    rows = [(key, text, "n", "form") for key, text in TEXTS.items()] + [(12, TEXTS[12], "again", "form")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, form string")
    texts = infill.infilled(infill.framed(docs, frame_bytes))
    forms = set()
    for row in texts.collect():
        text = TEXTS[row["doc_id"]] or ""
        output = b"".join(zstandard.decompress(frame) for frame in row["output"]).decode()
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], output) == expected(row["doc_id"], text)
        assert b"".join(infill.restored(row["output"], row["form"])).decode() == text
        forms.add(row["form"])
    assert forms == {"plain", "psm", "spm"}
    digests = infill.infill_digests(texts).collect()
    assert len(digests) == len(rows)
    for row in digests:
        text = TEXTS[row["doc_id"]] or ""
        assert row["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["output_sha256"] == hashlib.sha256(expected(row["doc_id"], text)[-1].encode()).hexdigest()


def test_outputs_are_one_zstandard_stream():
    units, chars, frames = infill.to_frames("some words to cut".encode(), 5)
    row = infill.infill({"doc_id": 4, "n": units, "chars": chars, "marked": False, "frames": frames}, 100, 20)
    with zstandard.ZstdDecompressor().stream_reader(b"".join(row["output"]), read_across_frames=True) as stream:
        assert stream.read().decode() == expected(4, "some words to cut")[-1]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infill.infill_digests(infill.infilled(infill.framed(docs))).count() == 0
