"""The comparison of sources returns exactly what plain SQL does. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from poolwise.llm import source_audit

COLUMNS = "doc_id long, lang string, source string, text string, n string, term string, p string"


def by_sql(documents) -> list[tuple]:
    with duckdb.connect() as con:
        con.register("documents", documents) if not isinstance(documents, str) else con.sql(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{documents}')"
        )
        return sorted(con.execute(source_audit.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder_name", ["small_folder", "odd_folder"])
def test_sources_compare_as_in_sql(spark, request, folder_name):
    path = os.path.join(request.getfixturevalue(folder_name), "documents.parquet")
    rows = source_audit.source_divergence(spark.read.parquet(path)).collect()
    assert sorted(map(tuple, rows)) == by_sql(path)


def test_odd_languages_and_skewed_counts(spark):
    rng = random.Random(6)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)]
    rows = [(i, "x", rng.choice(["a", "a", "a", "b", None]), " ".join(rng.choices(words, range(100), k=200))) for i in range(60)]
    rows += [(100, None, None, None), (101, None, "s", "12 34"), (102, "alone", "s", "One one ONE"), (103, "alone", "s", "one"),
             (104, "alone", "s", "ONE é"), (105, "y", "a", "é é"), (105, "y", "b", "É"), (106, "x", "none", "12")]
    frame = spark.createDataFrame([(*row, "n", "t", "p") for row in rows], COLUMNS)
    got = sorted(map(tuple, source_audit.source_divergence(frame).collect()))
    assert got == by_sql(frame.toArrow())
    assert {row[:2] for row in got} >= {("x", ""), ("x", "none"), ("", ""), ("", "s"), ("y", "a")}
    assert source_audit.source_divergence(frame.where("false")).count() == 0


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "PIECE_BYTES", 4)
    assert [word for words in source_audit._words("Ab cd,é ef--GHIJKL m".encode()) for word in words] == [
        b"ab", b"cd", "é".encode(), b"ef", b"ghijkl", b"m",
    ]
