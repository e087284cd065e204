"""The corpus filters and the whole pipeline decide on rows, not on ids. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from poolwise.llm.decontamination import drop_contaminated
from poolwise.llm.exact_dedup import drop_exact_copies
from poolwise.llm.quality import drop_poor_texts
from poolwise.llm.simhash import drop_near_copies

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string, row string"
WORDS = [f"{a}{b}{c}" for a in "bdfgkl" for b in "aeiou" for c in ("n", "r", "st", "m")]


def documents(spark, rows: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(*row, "en", "s", 1, "h", str(place)) for place, row in enumerate(rows)], DOCS)


def kept(frame) -> list[tuple]:
    assert frame.schema.simpleString() == "struct<doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,hash:string,row:string>"
    return sorted(((row["doc_id"], row["text"]) for row in frame.collect()), key=str)


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


def test_exact_copies_go_whatever_their_ids(spark):
    docs = documents(spark, [(1, "a"), (None, "a"), (2, "b"), (2, "c"), (3, "b"), (4, "d"), (4, "d"), (None, "e"), (None, "e"), (5, None), (6, "")])
    assert kept(drop_exact_copies(docs)) == [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (5, None), (None, "e")]
    assert kept(drop_exact_copies(docs, "largest")) == [(1, "a"), (2, "c"), (3, "b"), (4, "d"), (6, ""), (None, "e")]


def test_near_copies_go_whatever_their_ids(spark):
    long = prose(1, 900)
    docs = documents(spark, [(1, long), (None, long + " more"), (2, long + " end"), (2, prose(2)), (None, prose(3)), (None, prose(4))])
    texts = [text for _, text in kept(drop_near_copies(docs))]
    assert sum(text.startswith(long) for text in texts) == 1
    assert {prose(2), prose(3), prose(4)} < set(texts) and len(texts) == 4


def test_contaminated_rows_go_and_others_with_their_id_stay(spark):
    items = spark.createDataFrame([(i, prose(100 + i, 14)) for i in range(5)], "item_id long, text string")
    leak = f"{prose(5)} {prose(102, 14)} {prose(6)}"
    docs = documents(spark, [(1, leak), (1, prose(7)), (None, leak + " again"), (None, prose(8)), (2, None)])
    assert kept(drop_contaminated(docs, items)) == sorted([(1, prose(7)), (None, prose(8)), (2, None)], key=str)


def test_poor_texts_go_and_others_with_their_id_stay(spark):
    loud = lambda seed: " ".join(random.Random(seed).choices(["BUY", "NOW", "!!!", "$$$", "FREE"], k=40))
    rows = [(key, prose(key) if key % 2 else loud(key)) for key in range(200)]
    labels = spark.createDataFrame([(key, key % 2) for key in range(200)], "doc_id long, quality int")
    odd = [(None, prose(900)), (None, loud(901)), (500, prose(902)), (500, loud(903))]
    left = kept(drop_poor_texts(documents(spark, rows + odd), labels))
    assert left == sorted([row for row in rows + odd if row[1].endswith(".")], key=str)


def test_filters_take_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for left in (drop_exact_copies(none), drop_near_copies(none), drop_contaminated(none, items), drop_poor_texts(none, labels)):
        assert left.count() == 0


def test_pipeline_packs_one_of_each_text(spark, tmp_path):
    import corpus_pipeline

    long = prose(20, 900)
    rows = [(key, prose(key)) for key in range(30)] + [(1, prose(50)), (None, prose(1)), (40, long), (41, long + " end"), (42, f"{prose(60)} {prose(200, 14)}")]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame([(key, 1) for key in range(30)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, prose(200, 14))], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    packed = Counter(row["doc_id"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert {key: packed[key] for key in range(30)} == {key: 2 if key == 1 else 1 for key in range(30)}
    assert packed[40] + packed[41] == 1 and packed[42] == packed[None] == 0
