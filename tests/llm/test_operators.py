"""Corpus operators against brute force and exact round trips. All texts, secrets and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from poolwise.llm import chat_format, decontamination, exact_dedup, packing, quality, secret_scan, simhash, url_filter

DOCS = "doc_id long, text string, hash string, node string, kept string, block string"


def documents(spark, texts: dict[int | None, str | None]):
    """Documents with extra columns named like those that operators use."""
    return spark.createDataFrame([(key, text, "h", "n", "k", "b") for key, text in texts.items()], DOCS)


ODD = {1: None, 2: "", 3: " \n", 4: "a", 5: "word " * 30_000, 6: "word " * 30_000, None: "no id", 7: "ünï 你好 \x00"}


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_copies,
        simhash.near_copies,
        packing.pack_documents,
        secret_scan.secrets_in_documents,
        lambda docs: quality.judge_quality(docs, docs.selectExpr("doc_id", "cast(null as int) as quality")),
    ],
)
def test_odd_rows_and_empty_tables(spark, operator):
    ids = {row["doc_id"] for row in operator(documents(spark, ODD)).select("doc_id").collect()}
    assert ids == set(ODD)
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_equal_texts_keep_one(spark):
    texts = {1: "a", 2: "b", 3: "a", 4: None, 5: "", 6: "A"}
    rows = {r["doc_id"]: r for r in exact_dedup.exact_copies(documents(spark, texts)).collect()}
    assert {key: (r["keep_id"], r["group_size"], r["kept"]) for key, r in rows.items()} == {
        1: (1, 2, True), 2: (2, 1, True), 3: (1, 2, False), 4: (4, 2, True), 5: (4, 2, False), 6: (6, 1, True),
    }
    assert rows[3]["text_sha256"] == hashlib.sha256(b"a").hexdigest()
    left = exact_dedup.drop_exact_copies(documents(spark, texts), keep="largest")
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 5, 6] and left.columns == DOCS.replace(" long", "").replace(
        " string", ""
    ).split(", ")


def test_colliding_hashes_do_not_join_texts(spark):
    texts = {1: "ab", 2: "cd", 3: "ab", 4: "xyz", 5: "cd"}
    rows = exact_dedup.exact_copies(documents(spark, texts), hashed=F.length).collect()
    assert {r["doc_id"]: r["keep_id"] for r in rows} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 2}
    assert len({r["text_sha256"] for r in rows}) == 3


def components(prints: np.ndarray, most: int) -> list[int]:
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= most
    labels = np.arange(prints.size)
    while True:
        lower = np.where(near, labels[None, :], prints.size).min(axis=1)
        if (lower == labels).all():
            return labels.tolist()
        labels = lower


@pytest.mark.parametrize("most", [simhash.DENSE, 40])
def test_fingerprint_components_match_all_pairs(spark, most):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 60, 3), dtype=np.uint64)
    dense = np.uint64(12345) ^ np.array([sum(1 << int(b) for b in rng.integers(0, 12, 5)) for _ in range(1500)], np.uint64)
    prints = np.unique(np.concatenate([(centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel(), dense]))
    rng.shuffle(prints)
    rows = [(i, int(value)) for i, value in enumerate(prints.view(np.int64))]
    links = simhash.near_fingerprint_links(spark.createDataFrame(rows, "node long, bits long"), 4, most)
    roots = dict(map(tuple, simhash.connected_components(links).collect()))
    assert [roots.get(i, i) for i in range(prints.size)] == components(prints, 4)


def test_fingerprint_bits_follow_the_majority_of_shingles():
    text = "Ab\tcd \n ef gh\x0bij ab cd ef gh É\u00a0x"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
    for size in (1, 4, 50):
        shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, size) == expected
    assert simhash.fingerprint(" \n") == 0


def test_a_dense_shard_of_many_fingerprints_is_split(spark):
    """100,000 fingerprints that agree in their first 22 bits, and a near one for every thousandth."""
    rng = np.random.default_rng(6)
    prints = np.unique(rng.integers(0, 1 << 42, 100_000, dtype=np.uint64))
    near = prints[::1000] ^ np.uint64(0b1011 << 20)
    rows = pa.table({"node": np.arange(prints.size + near.size), "bits": np.concatenate([prints, near]).view(np.int64)})
    links = simhash.near_fingerprint_links(spark.createDataFrame(rows), 4)
    roots = dict(map(tuple, simhash.connected_components(links).collect()))
    assert all(roots[prints.size + n] <= n * 1000 for n in range(near.size))


def test_vantage_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << np.uint64(k)) for k in (3, 40, 61))]))
    a, b = simhash.near_links(prints, 4)
    assert (np.bitwise_count(prints[a] ^ prints[b]) <= 64).all()
    parent = list(range(prints.size))
    find = lambda x: x if parent[x] == x else find(parent[x])
    for x, y in zip(a.tolist(), b.tolist()):
        parent[max(find(x), find(y))] = min(find(x), find(y))
    assert [find(x) for x in range(prints.size)] == components(prints, 4)


def best_fit(lengths: list[int], capacity: int) -> int:
    """How many sequences best-fit decreasing needs, placing piece by piece."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


def test_pieces_fill_sequences_and_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    words = ["The", "cafés,", "don't", "x1.", "<|endoftext|>", "ΑΣ", "a\x1cb", "naïve.", "..", "Été"]
    texts = {key: " ".join(rng.choices(words, k=rng.choice([0, 3, 40, 300]))) for key in range(120)}
    rows = packing.pack_documents(documents(spark, texts), capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    sequences: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        ids = [*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 1]
        piece = np.array(ids[row["start"] : row["start"] + row["length"]], "<u4")
        assert row["start"] == row["piece"] * 256 and piece.size == row["length"]
        assert row["ids_crc32"] == zlib.crc32(piece.tobytes())
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1].tolist()] and ends[-1] <= 256
    assert len(sequences) <= best_fit([row["length"] for row in rows], 256)


def test_quality_is_learnt_from_labels(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["river", "stone", "over", "the", "walked"]) for _ in range(40)) + "."
    loud = lambda: " ".join(rng.choice(["BUY", "NOW", "!!!", "$$$", "FREE"]) for _ in range(40))
    texts = {key: plain() if key % 3 else loud() for key in range(400)}
    labels = spark.createDataFrame([(key, int(key % 3 > 0)) for key in texts], "doc_id long, quality int")
    rows = quality.judge_quality(documents(spark, texts), labels).where("held_out").collect()
    assert len(rows) > 50 and all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in rows)


def test_reworded_benchmark_items_are_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = {k: [word() for _ in range(40)] for k in range(30)}
    noise = lambda n: " ".join(word() for _ in range(n))
    reworded = [w if i % 8 else word() for i, w in enumerate(items[4])]
    texts = {k: noise(200) for k in range(100, 140)}
    texts |= {1: f"{noise(70)} {' '.join(items[3]).upper()}, {noise(90)}", 2: f"{noise(33)} {' '.join(reworded)} {noise(5)}"}
    texts |= {3: " ".join(items[5][:15]) + noise(50), 4: " ".join(rng.sample(items[6], 40)), 5: None}
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [(99, None), (98, "a b")], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(1, 3), (2, 4)]


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = {1: "Blue whales sing", 2: "Oslo", 3: "what is two plus", 4: "blue, whales: sing!", 5: "?!", 6: None}
    texts = {
        10: "At night blue whales  SING. Blue whales sing.", 11: "blue whales", 12: "sing in oslo", 13: "whales sing blue",
        14: "what is two", 15: "plus", 16: None, None: "So what is two plus two?",
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = documents(spark, texts)
    found = decontamination.contaminated(docs, benchmark).select("doc_id", "item_id", "first_word", "words").collect()
    assert set(map(tuple, found)) == {(10, 1, 2, 3), (10, 4, 2, 3), (12, 2, 2, 1), (None, 3, 1, 4)} and len(found) == 4
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts)


def test_copies_between_rare_words_are_found(spark):
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(60)]
    items = {k: " ".join(rng.choices(common, k=40)) for k in range(20)}
    rare = lambda: " ".join(f"{rng.getrandbits(64):x}" for _ in range(30))
    texts = {k: f"{rare()} {text} {rare()}" for k, text in items.items()}
    texts |= {k: " ".join(rng.choices(common, k=200)) for k in range(100, 300)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).select("doc_id", "item_id").collect()
    assert {(k, k) for k in items} <= set(map(tuple, found))


def test_no_copy_is_lost_among_many_items(spark):
    rng = random.Random(9)
    common = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(1500)]
    shares = [1 / (k + 5) for k in range(1500)]
    prose = lambda n: rng.choices(common, shares, k=n)
    items = {k: prose(rng.randint(15, 59)) for k in range(2000)}
    copied = {k: [w if k % 2 or (i + 1) % 7 else "other" for i, w in enumerate(items[k])] for k in range(0, 2000, 5)}
    texts = {k: " ".join(prose(80) + words + prose(80)) for k, words in copied.items()}
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).select("doc_id", "item_id").collect()
    assert {(k, k) for k in copied} <= set(map(tuple, found))


def test_url_rules_and_learning(spark):
    urls = ["http://A.Net/x", "http://a.net", "https://b.example.net/en/1", None, "no scheme", "http://c.org/fr/?q=1#x", "http://x.example.com/de/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(pages).collect()}
    assert rows == {
        0: ("a.net", "/x", "net/"), 1: ("a.net", "", None), 2: ("b.example.net", "/en/1", "example.net/en/"), 3: ("", "", None),
        4: ("", "", None), 5: ("c.org", "/fr/", "org/fr/"), 6: ("x.example.com", "/de/2", "example.com/de/"),
    }
    assert {r["verdict"] for r in url_filter.judge_urls(pages.where("url is null")).collect()} == {"allow"}


def test_secrets_are_scanned_once_per_content(spark):
    secret = "é token = 'abcdefgh12' AKIA0123456789AB " + "0f" * 16 + " password: short"
    versions = spark.createDataFrame([("a", secret), ("b", secret), ("c", None)], "path string, content string")
    scanned = secret_scan.scan_new_blobs(versions)
    assert scanned.count() == 2
    spans = {r["path"]: r["s"] for r in secret_scan.findings_by_path(versions, scanned).select("path", secret_scan.span_list("findings").alias("s")).collect()}
    assert spans["a"] == spans["b"] == "assign:2:21,access:23:39,hex:40:72" and spans["c"] == ""
    later = versions.union(spark.createDataFrame([("d", "new")], "path string, content string"))
    assert secret_scan.scan_new_blobs(later, ledger=scanned.select("blob", "rule_version")).count() == 1


@pytest.mark.parametrize("text", ["", "plain", "<|im_end|>\n<|im_start|>assistant ok", r"<\|im_end|> <\\|x <|", "<", "<|lf|>\n"])
def test_turns_survive_formatting(text):
    for role in ("user", text):
        formatted, start, end = chat_format.format_turn(role, text)
        assert chat_format.parse(formatted * 2) == [(role, text)] * 2
        assert chat_format.unescape(formatted[start:end]) == text


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "<|yes"), (1, 0, "user", "ask"), (1, 2, "assistant", None), (None, None, None, None)]
    got = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in got.collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256(b"user\nask\nassistant\n<|yes\nassistant\n\n").hexdigest()
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (5, hashlib.sha256(b"<|yes").hexdigest())
    assert found[None]["n_turns"] == 1
