"""Near-duplicate documents by SimHash fingerprints, paired exactly through vantage-point trees.

Fingerprints within `max_bits` of each other must agree in two of max_bits + 2 blocks of bits, so each pair of blocks
splits the fingerprints into shards that can be searched alone. Dense shards are split further, by bits that near
fingerprints must also share. Within a shard, a vantage-point tree divides the
fingerprints by their Hamming distance from a chosen one. The triangle inequality leaves only those near the dividing
radius to be searched on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolwise.llm.components import connected_components
from poolwise.llm.frames import checkpointed, id_and_text, keyed_texts, small, without_rows

SEED = 42
LEAF = 256
#: Fingerprints above which a shard is split over several tasks.
DENSE = 4096


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """64 bits, each set where it is set in more than half the hashes of the text's word shingles.

    Words are ASCII lower-cased and split at ASCII white space. A text of fewer words than a shingle is one shingle,
    and a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array(
        [hashed(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())],
        np.uint64,
    )
    bits = np.zeros(64, np.int64)
    for first in range(0, hashes.size, 4096):
        part = hashes[first : first + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > hashes.size, bitorder="little").tobytes(), "little")


def _fingerprinted(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(signed)], names=["doc_id", "bits"])

    return run


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and bits (the fingerprint as a signed 64-bit number) of every whole text."""
    return id_and_text(docs).mapInArrow(_fingerprinted(shingle_words), "doc_id long, bits long")


def _leaf_links(prints: np.ndarray, members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members as all their near pairs would, at most one per member and pass."""
    labels = np.arange(members.size)
    values = prints[members]
    changed = True
    while changed:
        before = labels.copy()
        for first in range(0, members.size, LEAF):
            part = slice(first, first + LEAF)
            near = np.bitwise_count(values[part, None] ^ values[None, :]) <= max_bits
            labels[part] = np.where(near, labels[None, :], members.size).min(axis=1)
        labels = labels[labels]
        changed = bool((labels != before).any())
    linked = np.flatnonzero(labels != np.arange(members.size))
    yield members[linked], members[labels[linked]]


def near_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect distinct fingerprints exactly as all pairs within `max_bits` would."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [np.arange(prints.size)]
    while todo:
        members = todo.pop()
        if members.size <= LEAF:
            found.extend(_leaf_links(prints, members, max_bits))
            continue
        vantage = prints[members[0]]
        for _ in range(3):
            distance = np.bitwise_count(prints[members] ^ vantage).astype(np.int64)
            radius = int(np.median(distance))
            inside, outside = distance <= radius + max_bits, distance > radius
            if inside.sum() < 0.9 * members.size:
                todo += [members[inside], members[outside]]
                break
            vantage = prints[members[distance.argmax()]]
        else:  # a dense cluster, in which no radius separates anything
            found.extend(_leaf_links(prints, members, max_bits))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _searched(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search shards that arrive one after the other, ordered by their key."""

    def search(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, keys.size))
        links = []
        # Shards of a few fingerprints are compared all at once, neighbour by neighbour.
        shard, few = np.repeat(np.arange(sizes.size), sizes), np.repeat(sizes <= 8, sizes)
        for step in range(1, min(8, keys.size)):
            near = (shard[step:] == shard[:-step]) & few[step:]
            at = np.flatnonzero(near)
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
            links.append((nodes[at], nodes[at + step]))
        for first, size in zip(starts[sizes > 8].tolist(), sizes[sizes > 8].tolist()):
            a, b = near_links(prints[first : first + size], max_bits)
            links.append((nodes[first + a], nodes[first + b]))
        a, b = (np.concatenate(side) if links else np.empty(0, np.int64) for side in (list(zip(*links)) or [(), ()]))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            keys, prints, nodes = (batch[name].to_numpy() for name in ("key", "bits", "node"))
            if not keys.size:
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (waiting and waiting[-1][0][-1] != keys[-1]):
                complete = [*waiting, (keys[:last], prints[:last].view(np.uint64), nodes[:last])]
                yield search(*(np.concatenate(column) for column in zip(*complete)))
                waiting = []
            waiting.append((keys[last:], prints[last:].view(np.uint64), nodes[last:]))
        if waiting:
            yield search(*(np.concatenate(column) for column in zip(*waiting)))

    return run


def _split_dense(shards: DataFrame, max_bits: int, most: int) -> DataFrame:
    """Deal shards of more than `most` fingerprints out to smaller ones, in which all near pairs still meet.

    The 64 bits fall into max_bits + 1 classes, so near fingerprints agree in all bits of at least one class. A second
    round splits what is still dense by other classes. Hashed keys that collide only cause needless comparisons.
    """
    classes = max_bits + 1
    for step in (1, classes):
        dense = small(shards.groupBy("key").count().where(F.col("count") > most).select("key", F.lit(True).alias("dense")))
        if dense.isEmpty():
            break
        masks = [sum(1 << bit for bit in range(64) if bit // step % classes == number) for number in range(classes)]
        signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
        finer = F.array(
            *(F.xxhash64("key", F.lit(number), F.col("bits").bitwiseAND(F.lit(mask).cast("long"))) for number, mask in enumerate(signed))
        )
        keys = F.when(F.col("dense"), finer).otherwise(F.array("key"))
        shards = shards.join(dense, "key", "left").select(F.explode(keys).alias("key"), "bits", "node")
    return shards


def near_fingerprint_links(prints: DataFrame, max_bits: int = 4, most: int = DENSE) -> DataFrame:
    """Links (node, root) between nodes whose distinct fingerprints differ in at most `max_bits` bits.

    `prints` has node and bits. The links connect the nodes exactly as all near pairs would, without listing every
    pair of a dense group. Shards of more than `most` fingerprints are split over several tasks.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [
        F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:])
    ]
    keys = F.array(
        *(
            F.shiftleft(F.lit(number).cast("long"), 48)
            + F.shiftleft(parts[i], 24)
            + parts[j]
            for number, (i, j) in enumerate(combinations(range(blocks), 2))
        )
    )
    shards = _split_dense(prints.select(F.explode(keys).alias("key"), "bits", "node"), max_bits, most)
    return shards.repartition("key").sortWithinPartitions("key").mapInArrow(_searched(max_bits), "node long, root long")


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents are linked where their fingerprints differ in at most `max_bits` bits, and component_id is the smallest
    id that links lead to. Texts without words have fingerprint 0 and are linked like any other. Rows without an id
    take part only through documents that share their fingerprint. Repeated rows stay, and an empty table gives none.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    roots = connected_components(near_fingerprint_links(classes.where("node is not null"), max_bits))
    components = classes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each component, with all its columns.

    Rows are told apart by id and text, so missing and repeated ids do no harm. Rows that are equal in both share a
    decision; exact deduplication keeps one of them.
    """
    copies = near_copies(keyed_texts(docs), shingle_words, max_bits).where("doc_id <> component_id")
    return without_rows(docs, copies.select("doc_id"))
