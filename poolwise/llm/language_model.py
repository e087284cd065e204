"""Stupid-backoff language-model scores of documents against the rest of their corpus.

N-gram counts are a table partitioned by hash. Documents are handled in blocks: each block asks every partition once
for the n-grams it holds, and so contributes its own counts. The answers are joined back to the block, where each word
is scored and the scores are summed per document. Very common n-grams are thus counted without a hot group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poolwise.llm.frames import in_blocks, ordered_block
from poolwise.llm.words import mixed, text_groups, word_hashes

BLOCK_BYTES = 8 << 20
BACKOFF = 0.4
KEY_BYTES = 6  # of an n-gram's hash; its partition tells the rest
ALL_WORDS = np.uint64(0)

COUNTS = "part int, block int, keys binary, counts binary"
SCORES = "doc_id long, n_words long, log10_score double"


def block_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block's texts, and the text of each word."""
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for first, last, data, bounds in text_groups(texts):
        words, firsts = word_hashes(data, bounds)
        hashes.append(words)
        owners.append(np.repeat(np.arange(first, last), np.diff(firsts)))
    return np.concatenate(hashes), np.concatenate(owners)


def n_grams(words: np.ndarray, owner: np.ndarray, order: int) -> list[np.ndarray]:
    """For each size up to `order`, the hash of the n-gram that ends at each word (0 where the text has fewer words)."""
    grams = [words]
    for size in range(2, order + 1):
        longer = np.zeros_like(words)
        longer[1:] = mixed(grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] + np.uint64(size))
        longer[: size - 1] = 0
        longer[size - 1 :][owner[size - 1 :] != owner[: words.size - size + 1]] = 0
        grams.append(longer)
    return grams


def _known(grams: list[np.ndarray], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's distinct n-grams and their counts, in order of hash; the count of all words comes first."""
    everything = np.concatenate(grams)
    keys, counts = np.unique(everything[everything > 0], return_counts=True)
    return np.concatenate([[ALL_WORDS], keys]), np.concatenate([[n_words], counts])


def _part_bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    part = ((keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
    return np.searchsorted(part, np.arange(parts + 1))


def _ask(order: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        words, owner = block_words(ordered_block(block)[1])
        keys, counts = _known(n_grams(words, owner, order), words.size)
        bounds = _part_bounds(keys, parts)
        used = np.flatnonzero(np.diff(bounds))
        short = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        slices = [slice(bounds[part], bounds[part + 1]) for part in used]
        return pa.table(
            {
                "part": pa.array(used, pa.int32()),
                "block": pa.array([block["block"][0].as_py()] * used.size, pa.int32()),
                "keys": pa.array([short[s].tobytes() for s in slices], pa.binary()),
                "counts": pa.array([counts[s].tobytes() for s in slices], pa.binary()),
            }
        )

    return run


def _count(asked: pa.Table) -> pa.Table:
    """Add up one partition of the count table, and answer each block in the order of its keys."""
    short = np.frombuffer(b"".join(asked["keys"].to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(short), 8), np.uint8)
    keys[:, :KEY_BYTES] = short
    counts = np.frombuffer(b"".join(asked["counts"].to_pylist()), np.int64)
    _, inverse = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    totals = np.zeros(inverse.max() + 1, np.int64)
    np.add.at(totals, inverse, counts)
    ends = np.cumsum([len(own) // 8 for own in asked["counts"].to_pylist()])
    answers = [part.tobytes() for part in np.split(totals[inverse], ends[:-1])]
    return asked.set_column(2, "keys", pa.array([b""] * len(answers), pa.binary())).set_column(
        3, "counts", pa.array(answers, pa.binary())
    )


def _own_counts(gram: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in the text it stands in."""
    _, inverse, counts = np.unique(
        mixed(gram + mixed(owner.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _score(order: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = ordered_block(block)
        words, owner = block_words(texts)
        grams = n_grams(words, owner, order)
        keys, _ = _known(grams, words.size)
        totals = np.frombuffer(b"".join(answers.sort_by("part")["counts"].to_pylist()), np.int64)
        sizes = np.bincount(owner, minlength=len(texts))

        # Counts in all other documents. The context of a single word is every word.
        context = np.maximum(totals[0] - sizes[owner], 1)
        scores = np.zeros(words.size)
        for size, gram in enumerate(grams, start=1):
            elsewhere = np.where(gram > 0, totals[np.searchsorted(keys, gram)] - _own_counts(gram, owner), 0)
            if size == 1:
                scores = np.log10(np.maximum(elsewhere, 1) / context)
            else:
                relative = np.log10(np.maximum(elsewhere, 1) / context)
                scores = np.where(elsewhere > 0, relative, np.where(gram > 0, scores + np.log10(BACKOFF), scores))
            context = np.maximum(np.append(1, elsewhere[:-1])[: words.size], 1)
        total = np.bincount(owner, weights=scores, minlength=len(texts))
        return pa.table({"doc_id": ids, "n_words": pa.array(sizes, pa.int64()), "log10_score": pa.array(total)})

    return run


def score_documents(docs: DataFrame, order: int = 2) -> DataFrame:
    """doc_id, n_words and log10_score of every document: the sum of its words' scores.

    A word's score is the relative frequency of the longest n-gram ending at it, of up to `order` words, that other
    documents have too, times 0.4 for every word of context given up. Counts cover all documents but the one scored,
    so a text is never its own evidence. A word that no other document has counts as seen once.

    Missing texts and texts without words score 0 for 0 words. Repeated rows are evidence for each other. An empty
    table gives no rows.
    """
    blocked, parts = in_blocks(docs, BLOCK_BYTES)
    counted = blocked.groupBy("block").applyInArrow(_ask(order, parts), COUNTS).groupBy("part").applyInArrow(_count, COUNTS)
    return blocked.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_score(order), SCORES)
