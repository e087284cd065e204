"""Finding benchmark items in training documents, also lightly reworded ones, by latent semantic retrieval.

Benchmark items and document passages are TF-IDF vectors. A randomised singular value decomposition of the items
gives a latent space that holds every item, where passages are compared with all items. A passage is a candidate if its
product with an item reaches what a copy must add to it, so no words around a copy can hide it. Candidates are then
checked word by word: the item's words must appear in order, and so must those of its answer. Items of
a few words are too short for that; they are found where their words stand in a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolwise.llm.frames import id_and_text, keyed_texts, without_rows
from poolwise.llm.language_model import n_grams
from poolwise.llm.words import text_groups, word_hashes

TERMS = 1 << 18
GRAINS = 1 << 12  # groups of words that are compared with the items at once
LEAST_WORDS = 5  # of an item that is also found where it was reworded
HITS = "doc_id long, item_id long, cosine double, overlap double, first_word long, words long"


def terms(hashes: np.ndarray) -> np.ndarray:
    """The TF-IDF column of each word."""
    return (hashes % np.uint64(TERMS)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(TERMS, np.int64)
    for batch in batches:
        for _, _, data, bounds in text_groups(batch["text"]):
            hashes, firsts = word_hashes(data, bounds)
            text = np.repeat(np.arange(firsts.size - 1), np.diff(firsts))
            counts += np.bincount(np.unique(text * TERMS + terms(hashes)) % TERMS, minlength=TERMS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["term", "n"])


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """IDF weight of each of the TERMS columns, from all documents."""
    counted = docs.select("text").mapInArrow(_document_counts, "term long, n long")
    frequency = np.zeros(TERMS)
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
        frequency[term] = n
    return np.log((docs.count() + 1) / (frequency + 1)) + 0.1


@dataclass(frozen=True)
class Item:
    """A benchmark item as word hashes; `answer` is the number of its last words that state the answer."""

    item_id: int
    words: np.ndarray
    answer: int


def benchmark_items(rows: list[tuple[int, str, str | None]]) -> list[Item]:
    """Items that have words. Without an answer of its own, an item's last sentence counts as it."""
    items = []
    for item_id, text, answer in rows:
        sentences = [part for part in text.replace("\n", ". ").split(". ") if part.strip()]
        last = answer if answer is not None else sentences[-1] if len(sentences) > 1 else ""
        whole = text if answer is None else f"{text}\n{answer}"
        hashes, tail = (_hashes(part) for part in (whole, last))
        if hashes.size:
            items.append(Item(item_id, hashes, tail.size))
    return items


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, data.size]))[0]


def latent_space(
    docs: DataFrame, items: list[Item], weights: np.ndarray, passes: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """The items' terms and their rows of right singular vectors, by randomised subspace iteration.

    Each pass multiplies a narrow matrix by the Gram matrix of the items' TF-IDF rows, the items being spread over
    the executors. What comes back are at most eight partial products, whose size the items' terms and number bound.
    The rank is the number of items and a few more, so that the space holds each item whole.
    """
    used = np.unique(np.concatenate([terms(item.words) for item in items]))
    rows = docs.sparkSession.createDataFrame([(item.words.tobytes(),) for item in items], "words binary")
    rows = rows.repartition(min(8, 1 + len(items) // 500))
    basis = np.random.default_rng(11).standard_normal((used.size, min(len(items) + 16, used.size))).astype(np.float32)

    def product(basis: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape, np.float32)
            for batch in batches:
                for words in batch["words"].to_pylist():
                    column = terms(np.frombuffer(words, np.uint64))
                    place, value = np.searchsorted(used, column), weights[column, None].astype(np.float32)
                    np.add.at(total, place, value * (value * basis[place]).sum(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["product"])

        parts = rows.mapInArrow(part, "product binary").collect()
        return sum(np.frombuffer(product, np.float32).reshape(basis.shape) for (product,) in parts)

    for _ in range(passes):
        basis = np.linalg.qr(product(basis))[0]
    _, rotation = np.linalg.eigh(basis.T @ product(basis))
    return used, basis @ rotation[:, ::-1]


def common_subsequence(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item and `words`; masks has the places of the item's words."""
    full = (1 << size) - 1
    state = full
    for word in words:
        if match := masks.get(word):
            kept = state & match
            state = ((state + kept) | (state - kept)) & full
    return size - state.bit_count()


def _masks(words: np.ndarray) -> dict[int, int]:
    masks: dict[int, int] = {}
    for place, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def _retrieved(
    items: list[Item], weights: np.ndarray, space: tuple[np.ndarray, np.ndarray], least_overlap: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # Passages are as long as the items they are compared with: lengths grow by a quarter from class to class.
    classes: dict[int, list[Item]] = {}
    for item in items:
        size = int(np.ceil(1.25 ** np.ceil(np.log(item.words.size) / np.log(1.25))))
        classes.setdefault(size, []).append(item)
    items = [item for members in classes.values() for item in members]
    grain = max(1, min(classes) // 4)  # words that a passage takes or leaves together

    used, singular = space
    # Terms of no item have no part in the latent space: they lead to the last row, which is zero.
    vectors = np.append(singular * weights[used, None], np.zeros((1, singular.shape[1])), axis=0).astype(np.float32)
    place = np.full(TERMS, used.size, np.int32)
    place[used] = np.arange(used.size)
    latent = np.array([vectors[place[terms(item.words)]].sum(axis=0) for item in items])
    products = vectors @ latent.T  # what each word adds to a passage's product with each item

    # Width and step of each class in grains, and its columns of the products.
    passages, column = [], 0
    least = np.empty(len(items), np.float32)
    for size, members in classes.items():
        width = -(-size // grain)
        step = max(1, width // 4)
        passages.append((size, width, step, slice(column, column + len(members))))
        for item in members:
            # The passage nearest to a copy misses at most half a step of it. The words it shares at least, be they
            # the item's lightest, bound the product from below, whatever stands around the copy.
            shared = int(np.ceil(least_overlap * item.words.size)) - -(-step * grain // 2)
            least[column] = 0.99 * np.sort(np.square(weights[terms(item.words)]))[: max(1, shared)].sum()
            column += 1

    def candidates(hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        lengths = np.diff(firsts)
        grains = np.concatenate([[0], np.cumsum(-(-lengths // grain))])
        rows = np.full((grains[-1], grain), used.size, np.int32)
        rows.ravel()[np.arange(hashes.size) + np.repeat(grains[:-1] * grain - firsts[:-1], lengths)] = place[terms(hashes)]
        windows = []
        for _, width, step, _ in passages:
            per_text = np.maximum(np.diff(grains) - width + step - 1, 0) // step + (lengths > 0)
            text = np.repeat(np.arange(per_text.size), per_text)
            nth = np.arange(text.size) - np.repeat(np.cumsum(per_text) - per_text, per_text)
            start = grains[text] + nth * step
            windows.append((text, start, np.minimum(start + width, grains[text + 1])))
        widest = max(width for _, width, _, _ in passages)
        for low in range(0, len(rows), GRAINS):
            near = rows[low : low + GRAINS + widest]
            sums = np.zeros((len(near) + 1, len(items)), np.float32)
            for nth in range(grain):
                sums[1:] += products[near[:, nth]]
            np.cumsum(sums, axis=0, out=sums)
            for (size, _, _, columns), (text, start, end) in zip(passages, windows):
                part = slice(*np.searchsorted(start, [low, low + GRAINS]))
                product = sums[end[part] - low, columns] - sums[start[part] - low, columns]
                for i, j in zip(*np.nonzero(product >= least[columns])):
                    at, number = part.start + i, columns.start + j
                    passage = vectors[rows[start[at] : end[at]].ravel()].sum(axis=0)
                    cosine = product[i, j] / (np.linalg.norm(passage) * np.linalg.norm(latent[number]))
                    word = firsts[text[at]] + (start[at] - grains[text[at]]) * grain
                    yield int(text[at]), int(number), int(word), size, float(cosine)

    masks = [(_masks(item.words), _masks(item.words[item.words.size - item.answer :])) for item in items]

    def retrieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for first, _, data, bounds in text_groups(batch["text"]):
                hashes, firsts = word_hashes(data, bounds)
                settled = set()
                for text, number, start, size, cosine in sorted(candidates(hashes, firsts), key=lambda x: -x[4]):
                    if (text, number) in settled:
                        continue
                    item, (whole, answer) = items[number], masks[number]
                    low, high = max(firsts[text], start - size // 2), min(firsts[text + 1], start + size + size // 2)
                    words = hashes[low:high].tolist()
                    overlap = common_subsequence(whole, item.words.size, words) / item.words.size
                    answered = 2 * common_subsequence(answer, item.answer, words) >= item.answer
                    if overlap >= least_overlap and answered:
                        settled.add((text, number))
                        doc_id = batch["doc_id"][first + text].as_py()
                        hits.append((doc_id, item.item_id, cosine, overlap, int(low - firsts[text]), int(high - low)))
            if hits:
                yield _hit_batch(hits)

    return retrieve


def _word_for_word(items: list[Item]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds short items where their words stand in a row; a text's first such place is reported."""
    by_size: dict[int, dict[int, list[int]]] = {}
    for item in items:
        size = item.words.size
        whole = int(n_grams(item.words, np.zeros(size, np.int64), size)[-1][-1])
        by_size.setdefault(size, {}).setdefault(whole, []).append(item.item_id)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for first, _, data, bounds in text_groups(batch["text"]):
                hashes, firsts = word_hashes(data, bounds)
                owner = np.repeat(np.arange(firsts.size - 1), np.diff(firsts))
                grams = n_grams(hashes, owner, max(by_size))
                for size, wanted in by_size.items():
                    ends = np.flatnonzero(np.isin(grams[size - 1], np.array(list(wanted), np.uint64)))
                    places: dict[tuple[int, int], int] = {}
                    for text, gram, end in zip(owner[ends].tolist(), grams[size - 1][ends].tolist(), ends.tolist()):
                        places.setdefault((text, gram), end)
                    for (text, gram), end in places.items():
                        doc_id, word = batch["doc_id"][first + text].as_py(), int(end - size + 1 - firsts[text])
                        hits += [(doc_id, item_id, 1.0, 1.0, word, size) for item_id in wanted[gram]]
            if hits:
                yield _hit_batch(hits)

    return find


def _hit_batch(hits: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in HITS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*hits), types)], names=names)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    least_overlap: float = 0.8,
    items_at_once: int = 500,
) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item.

    Returns doc_id, item_id, cosine, overlap (the share of the item's words found in order), and the stretch of the
    document's words that was compared. `benchmark` has item_id and text, and may have answer. All documents are
    searched for blocks of at most `items_at_once` items, so what executors hold of the benchmark is bounded.

    Items of fewer than five words are found only word for word. Items without words are left out. Missing texts hold
    no items. Repeated documents and items give repeated rows, and an empty table gives none.
    """
    texts = id_and_text(docs)
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    known = benchmark.where("text is not null").select("item_id", "text", answer.alias("answer"))
    blocks = 1 + known.count() // items_at_once
    weights = inverse_frequencies(texts)
    found = docs.sparkSession.createDataFrame([], HITS)
    for block in range(blocks):
        members = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = benchmark_items([tuple(row) for row in members.collect()])
        if short := [item for item in items if item.words.size < LEAST_WORDS]:
            found = found.unionByName(texts.mapInArrow(_word_for_word(short), HITS))
        if items := [item for item in items if item.words.size >= LEAST_WORDS]:
            space = latent_space(docs, items, weights)
            found = found.unionByName(
                texts.mapInArrow(_retrieved(items, weights, space, least_overlap), HITS)
            )
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item; each row is judged by its own text.

    Items of fewer than five words drop nothing: a text that happens to use such a phrase has not leaked the benchmark.
    """
    leaks = contaminated(keyed_texts(docs), benchmark).where(F.col("words") >= LEAST_WORDS)
    return without_rows(docs, leaks.select("doc_id"))
