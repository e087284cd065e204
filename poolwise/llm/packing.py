"""Packing tokenised documents into fixed-length training sequences by a configuration linear program.

Only the histogram of piece lengths matters for how well pieces fit, and it has at most `capacity` entries whatever
the size of the corpus. The program over sequence configurations is solved on that histogram; the resulting plan is a
small table, and every piece finds its place in it by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolwise.llm.frames import checkpointed, id_and_text

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CAPACITY = 4096

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: A word of Latin letters, which is one unit of the vocabulary, and at most one sign after it, which is another.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordTokenizer:
    """Token ids of texts, computed once per distinct white-space separated word.

    The vocabulary drops white space and never joins characters across it, so a text's ids are those of its words
    one after the other. Plain words go straight to the merge model; all others take the tokenizer's full path.
    """

    def __init__(self, path: str, remembered: int = 150_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._as_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._units: dict[str, list[int]] = {}
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._units.clear()
        self._ids = np.empty(1 << 20, np.uint32)
        self._starts, self._used = np.zeros(1 << 18, np.int64), 0

    def _unit(self, unit: str) -> list[int]:
        ids = self._units.get(unit)
        if ids is None:
            symbols = unit if unit.isascii() else self._as_symbols(unit)[0][0]
            ids = self._units[unit] = [token.id for token in self._tokenizer.model.tokenize(symbols)]
        return ids

    def _encode_word(self, word: str) -> list[int]:
        if plain := PLAIN_WORD.fullmatch(word):
            ids = self._unit(plain[1].lower())
            return ids + self._unit(plain[2]) if plain[2] else ids
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        known = len(self._number)
        encoded = [self._encode_word(word) for word in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        total = int(sizes.sum())
        while self._used + total > self._ids.size:
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while known + len(words) + 1 > self._starts.size:
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        self._ids[self._used : self._used + total] = np.fromiter(chain.from_iterable(encoded), np.uint32, total)
        self._starts[known + 1 : known + 1 + len(words)] = self._used + np.cumsum(sizes)
        self._used += total
        self._number.update(zip(words, range(known, known + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text starts in it (with the end last)."""
        if len(self._number) > self._remembered:
            self._forget()
        words = pc.ascii_split_whitespace(texts)
        offsets = words.offsets.to_numpy()
        coded = words.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if unknown := [w for w in distinct if w not in self._number]:
            self._learn(unknown)
        numbers = np.fromiter(map(self._number.__getitem__, distinct), np.int64, len(distinct))
        word = numbers[coded.indices.to_numpy()]
        sizes = self._starts[word + 1] - self._starts[word]
        ends = np.cumsum(sizes)
        places = np.arange(int(sizes.sum())) + np.repeat(self._starts[word] - (ends - sizes), sizes)
        return self._ids[places], np.concatenate([[0], ends])[offsets - offsets[0]]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that words learnt in one task serve the next."""
    return WordTokenizer(path)


def _cut(path: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                ids, bounds = tokenizer.encode(batch["text"])
                rows: list[tuple] = []
                for doc_id, low, high in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    document = np.append(ids[low:high], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, start in enumerate(range(0, document.size, capacity)):
                        part = document[start : start + capacity]
                        rows.append((doc_id, piece, start, part.size, zlib.crc32(part.tobytes())))
                columns = zip(*rows)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = [field.split()[0] for field in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenised documents, each ended by an end-of-document id and cut only where longer than `capacity`.

    Returns doc_id, piece, start (ids of the document before the piece), length and the CRC-32 of the piece's ids.
    A missing or empty text is the end id alone.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return id_and_text(docs).mapInArrow(_cut(path, capacity), PIECES)


@dataclass(frozen=True)
class Configuration:
    """A way to fill one sequence: how many pieces of which lengths, and how many sequences are filled that way."""

    lengths: tuple[int, ...]
    copies: tuple[int, ...]
    times: int


def _best_fillings(values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack by dynamic programming over the room in a sequence.

    For every room up to `capacity`: the most value that pieces can fill it with, and the length of one such piece
    (0 where the last place stays empty).
    """
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    items = np.flatnonzero(values > 0)
    worth = values[items]
    fitting = np.searchsorted(items, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            totals = worth[:n] + best[room - items[:n]]
            top = totals.argmax()
            if totals[top] > best[room]:
                best[room], last[room] = totals[top], items[top]
    return best, last


def solve_configurations(demand: np.ndarray, capacity: int, rounds: int = 10) -> list[Configuration]:
    """Configurations that place every piece: demand[l] pieces of length l, for l up to `capacity`.

    The covering program (fewest sequences so that every length is served as often as it occurs) is solved by
    multiplicative weights: a length's weight falls exponentially with the share of it already served. Each round
    prices all sequences by one dynamic program and adds, for every length, the best sequence that holds it.
    Of several ways to round the solution to whole sequences, the one with the fewest is taken.
    """
    demand = demand.astype(np.int64)
    present = np.flatnonzero(demand)
    if not present.size:
        return []
    lengths = np.arange(demand.size)
    served = np.zeros(demand.size)
    amounts: dict[tuple[tuple[int, int], ...], float] = {}
    for _ in range(rounds):
        share = served / np.maximum(demand, 1)
        weights = np.where(demand > 0, lengths * np.exp(-4.0 * (share - share[present].min())), 0.0)
        _, last = _best_fillings(weights, capacity)
        for length in present[::-1].tolist():
            if served[length] >= demand[length]:
                continue
            counts, room = {length: 1}, capacity - length
            while room > 0:
                if piece := int(last[room]):
                    counts[piece] = counts.get(piece, 0) + 1
                room -= piece or 1
            step = min(demand[piece] / n for piece, n in counts.items()) / rounds
            for piece, n in counts.items():
                served[piece] += step * n
            key = tuple(sorted(counts.items()))
            amounts[key] = amounts.get(key, 0.0) + step
    full = {key: amount for key, amount in amounts.items() if sum(length * n for length, n in key) == capacity}
    plans = [_rounded(full, demand, capacity, rounding) for rounding in (np.ceil, np.round, np.floor, np.zeros_like)]
    return min(plans, key=lambda plan: sum(configuration.times for configuration in plan))


def _rounded(
    amounts: dict[tuple[tuple[int, int], ...], float],
    demand: np.ndarray,
    capacity: int,
    rounding: Callable[[float], float],
) -> list[Configuration]:
    """Use each configuration a whole number of times, as far as pieces are left, and place the rest by best fit."""
    left = demand.copy()
    plan: list[Configuration] = []

    def use(counts: dict[int, int], most: float) -> None:
        used, copies = np.array(list(counts)), np.array(list(counts.values()))
        times = int(min(most, (left[used] // copies).min()))
        if times > 0:
            left[used] -= times * copies
            plan.append(Configuration(tuple(used.tolist()), tuple(copies.tolist()), times))

    for key, amount in sorted(amounts.items(), key=lambda x: -x[1]):
        use(dict(key), float(rounding(amount)))
    while left.any():
        room, longest, counts = capacity, capacity, {}
        while (fitting := np.flatnonzero(left[: min(room, longest) + 1])).size:
            length = int(fitting[-1])
            counts[length] = int(min(left[length], room // length))
            room, longest = room - length * counts[length], length - 1
        use(counts, np.inf)
    return plan


def slot_table(plan: list[Configuration]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan as runs of ranks: (length, first_rank, ranks, copies, first_sequence, offset)."""
    slots, ranks, sequence = [], {}, 0
    for configuration in plan:
        offset = 0
        for length, copies in zip(configuration.lengths, configuration.copies):
            first = ranks.get(length, 0)
            slots.append((length, first, configuration.times * copies, copies, sequence, offset))
            ranks[length] = first + configuration.times * copies
            offset += length * copies
        sequence += configuration.times
    return slots


def _placed(slots: list[tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    table = np.array(sorted(slots), np.int64).reshape(-1, 6)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(table[:, 1:3].sum(axis=1).max()) + 1 if len(table) else 1
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            slot = table[np.searchsorted(keys, length * span + rank, side="right") - 1]
            nth = rank - slot[:, 1]
            sequence, offset = slot[:, 4] + nth // slot[:, 3], slot[:, 5] + (nth % slot[:, 3]) * length
            columns = [batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return place


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document in a sequence of at most `capacity` ids, using few sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, the pieces of a sequence lying gapless
    from 0. The driver handles only the length histogram and the plan, whose sizes depend on `capacity` alone.
    Ranks within a length are counted in salted groups, so that a length shared by very many pieces is no hot group.

    Missing and empty texts are packed as their end id. Repeated rows are packed each. An empty table gives no rows.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer_path, capacity))
    salts = max(8, pieces.count() // 50_000)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    plan = solve_configurations(histogram, capacity)

    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("nth", F.row_number().over(within)).join(before, ["length", "salt"])
    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") - 1 + F.col("before")).alias("rank")
    ).mapInArrow(_placed(slot_table(plan)), PIECES + ", sequence_id long, offset long")
