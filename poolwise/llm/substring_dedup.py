"""Removing long passages that already occur earlier in a corpus, found by Burrows-Wheeler transforms.

Every window of `length` bytes is represented by an anchor, the piece of ANCHOR bytes in it with the smallest hash.
Equal windows have equal anchors, so neighbouring windows with one anchor travel together as a segment, and segments
meet their likes by anchor. Each segment text is kept once, with its first occurrence. Where one anchor has several
segment texts, their transform tells which windows they share. Where these texts are too long together for one transform,
their windows meet by the hash of the whole window instead, each block sending only the first of equal ones.

Documents are handled in blocks. A block asks for each anchor and segment once, so passages that very many documents
repeat make no hot group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poolwise.llm.frames import in_blocks, ordered_block
from poolwise.llm.words import BASE, WORD_SIZE, mixed, powers, text_groups

ANCHOR = 32
BLOCK_BYTES = 8 << 20
TRANSFORM_BYTES = 1 << 17
ANCHOR_BYTES = 4 << 20  # of different segment texts with one anchor, up to which a transform compares them

#: A run of windows with one anchor: hashes of the anchor and of the whole text, and its first occurrence.
SEGMENT = np.dtype(
    [("anchor", "u8"), ("content", "u8"), ("doc", "i8"), ("row", "i4"), ("start", "i4"), ("windows", "i4")]
)
WINDOW = np.dtype([("content", "u8"), ("doc", "i8"), ("row", "i4"), ("start", "i4")])
SPAN = np.dtype([("row", "i4"), ("start", "i4"), ("end", "i4")])
MESSAGE = "bucket int, block int, kind string, data binary, text binary"
RESULT = "doc_id long, n_bytes long, kept binary, spans array<struct<start:int,end:int>>"


def _messages(rows: list[tuple[int, int, str, np.ndarray, bytes]]) -> pa.Table:
    columns = list(zip(*((a, b, kind, data.tobytes(), text) for a, b, kind, data, text in rows))) or [()] * 5
    types = (pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary())
    names = [field.split()[0] for field in MESSAGE.split(", ")]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _received(messages: pa.Table, kind: str, dtype: np.dtype) -> Iterator[tuple[int, np.ndarray, bytes]]:
    for row in messages.to_pylist():
        if row["kind"] == kind:
            yield row["block"], np.frombuffer(row["data"], dtype), row["text"]


def segments(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """The SEGMENTs of texts that lie one after the other in `data`; row is a text's place, start a byte in it."""
    if data.size < length:
        return np.empty(0, SEGMENT)
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(pow(BASE, size, WORD_SIZE)) + hashes[size:]
        size *= 2
    hashes = mixed(hashes)
    least, width, size = hashes, length - ANCHOR + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: least.size - (width - size)], least[width - size :])

    within = np.zeros(data.size + 1, np.int32)  # windows that lie in one text
    long_enough = np.diff(bounds) >= length
    within[bounds[:-1][long_enough]] += 1
    within[bounds[1:][long_enough] - length + 1] -= 1
    inside = np.cumsum(within)[: least.size] > 0
    # The last anchor in a window counts, so a segment ends where the same anchor comes again, and no window can
    # occur twice in one segment.
    comes_again = hashes[width:] == least[1:]
    changes = np.append(True, (least[1:] != least[:-1]) | comes_again | (inside[1:] != inside[:-1]))
    row_starts = bounds[:-1][long_enough]
    changes[row_starts] = True
    first = np.flatnonzero(changes)
    last = np.append(first[1:], least.size)
    first, last = first[inside[first]], last[inside[first]]

    found = np.empty(first.size, SEGMENT)
    size = 1 << max(21, int(data.size).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data * powers(size, BASE)[: data.size], dtype=np.uint64)])
    content = (sums[last + length - 1] - sums[first]) * powers(size, pow(BASE, -1, WORD_SIZE))[first]
    found["anchor"], found["content"] = least[first], mixed(content + (last - first).astype(np.uint64))
    found["row"] = np.searchsorted(bounds, first, side="right") - 1
    found["start"], found["windows"] = first - bounds[found["row"]], last - first
    return found


def _first_of_each(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by anchor, content and place; and which of that order are the first of their text."""
    order = np.lexsort((found["start"], found["row"], found["doc"], found["content"], found["anchor"]))
    anchor, content = found["anchor"][order], found["content"][order]
    return order, np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))[: order.size]


def _spans(found: np.ndarray, length: int) -> np.ndarray:
    spans = np.empty(found.size, SPAN)
    spans["row"], spans["start"] = found["row"], found["start"]
    spans["end"] = found["start"] + found["windows"] + length - 1
    return spans


def _windows(texts: pa.Array, found: np.ndarray, length: int) -> np.ndarray:
    """All WINDOWs of a block's segments."""
    parts = [np.empty(0, WINDOW)]
    for first, last, data, bounds in text_groups(texts):
        own = found[(found["row"] >= first) & (found["row"] < last)]
        if own.size:
            size = 1 << max(21, int(data.size).bit_length())
            sums = np.concatenate([[np.uint64(0)], np.cumsum(data * powers(size, BASE)[: data.size], dtype=np.uint64)])
            counts = own["windows"].astype(np.int64)
            part = np.empty(counts.sum(), WINDOW)
            part["doc"], part["row"] = np.repeat(own["doc"], counts), np.repeat(own["row"], counts)
            part["start"] = np.arange(part.size) + np.repeat(own["start"] - np.cumsum(counts) + counts, counts)
            at = bounds[part["row"] - first] + part["start"]
            part["content"] = mixed((sums[at + length] - sums[at]) * powers(size, pow(BASE, -1, WORD_SIZE))[at])
            parts.append(part)
    return np.concatenate(parts)


def _first_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by content and place; and which of that order are the first of their content."""
    order = np.lexsort((windows["start"], windows["row"], windows["doc"], windows["content"]))
    content = windows["content"][order]
    return order, np.append(True, content[1:] != content[:-1])[: order.size]


def _window_spans(windows: np.ndarray, length: int) -> np.ndarray:
    """Spans of one block's windows, neighbouring ones together."""
    windows = windows[np.lexsort((windows["start"], windows["row"]))]
    row, start = windows["row"], windows["start"]
    new = np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[: windows.size]
    first = np.flatnonzero(new)
    spans = np.empty(first.size, SPAN)
    spans["row"], spans["start"] = row[first], start[first]
    spans["end"] = start[np.append(first[1:], windows.size)[: first.size] - 1] + length
    return spans


def _announce(buckets: int, length: int) -> Callable[[pa.Table], pa.Table]:
    """A block tells each bucket of anchors its segments, each text once; later ones in the block are repeats."""

    def run(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        ids, texts = ordered_block(block)
        parts = []
        for first, _, data, bounds in text_groups(texts):
            part = segments(data, bounds, length)
            part["row"] += first
            parts.append(part)
        found = np.concatenate(parts)
        found["doc"] = ids.fill_null(np.iinfo(np.int64).max).to_numpy()[found["row"]]
        order, first = _first_of_each(found)
        rows = [(number % buckets, number, "span", _spans(found[order[~first]], length), b"")]
        known = found[order[first]]
        bucket = (known["anchor"] % np.uint64(buckets)).astype(np.int64)
        known = known[np.argsort(bucket, kind="stable")]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
        for target in np.flatnonzero(np.diff(bounds)).tolist():
            rows.append((target, number, "segment", known[bounds[target] : bounds[target + 1]], b""))
        return _messages(rows)

    return run


def _compare(length: int) -> Callable[[pa.Table], pa.Table]:
    """A bucket of anchors finds repeated segments, and asks for the texts of those that share only their anchor."""

    def run(messages: pa.Table) -> pa.Table:
        rows = [(0, block, "span", data, b"") for block, data, _ in _received(messages, "span", SPAN)]
        received = list(_received(messages, "segment", SEGMENT))
        if received:
            found = np.concatenate([data for _, data, _ in received])
            block = np.repeat([block for block, _, _ in received], [data.size for _, data, _ in received])
            order, first = _first_of_each(found)
            found, block = found[order], block[order]
            texts, place = found[first], block[first]
            _, inverse, count = np.unique(texts["anchor"], return_inverse=True, return_counts=True)
            shared = count[inverse] > 1
            large = (np.bincount(inverse, texts["windows"] + float(length - 1)) > ANCHOR_BYTES)[inverse]
            for kind, data, where in (
                ("span", _spans(found[~first], length), block[~first]),
                ("ask", texts[shared & ~large], place[shared & ~large]),
                ("ask windows", texts[shared & large], place[shared & large]),
            ):
                by_block = np.argsort(where, kind="stable")
                data, where = data[by_block], where[by_block]
                starts = np.flatnonzero(np.append(True, where[1:] != where[:-1])[: where.size])
                for low, high in zip(starts.tolist(), [*starts[1:].tolist(), where.size]):
                    rows.append((0, int(where[low]), kind, data[low:high], b""))
        return _messages(rows)

    return run


def _answer(buckets: int, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A block sends the texts and windows it was asked for, and passes on what is known to be repeated."""

    def run(block: pa.Table, messages: pa.Table) -> pa.Table:
        rows = [(number % buckets, number, "span", data, b"") for number, data, _ in _received(messages, "span", SPAN)]
        asked = [data for _, data, _ in _received(messages, "ask", SEGMENT)]
        if asked:
            number, wanted = block["block"][0].as_py(), np.concatenate(asked)
            _, texts = ordered_block(block)
            bucket = (wanted["anchor"] % np.uint64(buckets)).astype(np.int64)
            wanted = wanted[np.lexsort((wanted["row"], bucket))]
            bucket = np.sort(bucket)
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            for low, high in zip(starts.tolist(), [*starts[1:].tolist(), bucket.size]):
                part, pieces, row, text = wanted[low:high], [], -1, b""
                for place, start, windows in zip(*(part[name].tolist() for name in ("row", "start", "windows"))):
                    if place != row:
                        row, text = place, texts[place].as_py().encode()
                    pieces.append(text[start : start + windows + length - 1])
                rows.append((int(bucket[low]), number, "text", part, b"".join(pieces)))
        asked = [data for _, data, _ in _received(messages, "ask windows", SEGMENT)]
        if asked:
            number = block["block"][0].as_py()
            windows = _windows(ordered_block(block)[1], np.concatenate(asked), length)
            order, first = _first_windows(windows)
            rows.append((number % buckets, number, "span", _window_spans(windows[order[~first]], length), b""))
            windows = windows[order[first]]
            bucket = (windows["content"] % np.uint64(buckets)).astype(np.int64)
            windows = windows[np.argsort(bucket, kind="stable")]
            bounds = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
            for target in np.flatnonzero(np.diff(bounds)).tolist():
                rows.append((target, number, "window", windows[bounds[target] : bounds[target + 1]], b""))
        return _messages(rows)

    return run


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """All suffixes in order, by doubling the compared length; the last symbol must be the only 0."""
    padded = np.concatenate([symbols, np.zeros(7, symbols.dtype)]).astype(np.uint64)
    key = np.zeros(symbols.size, np.uint64)
    for k in range(7):  # a byte and the end mark need nine bits
        key = key << np.uint64(9) | padded[k : k + symbols.size]
    compared = 7
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        ranks = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        if ranks[-1] == symbols.size:
            return order
        rank = np.empty(symbols.size, np.uint64)
        rank[order] = ranks.astype(np.uint64)
        key = rank << np.uint64(32)
        key[:-compared] |= rank[compared:]
        compared *= 2


def same_prefix(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a text, and which suffixes share at least `length` bytes with the one before them.

    Works on the Burrows-Wheeler transform alone. Intervals of suffixes with a common prefix are extended backwards
    by one byte, all intervals of a length together. Two neighbouring suffixes part at length l + 1 if their first
    bytes agree and the suffixes one byte further on part at l. Common prefixes are thus derived by increasing
    length, and those still open at `length` are long enough.
    """
    symbols = np.append(text.astype(np.uint16) + 1, np.uint16(0))
    order = _suffix_order(symbols)
    transform = symbols[order - 1]
    # Stably sorting the transform leads from each suffix to the one that starts a byte later.
    onward = np.argsort(transform, kind="stable")
    leading = transform[onward]
    parted = np.append(True, leading[1:] != leading[:-1])
    undecided = np.flatnonzero(~parted)
    for _ in range(1, length):
        intervals = np.cumsum(parted, dtype=np.int32)
        parts = intervals[onward[undecided]] != intervals[onward[undecided - 1]]
        if not parts.any():
            break
        parted[undecided[parts]] = True
        undecided = undecided[~parts]
    return order[1:], ~parted[1:]  # without the end mark


def repeated_windows(found: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For segments whose texts lie one after the other: which windows occur earlier, as flags in text order."""
    sizes = found["windows"].astype(np.int64) + length - 1
    segment = np.repeat(np.arange(found.size), sizes)
    place = np.arange(text.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, same = same_prefix(text, length)
    group = np.cumsum(~same)
    whole = place[order] < found["windows"][segment[order]]
    order, group = order[whole], group[whole]
    owner = segment[order]
    earliest = np.lexsort((found["start"][owner] + place[order], found["row"][owner], found["doc"][owner], group))
    repeated = np.zeros(text.size, bool)
    group = group[earliest]
    repeated[order[earliest]] = np.append(False, group[1:] == group[:-1])[: group.size]
    return repeated


def _by_anchor(found: np.ndarray, text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Segments in groups of whole anchors, with their texts; groups are small enough for a processor's cache."""
    sizes = found["windows"].astype(np.int64) + length - 1
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(found["anchor"], kind="stable")
    anchor, before = found["anchor"][order], np.cumsum(sizes[order]) - sizes[order]
    new = np.append(True, anchor[1:] != anchor[:-1])
    group = np.maximum.accumulate(np.where(new, before, 0)) // TRANSFORM_BYTES
    for members in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        own = sizes[members]
        places = np.repeat(begins[members] - np.cumsum(own) + own, own) + np.arange(own.sum())
        yield members, text[places]


def _transform(length: int) -> Callable[[pa.Table], pa.Table]:
    """A bucket finds the windows that its different segment texts share, and those that came by their own hash."""

    def run(messages: pa.Table) -> pa.Table:
        rows = [(0, block, "span", data, b"") for block, data, _ in _received(messages, "span", SPAN)]
        received = list(_received(messages, "text", SEGMENT))
        if received:
            segment = np.concatenate([data for _, data, _ in received])
            block = np.repeat([block for block, _, _ in received], [data.size for _, data, _ in received])
            text = np.frombuffer(b"".join(text for _, _, text in received), np.uint8)
            spans, places = [], []
            for members, part in _by_anchor(segment, text, length):
                found = segment[members]
                repeated = np.concatenate([[False], repeated_windows(found, part, length), [False]])
                starts = np.flatnonzero(repeated[1:] & ~repeated[:-1])
                ends = np.flatnonzero(repeated[:-1] & ~repeated[1:])
                sizes = found["windows"].astype(np.int64) + length - 1
                begins = np.cumsum(sizes) - sizes
                owner = np.searchsorted(begins, starts, side="right") - 1
                span = np.empty(starts.size, SPAN)
                span["row"] = found["row"][owner]
                span["start"] = found["start"][owner] + starts - begins[owner]
                span["end"] = span["start"] + (ends - starts) + length - 1
                spans.append(span)
                places.append(block[members][owner])
            span, place = np.concatenate(spans), np.concatenate(places)
            for number in np.unique(place).tolist():
                rows.append((0, number, "span", span[place == number], b""))
        received = list(_received(messages, "window", WINDOW))
        if received:
            windows = np.concatenate([data for _, data, _ in received])
            block = np.repeat([block for block, _, _ in received], [data.size for _, data, _ in received])
            order, first = _first_windows(windows)
            windows, block = windows[order[~first]], block[order[~first]]
            for number in np.unique(block).tolist():
                rows.append((0, number, "span", _window_spans(windows[block == number], length), b""))
        return _messages(rows)

    return run


def _remove(block: pa.Table, messages: pa.Table) -> pa.Table:
    """Cut the repeated spans out of a block's texts."""
    ids, texts = ordered_block(block)
    received = [data for _, data, _ in _received(messages, "span", SPAN)]
    spans = np.sort(np.concatenate([np.empty(0, SPAN), *received]), order=["row", "start"])
    bounds = np.searchsorted(spans["row"], np.arange(len(texts) + 1)).tolist()
    starts, ends = spans["start"].tolist(), spans["end"].tolist()
    sizes, kept, removed = [], [], []
    for row, value in enumerate(texts):
        text, runs, pieces, at = value.as_py().encode(), [], [], 0
        for start, end in zip(starts[bounds[row] : bounds[row + 1]], ends[bounds[row] : bounds[row + 1]]):
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"start": start, "end": end})
        for run in runs:
            pieces.append(text[at : run["start"]])
            at = run["end"]
        sizes.append(len(text))
        kept.append(b"".join([*pieces, text[at:]]))
        removed.append(runs)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.table(
        [ids, pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, span_type)],
        names=["doc_id", "n_bytes", "kept", "spans"],
    )


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of `length` bytes which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same document; strings never reach across
    documents, may overlap, and are judged on the texts as given. Returns one row per document: doc_id, n_bytes, kept
    (the remaining UTF-8 bytes) and spans (the removed runs, in bytes). A cut can fall inside a character.

    A missing text counts as empty. Documents without an id come last, and repeated rows are ordered by text, so
    that one of them stays whole. An empty table gives no rows.
    """
    blocked, blocks = in_blocks(docs, BLOCK_BYTES)
    announced = blocked.groupBy("block").applyInArrow(_announce(blocks, length), MESSAGE)
    compared = announced.groupBy("bucket").applyInArrow(_compare(length), MESSAGE)
    answered = (
        blocked.groupBy("block").cogroup(compared.groupBy("block")).applyInArrow(_answer(blocks, length), MESSAGE)
    )
    transformed = answered.groupBy("bucket").applyInArrow(_transform(length), MESSAGE)
    return blocked.groupBy("block").cogroup(transformed.groupBy("block")).applyInArrow(_remove, RESULT)
