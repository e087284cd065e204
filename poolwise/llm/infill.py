"""Fill-in-the-middle training texts, cut and reordered on compressed frames.

A text is stored as a run of independent zstandard frames that know how many units (words, or single other characters)
and characters come before them. To cut at a unit, only the frame that holds it is decompressed; all other frames move
to their new place as they are. The result is again a run of frames, so any zstandard reader can stream it, and no step
needs more than one frame of plain text at a time.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolwise.llm.frames import id_and_text

FRAME_BYTES = 1 << 16

#: The marks before each part, and the order of the parts in each form.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
MARK_BYTES = 3

FRAME = "struct<unit:long,char:long,inside:boolean,data:binary>"
FRAMED = f"doc_id long, n long, chars long, marked boolean, frames array<{FRAME}>"
SIZES = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
INFILLED = f"{SIZES}, output array<binary>"
DIGESTS = f"{SIZES}, output_sha256 string, restored_sha256 string"

LETTER = np.zeros(256, bool)
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1] = True
CHARACTER = (np.arange(256) & 0xC0) != 0x80  # every byte but those that continue a character


def _arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


@cache
def _packer() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def _unpacker() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


@cache
def _mark_frame(part: str) -> bytes:
    return _packer().compress(MARKS[part])


def unit_starts(data: bytes, inside: bool) -> np.ndarray:
    """Byte positions at which a unit starts; `inside` says whether a letter precedes the data."""
    codes = np.frombuffer(data, np.uint8)
    letters = LETTER[codes]
    after_letter = np.concatenate([[inside], letters[:-1]])
    return np.flatnonzero(CHARACTER[codes] & ~(letters & after_letter))


def to_frames(text: bytes, frame_bytes: int = FRAME_BYTES) -> tuple[int, int, list[dict]]:
    """Units, characters and frames of a text; a frame ends at a character's end, also within a unit."""
    frames, first, unit, char = [], 0, 0, 0
    while first < len(text):
        last = min(first + frame_bytes, len(text))
        while last < len(text) and not CHARACTER[text[last]]:
            last += 1
        piece, inside = text[first:last], first > 0 and bool(LETTER[text[first - 1]])
        frames.append({"unit": unit, "char": char, "inside": inside, "data": _packer().compress(piece)})
        unit += unit_starts(piece, inside).size
        char += int(CHARACTER[np.frombuffer(piece, np.uint8)].sum())
        first = last
    return unit, char, frames


def framed(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Every text as frames, with its numbers of units (n) and characters, and whether it holds a mark itself.

    The frames can be written as a table and cut again with other choices. A missing text counts as empty and has no
    frames. Repeated rows and rows without an id stay as they are.
    """
    schema = _arrow_schema(FRAMED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):  # the frames of a few texts at a time
                rows = []
                part = batch.slice(first, 256)
                for key, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    data = text.as_buffer().to_pybytes()
                    units, chars, frames = to_frames(data, frame_bytes)
                    marked = any(mark in data for mark in MARKS.values())
                    rows.append({"doc_id": key, "n": units, "chars": chars, "marked": marked, "frames": frames})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return id_and_text(docs).mapInArrow(run, FRAMED)


class SeekableText:
    """A framed text that gives any run of units as frames."""

    def __init__(self, units: int, chars: int, frames: list[dict]):
        self.units, self.chars, self.frames = units, chars, frames
        self.first_units = [frame["unit"] for frame in frames]

    def seek(self, unit: int) -> tuple[int, int, int]:
        """Where a unit starts: its frame, the byte within it, and the characters before it."""
        if unit >= self.units:
            return len(self.frames), 0, self.chars
        # A frame that lies within one long unit starts none, and the last of equal numbers is the one that does.
        at = bisect_right(self.first_units, unit) - 1
        frame = self.frames[at]
        plain = _unpacker().decompress(frame["data"])
        byte = int(unit_starts(plain, frame["inside"])[unit - frame["unit"]])
        return at, byte, frame["char"] + int(CHARACTER[np.frombuffer(plain[:byte], np.uint8)].sum())

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> list[bytes]:
        """The frames from one place to a later one; only frames that a place cuts are packed anew."""
        out = []
        for at in range(start[0], min(end[0] + 1, len(self.frames))):
            low, high = start[1] if at == start[0] else 0, end[1] if at == end[0] else None
            if high == 0 or (at == start[0] == end[0] and low == high):
                continue
            data = self.frames[at]["data"]
            out.append(data if not low and high is None else _packer().compress(_unpacker().decompress(data)[low:high]))
        return out


def draws(doc_id: int | None) -> list[int]:
    """Four numbers that depend on the document's id alone."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def infill(row: dict, infill_percent: int, suffix_first_percent: int) -> dict:
    """A framed text as a training text: its form, the sizes of its parts and the frames of the output."""
    text = SeekableText(row["n"], row["chars"], row["frames"])
    one, other, chosen, order = draws(row["doc_id"])
    out = {"doc_id": row["doc_id"], "n": row["n"], "form": "plain", "prefix_chars": None, "middle_chars": None}
    if not row["n"] or row["marked"] or chosen % 100 >= infill_percent:
        return out | {"output": [frame["data"] for frame in row["frames"]]}
    low, high = (text.seek(unit) for unit in sorted((one % (row["n"] + 1), other % (row["n"] + 1))))
    ends = {"prefix": ((0, 0, 0), low), "middle": (low, high), "suffix": (high, (len(text.frames), 0, text.chars))}
    form = "spm" if order % 100 < suffix_first_percent else "psm"
    output = [frame for part in ORDERS[form] for frame in (_mark_frame(part), *text.between(*ends[part]))]
    return out | {"form": form, "prefix_chars": low[2], "middle_chars": high[2] - low[2], "output": output}


def infilled(frames: DataFrame, infill_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Training texts from `framed` ones: doc_id, n, form, prefix_chars, middle_chars and output.

    `output` has the zstandard frames of the text in order; joined, they are one valid zstandard stream. Both cuts and
    the form follow from the id alone. A text stays plain, with no sizes, if it is empty, holds a mark itself or is not
    among the `infill_percent`. Rows without an id share one draw, and repeated rows give equal outputs.
    """
    schema = _arrow_schema(INFILLED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256).to_pylist()
                done = [infill(row, infill_percent, suffix_first_percent) for row in rows]
                yield pa.RecordBatch.from_pylist(done, schema=schema)

    return frames.select("doc_id", "n", "chars", "marked", "frames").mapInArrow(run, INFILLED)


def parts_of(output: Iterable[bytes]) -> Iterator[tuple[str | None, bytes]]:
    """An infilled text as it streams by: pieces of plain text, each with the part that the last mark named."""
    names = {mark: part for part, mark in MARKS.items()}
    part, rest = None, b""
    for frame in output:
        rest += _unpacker().decompress(frame)
        while marks := [at for mark in names if (at := rest.find(mark)) >= 0]:
            at = min(marks)
            yield part, rest[:at]
            part, rest = names[rest[at : at + MARK_BYTES]], rest[at + MARK_BYTES :]
        whole = max(0, len(rest) - MARK_BYTES + 1)  # the end may be the start of a mark
        yield part, rest[:whole]
        rest = rest[whole:]
    yield part, rest


def restored(output: list[bytes], form: str) -> Iterator[bytes]:
    """The original text, in pieces, from an output and its form alone."""
    if form == "plain":
        yield from map(_unpacker().decompress, output)
        return
    for wanted in ("prefix", "middle", "suffix"):
        yield from (piece for part, piece in parts_of(output) if part == wanted)


def _digest(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def infill_digests(texts: DataFrame) -> DataFrame:
    """`infilled` texts with SHA-256 digests of the output and of the text rebuilt from it, in place of the output."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, originals = [], []
            for output, form in zip(batch["output"], batch["form"].to_pylist()):
                frames = output.as_py()
                outputs.append(_digest(map(_unpacker().decompress, frames)))
                originals.append(_digest(restored(frames, form)))
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
            digests = [pa.array(outputs, pa.string()), pa.array(originals, pa.string())]
            columns = [*(batch[name] for name in names), *digests]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "output_sha256", "restored_sha256"])

    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output").mapInArrow(run, DIGESTS)
