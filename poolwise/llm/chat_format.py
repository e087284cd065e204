"""Chat formatting: turns rendered with role markers, proven by parsing the rendered text back.

A rendered turn is `<|im_start|>role\\ntext<|im_end|>\\n`. Every marker starts with `<|`, so a text that holds `<|`
would read as markup. Such content is escaped by a backslash between the two characters (`<\\|`), and content that
already looks escaped gets one more. Parsing takes one backslash away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|lf|>"
ESCAPABLE, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

TURNS = "conv_id long, turn long, formatted string, loss_start int, loss_end int"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(content: str) -> str:
    return ESCAPABLE.sub(r"<\\\1|", content)


def unescape(content: str) -> str:
    return ESCAPED.sub(r"<\1|", content)


def render(role: str, text: str) -> str:
    """One turn as text; a line break within the role must already be written as ROLE_BREAK."""
    return f"{START}{role}\n{text}{END}"


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """Roles and texts of rendered turns, or None if the text is not a sequence of whole turns."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(END, at)
        if not formatted.startswith(START, at) or line < 0 or end < line:
            return None
        role, text = formatted[at + len(START) : line], formatted[line + 1 : end]
        role_lines = role.split(ROLE_BREAK)
        if "<|" in text or any("<|" in line for line in role_lines):
            return None
        turns.append(("\n".join(map(unescape, role_lines)), unescape(text)))
        at = end + len(END)
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A rendered turn that parses back to exactly this role and text, and where its text lies.

    Plain content is tried first; what does not survive the round trip is escaped.
    """
    written_role, written = role, text
    formatted = render(written_role, written)
    if parse(formatted) != [(role, text)]:
        written_role, written = escape(role).replace("\n", ROLE_BREAK), escape(text)
        formatted = render(written_role, written)
        if parse(formatted) != [(role, text)]:
            raise ValueError(f"a turn of role {role[:40]!r} does not survive formatting")
    start = len(START) + len(written_role) + 1
    return formatted, start, start + len(written)


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [
            (*format_turn(role, text), role == "assistant")
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv_id"],
                batch["turn"],
                pa.array([t[0] for t in turns], pa.string()),
                pa.array([t[1] if t[3] else 0 for t in turns], pa.int32()),
                pa.array([t[2] if t[3] else 0 for t in turns], pa.int32()),
            ],
            names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
        )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rendered turns of every conversation, each conversation in turn order within one partition.

    Returns conv_id, turn, formatted and the loss mask: loss_start and loss_end, in characters of `formatted`, cover
    an assistant's text and are equal for other turns. A conversation's training text is its rows' `formatted` in
    order. Rows are streamed, so a conversation of any length needs the memory of one batch.

    A missing text or role counts as empty, and a missing turn comes first. Rows that tie are ordered by role, then
    text, and repeated rows stay. Rows without conv_id form one conversation. An empty table gives no rows.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_rendered, TURNS)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all_turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in parse(formatted):
            self.turns += 1
            self.all_turns.update(f"{role}\n{text}\n".encode())
        trained = unescape(formatted[start:end])
        self.loss.update(trained.encode())
        self.loss_chars += len(trained)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (
            self.conv_id, self.turns, self.all_turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
        )


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (x.split() for x in DIGESTS.split(", "))]
    )
    open_one: _Digest | None = None
    for batch in batches:
        done = []
        for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if open_one is None or open_one.conv_id != row[0]:
                if open_one is not None:
                    done.append(open_one.row())
                open_one = _Digest(row[0])
            open_one.add(*row[1:])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if open_one is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(open_one.row(), schema)], schema=schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation reads back as: digests of its turns and of the text under its loss mask."""
    return format_conversations(conversations).mapInArrow(_digested, DIGESTS)
