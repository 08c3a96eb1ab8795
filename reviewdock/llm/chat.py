"""Render conversations with typed content parts into training text with a loss mask.

Each turn is rendered as `<|im_start|>role\\ncontent<|im_end|>\\n`, and each attachment as a
numbered placeholder such as `<|image_1|>`. Every control token starts with `<|`. In text content,
`<` followed by any number of backslashes and `|` is escaped with an extra backslash. This prevents
control token injection and is reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewdock.llm.batches import MAX_CHUNK_BYTES

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

PARTS_TYPE = (
    "ARRAY<STRUCT<type STRING, text STRING, uri STRING, "
    "width INT, height INT, seconds DOUBLE, pages INT>>"
)

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ATTACHMENT_TYPE = pa.struct(
    {
        "number": pa.int64(),
        "type": pa.string(),
        "uri": pa.string(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "segment": pa.int64(),
        "text": pa.string(),
        "n_turns": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
    }
)
_CONTROL_TOKEN_START = re.compile(r"<(?=\\*\|)")
# The start token, the end token and the role.
_TOKENS_PER_TURN = 3


def count_words(text: str) -> int:
    return len(text.split())


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for which roles contribute to the loss and how many tokens each part type uses.

    An image uses one token per square patch. An attachment with an unknown type, or a missing or
    non-positive size, falls back to `unsized_tokens`.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    count_tokens: Callable[[str], int] = count_words
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unsized_tokens: int = 256


def text_parts(text: Column | str) -> Column:
    """Build the `parts` array for a plain-text turn, replacing invalid UTF-8 with U+FFFD."""
    null_fields = [lit(None)] * 5
    return array(struct(lit("text"), make_valid_utf8(text), *null_fields)).cast(
        PARTS_TYPE
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    block_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `parts` (of type `PARTS_TYPE`) in turn order.

    Returns `conv_id`, `block`, `segment`, `text`, `n_turns`, `n_tokens` (including attachment
    tokens), `loss_spans` (covering only the text of the loss roles) and `attachments` with their
    URIs. Offsets are zero-based code point positions, and spans are end-exclusive.

    A typical conversation produces one row. To bound task and row size, conversations are split
    into independently rendered blocks of `block_turns` turn numbers. Within a block, a new segment
    starts at the next turn once the current one reaches `segment_chars`.

    Null turn numbers sort first, and ties are broken by role and content. Duplicate rows are kept
    as separate turns. Rows with a null id form one conversation. A null role, text or part is
    treated as empty, and a null part type defaults to text.
    """

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_chars = [], 0
        for segment in _build_segments(rows, template, segment_chars):
            buffer.append(segment)
            buffered_chars += len(segment["text"])
            if buffered_chars >= MAX_CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _SEGMENT_SCHEMA)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _SEGMENT_SCHEMA)

    block = floor(greatest("turn", lit(0)) / block_turns).alias("block")
    return (
        turns_df.select(col("conv_id").cast("long"), block, "turn", "role", "parts")
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "parts")
        .mapInArrow(render_partition, from_arrow_schema(_SEGMENT_SCHEMA))
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of (`role`, `text`) structs, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    rendered_turns = split(text, re.escape(TURN_END) + "\n")
    return transform(array_remove(rendered_turns, ""), parse_turn)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Extract the original, unescaped text for each span of the loss mask."""
    return transform(
        spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _build_segments(
    rows: Iterable[dict], template: ChatTemplate, max_chars: int
) -> Iterator[dict]:
    for (conv_id, block), turns in groupby(
        rows, lambda row: (row["conv_id"], row["block"])
    ):
        index, builder = 0, _SegmentBuilder(template)
        for turn in turns:
            if builder.length >= max_chars:
                yield {
                    "conv_id": conv_id,
                    "block": block,
                    "segment": index,
                    **builder.result(),
                }
                index = index + 1
                builder = _SegmentBuilder(template)
            builder.visit_turn(turn["role"] or "", turn["parts"] or [])
        yield {"conv_id": conv_id, "block": block, "segment": index, **builder.result()}


class _SegmentBuilder:
    """Builds one segment by visiting turns and their parts in order."""

    def __init__(self, template: ChatTemplate) -> None:
        self.length = 0
        self._template = template
        self._written: list[str] = []
        self._n_turns = self._n_tokens = 0
        self._in_loss = False
        self._loss_spans: list[tuple[int, int]] = []
        self._attachments: list[tuple] = []

    def result(self) -> dict:
        return {
            "text": "".join(self._written),
            "n_turns": self._n_turns,
            "n_tokens": self._n_tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def visit_turn(self, role: str, parts: list[dict | None]) -> None:
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._n_turns += 1
        self._in_loss = role in self._template.loss_roles
        self._write(f"{TURN_START}{quote(role, safe='')}\n", _TOKENS_PER_TURN)
        for part_type, group in groupby(
            filter(None, parts), lambda part: part["type"] or "text"
        ):
            if part_type == "text":
                # Concatenate before escaping, since a control token could span adjacent text parts.
                self.visit_text("".join(part["text"] or "" for part in group))
            else:
                for part in group:
                    visitors.get(part_type, self.visit_other)(part)
        self._write(f"{TURN_END}\n", 0)

    def visit_text(self, text: str) -> None:
        start = self.length
        escaped = _CONTROL_TOKEN_START.sub(r"<\\", text)
        self._write(escaped, self._template.count_tokens(escaped))
        if self._in_loss and text:
            self._loss_spans.append((start, self.length))

    def visit_image(self, part: dict) -> None:
        patch_size = self._template.patch_pixels
        n_cols, n_rows = (
            _ceil_units(part[dim], 1, patch_size) for dim in ("width", "height")
        )
        self._attach("image", part, n_cols * n_rows)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            part,
            _ceil_units(part["seconds"], self._template.tokens_per_second),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, _ceil_units(part["pages"], self._template.tokens_per_page)
        )

    def visit_other(self, part: dict) -> None:
        self._attach("file", part, 0)

    def _attach(self, name: str, part: dict, n_tokens: int) -> None:
        number = len(self._attachments) + 1
        n_tokens = n_tokens or self._template.unsized_tokens
        self._attachments.append(
            (number, part["type"], part["uri"], self.length, n_tokens)
        )
        self._write(f"<|{name}_{number}|>", n_tokens)

    def _write(self, text: str, n_tokens: int) -> None:
        self._written.append(text)
        self.length += len(text)
        self._n_tokens += n_tokens


def _ceil_units(size: float | None, multiplier: float, divisor: float = 1) -> int:
    """Return `ceil(size * multiplier / divisor)`, or 0 if `size` is missing or out of range."""
    return math.ceil(size * multiplier / divisor) if size and 0 < size < 2**31 else 0
