"""Format conversations as training text, with a loss mask, attachments and token counts.

A turn's content is a list of typed parts. A visitor flattens them in order: text is escaped and
written out, while images, audio and documents become numbered placeholders. Each placeholder counts
as the number of tokens that the model's encoder will expand it to.

    <turn>user
    What is this?<part>image 1</part></turn>
    <turn>assistant
    A heron.</turn>

Text is shuffled only once. Long conversations are split into segments by turn number, so they are
distributed across tasks and never have to fit in a single row.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.llm.frames import (
    extract_fields,
    limit_arrow_batches,
    sanitize_text,
    with_derived_columns,
)
from ledgerloom.llm.token_counts import DEFAULT_RANKS, SPLIT_PATTERN, SpanTokenizer
from ledgerloom.llm.vocabularies import broadcast_vocabulary

_ESCAPE_PATTERN = re.compile(r"\\u\{([0-9a-f]+)\}")
_SEGMENT_SCHEMA = """
    n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<kind: string, uri: string, turn: long, start: long, n_tokens: long>>,
    n_tokens long
"""
_PARSED_CHAT_SCHEMA = (
    "turns array<struct<role: string, text: string>>, loss_text string"
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""The chat delimiters, each of which a model reads as one special token.

    When a delimiter appears in the text, its first character is escaped as a code point, as in
    `\u{3c}/turn>`, so the output contains only the delimiters inserted by the template. A backslash
    is escaped only before `u{`. All other text is unchanged.
    """

    turn_start: str = "<turn>"
    turn_end: str = "</turn>"
    part_start: str = "<part>"
    part_end: str = "</part>"

    def __post_init__(self) -> None:
        for delimiter, other in itertools.permutations(astuple(self), 2):
            if not re.fullmatch(r"[^\w\s\\{}][^\n\\]*", delimiter):
                raise ValueError(
                    f"{delimiter!r} must start with a symbol and hold no \\ or line feed"
                )
            if delimiter[0] in other[1:] + delimiter[1:] or other.startswith(delimiter):
                raise ValueError(f"{delimiter!r} and {other!r} could overlap")

    @cached_property
    def _misleading(self) -> re.Pattern:
        return re.compile(
            "(?=" + "|".join(map(re.escape, [*astuple(self), "\\u{"])) + ")."
        )

    def escape(self, text: str) -> str:
        return self._misleading.sub(lambda match: f"\\u{{{ord(match[0]):x}}}", text)

    @staticmethod
    def unescape(escaped: str) -> str:
        return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), escaped)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn, with placeholders removed."""
        placeholder = f"{re.escape(self.part_start)}.*?{re.escape(self.part_end)}"
        for turn in formatted.split(f"{self.turn_end}\n")[:-1]:
            role, _, body = turn.removeprefix(self.turn_start).partition("\n")
            yield self.unescape(role), "".join(
                map(self.unescape, re.split(placeholder, body))
            )


@dataclass(frozen=True)
class TokenRates:
    """Token expansion rates for placeholders. Attachments of unknown size default to `unsized`."""

    patch_pixels: int = 28
    max_image_tokens: int = 1024
    per_audio_second: float = 25
    per_document_page: int = 750
    unsized: int = 256


@dataclass(frozen=True)
class TextPart:
    text: str

    def accept(self, visitor: SegmentFormatter) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: float
    height: float

    def accept(self, visitor: SegmentFormatter) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float

    def accept(self, visitor: SegmentFormatter) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: float

    def accept(self, visitor: SegmentFormatter) -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart


def _parse_part(part: dict) -> Part:
    def get_size(name: str) -> float:
        value = float(part.get(name) or 0)
        return value if 0 < value < 2**31 else 0

    kind, uri = part.get("type"), part.get("uri")
    if kind == "image":
        return ImagePart(uri, get_size("width"), get_size("height"))
    if kind == "audio":
        return AudioPart(uri, get_size("seconds"))
    if kind == "document" or (kind != "text" and uri is not None):
        return DocumentPart(uri, get_size("pages"))
    return TextPart(part.get("text") or "")


class SegmentFormatter:
    """Visitor that formats one segment of a conversation."""

    def __init__(
        self, template: ChatTemplate, rates: TokenRates, tokenizer: SpanTokenizer
    ) -> None:
        self._template = template
        self._rates = rates
        self._tokenizer = tokenizer
        self._written = []
        self._loss_spans = []
        self._attachments = []
        self._n_turns = self._n_chars = self._n_tokens = 0
        # Buffer adjacent text parts and escape them together, since a delimiter could span them.
        self._texts: list[str] = []
        self._turn, self._is_learned = None, False

    def add_turn(
        self, turn: int | None, role: str, parts: Iterable[Part], include_in_loss: bool
    ) -> None:
        self._turn, self._is_learned = turn, include_in_loss
        self._n_turns += 1
        self._write(self._template.turn_start, n_tokens=1)
        self._write(self._template.escape(role).replace("\n", r"\u{a}") + "\n")
        for part in parts:
            part.accept(self)
        self._write_texts()
        self._write(f"{self._template.turn_end}\n", n_tokens=2)

    def visit_text(self, part: TextPart) -> None:
        self._texts.append(part.text)

    def visit_image(self, part: ImagePart) -> None:
        patch_size = self._rates.patch_pixels
        n_patches = math.ceil(part.width / patch_size) * math.ceil(
            part.height / patch_size
        )
        self._attach("image", part.uri, min(n_patches, self._rates.max_image_tokens))

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio", part.uri, math.ceil(part.seconds * self._rates.per_audio_second)
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document", part.uri, math.ceil(part.pages * self._rates.per_document_page)
        )

    def segment(self) -> tuple:
        formatted = "".join(self._written)
        return (
            self._n_turns,
            formatted,
            self._loss_spans,
            self._attachments,
            self._n_tokens,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._write_texts()
        n_tokens = n_tokens or self._rates.unsized
        self._attachments.append((kind, uri, self._turn, self._n_chars, n_tokens))
        label = f"{kind} {len(self._attachments)}"
        self._write(
            f"{self._template.part_start}{label}{self._template.part_end}", n_tokens + 2
        )

    def _write_texts(self) -> None:
        start = self._n_chars
        self._write(self._template.escape("".join(self._texts)))
        self._texts.clear()
        if self._is_learned and self._n_chars > start:
            self._loss_spans.append((start, self._n_chars))

    def _write(self, text: str, n_tokens: int | None = None) -> None:
        self._written.append(text)
        self._n_chars += len(text)
        self._n_tokens += self._tokenizer.count(text) if n_tokens is None else n_tokens


def format_chats(
    turns: DataFrame,
    parts_column: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    rates: TokenRates = TokenRates(),
    loss_roles: tuple[str, ...] = ("assistant",),
    segment_turns: int = 1024,
    ranks_path: str | None = None,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) as training text.

    `parts_column` names a column of content appended after the text: an array of structs with a
    `type` (`text`, `image`, `audio` or `document`) and any of `text`, `uri`, `width`, `height`,
    `seconds` and `pages`.

    The result has one row per `conv_id` and `segment` (`turn div segment_turns`), so a typical
    conversation is a single row with `n_segments` of 1. `formatted` is the rendered text.
    `loss_spans` cover the text of `loss_roles`, as zero-based, end-exclusive code point offsets.
    `attachments` are in placeholder order, and `n_tokens` includes their expanded token counts.

    A null role or text is treated as empty, and text is never truncated. Null turn numbers sort
    first, ties are broken by role and then text, and duplicate rows are kept as repeated turns.
    Rows with a null `conv_id` form one conversation. Null parts are skipped, and a part of unknown
    type is treated as a document if it has a `uri`, otherwise as text. Empty input returns an empty
    result, and other input columns are ignored regardless of name.
    """
    limit_arrow_batches(turns.sparkSession)
    ranks = broadcast_vocabulary(turns.sparkSession, ranks_path, DEFAULT_RANKS)
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)

    def format_segment(rows: list[dict], tokenizer: SpanTokenizer) -> tuple:
        visitor = SegmentFormatter(template, rates, tokenizer)
        for row in rows:
            content = [
                TextPart(row["text"]),
                *map(_parse_part, filter(None, row.get("parts") or [])),
            ]
            visitor.add_turn(
                row["turn"], row["role"], content, row["role"] in loss_roles
            )
        return visitor.segment()

    @F.arrow_udf(schema)
    def format_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = SpanTokenizer(ranks.value, SPLIT_PATTERN)
        arrow_type = to_arrow_type(schema)
        for batch in batches:
            yield pa.array(
                [format_segment(rows.as_py(), tokenizer) for rows in batch], arrow_type
            )

    segment = F.greatest(F.expr(f"turn div {segment_turns:d}"), F.lit(0)).alias(
        "segment"
    )
    role = F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role")
    optional_columns = [F.col(parts_column).alias("parts")] if parts_column else []
    keyed_turns = turns.select(
        F.struct("conv_id", segment).alias("key"),
        F.struct("turn", role, sanitize_text(), *optional_columns).alias("row"),
    )
    n_segments = F.count("*").over(Window.partitionBy("key.conv_id"))
    segment_counts = (
        keyed_turns.select("key").distinct().withColumn("n_segments", n_segments)
    )
    segments = (
        keyed_turns.groupBy("key")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .join(segment_counts.where("n_segments > 1"), "key", "left")
        .select("key.*", F.coalesce("n_segments", F.lit(1)).alias("n_segments"), "rows")
    )
    return with_derived_columns(
        segments, format_batches("rows"), extract_fields(*schema.names)
    ).drop("rows")


def parse_formatted_chats(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` using only its `formatted` and `loss_spans` columns.

    Adds `turns`, with each turn's `role` and `text`, and `loss_text`, all text covered by the loss
    mask. Both are unescaped.
    """
    schema = StructType.fromDDL(_PARSED_CHAT_SCHEMA)

    def parse_segment(formatted: str, spans: list[dict]) -> tuple:
        loss_texts = (formatted[span["start"] : span["end"]] for span in spans)
        return list(template.parse(formatted)), "".join(
            map(template.unescape, loss_texts)
        )

    @F.arrow_udf(schema)
    def parse_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_segment, texts.to_pylist(), spans.to_pylist()),
            to_arrow_type(schema),
        )

    return with_derived_columns(
        segments, parse_batch("formatted", "loss_spans"), extract_fields(*schema.names)
    )
