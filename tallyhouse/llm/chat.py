"""Format conversations as training text, with a loss mask and attachment metadata."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.chat_parts import PART_SCHEMA, part_from
from tallyhouse.llm.chat_template import Flattener, Span, read_text, parse_turns
from tallyhouse.llm.execution import Batches, map_batches
from tallyhouse.llm.tokens import BATCH_BYTES, Encoder, make_encoder_factory

SEGMENT_SCHEMA = (
    "conv_id long, block long, part int, n_turns int, n_tokens long, text string,"
    " loss_spans array<struct<start: long, end: long>>,"
    " attachments array<struct<kind: string, uri: string, char_start: long, token_start: long, n_tokens: long>>"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " n_tokens long, n_attachments long"
)
ROWS_PER_BATCH = 512


class _ConversationSegment(NamedTuple):
    conv_id: int | None
    block: int | None
    part: int
    turns: list[list[Span]]


def text_to_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only message."""
    fields = {"type": lit("text"), "text": make_valid_utf8(text)}
    field_names = StructType.fromDDL(PART_SCHEMA).names
    return array(
        struct(*(fields.get(name, lit(None)) for name in field_names)).cast(PART_SCHEMA)
    )


def format_conversations(
    messages: DataFrame,
    tokenizer_path: str,
    flattener: Flattener = Flattener(),
    block_turns: int = 256,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format ``messages`` with ``conv_id``, a sequential ``turn``, ``role`` and ``parts``, an array of ``PART_SCHEMA``.

    The result has ``SEGMENT_SCHEMA``, with code point and token offsets relative to the segment's ``text``. A typical
    conversation is one segment. A very large one is split across tasks: a new ``block`` starts every ``block_turns``
    turn numbers and a new ``part`` after ``segment_chars``. Concatenate by ``block``, then ``part``, to reassemble it.

    Every row is a turn, including duplicates. Null turn numbers sort first, and ties are broken by role and parts.
    A null role or text is treated as empty, null parts are dropped, and rows with a null ``conv_id`` form one
    conversation.
    """
    get_encoder = make_encoder_factory(messages.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def format_partition(batches: Batches) -> Batches:
        pending, size = [], 0
        for segment in _segments(_rows(batches), flattener, segment_chars):
            pending.append(segment)
            if (size := size + sum(map(_count_chars, segment.turns))) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(
                    _tokenize_segments(pending, get_encoder()), schema
                )
                pending, size = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(
                _tokenize_segments(pending, get_encoder()), schema
            )

    turns = messages.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"turn DIV {block_turns} AS block",
        "turn",
        "ifnull(role, '') AS role",
        "parts",
    )
    sorted_turns = turns.repartition("conv_id", "block").sortWithinPartitions(
        *turns.columns
    )
    return map_batches(sorted_turns, format_partition, SEGMENT_SCHEMA)


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch[start : start + ROWS_PER_BATCH].to_pylist()


def _count_chars(turn: list[Span]) -> int:
    return sum(len(span.text) for span in turn)


def _segments(
    messages: Iterable[dict], flattener: Flattener, segment_chars: int
) -> Iterator[_ConversationSegment]:
    for (conv_id, block), rows in groupby(messages, itemgetter("conv_id", "block")):
        segment = _ConversationSegment(conv_id, block, 0, [])
        size = 0
        for row in rows:
            if size >= segment_chars:
                yield segment
                segment = _ConversationSegment(conv_id, block, segment.part + 1, [])
                size = 0
            segment.turns.append(
                list(
                    flattener.turn(
                        row["role"], map(part_from, filter(None, row["parts"] or []))
                    )
                )
            )
            size += _count_chars(segment.turns[-1])
        yield segment


def _tokenize_segments(
    segments: list[_ConversationSegment], encoder: Encoder
) -> list[dict]:
    """Tokenize the segments' texts in one batch and return one output row per segment."""
    texts = [
        span.text
        for segment in segments
        for turn in segment.turns
        for span in turn
        if span.n_tokens is None
    ]
    token_counts = iter(
        np.diff(encoder.encode(pa.array(texts, pa.string()))[1]).tolist()
    )
    return [_build_segment_row(segment, token_counts) for segment in segments]


def _build_segment_row(
    segment: _ConversationSegment, token_counts: Iterator[int]
) -> dict:
    spans = [span for turn in segment.turns for span in turn]
    char_offset = 0
    token_offset = 0
    loss_spans = []
    attachments = []
    for span in spans:
        n_tokens = next(token_counts) if span.n_tokens is None else span.n_tokens
        if span.has_loss:
            loss_spans.append((char_offset, char_offset + len(span.text)))
        if span.attachment:
            attachments.append(
                (span.attachment, span.uri, char_offset, token_offset, n_tokens)
            )
        char_offset = char_offset + len(span.text)
        token_offset = token_offset + n_tokens
    return {
        "conv_id": segment.conv_id,
        "block": segment.block,
        "part": segment.part,
        "n_turns": len(segment.turns),
        "n_tokens": token_offset,
        "text": "".join(span.text for span in spans),
        "loss_spans": loss_spans,
        "attachments": attachments,
    }


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted segments into one ``DIGEST_SCHEMA`` row per conversation, for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. SHA-256 is sequential, so a conversation's segments stream through one task, one at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def digest_partition(batches: Batches) -> Batches:
        digests = (
            _compute_digest(conv_id, rows)
            for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return map_batches(sorted_segments, digest_partition, DIGEST_SCHEMA)


def _compute_digest(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"), 0
    )
    for segment in segments:
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = read_text(segment["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
        counts["formatted_chars"] += len(segment["text"])
        counts["n_tokens"] += segment["n_tokens"]
        counts["n_attachments"] += len(segment["attachments"])
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
