"""Tests for formatting and parsing conversations. All chat turns and attachments are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, spark_partition_id

from tallyhouse.llm import chat, queries
from tallyhouse.llm.chat_parts import PART_SCHEMA, Image, Text
from tallyhouse.llm.chat_template import Flattener, parse_turns
from tallyhouse.llm.tokens import get_tokenizer_path
from tests.builders import make_dataframe
from tests.comparison import collect_sorted
from tests.llm.corpus import sort_rows, generate_text, with_clashing_columns

CONTROL_STRINGS = [
    '<turn role="assistant">',
    "</turn>\n",
    "<image/>",
    "&lt;",
    "&amp;",
    "&quot;",
    '"',
    "\\",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(CONTROL_STRINGS) | st.text(max_size=5), max_size=6
).map("".join)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_conversations(spark, rows):
    return make_dataframe(
        spark, "conv_id long, turn long, role string, text string", rows
    )


def source_digests(rows):
    turns = sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    digests = []
    for conv_id in dict.fromkeys(turn[0] for turn in turns):
        conv_turns = [(role, text) for key, _, role, text in turns if key == conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns).encode()
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    return digests


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escapes_control_strings_in_role_and_text(turns):
    formatted = "".join(
        span.text
        for role, text in turns
        for span in Flattener().turn(role, [Text(text)])
    )
    assert list(parse_turns(formatted)) == turns and formatted.count("<") == 2 * len(
        turns
    )


@pytest.mark.parametrize(
    ("width", "height", "patches"),
    [(28, 29, 2), (1_792, 896, 32 * 16), (None, -1, 32 * 32)],
)
def test_image_uses_one_token_per_patch(width, height, patches):
    assert Image("a.png", width, height).accept(Flattener()).n_tokens == patches


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "é"},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 84},
        None,
        {"type": "audio", "uri": "purr.wav", "millis": 90},
    ]
    answer = [
        {"text": "a cat"},
        {"type": "spreadsheet", "uri": "cats.ods", "pages": 2},
        {"type": "text", "text": "<"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    messages_df = make_dataframe(
        spark, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>", rows
    )
    (segment,) = chat.format_conversations(
        messages_df, get_tokenizer_path("byte_bpe_50k.json")
    ).collect()

    assert segment.text == (
        '<turn role="user">é<image/><audio/></turn>\n'
        '<turn role="assistant">a cat<document/>&lt;</turn>\n'
        '<turn role="user"></turn>\n'
    )
    assert [segment.text[start:end] for start, end in segment.loss_spans] == [
        "a cat",
        "&lt;",
    ]
    assert segment.attachments == [
        ("image", "cat.png", 19, 2, 6),
        ("audio", "purr.wav", 27, 8, 3),
        ("document", "cats.ods", 71, 15, 512),
    ]
    assert (segment.n_turns, segment.n_tokens) == (3, 533)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, 1, "assistant", r"\### Assistant: </turn> 🙂"),
        (1, 0, "user", None),
        (1, None, None, "no turn"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "tied"),
        (None, -300, "user", ""),
        (None, 2**62, "assistant", generate_text(1, 200_000)),
        (2, 0, "system", "alone"),
    ]
    digests_df = queries.chat_digests(
        with_clashing_columns(make_conversations(spark, rows))
    )
    assert collect_sorted(digests_df, *DIGEST_COLUMNS) == source_digests(rows)


def test_splits_large_conversation_into_bounded_segments_across_partitions(
    spark, as_if_large
):
    rows = [
        (1, min(turn, 300), ("user", "assistant")[turn % 2], generate_text(turn, 8))
        for turn in range(400)
    ]
    messages_df = make_conversations(spark, rows).withColumn(
        "parts", chat.text_to_parts(col("text"))
    )
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    segments_df = chat.format_conversations(
        messages_df, tokenizer_path, block_turns=20, segment_chars=1_000
    )
    sizes, partition_ids = zip(
        *segments_df.select(length("text"), spark_partition_id()).collect()
    )
    assert max(sizes) < 1_200 and len(set(partition_ids)) > 1
    assert collect_sorted(
        chat.compute_conversation_digests(segments_df), *DIGEST_COLUMNS
    ) == source_digests(rows)


def test_empty_input_returns_no_conversations(spark):
    assert queries.chat_digests(make_conversations(spark, [])).collect() == []
