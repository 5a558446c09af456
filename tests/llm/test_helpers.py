"""Tests for the hashing, word splitting, tokenization and batching helpers."""

import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm import execution, tokens
from tallyhouse.llm.execution import (
    sum_over_partitions,
    slice_text_batches,
    rebatch_by_key,
)
from tallyhouse.llm.hashing import HashIndex, PrefixHashes
from tallyhouse.llm.words import Words
from tallyhouse.session import session_settings
from tests.llm.corpus import edge_case_documents

TRICKY_TEXT = st.text(
    "aS'stl1 \n\t\r.,<|\x1c\x85\xa0\u2003éİΣ×ß\u0301漢🙂", max_size=30
) | st.text(max_size=30)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_library(request):
    tokenizer_json = Path(tokens.get_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokens.Encoder(tokenizer_json), tokenizer


def assert_encodes_like(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    assert_encodes_like(*encoder_and_library, texts)


def test_encodes_every_one_and_two_byte_character_at_word_end(encoder_and_library):
    assert_encodes_like(
        *encoder_and_library,
        [f"a{chr(code)}{sep}b" for code in range(0x800) for sep in " .'"],
    )


def test_encoding_is_correct_after_full_word_cache_resets(
    encoder_and_library, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 100)
    for _, text in edge_case_documents():
        assert_encodes_like(*encoder_and_library, [text or ""])


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encodes_like(
        tokens.Encoder(tokenizer.to_str()), tokenizer, ["One, two.\nThree"]
    )


def test_words_ignore_case_punctuation_and_whitespace():
    words = Words(
        pa.array(["Öl—wie  «Wasser»…\u3000ja2", "", "?", "öL WIE\u00a0wasser,JA2!"])
    )
    assert words.bounds.tolist() == [0, 4, 4, 4, 8]
    assert (
        words.hashes()[:4].tolist() == words.hashes()[4:].tolist()
        and len(set(words.hashes())) == 4
    )


def test_word_splitting_handles_invalid_utf8():
    # The second word is corrupted on purpose.
    assert Words(pa.array([b"one t\xffo \xe2"]).view(pa.string())).bounds.tolist() == [
        0,
        3,
    ]


@given(st.text(string.printable, max_size=60))
def test_word_hashes_are_equal_iff_words_are_equal(text):
    expected = re.findall("[a-z0-9]+", text.lower())
    hashes = Words(pa.array([text])).hashes().tolist()
    assert list(map(hashes.index, hashes)) == list(map(expected.index, expected))


def test_window_hash_is_independent_of_position():
    hashes = PrefixHashes(np.frombuffer(b"abcxxabcab", np.uint8)).of_windows(3)
    assert hashes[0] == hashes[5] and len(set(hashes)) == len(hashes) - 1


@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_finds_exactly_the_indexed_keys(keys, probe_keys):
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_batch_slicing_preserves_rows_and_limits_bytes():
    texts = ["x" * size for size in (10, 5_000, 300, 300, 300, 0, 900)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 1_000)
    ]
    assert sum(slices, []) == texts and all(
        len("".join(rows[1:])) <= 1_000 for rows in slices
    )


def test_arrow_batch_bytes_are_limited_unless_overridden_by_session_config(spark):
    def collect_batch_sizes():
        texts_df = spark.range(100, numPartitions=1).selectExpr(
            "repeat('x', 100000) AS text"
        )
        sizes_df = execution.map_batches(
            texts_df,
            lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
            "n long",
        )
        return [size for (size,) in sizes_df.collect()]

    sizes = collect_batch_sizes()
    assert (
        sum(sizes) == 100 and (max(sizes) - 1) * 100_000 <= execution.ARROW_BATCH_BYTES
    )
    with session_settings(spark, {execution.ARROW_BATCH_BYTES_CONF: "32m"}):
        assert collect_batch_sizes() == [100]


def test_no_group_is_split_between_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2, 2], [], [2, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2],
        [3],
        [4],
    ]


def test_sums_vectors_across_partitions(spark):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 2_500, minlength=2_500)
            for batch in batches
        )

    assert (
        sum_over_partitions(
            spark.range(10_000, numPartitions=3), compute_histogram, 2_500
        ).tolist()
        == [4] * 2_500
    )
