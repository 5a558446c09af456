"""Tests for suffix sorting and substring deduplication against brute-force window counting."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import repeats
from tallyhouse.llm.anchors import find_pieces
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.documents import split_by_candidate_keys
from tallyhouse.llm.hashing import DEFAULT_BASE
from tallyhouse.llm.suffix_sort import sort_suffixes
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def brute_force_repeats(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                is_duplicate[start : start + window_size] = True
        spans = list(
            map(
                tuple,
                np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist(),
            )
        )
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return sort_rows(results)


def suffix_array(text, **kwargs):
    data = np.frombuffer(text, np.uint8)
    length = len(text)
    return sort_suffixes(
        data, np.arange(length), np.full(length, length), np.zeros(length), **kwargs
    )


@given(st.binary(max_size=40) | st.text("ab\x00", max_size=70).map(str.encode))
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    expected = sorted(text[start:] for start in range(len(text)))
    order, lcp = suffix_array(text)
    assert [text[start:] for start in order] == expected
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


def test_hash_collision_triggers_retry_with_next_base():
    # With base 1 the hash is just the sum of the bytes, so anagrams collide.
    text = b"abbaabbabaabbaba"
    with pytest.raises(ArithmeticError):
        suffix_array(text, bases=[1])
    assert suffix_array(text, bases=[1, DEFAULT_BASE]).order.tolist() == sorted(
        range(16), key=lambda start: text[start:]
    )


@given(
    st.lists(st.text("ab", max_size=60).map(str.encode), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_pieces_cover_each_window_once_and_identical_windows_share_anchors(
    texts, window_size
):
    pieces = find_pieces(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        window_size,
    )
    starts, anchors = [], {}
    for row, anchor, piece_start, n_windows, anchor_offset, n_copies in zip(*pieces):
        for i in range(n_windows * n_copies):
            starts.append((row, piece_start + i))
            anchor_and_offset = anchor, anchor_offset - i % n_windows
            assert (
                anchors.setdefault(
                    texts[row][piece_start + i :][:window_size], anchor_and_offset
                )
                == anchor_and_offset
            )
    assert starts == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


def test_periodic_text_produces_few_pieces():
    data = np.frombuffer(b"spam " * 100_000, np.uint8)
    assert len(find_pieces(data, np.array([0, len(data)]), 200).row) <= 3


def test_removes_only_duplicate_spans_of_at_least_window_size(spark):
    long_span, short_span = (
        "".join(Random(seed).choices("abcdefgh", k=length))
        for seed, length in ((1, 200), (2, 199))
    )
    rows = [
        (1, f"1{long_span}1{short_span}1"),
        (2, f"2{short_span}2{long_span}"),
        (3, long_span[:100]),
        (4, long_span[100:]),
    ]
    actual = collect_sorted(
        repeats.remove_duplicate_spans(documents(spark, rows, partitions=1)),
        "doc_id",
        "spans",
    )
    assert actual == [(1, [(1, 201)]), (2, [(201, 401)]), (3, []), (4, [])]


def test_span_removal_matches_brute_force_on_edge_case_documents(odd_docs):
    assert collect_sorted(
        repeats.remove_duplicate_spans(odd_docs)
    ) == brute_force_repeats(edge_case_documents(), 200)


@pytest.mark.parametrize(("size", "alphabet"), [(9, "ab"), (40, "abc")])
def test_splitting_skewed_anchors_preserves_results(
    spark, as_if_large, monkeypatch, size, alphabet
):
    monkeypatch.setattr(repeats, "MAX_GROUP_PIECES", 3)
    rng = Random(size)
    passages = [
        "".join(rng.choices(alphabet, k=length))
        for length in (size - 3, size - 1, 2 * size)
    ]
    passages.append("ab" * size)

    def make_text():
        parts = [
            rng.choice(passages) + "".join(rng.choices(alphabet + "é", k=size))
            for _ in range(3)
        ]
        return "".join(parts)[rng.randrange(size) :]

    rows = [(doc_id, make_text()) for doc_id in range(60)] + [
        (doc_id, passages[2]) for doc_id in range(60, 90)
    ]
    assert collect_sorted(
        repeats.remove_duplicate_spans(documents(spark, rows), size)
    ) == brute_force_repeats(rows, size)


@pytest.mark.parametrize(
    ("words", "least", "most"), [(1 << 20, 100, 101), (4, 200, 600), (1, 1_000, 1_000)]
)
def test_smaller_bitmap_yields_more_join_candidates_without_losing_rows(
    spark, monkeypatch, words, least, most
):
    monkeypatch.setattr("tallyhouse.llm.documents.BITMAP_WORDS", words)
    keys_df = spark.range(1_000).selectExpr("id AS key_id", "xxhash64(id) AS key_hash")
    candidates, non_candidates = (
        collect_sorted(df, "key_id")
        for df in split_by_candidate_keys(keys_df, keys_df.filter("key_id < 100"), 100)
    )
    assert (
        candidates[:100] == list(zip(range(100))) and least <= len(candidates) <= most
    )
    assert sorted(candidates + non_candidates) == list(zip(range(1_000)))


def test_bitmap_false_positives_leave_documents_unchanged(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.documents.BITMAP_WORDS", 1)
    rows = [(doc_id, generate_text(doc_id % 25, 50)) for doc_id in range(50)]
    rows += [
        (doc_id, (generate_text(doc_id, 50), "", None)[doc_id % 3])
        for doc_id in range(50, 110)
    ]
    assert collect_sorted(
        repeats.remove_duplicate_spans(documents(spark, rows))
    ) == brute_force_repeats(rows, 200)


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    # "é" and "è" share their first UTF-8 byte, so that byte is part of the duplicate span.
    shared_text = generate_text(1, 40)
    rows = [
        (1, f"One{shared_text}é end"),
        (2, f"Two{shared_text}è"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (None, "Short"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = repeats.deduplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "Short"),
        (1, "One end"),
        (2, "Two"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert repeats.remove_duplicate_spans(no_docs).collect() == []
