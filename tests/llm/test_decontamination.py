"""Tests for greedy string tiling and contamination detection against a brute-force, all-pairs reference."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    ContaminationRule,
    drop_contaminated_documents,
    detect_contamination,
)
from tallyhouse.llm.hashing import DEFAULT_BASE
from tallyhouse.llm.tiling import SeededDocument, find_greedy_tiles
from tests.builders import make_dataframe
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(item, doc, min_length):
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_start, doc_start):
        pairs = zip([*item[item_start:], None], [*doc[doc_start:], None])
        return next(
            length
            for length, (left, right) in enumerate(pairs)
            if left is None or left != right
        )

    while True:
        matches = (
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
        )
        item_start, doc_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_length:
            return tiles
        tiles.append((item_start, doc_start, length))
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length


def benchmark(spark, rows):
    return make_dataframe(spark, "item_id long, text string", rows)


@given(TOKENS, TOKENS, st.integers(1, 4), st.sampled_from([DEFAULT_BASE, 1]))
def test_greedy_tiling_matches_reference_despite_hash_collisions(
    item, doc, min_length, base
):
    tiles = find_greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_length, base
    )
    assert tiles == reference_tiles(item, doc, min_length)


@given(
    TOKENS,
    st.lists(st.integers(0, 4), max_size=60),
    st.integers(1, 4),
    st.sampled_from([DEFAULT_BASE, 1]),
)
def test_seeded_tiling_matches_reference(item, doc, min_length, base):
    seeded_doc = SeededDocument(np.array(doc, np.uint64), min_length, base)
    assert seeded_doc.tiles(np.array(item, np.uint64)) == reference_tiles(
        item, doc, min_length
    )


def test_splits_items_into_balanced_bundles_when_document_contains_entire_benchmark(
    spark, as_if_large, monkeypatch
):
    items = [(item_id, generate_text(item_id, 50)) for item_id in range(2_000)]
    rows = [
        (1, " ".join(text for _, text in items)),
        (2, items[7][1]),
        (3, generate_text(-9_999, 50)),
    ]
    original_bundles = decontamination._bundles
    bundle_sizes = []

    def record_bundle_sizes(*args):
        bundles_df = original_bundles(*args)
        bundle_sizes.extend(
            size
            for size, in collect_sorted(
                bundles_df.filter("key_id = 1").selectExpr("size(items) AS size")
            )
        )
        return bundles_df

    monkeypatch.setattr(decontamination, "BUNDLE_WORDS", 25_000)
    monkeypatch.setattr(decontamination, "_bundles", record_bundle_sizes)
    result_df = detect_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted(result_df, "doc_id", "n_items", "item_id") == [
        (1, 2_000, 0),
        (2, 1, 7),
        (3, 0, None),
    ]
    assert (
        len(bundle_sizes) == 4
        and sum(bundle_sizes) == 2_000
        and max(bundle_sizes) < 600
    )


def test_detects_reordered_and_reformatted_passages_but_ignores_fragments(spark):
    words = [f"word{i}" for i in range(20)]
    reordered = " filler ".join(
        " ".join(words[start : start + 5]) for start in (15, 5, 10, 0)
    )
    rows = [
        (1, f"{generate_text(1, 5_000)} {', '.join(words).upper()}!"),
        (2, reordered),
        (3, " ".join(words[:10])),
        (4, " ".join(words[:9] * 3)),
        (5, " ".join(reversed(words))),
    ]
    assert collect_sorted(
        detect_contamination(
            documents(spark, rows), benchmark(spark, [(7, " ".join(words))])
        )
    ) == [
        (1, True, 1, 7, 1.0, [(0, 5_000, 20)]),
        (2, True, 1, 7, 1.0, [(0, 18, 5), (5, 6, 5), (10, 12, 5), (15, 0, 5)]),
        (3, True, 1, 7, 0.5, [(0, 0, 10)]),
        (4, False, 0, None, None, None),
        (5, False, 0, None, None, None),
    ]


def test_contamination_matches_brute_force_when_items_share_a_prompt(
    spark, as_if_large
):
    rng = Random(3)
    rule = ContaminationRule(min_tile=3, min_coverage=0.6, common_seed_items=2)

    def make_text(max_words):
        prompt = "answer this question now please " * (rng.random() < 0.7)
        return prompt + " ".join(rng.choices("abcd", k=rng.randrange(max_words)))

    items = [(i, make_text(12)) for i in range(12)]
    rows = [(i, make_text(25)) for i in range(40)]
    expected = []
    for doc_id, doc in rows:
        neg_coverages = [
            (
                -sum(tile[2] for tile in reference_tiles(item.split(), doc.split(), 3))
                / len(item.split()),
                item_id,
            )
            for item_id, item in items
            if item
        ]
        matches = sorted(
            candidate for candidate in neg_coverages if -candidate[0] >= 0.6
        )
        expected.append((doc_id, len(matches), matches[0][1] if matches else None))
    result_df = detect_contamination(
        documents(spark, rows), benchmark(spark, items), rule
    )
    assert (
        collect_sorted(result_df, "doc_id", "n_items", "item_id") == expected
        and len({row[1] for row in expected}) > 3
    )


def test_edge_case_documents_and_items_are_matched_by_text(spark, odd_docs):
    suffix = " ".join(re.findall(r"\w+", generate_text(5, 60_000))[-30:])
    items = [
        (1, generate_text(6, 70)),
        (1, generate_text(6, 70)),
        (None, generate_text(77, 50)),
        (2, suffix),
        (3, None),
        (4, "One two"),
    ]
    clean_df = drop_contaminated_documents(odd_docs, benchmark(spark, items))
    expected = [
        (doc_id, text)
        for doc_id, text in edge_case_documents()
        if doc_id not in (5, 6) and text != generate_text(77, 50)
    ]
    assert clean_df.dtypes == odd_docs.dtypes
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(expected)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b c d e")]), ([(1, "a b c d e"), (1, "a b c d e")], [])],
)
def test_reports_no_contamination_for_empty_corpus_or_benchmark(spark, rows, items):
    result_df = detect_contamination(
        with_clashing_columns(documents(spark, rows)), benchmark(spark, items)
    )
    assert collect_sorted(result_df, "doc_id", "contaminated") == [
        (doc_id, False) for doc_id, _ in rows
    ]
