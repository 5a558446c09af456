"""Tests for sequence packing against a sequential best-fit-decreasing reference implementation."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.best_fit import plan_placements
from tallyhouse.llm.tokens import get_tokenizer_path
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, sort_rows, edge_case_documents


def best_fit_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def sequence_fills(packed_df):
    """Assert that each sequence's pieces are contiguous and return the sorted per-sequence token counts."""
    fills = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=120)
        )
    )
)
def test_placement_plan_matches_sequential_best_fit(case):
    capacity, lengths = case
    fills = Counter()
    for placement in plan_placements(Counter(lengths), capacity):
        for i in range(placement.end_rank - placement.first_rank):
            bin_offset, index_in_bin = divmod(i, placement.per_bin)
            assert (
                fills[placement.first_bin + bin_offset]
                == placement.first_offset + index_in_bin * placement.length
            )
            fills[placement.first_bin + bin_offset] += placement.length
    assert sorted(fills) == list(range(len(fills)))
    assert sorted(fills.values()) == best_fit_fills(lengths, capacity)


def test_placement_plan_stays_small_for_a_trillion_pieces():
    counts = {length: 10**9 + length**3 for length in range(1, 1_025)}
    assert len(list(plan_placements(counts, 1_024))) < 10_000


def test_rejects_piece_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        list(plan_placements({9: 1}, 8))


def test_edge_case_documents_are_split_losslessly_and_packed_best_fit(odd_docs):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in edge_case_documents():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )

    packed_df = packing.pack(
        packing.tokenize_and_split_documents(
            odd_docs, tokenizer_path, end_id=2, capacity=128
        ),
        128,
    )
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)
    assert sequence_fills(packed_df) == best_fit_fills(
        [row[3] for row in expected], 128
    )


def test_skewed_piece_length_is_ranked_in_stripes(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_STRIPE", 50)
    pieces_df = spark.range(900).selectExpr(
        "id DIV 2 AS doc_id", "0 AS piece", "if(id % 3 > 0, 7, id % 50 + 1) AS length"
    )
    lengths = [length for (length,) in collect_sorted(pieces_df, "length")]
    assert sequence_fills(
        packing.pack(pieces_df.withColumn("offset", lit("stale")), 50)
    ) == best_fit_fills(lengths, 50)


def test_sequences_are_padded_and_include_doc_ids(spark):
    docs_df = documents(spark, [(1, "a a a"), (2, None), (3, "a a a a")])
    packed_df = packing.pack(
        packing.tokenize_and_split_documents(
            docs_df, get_tokenizer_path("byte_bpe_50k.json"), 2, 6
        ),
        6,
    )
    sequences = collect_sorted(
        packing.assemble_sequences(packed_df, 6, pad_id=7),
        "doc_ids",
        "offsets",
        "n_tokens",
        "ids",
    )
    assert [(*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in sequences] == [
        ([1], [0], 4, [64, 257, 257, 2, 7, 7]),
        ([3, 2], [0, 5], 6, [64, 257, 257, 257, 2, 2]),
    ]


def test_empty_input_returns_no_pieces(no_docs):
    assert (
        packing.pack(
            packing.tokenize_and_split_documents(
                no_docs, get_tokenizer_path("byte_bpe_50k.json"), 2, 8
            ),
            8,
        ).collect()
        == []
    )
