"""Round-trip tests for the compressed token store."""

import numpy as np
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import token_store
from tallyhouse.llm.planes import PlaneFormat, decode_chunk
from tallyhouse.llm.tokens import get_tokenizer_path
from tests.comparison import collect_sorted
from tests.llm.corpus import sort_rows, edge_case_documents


@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=50),
    st.builds(PlaneFormat, st.sampled_from([1, 8]), st.integers(1, 20), st.just(1)),
    st.integers(0, 60),
    st.integers(0, 60),
)
def test_chunk_round_trips_for_any_range(token_ids, plane_format, start, stop):
    chunk = plane_format.encode(np.array(token_ids, np.uint32))
    assert decode_chunk(chunk).tolist() == token_ids
    assert decode_chunk(chunk, start, stop).tolist() == token_ids[start:stop]


def test_plane_encoding_compresses_better_than_raw_token_ids():
    token_ids = np.minimum(
        np.random.default_rng(1).geometric(0.002, 200_000), 49_000
    ).astype(np.uint32)
    assert len(PlaneFormat().encode(token_ids)) < len(
        zstandard.compress(token_ids.astype(np.uint16).tobytes())
    )


def test_decoding_corrupt_chunk_raises():
    chunk = PlaneFormat().encode(np.arange(200, dtype=np.uint32))
    # Deliberately corrupt the chunk in two ways: flip a payload bit, then replace the magic bytes.
    with pytest.raises(zstandard.ZstdError):
        decode_chunk(chunk[:100] + bytes([chunk[100] ^ 1]) + chunk[101:])
    with pytest.raises(ValueError, match="not a chunk"):
        decode_chunk(b"PAR1" + chunk[4:])


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, odd_docs, as_if_large, tmp_path, plane_bits
):
    store_path = str(tmp_path / "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    token_store.write_tokens(
        odd_docs,
        store_path,
        tokenizer_path,
        1,
        PlaneFormat(plane_bits, block_ids=1_000),
        chunk_ids=300,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in edge_case_documents()
    ]

    token_stream, actual = [], []
    stored_df = token_store.read_documents(spark, store_path)
    for start, doc_id, n_tokens, token_bytes in collect_sorted(
        stored_df, "start", "doc_id", "n_tokens", "ids"
    ):
        actual.append((doc_id, np.frombuffer(token_bytes, "<u4").tolist()))
        assert (start, n_tokens) == (len(token_stream), len(actual[-1][1]))
        token_stream += actual[-1][1]
    assert sort_rows(actual) == sort_rows(expected)
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]

    chunk_starts, chunk_sizes = zip(
        *collect_sorted(token_store.read_index(spark, store_path), "start", "n_ids")
    )
    assert (
        len(chunk_starts) > 3
        and [*chunk_starts, len(token_stream)] == np.cumsum([0, *chunk_sizes]).tolist()
    )
    start = chunk_starts[1] - 5
    stop = chunk_starts[2] + 5
    assert (
        token_store.read_range(spark, store_path, start, stop).tolist()
        == token_stream[start:stop]
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, no_docs, tmp_path):
    store_path = str(tmp_path / "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    token_store.write_tokens(no_docs, store_path, tokenizer_path, 1)
    assert token_store.read_documents(spark, store_path).collect() == []
    assert token_store.read_range(spark, store_path, 0, 10).tolist() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_tokens(no_docs, store_path, tokenizer_path, 1)
