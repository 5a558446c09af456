"""Data skew tests: a heavily duplicated row is distributed across several tasks without losing any copies."""

import pytest
from pyspark.sql.functions import length, spark_partition_id

from tallyhouse.llm import packing, token_store, toxicity
from tallyhouse.llm.decontamination import detect_contamination
from tallyhouse.llm.tokens import get_tokenizer_path
from tests.builders import make_dataframe
from tests.comparison import collect_sorted
from tests.llm.corpus import documents

FREQUENT_TEXT, COPIES = "a a a a", 240


@pytest.fixture
def docs(spark, as_if_large):
    return documents(
        spark,
        [(None, FREQUENT_TEXT)] * COPIES + [(1, "b b b b"), (2, "c c c c")],
        partitions=8,
    )


def test_duplicate_pieces_are_distinguished_by_origin_and_fill_sequences(
    docs, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_STRIPE", 10)
    pieces_df = packing.tokenize_and_split_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=10
    )
    origins = collect_sorted(pieces_df.select("doc_id", "origin").distinct())
    assert origins == [*((None, origin) for origin in range(8)), (1, None), (2, None)]
    packed_df = packing.pack(pieces_df, 10)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted(packed_df, "sequence_id", "offset") == [
        (i // 2, i % 2 * 5) for i in range(COPIES + 2)
    ]


def test_tokens_of_duplicate_rows_are_written_contiguously_across_shards(
    spark, docs, tmp_path
):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(
        docs, path, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    assert token_store.read_index(spark, path).select("shard").distinct().count() == 3
    assert collect_sorted(token_store.read_documents(spark, path), "start") == list(
        zip(range(0, 5 * (COPIES + 2), 5))
    )


def test_duplicate_rows_are_distributed_across_training_shards(docs, monkeypatch):
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_SHARD", 30)
    shard_counts_df = (
        toxicity._shard_features(docs, length("text"), COPIES + 2)
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for (size,) in collect_sorted(shard_counts_df, "count")]
    assert sum(sizes) == COPIES + 2 and max(sizes) < COPIES * 0.6


def test_every_duplicate_row_is_reported_as_contaminated(spark, docs):
    result_df = detect_contamination(
        docs, make_dataframe(spark, "item_id long, text string", [(7, FREQUENT_TEXT)])
    )
    assert collect_sorted(result_df, "doc_id", "n_items") == [(None, 1)] * COPIES + [
        (1, 0),
        (2, 0),
    ]
