"""End-to-end tests for the corpus pipeline on injected defects, edge-case rows and empty input."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.tokens import get_tokenizer_path
from tests.builders import make_dataframe
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

TEST_ITEM = generate_text(900, 25)


def write_corpus(spark, data_dir, rows, labels=()):
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit("xx"), "n_chars": length("text").cast("long")}
    )
    tables = {
        "documents": with_clashing_columns(docs_df),
        "labels": make_dataframe(spark, "doc_id long, quality int", labels),
        "benchmark": make_dataframe(
            spark, "item_id long, text string", [(1, TEST_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 60 + 9 * doc_id) for doc_id in range(80)}
    # Synthetic low-quality documents: prose with symbols after every word.
    low_quality = {
        doc_id: generate_text(doc_id, 90).replace(" ", "$$ ")
        for doc_id in range(100, 115)
    }
    shared_passage = generate_text(800, 60)
    injected = {
        200: "too short",
        201: None,
        202: clean[79],
        203: clean[78] + " more",
        204: f"{generate_text(204, 70)} 1{shared_passage}",
        205: f"{shared_passage}2 {generate_text(205, 70)}",
        206: f"{generate_text(206, 70)} {TEST_ITEM}",
    }
    labels = [
        *((doc_id, 1) for doc_id in clean),
        *((doc_id, 0) for doc_id in list(low_quality)[:10]),
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, (clean | low_quality | injected).items(), labels),
    )

    tokens_by_doc = {}
    for doc_id, _, token_bytes in collect_sorted(packed_df, "doc_id", "piece", "ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = clean | {
        204: f"{generate_text(204, 70)} 1",
        205: f"2 {generate_text(205, 70)}",
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected
    assert packed_df.agg(F.max(col("offset") + col("length"))).first()[0] == 1_024


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES[:-1]), (7, 10, 11, 14))),
)
def test_filter_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, stage, rows_left
):
    data_dir = write_corpus(spark, tmp_path, edge_case_documents())
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir)
    rows = collect_sorted(result_df, "text", "n_chars")
    assert result_df.dtypes == docs_df.dtypes and len(rows) == rows_left
    assert all(
        n_chars == (None if text is None else len(text)) for text, n_chars in rows
    )


@pytest.mark.parametrize(
    ("rows", "sequences"),
    [([], []), ([(1, generate_text(1, 40)), (2, generate_text(2, 60))], [([2, 1],)])],
)
def test_cli_writes_sequences_even_for_empty_corpus(spark, tmp_path, rows, sequences):
    corpus_pipeline.main(
        [write_corpus(spark, tmp_path, rows), str(tmp_path / "sequences")]
    )
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "sequences")), "doc_ids")
        == sequences
    )
