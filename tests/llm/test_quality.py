"""Tests for quality statistics against reference SQL and isolation forest predictions on held-out documents."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.llm import queries
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.quality import QualityRules, fit_quality_rules
from tests.builders import make_dataframe
from tests.comparison import assert_same_table, collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(path):
    with duckdb.connect() as connection:
        connection.read_parquet(str(path)).create_view("documents")
        return pa.table(connection.sql(load_definition("quality_statistics")))


def labels(spark, rows):
    return make_dataframe(spark, "doc_id long, quality int", rows)


def test_sample_statistics_match_reference_sql(spark, sample_dir):
    report_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_table(
        report_df.select("doc_id", *COUNT_COLUMNS),
        reference_statistics(Path(sample_dir, "documents.parquet")),
    )


def test_statistics_match_hand_computed_values(spark):
    repeated_ngram = "a b c d e f g h"
    fillers = [" ".join(f"w{i}" for i in range(count)) for count in (37, 38)]
    texts = [
        None,
        "é #1\n\n \né #1\né #1 \n \n<|>",
        f"{repeated_ngram} {fillers[0]} {repeated_ngram}",
        f"{repeated_ngram} {fillers[1]} {repeated_ngram}",
    ]
    assert collect_sorted(
        QualityRules().report(documents(spark, enumerate([*texts, "x " * 9]))),
        "doc_id",
        *COUNT_COLUMNS,
    ) == [
        (0, 0, 0, 0, 0, 0, True),
        (1, 7, 12, 6, 1, 0, True),
        (2, 53, 117, 0, 0, 16, True),
        (3, 54, 120, 0, 0, 16, False),
        (4, 9, 9, 0, 0, 9, True),
    ]


def test_held_out_predictions_match_labels(spark, large_sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    rules = fit_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1_000
    )
    report_pdf = (
        rules.report(docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"))
        .join(labels_df, "doc_id")
        .toPandas()
    )
    base_passed_pdf = report_pdf[~report_pdf.base_failed]
    assert not report_pdf.kept[report_pdf.base_failed].any()
    assert (
        base_passed_pdf.kept[base_passed_pdf.quality == 1].mean() > 0.99
        and base_passed_pdf.kept[base_passed_pdf.quality == 0].mean() < 0.03
    )


def test_forest_is_robust_to_edge_case_rows_and_labels(spark):
    good_rows = [
        (doc_id, generate_text(doc_id, 40 + doc_id % 200)) for doc_id in range(100, 300)
    ]
    # Synthetic low-quality documents: prose with symbols after every word.
    bad_rows = [
        (doc_id, generate_text(doc_id, 90).replace(" ", "$$ "))
        for doc_id in range(300, 330)
    ]
    label_rows = [
        *((doc_id, 1) for doc_id, _ in good_rows[20:]),
        *((doc_id, 0) for doc_id, _ in bad_rows[10:]),
        (None, 0),
        (1, None),
        (320, 1),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_documents(), *good_rows, *bad_rows])
    )
    filtered_df = fit_quality_rules(docs_df, labels(spark, label_rows)).keep(docs_df)
    valid_edge_cases = [
        (doc_id, text)
        for doc_id, text in edge_case_documents()
        if len((text or "").split()) >= 20
    ]
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(
        [*valid_edge_cases, *good_rows]
    )


@pytest.mark.parametrize("known", [[], [(1, 1), (5, 1)], [(1, 0)]])
def test_falls_back_to_base_rules_when_a_label_class_is_missing(spark, odd_docs, known):
    assert fit_quality_rules(odd_docs, labels(spark, known)) == QualityRules()


def test_empty_input_returns_empty_report(spark, no_docs):
    assert (
        fit_quality_rules(no_docs, labels(spark, [(1, 1)])).report(no_docs).collect()
        == []
    )


def test_anomaly_score_increases_with_distance_from_centre():
    forest = IsolationForest.fit(
        np.random.default_rng(0).normal(size=(2_000, 3)), points_per_tree=256, trees=100
    )
    centre_score, edge_score, outlier_score = forest.scores(
        np.array([[0.0, 0, 0], [1.5, 1.5, 0], [5, 5, 5]])
    )
    assert (
        centre_score < 0.45
        and centre_score < edge_score < outlier_score
        and outlier_score > 0.7
    )


def test_identical_points_have_neutral_anomaly_score():
    assert IsolationForest.fit(np.ones((50, 2))).scores(
        np.ones((1, 2))
    ) == pytest.approx(0.5)
