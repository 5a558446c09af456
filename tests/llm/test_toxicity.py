"""Tests for positive-unlabelled (PU) learning, evaluated on held-out examples."""

from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.pu_learning import RiskMinimizer, SparseRows
from tests.builders import make_dataframe
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

# Made-up words used in place of real insults.
TOXIC_WORDS = ("grumpwit", "grumpwits", "snorglehead", "Fizzwhacker")


def make_toxic_text(seed):
    return f"{generate_text(seed, 50)} {' '.join(Random(seed).choices(TOXIC_WORDS, k=2))}! {generate_text(-seed, 30)}"


def to_sparse_rows(features):
    rows, columns = np.indices((len(features), features.shape[1] + 1)).reshape(2, -1)
    return SparseRows(
        len(features),
        rows,
        columns,
        np.column_stack([features, np.ones(len(features))]).ravel(),
    )


def test_identifies_positives_in_unlabelled_data():
    rng = np.random.default_rng(0)
    is_positive = rng.random(2_000) < 0.3
    unlabelled = to_sparse_rows(rng.normal(size=(2_000, 2)) + 4 * is_positive[:, None])
    weights = RiskMinimizer().fit(
        to_sparse_rows(rng.normal(4, size=(200, 2))), unlabelled, 0.3, np.zeros(3)
    )
    assert np.mean((unlabelled.probabilities(weights) > 0.5) == is_positive) > 0.97


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    features = np.eye(220)
    positives = to_sparse_rows(features[:20])
    unlabelled = to_sparse_rows(features[20:])
    weights = RiskMinimizer(penalty=0).fit(positives, unlabelled, 0.4, np.zeros(221))
    assert (
        unlabelled.probabilities(weights).mean()
        - 0.4 * positives.probabilities(weights).mean()
        > -0.05
    )


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, large_sample_dir
):
    scores_pdf = queries.toxicity_scores(spark, large_sample_dir).toPandas()
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    assert scores_pdf.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        queries.read_table(spark, large_sample_dir, "labels").toPandas()
    )
    assert (
        held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.88
        and held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.01
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted(queries.toxicity_scores(spark, sample_dir))


def test_model_trained_on_shards_handles_edge_cases_and_scores_full_text(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_SHARD", 200)
    rows = [
        (
            doc_id,
            make_toxic_text(doc_id) if doc_id % 10 == 0 else generate_text(doc_id, 80),
        )
        for doc_id in range(100, 600)
    ]
    toxic_suffix_row = (1_000, generate_text(9, 3_000) + " grumpwit" * 60)
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_documents(), *rows, toxic_suffix_row])
    )
    positives_df = make_dataframe(
        spark, "doc_id long", [(None,), (100,), (9_999,), *zip(range(100, 400, 10))]
    )
    model = toxicity.train_toxicity(
        docs_df, positives_df, 0.1, toxicity.ToxicityTrainingConfig(max_positives=25)
    )
    scores = collect_sorted(docs_df.select("doc_id", model.score(col("text"))))
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [
        *range(100, 600, 10),
        1_000,
    ]


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_scores_are_near_zero_without_positive_labels(spark, request, corpus):
    docs_df = request.getfixturevalue(corpus)
    audit_df = make_dataframe(spark, "doc_id long, toxic int", [(1, None)])
    model = toxicity.train_toxicity(
        docs_df, audit_df.where("toxic = 1"), toxicity.estimate_prior(audit_df)
    )
    scores = collect_sorted(docs_df.select(model.score(col("text"))))
    assert len(scores) == docs_df.count() and all(score < 0.05 for (score,) in scores)
