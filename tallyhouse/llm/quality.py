"""Quality filtering with two fixed rules, plus an isolation forest over text statistics to catch what they miss."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.documents import bounded_sample, doc_id
from tallyhouse.llm.execution import Batches, apply_to_texts, sum_over_partitions
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.text_statistics import TextStatistics, measure
from tallyhouse.operators.skew import prefilter
from tallyhouse.storage.scratch import materialize_counted

log = logging.getLogger(__name__)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SCORE_STEPS = 1_000

_QUALITY_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in TextStatistics._fields),
        "base_failed boolean",
        "anomaly_score double",
        "kept boolean",
    ]
)


def _compute_rate_features(stats: TextStatistics) -> np.ndarray:
    """Return length-normalized features for each text. The square root stabilizes the variance of the rates."""
    per_word = [stats.word_chars, stats.n_repeat_words, stats.n_stutters]
    per_character = [
        stats.n_symbols,
        stats.n_punctuation,
        stats.n_capitals,
        stats.n_digits,
    ]
    rates = [
        *(count / np.maximum(stats.n_words, 1) for count in per_word),
        *(count / np.maximum(stats.word_chars, 1) for count in per_character),
        stats.n_dup_lines / np.maximum(stats.n_lines, 1),
    ]
    return np.sqrt(np.column_stack(rates))


@dataclass(frozen=True)
class QualityRules:
    """A quality filter whose base rules reject texts that are too repetitive or too short (including null or empty).

    Other texts are kept if their anomaly score is below ``threshold``. Without a ``forest``, every score is 0.
    """

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def verdict(self, text: Column) -> Column:
        """Return a struct of the ``TextStatistics`` fields, ``base_failed``, ``anomaly_score`` and ``kept``."""
        return apply_to_texts(self._judge, _QUALITY_RESULT_SCHEMA, text)

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the fields of its ``verdict``."""
        return docs.select(doc_id(), self.verdict(col("text")).alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the rules, unchanged. Does not shuffle."""
        return docs.filter(self.verdict(col("text")).kept)

    def _judge(self, texts: pa.Array) -> pa.Array:
        stats = measure(texts)
        base_failed = (stats.n_words < MIN_WORDS) | (
            100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words
        )
        scores = (
            self.forest.scores(_compute_rate_features(stats))
            if self.forest
            else np.zeros(len(texts))
        )
        result = {
            "base_failed": base_failed,
            "anomaly_score": scores,
            "kept": ~base_failed & (scores < self.threshold),
        }
        return pa.record_batch(stats._asdict() | result).to_struct_array()


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    false_reject_cost: float = 2.0,
    seed: int = 0,
) -> QualityRules:
    """Fit on documents that pass the base rules and have a ``quality`` in ``labels`` (1 is good, 0 is bad).

    The forest is fitted and pruned on at most ``max_examples`` of them. The threshold is calibrated on all of them,
    where rejecting a good document costs ``false_reject_cost`` times as much as keeping a bad one. Null labels are
    ignored, and conflicting labels resolve to the lowest. If either class is missing, only the base rules apply.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(doc_id())
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    doc_labels, label_count = materialize_counted(doc_labels, "quality-labels")
    labelled_docs = prefilter(
        docs.select(doc_id(), "text"), doc_labels.select("doc_id"), label_count
    )
    labelled_stats = (
        QualityRules()
        .report(labelled_docs)
        .join(doc_labels, "doc_id")
        .drop("anomaly_score", "kept")
    )
    labelled_stats, row_count = materialize_counted(labelled_stats, "quality-examples")
    examples = labelled_stats.filter("NOT base_failed")

    features, is_bad = _to_features_and_labels(
        bounded_sample(examples, row_count, max_examples, seed).toArrow()
    )
    if is_bad.all() or not is_bad.any():
        log.warning(
            "the quality labels lack good or bad examples, so only the base rules apply"
        )
        return QualityRules()
    forest = IsolationForest.fit(features, seed=seed).thinned(features, is_bad)
    return QualityRules(
        forest, _find_min_cost_threshold(forest, examples, false_reject_cost)
    )


def _to_features_and_labels(
    examples: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    stats = TextStatistics(
        *(np.asarray(examples[name]) for name in TextStatistics._fields)
    )
    return _compute_rate_features(stats), np.asarray(examples["is_bad"], bool)


def _find_min_cost_threshold(
    forest: IsolationForest, examples: DataFrame, false_reject_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, taking the middle one if several tie."""

    def compute_histograms(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * SCORE_STEPS)
        for features, is_bad in map(_to_features_and_labels, batches):
            bins = np.minimum(
                forest.scores(features) * SCORE_STEPS, SCORE_STEPS - 1
            ).astype(int)
            counts += np.bincount(is_bad * SCORE_STEPS + bins, minlength=len(counts))
        return counts

    histograms = sum_over_partitions(
        examples, compute_histograms, 2 * SCORE_STEPS
    ).reshape(2, -1)
    good_kept, bad_kept = np.pad(histograms, [(0, 0), (1, 0)]).cumsum(axis=1)
    costs = bad_kept + false_reject_cost * (good_kept[-1] - good_kept)
    min_cost_bins = np.flatnonzero(costs == costs.min())
    best_bin = min_cost_bins[len(min_cost_bins) // 2]
    log.info(
        "the forest keeps %d of %d good and %d of %d bad examples",
        *good_kept[[best_bin, -1]],
        *bad_kept[[best_bin, -1]],
    )
    return best_bin / SCORE_STEPS
