"""Toxicity classifier trained on confirmed toxic documents and the unlabelled corpus (see ``pu_learning``).

A document's terms are its hashed words and stems. Cues are terms that are significantly more frequent in the confirmed
documents than in the corpus, and their densities are the classifier's features. No document is treated as a labelled
negative, since moderation rarely produces those.
"""

import logging
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tallyhouse.llm.documents import bounded_sample, doc_id, text_or_empty
from tallyhouse.llm.execution import (
    Batches,
    apply_to_texts,
    map_batches,
    sum_over_partitions,
    slice_text_batches,
)
from tallyhouse.llm.hashing import top_bits
from tallyhouse.llm.pu_learning import RiskMinimizer, SparseRows
from tallyhouse.llm.words import Words
from tallyhouse.storage.scratch import materialize_counted

log = logging.getLogger(__name__)

TERM_BITS = 22
STEM_BYTES = (4, 5, 6, 7)
DENSITY_WORDS = 100
DOCUMENTS_PER_SHARD = 50_000


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. Uses up to ``max_positives`` confirmed documents and all unlabelled documents.

    A cue must have a G statistic of at least ``min_evidence`` and an estimated precision of at least ``min_precision``.
    """

    max_positives: int = 20_000
    min_evidence: float = 12.0
    min_precision: float = 0.3
    minimizer: RiskMinimizer = RiskMinimizer()
    seed: int = 0


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hashed term of every word and stem."""
    rows = offsets_to_row_indices(words.bounds)
    stemmed_word_indices, stems = zip(*map(words.stems, STEM_BYTES))
    terms = top_bits(np.concatenate([words.hashes(), *stems]), TERM_BITS)
    return np.concatenate([rows, rows[np.concatenate(stemmed_word_indices)]]), terms


def _count_terms(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term) pairs in ascending order, with their counts."""
    packed_keys, counts = np.unique(rows << TERM_BITS | terms, return_counts=True)
    return packed_keys >> TERM_BITS, packed_keys & (1 << TERM_BITS) - 1, counts


class TermSet:
    """A set of terms stored as a bitmap. A term's index is its rank: the number of set bits before its own."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        is_member = np.zeros(1 << TERM_BITS, bool)
        is_member[terms] = True
        self._bits = np.packbits(is_member, bitorder="little").view("<u8")
        self._members_before = lengths_to_offsets(np.bitwise_count(self._bits))

    def __len__(self) -> int:
        return len(self.terms)

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, term indices and counts for this set's terms in each text, sorted by row and term."""
        rows, terms = _extract_terms(words)
        shifted_bits = self._bits[terms >> 6] << (~terms & 63).view(np.uint64)
        matches = np.flatnonzero(shifted_bits.view(np.int64) < 0)
        term_indices = (
            self._members_before[terms[matches] >> 6]
            + np.bitwise_count(shifted_bits[matches])
            - 1
        )
        return _count_terms(rows[matches], term_indices)

    def densities(self, texts: pa.Array) -> pa.Array:
        """Return a list of (``cue``, ``density``) structs for each text.

        Density is the square root of the count per ``DENSITY_WORDS`` words. Shorter texts are not scaled up.
        """
        words = Words(texts)
        rows, cues, counts = self.counts(words)
        density = np.sqrt(
            counts
            * DENSITY_WORDS
            / np.maximum(np.diff(words.bounds), DENSITY_WORDS)[rows]
        )
        entries = pa.record_batch({"cue": cues, "density": density}).to_struct_array()
        return to_list_array(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _to_sparse_features(densities: pa.Array, cue_count: int) -> SparseRows:
    """Convert the output of ``TermSet.densities`` to sparse rows, appending a bias column of ones."""
    cue, density = densities.flatten().flatten()
    row_count = len(densities)
    rows = offsets_to_row_indices(
        lengths_to_offsets(densities.value_lengths().to_numpy())
    )
    return SparseRows(
        row_count,
        np.append(rows, np.arange(row_count)),
        np.append(cue, np.full(row_count, cue_count)),
        np.append(density, np.ones(row_count)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    cues: TermSet
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Score toxicity from 0 to 1 using only the full text. Null or empty text scores like text with no cues."""
        return apply_to_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _to_sparse_features(
                self.cues.densities(texts), len(self.cues)
            ).probabilities(self.weights)
        )


def estimate_prior(labels: DataFrame) -> float:
    """Estimate the toxic class prior from the ``toxic`` column of a random audit. Return 0 if there are no labels.

    Adds one standard error, because underestimating the prior trains the model to treat some toxic texts as harmless.
    """
    toxic_rate, label_count = labels.agg(avg("toxic"), count("toxic")).first()
    return (
        min(toxic_rate + sqrt(toxic_rate * (1 - toxic_rate) / label_count), 1.0)
        if label_count
        else 0.0
    )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on all ``docs``, given the toxic class ``prior`` and the ``doc_id`` values of ``confirmed`` positives.

    Fits one classifier per random shard of the corpus against the same positives, then averages the weights.
    Positives are deduplicated by text. If there are no positives or no cues, every text scores near 0.
    """
    confirmed_ids = confirmed.select(doc_id()).distinct()
    sampled_ids = broadcast(
        bounded_sample(
            confirmed_ids, confirmed_ids.count(), config.max_positives, config.seed
        )
    )
    texts = docs.select(doc_id(), text_or_empty())
    positives = texts.join(sampled_ids, "doc_id", "left_semi").select("text").distinct()
    positives, positive_count = materialize_counted(positives, "confirmed-texts")

    cues, doc_count = _select_cue_terms(positives, positive_count, texts, prior, config)
    init_weights = np.append(np.ones(len(cues)), -4.0)
    log.info("%d cues of toxicity in %d confirmed documents", len(cues), positive_count)
    if not len(cues):
        return ToxicityModel(cues, init_weights)

    densities = apply_to_texts(
        cues.densities, "array<struct<cue: long, density: double>>", col("text")
    ).alias("cues")
    positive_features = _to_sparse_features(
        positives.select(densities).toArrow()[0].combine_chunks(), len(cues)
    )
    positives_bc = docs.sparkSession.sparkContext.broadcast(positive_features)

    def fit_shard(batches: Batches) -> np.ndarray:
        if not (cue_arrays := [batch["cues"] for batch in batches]):
            return np.zeros(len(init_weights) + 1)
        unlabelled = _to_sparse_features(
            pa.concat_arrays(cue_arrays), len(init_weights) - 1
        )
        return (
            np.append(
                config.minimizer.fit(
                    positives_bc.value, unlabelled, prior, init_weights
                ),
                1,
            )
            * unlabelled.count
        )

    weighted_sums = sum_over_partitions(
        _shard_features(texts, densities, doc_count), fit_shard, len(init_weights) + 1
    )
    return ToxicityModel(cues, weighted_sums[:-1] / weighted_sums[-1])


def _shard_features(texts: DataFrame, features: Column, doc_count: int) -> DataFrame:
    """Hash-partition ``features`` into shards that fit in memory, salting by source partition to spread duplicates."""
    keyed = texts.select(
        xxhash64("doc_id", "text").alias("draw"),
        spark_partition_id().alias("origin"),
        features,
    )
    return keyed.repartition(
        ceil(doc_count / DOCUMENTS_PER_SHARD), "draw", "origin"
    ).sortWithinPartitions("draw")


def _select_cue_terms(
    positives: DataFrame,
    positive_count: int,
    texts: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig,
) -> tuple[TermSet, int]:
    """Return the cue terms and the row count of ``texts``.

    Cues are selected by document frequency from the terms that occur in at least two positives.
    """

    def count_positive_terms(batches: Batches) -> Batches:
        counts = np.zeros(1 << TERM_BITS, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(counts, _count_terms(*_extract_terms(Words(batch["text"])))[1], 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        map_batches(positives, count_positive_terms, "term long, count long")
        .groupBy("term")
        .sum("count")
    )
    shared_terms = (
        totals.toDF("term", "count").filter("count > 1").toArrow().sort_by("term")
    )
    candidates = TermSet(shared_terms["term"].to_numpy())
    pos_freq = shared_terms["count"].to_numpy()

    def count_corpus_terms(batches: Batches) -> np.ndarray:
        counts = np.zeros(len(candidates) + 1, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(counts, candidates.counts(Words(batch["text"]))[1], 1)
            counts[-1] += len(batch)
        return counts

    counts = sum_over_partitions(
        texts.select("text"), count_corpus_terms, len(candidates) + 1
    )
    doc_freq, doc_count = counts[:-1], int(counts[-1])
    expected = doc_freq * positive_count / max(doc_count, 1)
    g_stat = 2 * (
        _g_statistic_term(pos_freq, expected)
        + _g_statistic_term(doc_freq - pos_freq, doc_freq - expected)
    )
    precision = prior * pos_freq / expected
    is_cue = (g_stat >= config.min_evidence) & (
        precision >= max(config.min_precision, prior)
    )
    return TermSet(candidates.terms[is_cue]), doc_count


def _g_statistic_term(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
