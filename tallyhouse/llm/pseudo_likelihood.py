"""Document scoring with masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context, and the log-probabilities are summed. The
network is trained on the corpus itself: in each pass, every partition trains a replica on its own documents, and
Spark averages the replicas. The vocabulary and network sizes scale with the corpus.

Texts are streamed through ``map_batches`` because a column UDF would make the executor buffer a copy of each one.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    offsets_to_row_indices,
    get_bytes_and_offsets,
)
from tallyhouse.llm.documents import doc_id, text_or_empty
from tallyhouse.llm.execution import (
    Batches,
    reduce_scratch_usage,
    map_batches,
    limit_reader_batch_size,
    slice_text_batches,
)
from tallyhouse.llm.hashing import HashIndex, mix_hashes
from tallyhouse.llm.optimizer import Adam, RowRmsProp
from tallyhouse.llm.window_network import UNSEEN_PSEUDOCOUNT, WindowNetwork
from tallyhouse.llm.words import Words
from tallyhouse.storage.scratch import materialize

SHARED_TOKEN_SHARE = 1 / 8
# Averaging replicas that were each trained on few words gives a worse model than training one replica on all of them.
WORDS_PER_REPLICA = 1_000_000
WEIGHT_BLOCK_SIZE = 1 << 14
# Number of words assigned to training passes at a time, sized so that hashing stays within the CPU cache.
DRAW_BLOCK_SIZE = 1 << 13


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Words are split across ``passes``, so each is masked and trained on exactly once.

    Words that occur at least ``min_count`` times get a dedicated token.
    """

    passes: int = 3
    batch_size: int = 2_048
    rate: float = 0.02
    seed: int = 0
    min_count: int = 5


@dataclass(frozen=True)
class Vocabulary:
    """Maps ``frequent`` words to dedicated tokens and hashes rare words into the remaining shared tokens."""

    frequent: HashIndex
    token_counts: np.ndarray

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        tokens = self.frequent.find(hashes)
        rare_indices = np.flatnonzero(tokens < 0)
        tokens[rare_indices] = len(self.frequent) + hashes[rare_indices].view(
            np.int64
        ) % (len(self.token_counts) - len(self.frequent))
        return tokens.astype(_get_token_dtype(len(self.token_counts)))

    def encode(self, batches: Batches) -> Batches:
        """Replace ``text`` with its tokens and append a ``rare`` column with the hashes of its rare words."""
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            hashes = words.hashes()
            tokens = self.tokens(hashes)
            rare_indices = np.flatnonzero(tokens >= len(self.frequent))
            columns = dict(zip(batch.column_names, batch.columns))
            columns["text"] = to_binary_array(tokens, words.bounds)
            columns["rare"] = to_list_array(
                hashes[rare_indices].view(np.int64),
                np.searchsorted(rare_indices, words.bounds),
            )
            yield pa.record_batch(columns)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained model. A shared token's probability is split among its words by their counts in ``rare_words``.

    ``encoded`` holds the tokenized training ``corpus``, so it can be scored without being read and tokenized again.
    """

    vocabulary: Vocabulary
    rare_words: DataFrame
    network: WindowNetwork
    weights: np.ndarray
    corpus: DataFrame
    encoded: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` over all its words.

        Texts without words, including null and empty ones, get a log-likelihood of 0 and a null perplexity. Words
        missing from the training corpus get a count of ``UNSEEN_PSEUDOCOUNT``. Inference runs eagerly and is
        materialized to a scratch table.
        """
        if docs is self.corpus:
            texts = self.encoded.withColumn("doc_id", doc_id())
            score_batches = _score_tokens
        else:
            texts = docs.select(doc_id(), text_or_empty())
            score_batches = _score_texts
        spark = docs.sparkSession
        schema = "doc_id long, n_tokens long, of_tokens double, rare array<long>"
        model = spark.sparkContext.broadcast((self.vocabulary, self.weights))
        scores = map_batches(texts, partial(score_batches, self.network, model), schema)
        with reduce_scratch_usage(spark), limit_reader_batch_size(spark):
            token_scores = materialize(
                scores.withColumn("row", monotonically_increasing_id()), "token-scores"
            )

        rare_occurrences = token_scores.select(
            "row", explode("rare").alias("word")
        ).join(self.rare_words, "word", "left")
        rare_log_counts = rare_occurrences.groupBy("row").agg(
            F.sum(log(coalesce("count", lit(UNSEEN_PSEUDOCOUNT)))).alias("of_counts")
        )
        log_likelihood = (col("of_tokens") + zeroifnull("of_counts")).alias(
            "log_likelihood"
        )
        doc_scores = token_scores.join(rare_log_counts, "row", "left").select(
            "doc_id", "n_tokens", log_likelihood
        )
        return doc_scores.withColumn(
            "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
        )


def _score_texts(network: WindowNetwork, model: Broadcast, batches: Batches) -> Batches:
    vocabulary, _ = model.value
    return _score_tokens(network, model, vocabulary.encode(batches))


def _score_tokens(
    network: WindowNetwork, model: Broadcast, batches: Batches
) -> Batches:
    """Yield each encoded text's ``rare`` words and its log-likelihood, excluding the rare words' log-count terms."""
    vocabulary, weights = model.value
    for batch in slice_text_batches(batches):
        tokens, offsets = _unpack_tokens(batch["text"], network.token_count)
        log_probs = network.log_probabilities(
            weights, network.windows(tokens, offsets)
        ).astype(np.float64)
        rare_indices = np.flatnonzero(tokens >= len(vocabulary.frequent))
        log_probs[rare_indices] -= np.log(
            vocabulary.token_counts[tokens[rare_indices]] + UNSEEN_PSEUDOCOUNT
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "of_tokens": np.bincount(
                offsets_to_row_indices(offsets), log_probs, len(batch)
            ).astype(np.float64),
            "rare": batch["rare"],
        }
        yield pa.record_batch(columns)


def _get_token_dtype(token_count: int) -> np.dtype:
    return np.min_scalar_type(token_count - 1).newbyteorder("<")


def _unpack_tokens(
    encoded: pa.Array, token_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens of the ``encoded`` texts and the offsets of each text."""
    data, byte_offsets = get_bytes_and_offsets(encoded)
    tokens = data.view(_get_token_dtype(token_count))
    return tokens, byte_offsets // tokens.itemsize


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedLanguageModel:
    """Build a vocabulary from ``docs``, grow ``network`` to fit it, and train the network on the documents.

    If the corpus has no words, all tokens are equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty())
    with reduce_scratch_usage(spark), limit_reader_batch_size(spark):
        word_counts = _count_words(texts)
        is_frequent = col("count") >= training.min_count
        frequent_words = word_counts.filter(is_frequent).toArrow()
        rare_words = word_counts.filter(~is_frequent)
        network = network.grown_to(
            ceil(frequent_words.num_rows / (1 - SHARED_TOKEN_SHARE))
        )
        vocabulary = _build_vocabulary(frequent_words, rare_words, network.token_count)
        encoded = _encode_texts(docs, vocabulary)

        weights = network.initial_weights(vocabulary.token_counts, training.seed)
        # Each replica sends a full set of weights, so cap the replicas at the number that can run concurrently.
        replica_count = min(
            ceil(vocabulary.token_counts.sum() / WORDS_PER_REPLICA),
            spark.sparkContext.defaultParallelism,
        )
        for pass_index in range(training.passes if replica_count else 0):
            broadcast_weights = spark.sparkContext.broadcast(weights)
            train_partition = partial(
                _train_replica, network, broadcast_weights, training, pass_index
            )
            shards = encoded.select("text").coalesce(replica_count)
            deltas = map_batches(
                shards, train_partition, "first long, masked long, change binary"
            )
            _apply_mean_delta(weights, deltas)
            broadcast_weights.destroy()
    return MaskedLanguageModel(vocabulary, rare_words, network, weights, docs, encoded)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, 16 << 20):
            hashes = np.concatenate(
                [Words(chunk["text"]).hashes() for chunk in slice_text_batches([batch])]
            )
            words, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    counts = (
        map_batches(texts, count_batch_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return materialize(counts, "word-counts")


def _build_vocabulary(
    frequent_words: pa.Table, rare_words: DataFrame, token_count: int
) -> Vocabulary:
    frequent_words, frequent_count = (
        frequent_words.sort_by([("count", "descending"), ("word", "ascending")]),
        frequent_words.num_rows,
    )
    shared_token = (frequent_count + pmod("word", token_count - frequent_count)).alias(
        "token"
    )
    shared_counts = (
        rare_words.groupBy(shared_token).agg(F.sum("count").alias("count")).toArrow()
    )
    token_counts = np.zeros(token_count)
    token_counts[:frequent_count] = frequent_words["count"]
    token_counts[shared_counts["token"].to_numpy()] = shared_counts["count"]
    return Vocabulary(
        HashIndex(frequent_words["word"].to_numpy().view(np.uint64)), token_counts
    )


def _encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and materialize the texts, keeping ``doc_id`` if present. It is only required for scoring."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(docs.colRegex("`doc_id`"), text_or_empty())
    id_fields = [f"doc_id {dtype}" for _, dtype in texts.dtypes[:-1]]
    schema = ", ".join([*id_fields, "text binary", "rare array<long>"])
    encoded = materialize(
        map_batches(
            texts, lambda batches: broadcast_vocab.value.encode(batches), schema
        ),
        "encoded-texts",
    )
    broadcast_vocab.destroy()
    return encoded


def _select_masked_words(
    offsets: np.ndarray, training: TrainingConfig, number: int
) -> np.ndarray:
    """Return the word indices to mask in pass ``number``. Selection depends only on a word's text, not on batching."""
    lengths = np.diff(offsets)
    hash_offsets = mix_hashes((lengths + training.seed).astype(np.uint64)) - offsets[
        :-1
    ].astype(np.uint64)
    hash_offsets = hash_offsets.repeat(lengths)
    is_masked = np.empty(offsets[-1], bool)
    for start in range(0, len(is_masked), DRAW_BLOCK_SIZE):
        end = min(start + DRAW_BLOCK_SIZE, len(is_masked))
        hashes = mix_hashes(
            hash_offsets[start:end] + np.arange(start, end, dtype=np.uint64)
        )
        # Floor division is much faster than modulo in NumPy.
        is_masked[start:end] = (
            hashes - hashes // training.passes * training.passes == number
        )
    return np.flatnonzero(is_masked)


def _train_replica(
    network: WindowNetwork,
    start: Broadcast,
    training: TrainingConfig,
    number: int,
    batches: Batches,
) -> Batches:
    """Train on one partition and yield each weight block's delta (``change``) with the ``masked`` word count."""
    rng = np.random.default_rng(
        [training.seed, number, TaskContext.get().partitionId()]
    )
    weights = start.value.copy()
    masked_count = 0
    learning_rate = training.rate / (1 + number)
    layers = network.layers(weights)
    dense_optimizers = {
        name: Adam(getattr(layers, name), learning_rate)
        for name in ("to_hidden", "to_digit")
    }
    sparse_optimizers = {
        name: RowRmsProp(layer, learning_rate)
        for name, layer in layers._asdict().items()
        if name not in dense_optimizers
    }
    for batch in slice_text_batches(batches, 2 << 20):
        tokens, offsets = _unpack_tokens(batch["text"], network.token_count)
        targets = rng.permutation(_select_masked_words(offsets, training, number))
        windows = network.windows(tokens, offsets, targets)
        for offset in range(0, len(windows), training.batch_size):
            row_indices, gradients = network.sparse_gradient(
                layers, windows[offset : offset + training.batch_size]
            )
            for name, optimizer in dense_optimizers.items():
                optimizer.step(getattr(gradients, name))
            for name, optimizer in sparse_optimizers.items():
                optimizer.step(getattr(row_indices, name), getattr(gradients, name))
        masked_count += len(windows)
    weights -= start.value
    for offset in range(0, len(weights) if masked_count else 0, WEIGHT_BLOCK_SIZE):
        delta = weights[offset : offset + WEIGHT_BLOCK_SIZE].tobytes()
        yield pa.record_batch(
            {"first": [offset], "masked": [masked_count], "change": [delta]}
        )


def _apply_mean_delta(weights: np.ndarray, deltas: DataFrame) -> None:
    """Add the mean replica delta, weighted by masked word count, to each block of ``weights`` in place."""

    def average_deltas(batches: Batches) -> Batches:
        weighted_sums = defaultdict(float)
        masked_totals = defaultdict(int)
        for batch in batches:
            for offset, masked_count, delta in zip(*batch.to_pydict().values()):
                weighted_sums[offset] += masked_count * np.frombuffer(delta, np.float32)
                masked_totals[offset] += masked_count
        for offset, total in masked_totals.items():
            yield pa.record_batch(
                {
                    "first": [offset],
                    "change": [(weighted_sums[offset] / total).tobytes()],
                }
            )

    mean_deltas = map_batches(
        deltas.repartition("first"), average_deltas, "first long, change binary"
    ).toArrow()
    for offset, delta in zip(mean_deltas["first"].to_pylist(), mean_deltas["change"]):
        weights[offset : offset + WEIGHT_BLOCK_SIZE] += np.frombuffer(
            delta.as_buffer(), np.float32
        )
