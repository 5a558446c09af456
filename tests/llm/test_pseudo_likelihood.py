"""Tests for the window network's numerics and the trained model's scores on held-out sentences."""

import math
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from random import Random
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.pseudo_likelihood import TrainingConfig, train_masked_model
from tallyhouse.llm.window_network import WindowNetwork
from tallyhouse.llm.words import Words
from tallyhouse.session import build_session
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, edge_case_documents

SMALL_NETWORK = WindowNetwork(side=4, reach=2, embedding_size=3, hidden_size=5)


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(
        size=len(SMALL_NETWORK.initial_weights(np.ones(16), 0))
    )


def generate_sentences(rng, count):
    """Generate synthetic sentences whose subject, verb and object share a numeric suffix."""
    return " ".join(
        f"the noun{suffix} verb{suffix} thing{suffix}"
        for suffix in rng.choices(range(12), k=count)
    )


def test_windows_are_bidirectional_and_respect_document_boundaries():
    windows = SMALL_NETWORK.windows(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    assert windows.tolist() == [
        [1, 16, 16, 2, 3],
        [2, 16, 1, 3, 16],
        [3, 1, 2, 16, 16],
        [4, 16, 16, 16, 16],
    ]


def test_token_probabilities_sum_to_one(weights):
    windows = np.array([[token, 3, 16, 7, 2] for token in range(16)])
    assert np.exp(
        SMALL_NETWORK.log_probabilities(weights, windows, batch_size=5)
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(weights):
    windows = np.random.default_rng(1).integers(16, size=(30, 5))

    def loss(delta):
        return -SMALL_NETWORK.log_probabilities(weights + delta, windows).mean()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(weights))
    ]
    assert SMALL_NETWORK.gradient(weights, windows) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_held_out_sentences_have_lower_perplexity_than_shuffled_words(spark):
    rng = Random(2)
    train_df = documents(
        spark, [(doc_id, generate_sentences(rng, 40)) for doc_id in range(150)]
    )
    model = train_masked_model(
        train_df, WindowNetwork(side=7), TrainingConfig(batch_size=128)
    )
    held_out_text = generate_sentences(rng, 50)
    eval_df = documents(
        spark,
        [(1, held_out_text), (2, " ".join(rng.sample(held_out_text.split(), 200)))],
    )
    (_, _, _, original_perplexity), (_, _, _, shuffled_perplexity) = collect_sorted(
        model.score(eval_df)
    )
    # The unigram baseline has a perplexity of 26.
    assert original_perplexity < 2 and shuffled_perplexity > 26


def test_edge_case_documents_are_scored_on_all_words(odd_docs):
    model = train_masked_model(
        odd_docs, WindowNetwork(side=8), TrainingConfig(passes=1)
    )
    scores = collect_sorted(model.score(odd_docs))
    assert len(scores) == len(edge_case_documents())
    assert [row[1:] for row in scores if row[0] in (2, 3, 4)] == [(0, 0.0, None)] * 3
    assert [n_tokens for doc_id, n_tokens, _, _ in scores if doc_id in (5, 6)] == [
        60_000,
        70,
        70,
    ]
    assert model.vocabulary.token_counts.sum() == sum(
        n_tokens for _, n_tokens, _, _ in scores
    )
    assert all(
        perplexity == pytest.approx(math.exp(-log_prob / n_tokens))
        for _, n_tokens, log_prob, perplexity in scores
        if n_tokens
    )


def test_empty_corpus_yields_uniform_token_distribution(spark, no_docs):
    model = train_masked_model(no_docs, SMALL_NETWORK)
    assert model.score(no_docs).collect() == []
    assert model.score(
        documents(spark, [(1, "any words")])
    ).first().pseudo_perplexity == pytest.approx(16)


def test_resized_network_is_normalized_and_has_correct_gradient():
    network = SMALL_NETWORK.grown_to(20)
    rng = np.random.default_rng(3)
    assert (network.side, network.depth) == (3, 3)
    counts = rng.integers(1, 50, 27)
    initial_weights = network.initial_weights(counts, 0)
    weights = rng.normal(size=len(initial_weights))
    windows = np.array([[token, 3, 27, 7, 2] for token in range(27)])
    frequencies = (counts + 0.1) / (counts + 0.1).sum()
    assert np.exp(network.log_probabilities(initial_weights, windows)) == pytest.approx(
        frequencies, rel=1e-4
    )
    assert np.exp(network.log_probabilities(weights, windows)).sum() == pytest.approx(1)

    def loss(delta):
        return -network.log_probabilities(weights + delta, windows).mean()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, windows) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_frequent_words_get_unique_token_ids_beyond_16_bits(spark):
    text = " ".join(f"word{i}" for i in range(70_000))
    model = train_masked_model(
        documents(spark, [(doc_id, text) for doc_id in range(5)])
    )
    assert len(model.vocabulary.frequent) == 70_000
    assert len(set(model.vocabulary.tokens(Words(pa.array([text])).hashes()))) == 70_000


def test_rare_words_share_token_probability_in_proportion_to_counts(spark):
    frequent_words = [f"word{i}" for i in range(3)]
    train_df = documents(
        spark,
        [(1, " ".join(frequent_words * 5 + ["once"] + ["twice"] * 2 + ["often"] * 4))],
    )
    model = train_masked_model(train_df, WindowNetwork(side=2))
    eval_df = documents(
        spark, list(enumerate(["never", "once", "twice", "often", *frequent_words]))
    )
    probabilities = np.exp(
        [log_prob for _, _, log_prob, _ in collect_sorted(model.score(eval_df))]
    )
    assert probabilities[:4] / probabilities[1] == pytest.approx(
        [0.1, 1, 2, 4], rel=1e-4
    )
    assert probabilities.sum() == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("repeats", [1, 150])
def test_each_word_is_a_training_target_exactly_once_at_any_corpus_size(
    spark, tmp_path, repeats
):
    class RecordingNetwork(WindowNetwork):
        def sparse_gradient(self, layers, windows):
            np.save(tmp_path / uuid4().hex, windows)
            return super().sparse_gradient(layers, windows)

    rng = Random(4)
    texts = [generate_sentences(rng, count * repeats) for count in range(1, 21)]
    model = train_masked_model(
        documents(spark, list(enumerate(texts))), RecordingNetwork(side=7)
    )
    words = Words(pa.array(texts))
    expected = model.network.windows(
        model.vocabulary.tokens(words.hashes()), words.bounds
    )
    actual = np.concatenate([np.load(path) for path in tmp_path.glob("*.npy")])
    assert sorted(actual.tolist()) == sorted(expected.tolist())


@pytest.mark.parametrize("size", [128, 150])
def test_batch_matches_per_window_scores_and_mean_gradient(weights, size):
    windows = np.random.default_rng(5).zipf(1.3, (size, 5)) % 16
    gradients = [SMALL_NETWORK.gradient(weights, window[None]) for window in windows]
    assert SMALL_NETWORK.gradient(weights, windows) == pytest.approx(
        np.mean(gradients, axis=0)
    )
    assert SMALL_NETWORK.log_probabilities(weights, windows) == pytest.approx(
        SMALL_NETWORK.log_probabilities(weights, windows, 1)
    )


@pytest.mark.parametrize("offset", [-200, 200])
def test_softmax_is_numerically_stable_for_extreme_logits(weights, offset):
    windows = np.random.default_rng(6).integers(16, size=(30, 5))
    shifted_weights = weights.astype(np.float32)
    SMALL_NETWORK.layers(shifted_weights).digit_bias[:] += offset
    assert SMALL_NETWORK.log_probabilities(shifted_weights, windows) == pytest.approx(
        SMALL_NETWORK.log_probabilities(weights, windows), abs=1e-3
    )
    assert SMALL_NETWORK.gradient(shifted_weights, windows) == pytest.approx(
        SMALL_NETWORK.gradient(weights, windows), abs=1e-3
    )


def test_training_step_peak_memory_is_under_three_times_logits_size():
    network = WindowNetwork().grown_to(500_000)
    layers = network.layers(network.initial_weights(np.ones(network.token_count), 0))
    windows = np.random.default_rng(7).zipf(1.2, (2_048, 5)) % network.token_count
    tracemalloc.start()
    network.sparse_gradient(layers, windows)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * len(windows) * network.depth * network.side * 4


def reference_log_probability(network, weights, window):
    layers = network.layers(weights)
    log_prob = 0
    prefix = 0
    hidden = layers.embeddings[window[1:]].ravel() @ layers.to_hidden
    for level, digit in enumerate(
        np.unravel_index(window[0], [network.side] * network.depth)
    ):
        logits = (
            np.tanh(hidden + layers.prefix_to_hidden[prefix]) @ layers.to_digit[level]
            + layers.digit_bias[prefix]
        )
        log_prob += logits[digit] - np.logaddexp.reduce(logits)
        prefix = prefix * network.side + digit + 1
    return log_prob


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize(
    "input_scale, offset_scale", [(1, 1), (100, 1), (10, 10), (30, 100)]
)
def test_scores_match_reference_regardless_of_hidden_layer_saturation(
    weights, input_scale, offset_scale
):
    SMALL_NETWORK.layers(weights).to_hidden[:] *= input_scale
    SMALL_NETWORK.layers(weights).prefix_to_hidden[:] *= offset_scale
    windows = np.random.default_rng(8).integers(16, size=(512, 5))
    expected = [
        reference_log_probability(SMALL_NETWORK, weights, window) for window in windows
    ]
    assert SMALL_NETWORK.log_probabilities(
        weights.astype(np.float32), windows
    ) == pytest.approx(expected, abs=1e-4)


def test_gradients_accumulate_for_rare_and_frequent_tokens():
    network = SMALL_NETWORK.grown_to(200)
    rng = np.random.default_rng(9)
    weights = rng.normal(
        size=len(network.initial_weights(np.ones(network.token_count), 0))
    )
    tokens = np.arange(0, 240, 20).repeat([1, 2, 65, 3, 4, 5, 16, 17, 1, 64, 331, 3])
    windows = np.stack([rng.permutation(tokens) for _ in range(5)], axis=1)
    windows[:50, 1] = np.arange(50)
    gradients = [network.gradient(weights, window[None]) for window in windows]
    assert network.gradient(weights, windows) == pytest.approx(
        np.mean(gradients, axis=0)
    )


def test_hidden_activation_is_computed_once_per_window(monkeypatch):
    network = WindowNetwork(side=4, depth=3)
    input_sizes = []
    weights = network.initial_weights(np.ones(network.token_count), 0)
    windows = np.random.default_rng(10).integers(network.token_count, size=(2_048, 5))

    def record_input_sizes(func):
        def wrapper(values, **kwargs):
            input_sizes.append(values.size)
            return func(values, **kwargs)

        return wrapper

    for name in ("exp", "tanh"):
        monkeypatch.setattr(np, name, record_input_sizes(getattr(np, name)))
    for compute in (network.log_probabilities, network.gradient):
        input_sizes.clear()
        compute(weights, windows)
        assert (
            sum(input_sizes) // len(windows)
            == network.hidden_size + network.depth * network.side
        )


def test_scoring_training_corpus_does_not_rescan_input(spark):
    rows_read = spark.sparkContext.accumulator(0)
    docs_df = documents(spark, edge_case_documents())

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    model = train_masked_model(
        train_df, WindowNetwork(side=8), TrainingConfig(passes=1)
    )
    training_rows_read = rows_read.value
    scores = collect_sorted(model.score(train_df))
    assert rows_read.value == training_rows_read > 0
    assert scores == [
        pytest.approx(row) for row in collect_sorted(model.score(docs_df))
    ]


def test_doc_id_is_optional_for_training_and_cast_to_numeric_for_scoring(spark):
    docs_df = spark.createDataFrame(
        [("7", "a few words")], "doc_id string, text string"
    )
    model_without_ids = train_masked_model(
        docs_df.drop("doc_id"), SMALL_NETWORK, TrainingConfig(passes=1)
    )
    scores = collect_sorted(
        train_masked_model(docs_df, SMALL_NETWORK, TrainingConfig(passes=1)).score(
            docs_df
        )
    )
    assert [row[:2] for row in scores] == [(7, 3)]
    assert scores == collect_sorted(model_without_ids.score(docs_df))


def scores_in_a_small_heap(path):
    settings = {
        "spark.master": "local[1]",
        "spark.driver.memory": "480m",
        "spark.sql.shuffle.partitions": "1",
    }
    with build_session(
        settings=settings | {"spark.checkpoint.dir": str(path.parent / "scratch")}
    ) as spark:
        docs_df = spark.read.parquet(str(path))
        return collect_sorted(train_masked_model(docs_df, SMALL_NETWORK).score(docs_df))


def test_long_texts_in_single_file_do_not_exhaust_heap(tmp_path):
    # 270 MB of synthetic text, mostly whitespace to keep training and scoring cheap.
    texts = [f"page {doc_id}".ljust(1 << 16) + "end" for doc_id in range(4_096)]
    path = tmp_path / "documents.parquet"
    pq.write_table(
        pa.table({"doc_id": range(4_096), "text": texts}),
        path,
        use_dictionary=False,
        write_batch_size=16,
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        scores = pool.submit(scores_in_a_small_heap, path).result()
    assert [row[:2] for row in scores] == [(doc_id, 3) for doc_id in range(4_096)]
    assert all(-math.inf < log_prob < 0 for _, _, log_prob, _ in scores)
