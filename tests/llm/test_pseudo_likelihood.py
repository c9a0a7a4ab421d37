"""Test the masked language model's gradients, per-word scoring and training."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakemirror.llm.pseudo_likelihood import (
    MaskedTrainingConfig,
    score_pseudo_likelihood,
    train_masked_model,
)
from lakemirror.llm.window_network import NetworkConfig, WindowNetwork
from lakemirror.llm.words import RaggedArray
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, generate_words

_SHAPE = NetworkConfig(inputs=6, classes=4, reach=2, embedding=3, hidden=5)


def _make_untrained_network():
    return WindowNetwork.untrained(_SHAPE, np.ones(_SHAPE.classes))


def _generate_sentences(rng, count):
    """Generate text whose words are largely predictable from their left and right context."""
    templates = (
        ["the", "cat", "sat", "down."],
        ["a", "dog", "ran", "off."],
        ["we", "all", "left."],
    )
    return [
        word
        for _ in range(count)
        for word in (*rng.choice(templates), *generate_words(rng, 1))
    ]


def test_prediction_uses_bidirectional_context_and_ignores_masked_token_and_other_texts():
    def predict_masked_token(*inputs):
        network = _make_untrained_network()
        texts = RaggedArray.of_lengths(np.array(inputs), [1, 4, 1])
        log_probs = [
            network.log_probabilities(texts, np.full(6, c))[2]
            for c in range(_SHAPE.classes)
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
        return log_probs

    baseline = predict_masked_token(0, 0, 0, 0, 0, 0)
    assert predict_masked_token(5, 0, 5, 0, 0, 5) == baseline
    assert (
        predict_masked_token(0, 5, 0, 0, 0, 0)
        != baseline
        != predict_masked_token(0, 0, 0, 0, 5, 0)
    )


def test_training_step_follows_numerical_gradient():
    inputs = RaggedArray.of_lengths(np.array([1, 4, 2, 1, 0]), [5])
    classes = np.array([0, 3, 1, 1, 2])
    initial_weights = _make_untrained_network().weights
    model = _make_untrained_network()
    model.learn(inputs, classes, rate=1.0)

    def central_difference(delta):
        perturbed = (
            WindowNetwork(_SHAPE, initial_weights + sign * delta) for sign in (1, -1)
        )
        score_plus, score_minus = (
            network.log_probabilities(inputs, classes).sum() for network in perturbed
        )
        return score_plus - score_minus

    gradients = np.array(
        [*map(central_difference, 1e-3 * np.eye(len(initial_weights)))]
    )
    updates = model.weights - initial_weights
    num_embedding_weights = math.prod(_SHAPE.layers[0])
    for weight_slice in (
        slice(num_embedding_weights),
        slice(num_embedding_weights, None),
    ):
        assert np.corrcoef(gradients[weight_slice], updates[weight_slice])[0, 1] > 0.999


def test_scores_sum_log_probabilities_of_frequent_rare_and_unseen_words(spark):
    rng = random.Random(1)
    corpus = [generate_words(rng, rng.randrange(300)) for _ in range(40)]
    model = train_masked_model(
        make_documents_df(spark, corpus), MaskedTrainingConfig(carried_words=500)
    )
    word_counts = Counter(word for words in corpus for word in words)
    assert len(model.frequent.hashes) < model.word_counts.count() == len(word_counts)

    def tokenize(words):
        return model.frequent.tokens(pa.array([" ".join(words)]), model.shape)

    class_counts = Counter(c for words in corpus for c in tokenize(words).classes)
    texts = [*corpus, ["never", "seen", *corpus[0]], []]
    network = WindowNetwork(model.shape, model.weights)
    scored_rows = collect_sorted_by_id(
        score_pseudo_likelihood(make_documents_df(spark, texts), model)
    )
    for words, row in zip(texts, scored_rows, strict=True):
        inputs, classes, *_ = tokenize(words)
        word_classes = zip(words, classes, strict=True)
        in_class_probs = (
            max(word_counts[word], 1) / (class_counts[class_id] + 1)
            for word, class_id in word_classes
        )
        expected = network.log_probabilities(inputs, classes).sum() + sum(
            map(math.log, in_class_probs)
        )
        assert (row.n_tokens, row.pseudo_log_likelihood) == (
            len(words),
            pytest.approx(expected),
        )
    assert scored_rows[-1].pseudo_perplexity is None


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(2)
    model = train_masked_model(
        make_documents_df(spark, [_generate_sentences(rng, 200) for _ in range(200)])
    )
    held_out = [_generate_sentences(rng, 20) for _ in range(20)]
    shuffled = [rng.sample(words, len(words)) for words in held_out]

    scored_rows = collect_sorted_by_id(
        score_pseudo_likelihood(make_documents_df(spark, held_out + shuffled), model)
    )
    perplexities = [row.pseudo_perplexity for row in scored_rows]
    assert 3 * max(perplexities[:20]) < min(perplexities[20:])
