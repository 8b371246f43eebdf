import math
import random

import numpy as np
import pytest

from tapetone.llm import queries
from tapetone.llm.pseudo_likelihood import MaskedLanguageModel
from tapetone.llm.window_network import WindowNetwork
from tests.llm.corpora import make_documents_df, edge_case_texts, sort_rows, split_words

SMALL_NETWORK = WindowNetwork(side=8)


def generate_word_pair_text(seed, count):
    """Generate synthetic word pairs, so half the words are predictable only from right context."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(12), k=count)
    )


def test_probabilities_sum_to_one_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(SMALL_NETWORK.initial_weights(np.zeros(64), 0)))
    identical_contexts = np.tile([3, 64, 9, 1], (64, 1))
    assert np.exp(
        SMALL_NETWORK.log_probabilities(weights, identical_contexts, np.arange(64))
    ).sum() == pytest.approx(1)

    targets = rng.integers(0, 64, 50)
    contexts = SMALL_NETWORK.contexts(targets, np.array([0, 20, 20, 50]))
    assert contexts[19].tolist() == [targets[17], targets[18], 64, 64]
    delta = rng.normal(0, 1e-6, len(weights))
    log_prob_plus = SMALL_NETWORK.log_probabilities(
        weights + delta, contexts, targets
    ).sum()
    log_prob_minus = SMALL_NETWORK.log_probabilities(
        weights - delta, contexts, targets
    ).sum()
    directional_derivative = SMALL_NETWORK.gradient(weights, contexts, targets) @ delta
    assert directional_derivative == pytest.approx(
        (log_prob_minus - log_prob_plus) / 2, rel=1e-4
    )


def test_predicts_held_out_text_from_bidirectional_context(spark):
    train_df = make_documents_df(
        spark, [(i, generate_word_pair_text(i, 1000)) for i in range(150)]
    )
    held_out_words = generate_word_pair_text(999, 100).split()
    shuffled_words = random.Random(0).sample(held_out_words, len(held_out_words))
    held_out_df = make_documents_df(
        spark,
        [(0, " ".join(held_out_words)), (1, " ".join(shuffled_words)), (2, "unseen")],
    )
    model = MaskedLanguageModel.fit(train_df, SMALL_NETWORK)
    perplexities = dict(
        model.score(held_out_df).select("doc_id", "perplexity").collect()
    )
    # A unidirectional model could not reach a perplexity below sqrt(12).
    assert perplexities[0] < 1.5
    assert perplexities[1] > 24 and 24 < perplexities[2] < math.inf


def test_edge_case_scores_match_with_joined_and_broadcast_counts(spark):
    docs_df = make_documents_df(spark, edge_case_texts())

    def fit_and_score(broadcast_words):
        model = MaskedLanguageModel.fit(
            docs_df, SMALL_NETWORK, rounds=1, broadcast_words=broadcast_words
        )
        return model.score(docs_df).orderBy("n_tokens").collect()

    broadcast_scores = fit_and_score(10**6)
    joined_scores = fit_and_score(0)
    token_counts = [
        (doc_id, len(split_words(text))) for doc_id, text in edge_case_texts()
    ]
    assert sort_rows(row[:2] for row in joined_scores) == sort_rows(token_counts)
    for joined_row, broadcast_row in zip(joined_scores, broadcast_scores, strict=True):
        assert joined_row.log_likelihood == pytest.approx(broadcast_row.log_likelihood)
    assert all(
        r.log_likelihood < 0 if r.n_tokens else r[2:] == (0, None)
        for r in joined_scores
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert MaskedLanguageModel.fit(empty_df, rounds=1).score(empty_df).collect() == []


def test_scores_every_document_in_corpus(spark, data_dir):
    rows = queries.pseudo_likelihoods(spark, data_dir).collect()
    assert len(rows) == queries.read_corpus_table(spark, data_dir, "documents").count()
    assert all(-math.inf < row.log_likelihood < 0 for row in rows)
