from collections import Counter

import numpy as np

from tapetone.llm import queries
from tapetone.llm.boosting import BoostedTrees
from tapetone.llm.quality import score_quality
from tests.llm.corpora import (
    make_documents_df,
    labels,
    edge_case_texts,
    random_prose,
    sort_rows,
    split_words,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_statistics_match_reference_and_base_rules_apply_without_labels(spark):
    texts = edge_case_texts() + [
        (1, "a b c d e a b c d e " + random_prose(1, 40)),
        (2, "a b c d e a b c d e " + random_prose(2, 39)),
        (3, "la la la la la la"),
        (4, "same\nsame\n \n \nsame \nsame\n<b>#1 & $2 | 3% *</b>"),
        (5, "a b c d e"),
    ]
    unusable_labels_df = labels(spark, [(1, None, None), (None, 0, 0)])
    rows = score_quality(make_documents_df(spark, texts), unusable_labels_df).collect()
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in texts]
    assert sort_rows(row[:7] for row in rows) == sort_rows(expected)
    assert all(row.kept == (not row.base_failed) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(make_documents_df(spark, []), labels(spark, [])).collect() == []
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (3000, 3))
    x, y, z = features.T
    targets = x + np.sin(8 * x) / 2 - y + np.sin(8 * y) / 2 + np.cos(3 * z) > 0
    model = BoostedTrees.fit(features, targets.astype(int), [1, -1, 0])

    def probability_deltas(feature_index):
        grid = np.repeat(features[:40], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-1, 1, 50), 40)
        return np.diff(model.probability(grid).reshape(40, 50))

    assert probability_deltas(0).min() >= -1e-12 and probability_deltas(0).max() > 0
    assert probability_deltas(1).max() <= 1e-12 and probability_deltas(1).min() < 0
    assert probability_deltas(2).min() < 0 < probability_deltas(2).max()
    assert ((model.probability(features) >= 0.5) == targets).mean() > 0.85


def test_predictions_match_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 3 > 0"))
    rows = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.95
    )
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.2
