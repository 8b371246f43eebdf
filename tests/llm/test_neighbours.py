import math

import numpy as np
import pytest

from tapetone.llm import queries
from tapetone.llm.neighbours import CollisionIndex, SearchSettings, nearest_neighbours
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_and_scores_against_brute_force(spark, data_dir):
    rows = queries.read_corpus_table(spark, data_dir, "embeddings").collect()
    unit_vectors = {
        row.vec_id: np.array(row.embedding) / np.linalg.norm(row.embedding)
        for row in rows
    }
    actual = queries.nearest_embeddings(spark, data_dir).collect()
    expected_pairs = {
        (query, neighbour)
        for query in unit_vectors
        if query % 50 == 0
        for neighbour in sorted(
            unit_vectors.keys() - {query},
            key=lambda v: -unit_vectors[v] @ unit_vectors[query],
        )[:5]
    }
    assert len(actual) == len(expected_pairs)
    assert len(
        expected_pairs & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(expected_pairs)
    expected_scores = [
        unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-12)


def test_search_achieves_high_recall_with_few_candidates():
    vectors = np.random.default_rng(0).normal(size=(10_000, 48))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, SearchSettings())
    num_candidates = 0
    num_hits = 0
    for query in range(40):
        candidates, _ = index.search(
            vectors[query], 5, barred=np.arange(10_000) == query
        )
        num_candidates += len(candidates)
        num_hits += np.isin(
            np.argsort(-unit_vectors @ unit_vectors[query])[1:6], candidates
        ).sum()
    assert num_hits >= 0.95 * 200
    assert num_candidates < 0.1 * 40 * 10_000


def test_handles_invalid_vectors_ties_and_small_blocks(spark):
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 2.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [-1e300, 0.0]),
    ]
    rows += [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [1.0, math.nan]),
    ]
    rows += [(11, [-math.inf, 1.0]), (12, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    search_settings = SearchSettings(shard_rows=4, block_rows=5)
    actual = nearest_neighbours(vectors_df, vectors_df, 5, search_settings).collect()
    assert len(actual) == 12 and {row.query_id for row in actual} == {0, 3, 4, 5}
    first_query_neighbours = sorted(row[1:] for row in actual if row.query_id == 0)
    assert first_query_neighbours == [
        (1, 3, 1 / math.sqrt(2)),
        (2, 5, 1 / math.sqrt(2)),
        (3, 4, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df, 5).collect() == []
