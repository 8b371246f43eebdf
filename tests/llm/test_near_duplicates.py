import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tapetone.llm import near_duplicates, queries
from tapetone.llm.components import connected_components
from tapetone.llm.minhash import MinHash
from tapetone.llm.runtime import working_tables
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_texts,
    random_prose,
    table,
    sort_rows,
    split_words,
)


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return {node: min(group) for node, group in groups.items()}


def reference_duplicate_groups(texts, shingle_size):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 80 * len(shingles[a] | shingles[b])
    ]
    group_ids = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    ]


def test_groups_match_reference_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_STAR_BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "_TILE_BLOCK", 8)
    rng = random.Random(0)
    base_text = random_prose(1, 200)
    word_pool = random_prose(2, 600).split()
    texts = [
        (i, replace_words(base_text, *rng.sample(range(200), rng.randint(2, 6))))
        for i in range(80)
    ]
    texts += [(200 - i, " ".join(word_pool[9 * i : 9 * i + 100])) for i in range(40)]
    texts += [
        (300 + n, " ".join(random_prose(3, 54).split()[:n])) for n in (54, 44, 35)
    ]
    texts += enumerate(["Two Words", "two\nwords ", "É", "é", "", ""], start=400)
    actual = near_duplicates.near_duplicate_groups(
        make_documents_df(spark, texts)
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_duplicate_groups(texts, 5))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = edge_case_texts() + [(i, random_prose(909, 40)) for i in range(1000, 1600)]
    docs_df = make_documents_df(spark, texts)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    expected = set(edge_case_texts()) - {(None, random_prose(909, 40))} | {
        (1000, random_prose(909, 40))
    }
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicates.near_duplicate_groups(make_documents_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("words", [12, 3000])
def test_minhash_estimates_jaccard_similarity_for_small_and_large_sets(words):
    minhash, estimates = MinHash(shingle_words=1), []
    for seed in range(30):
        tokens = [f"{seed}-{i}" for i in range(words)]
        pair = pa.array(
            [" ".join(tokens[: words * 3 // 4]), " ".join(tokens[words // 4 :])]
        )
        estimates.append(
            np.equal(*minhash.sketches(*minhash.shingle_sets(pair))).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.03)
    assert np.std(estimates) < 0.06


def test_connected_components_handles_shuffled_chain_and_skewed_star(spark):
    chain = random.Random(0).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(100, 800)),
        (100, 100),
    ]
    with working_tables(spark, "test") as materialize:
        edges_df = table(spark, "a long, b long", edges).select("a", "b")
        actual = dict(connected_components(edges_df, materialize).collect())
    assert actual == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(100, 800), 9999], 100
    )


def test_corpus_groups_match_exact_similarity_join(spark, data_dir):
    texts = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicate_groups(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows(reference_duplicate_groups(texts, 4))
