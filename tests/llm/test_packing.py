import math
import random
from collections import Counter

import numpy as np

from tapetone.llm import queries
from tapetone.llm.packing import assemble_sequences, minimum_slack_bins, pack_documents
from tests.llm.corpora import (
    make_documents_df,
    edge_case_texts,
    random_prose,
    sort_rows,
)


def get_validated_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and within capacity."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_each_bin_minimizes_slack_for_remaining_lengths():
    rng = random.Random(0)
    for _ in range(200):
        remaining = [
            rng.randint(1, 50) for _ in range(rng.randint(0, 8))
        ] * rng.randint(1, 3)
        for bin_items in minimum_slack_bins(remaining.copy(), 50):
            subset_sums = {0}
            for length in remaining:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 50
                }
            assert sum(bin_items) == max(subset_sums)
            for length in bin_items:
                remaining.remove(length)
        assert not remaining


def test_finds_packing_missed_by_first_fit_decreasing():
    assert sorted(map(sorted, minimum_slack_bins([5, 4, 4, 3, 2, 2], 10))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_packs_each_token_once_and_spreads_duplicate_rows_across_groups(spark, encode):
    texts = (
        edge_case_texts()
        + [(i, random_prose(i, i)) for i in range(60)]
        + [(70, "a " * 63), (71, "a " * 64)]
    )
    texts += [(None, "over and over")] * 200
    docs_df = make_documents_df(spark, texts)
    packed_df = pack_documents(
        docs_df, queries.load_word_tokenization(0), 64, group_documents=70
    )
    pieces = packed_df.collect()

    expected = [
        (doc_id, start // 64, start, token_ids[start : start + 64])
        for doc_id, token_ids in (
            (doc_id, encode(text) + [0]) for doc_id, text in texts
        )
        for start in range(0, len(token_ids), 64)
    ]
    actual = [
        (*piece[:3], np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        max(Counter(p.sequence_id >> 32 for p in pieces if p.doc_id is None).values())
        < 100
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        seq_id: row.n_tokens for seq_id, row in sequences.items()
    } == get_validated_sequence_lengths(pieces, 64)
    assert all(
        sequences[p.sequence_id].ids[4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.load_word_tokenization(0)
        ).collect()
        == []
    )


def test_corpus_sequence_count_is_near_lower_bound(spark, data_dir):
    sequence_lengths = get_validated_sequence_lengths(
        queries.packed_pieces(spark, data_dir).collect(), 2048
    )
    assert len(sequence_lengths) <= 1.005 * math.ceil(sequence_lengths.total() / 2048)
