import hashlib
from collections import Counter

import numpy as np
import pytest

from tapetone.llm import queries, repeats
from tapetone.llm.repeats import RepeatSettings, remove_repeats, with_repeated_spans
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_texts,
    random_prose,
    sort_rows,
)


def get_repeated_byte_masks(texts, window_size):
    """Return a boolean mask per text, marking bytes in any window that occurs more than once."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [
            hash(d[start : start + window_size])
            for start in range(len(d) - window_size + 1)
        ]
        for d in encoded
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    masks = [np.zeros(len(data), bool) for data in encoded]
    for mask, doc_hashes in zip(masks, hashes_by_doc, strict=True):
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if hash_counts[window_hash] > 1
        ):
            mask[start : start + window_size] = True
    return masks


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(np.r_[False, mask, False])).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


@pytest.mark.parametrize(
    "settings",
    [RepeatSettings(60), RepeatSettings(60, shard_bytes=500, memory_tuples=4096)],
    ids=["roomy", "crowded shards and queues on disk"],
)
def test_spans_match_brute_force_search(spark, settings):
    shared_passage = random_prose(1, 30)
    digits = "".join(map(str, range(100, 160)))
    overlapping_texts = [
        (i, f"{random_prose(i, 15)} {shared_passage} {random_prose(-i, i % 9)}")
        for i in range(10, 110)
    ]
    texts = edge_case_texts() + overlapping_texts
    texts += [
        (1, random_prose(2, 900)),
        (2, replace_words(random_prose(2, 900), 3, 50, 55, 700)),
        (3, "a" * 61),
        (4, "b" * 60),
        (5, "é" * 5000),
        (6, f"<{digits[:60]}|{digits[:60]}> <{digits[60:119]}|{digits[60:119]}>"),
        (7, digits[120:150]),
        (8, digits[150:]),
        (9, digits[120:]),
    ]
    rows = with_repeated_spans(make_documents_df(spark, texts), settings).collect()
    masks = get_repeated_byte_masks([text for _, text in texts], 60)
    expected = [
        (*text, mask_to_spans(mask)) for text, mask in zip(texts, masks, strict=True)
    ]
    actual = [(row.doc_id, row.text, list(map(tuple, row.spans))) for row in rows]
    assert sort_rows(actual) == sort_rows(expected)
    assert {row.data for row in rows} == {"clash"}


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the output row count of each `join_groups` call."""
    row_counts = []
    original_join = repeats.join_groups

    def counting_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(repeats, "join_groups", counting_join)
    return row_counts


@pytest.mark.parametrize("size", [200, 400])
def test_hot_phrase_in_skewed_shard_is_not_exploded_into_windows(
    spark, joined_rows, size
):
    texts = [
        (i, f"{random_prose(i, 9)} {'again and ' * (100 + i)}{random_prose(-i - 1, 9)}")
        for i in range(60)
    ]
    spans_df = with_repeated_spans(
        make_documents_df(spark, texts), RepeatSettings(size, shard_bytes=30_000)
    )
    actual = [
        list(map(tuple, row.spans)) for row in spans_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        mask_to_spans(mask)
        for mask in get_repeated_byte_masks([text for _, text in texts], size)
    ]
    assert max(joined_rows) < 20 * len(texts)


def test_removes_entire_multibyte_character_split_by_span(spark):
    # The letters é and è share their first byte, and é and ɩ their last.
    texts = [
        (1, "Aé0123456789é B"),
        (2, "Cɩ0123456789è D"),
        (3, None),
        (4, "left alone"),
    ]
    deduped_df = remove_repeats(make_documents_df(spark, texts), RepeatSettings(10))
    actual = [row.text for row in deduped_df.orderBy("doc_id").collect()]
    assert actual == ["A B", "C D", None, "left alone"]


def test_removes_long_run_of_one_character_or_word_as_single_span(spark):
    texts = [(1, f"<{'a' * 3_000_000}>"), (2, f"({'spam ' * 600_000})")]
    rows = remove_repeats(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [(row.text, len(row.spans)) for row in rows] == [("<>", 1), ("()", 1)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_corpus_report_matches_brute_force_search(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents").collect()
    expected = []
    for doc, mask in zip(
        docs, get_repeated_byte_masks([doc.text for doc in docs], 400), strict=True
    ):
        data = np.frombuffer((doc.text or "").encode(), np.uint8)
        digest = hashlib.sha256(data[~mask]).hexdigest()
        expected.append(
            (doc.doc_id, len(mask), int(mask.sum()), len(mask_to_spans(mask)), digest)
        )
    assert sort_rows(queries.repeated_passages(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_preserves_replacement_characters_next_to_removed_span(spark):
    # Synthetic corrupted text. "é" and "ũ" share their last byte, the emoji their first three.
    passage = random_prose(1, 80)
    texts = [(1, f"�a�é{passage}😀�b�"), (2, f"ũ{passage}😁")]
    deduped_df = remove_repeats(make_documents_df(spark, texts)).select(
        "doc_id", "text"
    )
    assert dict(deduped_df.collect()) == {1: "�a��b�", 2: ""}
