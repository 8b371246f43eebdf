import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext

from tapetone.llm import queries, tokenizing
from tapetone.llm.token_files import write_token_files
from tapetone.llm.tokenizing import Tokenization
from tests.llm.corpora import (
    make_documents_df,
    edge_case_texts,
    random_prose,
    sort_rows,
)


def test_per_word_encoding_matches_full_text_encoding_after_cache_eviction(
    encode, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    texts = [text for _, text in edge_case_texts()] + [
        "It's 12 ΟΔΟΣ \u0301x<|endoftext|>y\u2003z 'll"
    ]
    for batch in (texts[:2], texts, texts[3:5], texts[::-1]):
        token_ids, offsets = queries.load_word_tokenization(1).encode(
            pa.array(batch, pa.string())
        )
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert actual == [encode(text) + [1] for text in batch]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        Tokenization(path, 0, by_word=True).encode(pa.array(["a b"]))


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_round_trip_returns_all_rows_in_doc_id_order(
    spark, settings, tmp_path, encode, end_id
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = edge_case_texts() + [(i * 37 % 101, random_prose(i, i)) for i in range(60)]
    tokenization = Tokenization(
        queries.load_word_tokenization(0).path, end_id, by_word=end_id == 1
    )
    token_files = write_token_files(
        make_documents_df(spark, texts), str(tmp_path / "ids"), tokenization
    )
    rows = token_files.read().orderBy("start").collect()

    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (i, encode(text) + [end_id]) for i, text in texts
    )
    assert [i for i, _ in actual] == sorted(i for i, _ in texts if i is not None) + [
        None,
        None,
    ]
    end_offsets = np.cumsum([row.n_tokens for row in rows])
    assert [row.start for row in rows] == [0, *end_offsets[:-1]]
    assert token_files.manifest.count() > 1
    assert token_files.lookup(903).tolist() == encode("one") + [end_id]
    with pytest.raises(KeyError):
        token_files.lookup(500)


def test_zstd_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path, encode
):
    texts = [
        (i, " ".join(random_prose(i * step % 23, 6) for step in (1, 5, 7)))
        for i in range(1500)
    ]
    output_dir = tmp_path / "ids"
    docs_df = make_documents_df(spark, texts)
    token_files = write_token_files(
        docs_df, str(output_dir), queries.load_word_tokenization(1)
    )
    baseline_bytes = sum(
        len(zstandard.compress(np.array(encode(t), "<u2").tobytes())) for _, t in texts
    )
    assert (
        sum(shard.stat().st_size for shard in output_dir.glob("*.tokens"))
        < 0.6 * baseline_bytes
    )

    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), queries.load_word_tokenization(1))
    # Simulate corruption by overwriting the compression dictionary.
    (output_dir / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        token_files.lookup(3)


class FailOnceTokenizer(Tokenization):
    def encode(self, texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return super().encode(texts)


def test_ignores_orphaned_shards_from_failed_task_attempts(spark, tmp_path):
    tokenization = FailOnceTokenizer(queries.load_word_tokenization(1).path, 1)
    docs_df = make_documents_df(spark, [(i, random_prose(i, 5)) for i in range(20)])
    token_files = write_token_files(docs_df, str(tmp_path / "ids"), tokenization)
    assert len(list(tmp_path.glob("ids/*.tokens"))) == 2 * token_files.manifest.count()
    assert [
        row.doc_id for row in token_files.read().orderBy("start").collect()
    ] == list(range(20))


def test_empty_input_reads_back_empty(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    token_files = write_token_files(
        empty_df, str(tmp_path / "ids"), queries.load_word_tokenization(1)
    )
    assert token_files.read().collect() == []


def test_corpus_round_trip(spark, data_dir, encode):
    expected, offset = [], 0
    for doc in (
        queries.read_corpus_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        token_ids = np.array(encode(doc.text) + [1], "<u4")
        expected.append((doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    actual = queries.token_file_round_trip(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)
