"""Corpus queries that run each operator over a full table with its production settings.

Every query takes a SparkSession and a directory containing its input tables as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone.llm import (
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    token_files,
    urls,
)
from tapetone.llm.minhash import MinHash
from tapetone.llm.pseudo_likelihood import MaskedLanguageModel
from tapetone.llm.runtime import materialize
from tapetone.llm.tokenizing import Tokenization
from tapetone.llm.toxicity import ToxicityModel
from tapetone.session import new_scratch_path

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = {"total_share": 1.5, "max_epochs": 2}
SEQUENCE_TOKENS = 2048
VOCABULARY_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def load_word_tokenization(
    end_id: int, tokenizer_dir: str | None = None
) -> Tokenization:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Tokenization(path, end_id, by_word=True)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose toxicity labels form the test set."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, excluding the held-out labels."""
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its rule-based and boosted-tree filter results."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = train_toxicity_model(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    match_cols = ["n_matches", "n_misspelt", "n_quoted"]
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *match_cols
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    return urls.filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size = mixing.word_count(F.col("text")).alias("size")
    doc_sizes = materialize(docs.select("doc_id", "source", size), "document-sizes")
    plan = mixing.plan_mix(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS), **MIX_SETTINGS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every repeated 400-byte substring."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.with_repeated_spans(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, MinHash(shingle_words=4))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-files")
    reloaded = token_files.write_token_files(
        docs, output_dir, load_word_tokenization(end_id=1)
    ).read()
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return the position and checksum of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, load_word_tokenization(end_id=0), SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's masked pseudo-likelihood with a model trained on the full corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return MaskedLanguageModel.fit(docs).score(docs)
