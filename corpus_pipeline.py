"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Its result
is materialized as Parquet in the shared directory and read back by the next stage, so losing an
executor only recomputes part of one stage. Every stage but the last returns the ``documents``
schema and drops any extra columns. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone.llm import mixing, near_duplicates, packing, queries, repeats
from tapetone.llm.runtime import materialize, working_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum words or bytes for a repeated span to count as a passage rather than a common phrase.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 400

# Low enough to detect a 50-word passage even when its words are short.
MIN_REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents' labels and drop those it classifies as toxic.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    scored = queries.train_toxicity_model(spark, docs, sf_dir).score(
        docs.select(DOCUMENT_COLUMNS)
    )
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents with 80% five-word shingle similarity.

    Texts with no words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents left with no words.

    Shorter repeats, such as a quoted sentence, are left unchanged, as are null and empty texts.
    Duplicate rows count as repeats of each other, so long ones are dropped.
    """
    settings = repeats.RepeatSettings(min_bytes=MIN_REPEAT_BYTES)
    deduped = repeats.remove_repeats(
        docs.select(DOCUMENT_COLUMNS), settings, only_if=_is_passage
    )
    return _recompute_n_chars(
        deduped.filter((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, with one row per document and epoch.

    Null is treated as a separate source. Texts with no words are excluded.
    """
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    mixed = mixing.mix_documents(
        docs.select(DOCUMENT_COLUMNS), weights, **queries.MIX_SETTINGS
    )
    return _recompute_n_chars(mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Each copy of a document is packed separately. A null text yields only the end token id.
    """
    tokenization = queries.load_word_tokenization(end_id=0)
    return packing.pack_documents(docs, tokenization, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with working_tables(spark, "corpus-pipeline") as write_intermediate:
        for _, stage in upstream_stages:
            docs = write_intermediate(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _is_passage(text: Column) -> Column:
    return (F.octet_length(text) >= PASSAGE_BYTES) | (
        mixing.word_count(text) >= PASSAGE_WORDS
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
