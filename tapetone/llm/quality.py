"""Score document quality with two fixed checks, followed by boosted trees over document statistics.

Statistics are computed in a single pass without shuffling any text. The trees are fitted on a
bounded sample of labelled documents and applied to all documents. Monotonic constraints make them
behave like rules: more symbols or more repetition can never raise a document's score.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.llm import arrays
from tapetone.llm.boosting import BoostedTrees, BoostingSettings
from tapetone.llm.runtime import Columns, sample_labelled_rows, map_batches, materialize
from tapetone.llm.words import Words, window_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capitals",
    "n_stops",
    "n_short_words",
    "n_distinct_words",
)

# Model features as (statistic, optional denominator, monotonic constraint).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_digits", "word_chars", -1),
    ("n_capitals", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
)

_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_stops": b".!?",
}
_REPEAT_NGRAM_SIZE = 5
_SHORT_WORD_LENGTH = 3
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))


def score_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000
) -> DataFrame:
    """Fit the model on at most ``max_labelled`` rows of ``labels.quality`` and score all ``docs``.

    Returns ``doc_id``, the statistics, ``base_failed``, ``kept`` and ``quality_score``. A document
    fails the base checks if it has fewer than 10 words or more than 20% of its words are in repeated
    5-grams. Any other document is kept if its score is at least 0.5.

    A null or empty text has all statistics 0 and fails the base checks. Null labels are skipped; with
    no labels, every document that passes the base checks is kept. Duplicate rows and null ids are
    scored normally, extra columns are ignored, and empty input produces empty output.
    """
    statistics = materialize(document_statistics(docs), "document-statistics")
    return apply_quality_model(
        statistics, fit_quality_model(statistics, labels, max_labelled)
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` columns, computed over each full ``text``.

    ``word_chars`` counts code points, ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts
    those that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a 5-gram
    that occurs more than once in the text.
    """
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        _compute_batch_statistics,
        _STATISTICS_SCHEMA,
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_labelled: int,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit boosted trees to predict ``labels.quality`` from at most ``max_labelled`` hash-sampled rows."""
    sample = sample_labelled_rows(statistics, labels, "quality", max_labelled)
    train_table = sample.orderBy("doc_id", *STATISTICS).limit(max_labelled).toArrow()
    constraints = [constraint for _, _, constraint in FEATURES]
    return BoostedTrees.fit(
        _build_feature_matrix(train_table),
        train_table["label"].to_numpy(),
        constraints,
        settings,
    )


def apply_quality_model(statistics: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``quality_score`` to document statistics."""
    schema = f"{_STATISTICS_SCHEMA}, quality_score double"
    scored = map_batches(statistics, partial(_scored, model), schema, sized_by=None)
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~base_failed & (F.col("quality_score") >= 0.5)
    base_cols = STATISTICS[:5]
    extra_cols = STATISTICS[5:]
    result_cols = [
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "quality_score",
    ]
    return scored.select("doc_id", *base_cols, *result_cols, *extra_cols)


def _scored(model: BoostedTrees, batch: pa.RecordBatch) -> Columns:
    columns = dict(zip(batch.column_names, batch.columns, strict=True))
    return columns | {"quality_score": model.probability(_build_feature_matrix(batch))}


def _build_feature_matrix(statistics: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [
            statistics[name].to_numpy()
            / (np.maximum(statistics[denominator].to_numpy(), 1) if denominator else 1)
            for name, denominator, _ in FEATURES
        ]
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_bytes, bounds = arrays.from_binary(words.vocabulary)
    char_counts = {
        name: words.total(
            arrays.segment_sums(
                np.isin(np.arange(256), [*characters])[vocab_bytes], bounds
            )
        )
        for name, characters in _COUNTED_CHARACTERS.items()
    }
    n_lines, n_distinct_lines = _count_lines(batch["text"])
    return char_counts | {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_short_words": words.total(word_lengths <= _SHORT_WORD_LENGTH),
        "n_distinct_words": _count_distinct_per_text(
            words.owners, words.codes, len(batch)
        ),
    }


def _count_distinct_per_text(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(arrays.distinct_pairs(text_indices, codes)[0], minlength=n_texts)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = arrays.owners(lines_per_text.offsets.to_numpy())[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    return np.bincount(text_indices, minlength=len(texts)), _count_distinct_per_text(
        text_indices, codes, len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams, finding candidates by hash and verifying them exactly."""
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    text_word_hashes = arrays.mix64(
        (words.owners << 32 | words.codes).astype(np.uint64)
    )
    ngram_hashes = window_hashes(text_word_hashes, _REPEAT_NGRAM_SIZE)[starts].view(
        np.int64
    )
    packed = np.sort(ngram_hashes >> 32 << 32 | starts)
    candidate_starts = packed[_adjacent_duplicate_mask(packed >> 32)] & 0xFFFFFFFF

    keys = [
        words.owners[candidate_starts],
        *(
            words.codes[candidate_starts + offset]
            for offset in range(_REPEAT_NGRAM_SIZE)
        ),
    ]
    order = np.lexsort(keys)
    repeated_starts = candidate_starts[order][
        _adjacent_duplicate_mask(*(key[order] for key in keys))
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return arrays.segment_sums(is_repeated, words.bounds)


def _adjacent_duplicate_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that equal an adjacent row; the input must be sorted."""
    run_lengths = np.diff(arrays.run_starts(*columns), append=len(columns[0]))
    return np.repeat(run_lengths > 1, run_lengths)
